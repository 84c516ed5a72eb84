"""Parse court JSON payloads. A missing or uncastable value becomes null without affecting other fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnotnull, regexp_extract, regexp_replace

from tallyworks.cases import schemas
from tallyworks.cases.columns import CASE_ID, FETCHED_AT, PAYLOAD
from tallyworks.functions.evaluation import prevent_pushdown
from tallyworks.functions.json import parse_object, scalar_text
from tallyworks.functions.numbers import parse_integer
from tallyworks.operators.dedup import latest_per_key

DOCUMENT = "document"

DETAIL_COLUMNS = [
    "data_ajuizamento",
    "grau",
    "nivel_sigilo",
    "classe_nome",
    "classe_codigo",
    "formato_nome",
    "formato_codigo",
    "sistema_nome",
    "sistema_codigo",
    "tribunal",
    "orgao_julgador_nome",
    "orgao_julgador_codigo",
    "orgao_julgador_municipio_ibge",
    "assunto_1_nome",
    "assunto_1_codigo",
]


def get_latest_payloads(log_df: DataFrame) -> DataFrame:
    """Return the latest non-null payload for each case, breaking timestamp ties by the greater payload string.

    Deduplication happens before parsing. If the latest payload is unparseable, there is no fallback
    to an older one, because that would present stale details as current.
    """
    return latest_per_key(
        log_df.filter(isnotnull(PAYLOAD)), [CASE_ID], [FETCHED_AT, PAYLOAD]
    )


def parse_payload(log_df: DataFrame, schema: str) -> DataFrame:
    """Parse the payload with ``schema`` into a ``document`` struct; null unless the payload is a single JSON object."""
    return log_df.withColumn(DOCUMENT, prevent_pushdown(parse_object(PAYLOAD, schema)))


def parse_filing_date(text: Column) -> Column:
    """Parse the first eight characters as a ``YYYYMMDD`` date, returning null if they are not a valid date."""
    digits = regexp_extract(text, r"^(?!0000)\d{8}", 0)
    return regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast("date")


def first_subject(subjects: Column) -> Column:
    """Return the first element of the subjects array, or null if the array is null or empty."""
    return get(subjects, 0)


def extract_case_fields(log_df: DataFrame) -> DataFrame:
    """Parse each payload into the typed ``DETAIL_COLUMNS`` and add a ``readable`` flag for whether it parsed."""
    document = col(DOCUMENT)
    structs_by_prefix = {
        "classe": document["classe"],
        "formato": document["formato"],
        "sistema": document["sistema"],
        "orgao_julgador": document["orgaoJulgador"],
        "assunto_1": first_subject(document["assuntos"]),
    }
    detail_exprs = {
        "data_ajuizamento": parse_filing_date(scalar_text(document["dataAjuizamento"])),
        "grau": scalar_text(document["grau"]),
        "nivel_sigilo": parse_integer(scalar_text(document["nivelSigilo"]), "int"),
        "tribunal": scalar_text(document["tribunal"]),
        "orgao_julgador_municipio_ibge": parse_integer(
            scalar_text(structs_by_prefix["orgao_julgador"]["codigoMunicipioIBGE"])
        ),
        **{
            f"{prefix}_nome": scalar_text(struct["nome"])
            for prefix, struct in structs_by_prefix.items()
        },
        **{
            f"{prefix}_codigo": parse_integer(scalar_text(struct["codigo"]))
            for prefix, struct in structs_by_prefix.items()
        },
    }
    return parse_payload(log_df, schemas.DETAILS_SCHEMA).select(
        *log_df.columns,
        document.isNotNull().alias("readable"),
        *[detail_exprs[name].alias(name) for name in DETAIL_COLUMNS],
    )
