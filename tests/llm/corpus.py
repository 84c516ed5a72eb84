"""Small test corpora and helpers for building them. All text is synthetic."""

import random
import re
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.llm.documents import WORD_PATTERN
from tests.support import make_df

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = """row text_hash found_doc_id words word tokens place line lines node component bucket size copies count
    score label kept start window template spans n_words weight offset""".split()

Row = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words. Each seed produces a different, reproducible text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, tag: str = "changed") -> str:
    """Replace the words at the given positions with ``tag`` plus a position-dependent letter."""
    return " ".join(
        tag + ascii_lowercase[i % 26] if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Ünï cödé 日本語 🙂🙂  wide \x00 nul\r\nİß"),
    (9006, generate_text(9006, 60)),
    (9006, generate_text(9006, 60)),
    (9007, generate_text(9007, 40)),
    (9007, generate_text(9107, 45)),
    (None, generate_text(9008, 50)),
    (None, None),
    (-5, generate_text(9009, 30)),
    (2**62, generate_text(9010, 40_000)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows, adding conflicting extra columns."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    docs_df = make_df(spark, "doc_id bigint, text string, source string", *records)
    return docs_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    ).repartition(3)


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
