"""Document keys, and helpers for joining per-document results back to the source rows.

Operators shuffle a document's key instead of its text wherever possible. The key combines the id with a
hash of the text, so it still distinguishes documents whose ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COLUMNS = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, with null replaced by an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key, followed by ``columns``."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(
        doc_id, xxhash64(coalesce("text", lit(""))).alias("text_hash"), *columns
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and the sanitized ``text``."""
    return select_with_doc_key(docs, sanitize_text().alias("text"))


def pack_keyed_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key and the original row, nested in a ``row`` struct to avoid column name collisions."""
    return select_with_doc_key(docs, struct("*").alias("row"), *columns)


def doc_sort_key(*tiebreakers: str) -> Column:
    """Return a sort key that orders documents by id, with null ids last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS, *tiebreakers
    )


def join_on_doc_key(
    keyed_rows: DataFrame,
    results: DataFrame,
    how: str = "left",
    on: tuple[str, ...] = DOC_KEY_COLUMNS,
) -> DataFrame:
    """Join per-document results to keyed rows using null-safe equality.

    ``results`` has only a few values per document, so it is the build side of a shuffle hash join. This avoids sorting the texts.
    """
    right_keys = {name: f"found_{name}" for name in on}
    join_conditions = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in right_keys.items()
    ]
    return keyed_rows.join(
        results.withColumnsRenamed(right_keys).hint("shuffle_hash"),
        join_conditions,
        how,
    ).drop(*right_keys.values())


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``excluded_keys``."""
    return join_on_doc_key(
        pack_keyed_rows(docs),
        excluded_keys.select(*DOC_KEY_COLUMNS).distinct(),
        "left_anti",
    ).select("row.*")
