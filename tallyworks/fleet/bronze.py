"""Bronze layer: validate polls, store them raw, and read them back as snapshots.

A *snapshot* is a parsed poll: ``coleta_id``, ``ingestion_timestamp_utc``, ``source``, the body as
the struct ``data``, and a ``corrupt`` flag that is set if parsing failed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    isnull,
    json_array_length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    to_json,
    when,
    zeroifnull,
)

from tallyworks.fleet import schemas
from tallyworks.fleet.columns import INGEST_DATE, INGESTED_AT, POLL_ID
from tallyworks.functions.dates import format_instant, parse_instant, utc_day
from tallyworks.functions.evaluation import prevent_pushdown
from tallyworks.functions.json import (
    field,
    has_field,
    is_object,
    parse_object,
    parse_strict,
    scalar_text,
)
from tallyworks.sources.files import isolated_append_writer, list_matching_names

# Prepended to any body that is not a single JSON value, so it cannot form valid JSON once wrapped in its envelope.
INVALID_PREFIX = "unsound "


def validate_polls(polls: DataFrame) -> DataFrame:
    """Add the parsed body as ``data`` and the first failed validation check, if any, as ``reason``.

    Only the structure is validated: a body must have the key ``l``, regardless of its value.
    """
    reason = (
        when(~coalesce(col("corpo").rlike(r"[^ \t\r\n]"), lit(False)), "empty")
        .when(isnull("_body"), "malformed")
        .when(~is_object("_body"), "not_object")
        .when(~has_field("_body", "$.l"), "no_lines")
    )
    parsed_df = polls.withColumn("_body", prevent_pushdown(parse_strict("corpo")))
    data = field("_body", "$", f"struct<{schemas.FEED_BODY_SCHEMA}>")
    return parsed_df.withColumns({"reason": reason, "data": data}).drop("_body")


def filter_valid_polls(polls: DataFrame) -> DataFrame:
    """Return the polls that pass validation."""
    return validate_polls(polls).filter("reason IS NULL").drop("reason", "data")


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Return the raw polls that fail validation, with their ``reason`` and UTC ingestion date."""
    return (
        validate_polls(polls)
        .filter("reason IS NOT NULL")
        .drop("data")
        .withColumn(INGEST_DATE, utc_day(INGESTED_AT))
    )


def serialize_polls(polls: DataFrame, vetted: bool = False) -> DataFrame:
    """Serialize each poll to one line of JSON in ``value``, and add its UTC ingestion date.

    The body is embedded as raw text to preserve its keys, key order and number formats. Line breaks
    are replaced with tabs, which JSON allows and forbids in exactly the same places. A corrupt body
    produces a corrupt document; set ``vetted`` to skip that check for already validated polls.
    """
    header = struct(
        POLL_ID,
        format_instant(INGESTED_AT).alias(INGESTED_AT),
        col("fonte").alias("source"),
    )
    envelope_prefix = regexp_replace(
        to_json(header, {"ignoreNullFields": "false"}), r"\}\z", ',"data":'
    )
    body = replace(replace("corpo", lit("\n"), lit("\t")), lit("\r"), lit("\t"))
    if not vetted:
        is_single_value = json_array_length(concat(lit("["), "corpo", lit("]"))) == 1
        body = concat(when(is_single_value, "").otherwise(INVALID_PREFIX), body)
    document = concat(envelope_prefix, coalesce(body, lit("null")), lit("}"))
    return polls.select(
        document.alias("value"), utc_day(INGESTED_AT).alias(INGEST_DATE)
    )


def land_snapshots(polls: DataFrame, folder: str, vetted: bool = False) -> None:
    """Append polls to bronze as JSON Lines files, partitioned by UTC ingestion date."""
    isolated_append_writer(serialize_polls(polls, vetted)).partitionBy(
        INGEST_DATE
    ).text(folder)


def list_partition_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the bronze partition directories, which end in ``=YYYY-MM-DD``."""
    return sorted(list_matching_names(spark, folder, "*=*"))


def has_documents(spark: SparkSession, folder: str) -> bool:
    """Return whether any bronze partition contains a non-hidden file."""
    return any(
        any(list_matching_names(spark, f"{folder}/{name}", "[!_.]*"))
        for name in list_partition_dirs(spark, folder)
    )


def read_poll_ids(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read poll ids and ingestion dates from files written by ``land_snapshots``, without parsing the bodies."""
    poll_id = regexp_extract(
        substring("value", 1, 40), rf'^\{{"{POLL_ID}":(-?\d+)', 1
    ).try_cast("bigint")
    ingest_date = _parse_partition_date("_metadata.file_path").alias(INGEST_DATE)
    return (
        read_raw_documents(spark, paths)
        .select(poll_id.alias(POLL_ID), ingest_date)
        .dropna()
    )


def _parse_partition_date(path: Column | str) -> Column:
    return regexp_extract(path, r"=(\d{4}-\d{2}-\d{2})/[^/]*\z", 1).try_cast("date")


def read_raw_documents(
    spark: SparkSession, paths: list[str], multiline: bool = False
) -> DataFrame:
    """Read the given bronze files or directories, returning each document as an unparsed ``value``."""
    return spark.read.schema("value string").text(
        paths, wholetext=multiline, recursiveFileLookup=True
    )


def read_documents(
    spark: SparkSession, paths: list[str], multiline: bool = False
) -> DataFrame:
    """Read snapshots from the given bronze files or directories, with their file ``path`` and partition date."""
    document = prevent_pushdown(parse_object("value", schemas.BRONZE_DOCUMENT_SCHEMA))
    return (
        read_raw_documents(spark, paths, multiline)
        .select(document.alias("document"), col("_metadata.file_path").alias("path"))
        .select(
            "document.*",
            "path",
            _parse_partition_date("path").alias(INGEST_DATE),
            isnull("document").alias("corrupt"),
        )
        .withColumn(INGESTED_AT, parse_instant(col(INGESTED_AT)))
    )


def read_snapshots(
    spark: SparkSession, folder: str, multiline: bool = False, allow_empty: bool = False
) -> DataFrame:
    """Read all bronze documents as snapshots.

    Args:
        multiline: Treat each file as one document, possibly pretty-printed, as written by simple pollers.
        allow_empty: Return an empty DataFrame instead of raising if there are no files.
    """
    if not (allow_empty or has_documents(spark, folder)):
        raise FileNotFoundError(f"there is no bronze file under {folder}")
    return read_documents(
        spark,
        [f"{folder}/{name}" for name in list_partition_dirs(spark, folder)],
        multiline,
    )


def parse_poll_snapshots(polls: DataFrame) -> DataFrame:
    """Parse a table of polls directly into snapshots. A body that is not a single JSON object is marked corrupt."""
    body = prevent_pushdown(parse_object("corpo", schemas.FEED_BODY_SCHEMA)).alias(
        "data"
    )
    return polls.select(
        POLL_ID, INGESTED_AT, col("fonte").alias("source"), body
    ).withColumn("corrupt", isnull("data"))


def split_corrupt(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid bronze snapshots and the count of corrupt ``documents`` per ``path``."""
    corrupt_files_df = (
        snapshots.filter("corrupt").groupBy("path").agg(count("*").alias("documents"))
    )
    return snapshots.filter("NOT corrupt"), corrupt_files_df


def build_document_index(snapshots: DataFrame) -> DataFrame:
    """Build an index of bronze documents with their ingestion metadata, feed-reported time and transit line count."""
    return snapshots.select(
        POLL_ID,
        INGEST_DATE,
        INGESTED_AT,
        "source",
        scalar_text("data.hr").alias("hora_referencia_api"),
        zeroifnull(array_size("data.l")).alias("line_count"),
    )


def find_unprocessed_files(listing: DataFrame, processed: DataFrame) -> DataFrame:
    """Return each unprocessed ``path`` with its partition date and its row count in ``listing``."""
    file_counts_df = listing.groupBy("path").agg(count("*").alias("polls"))
    unprocessed_df = file_counts_df.join(
        processed.select("path").distinct(), "path", "left_anti"
    )
    return unprocessed_df.select(
        "path", _parse_partition_date("path").alias(INGEST_DATE), "polls"
    )
