"""Silver layer: one typed, complete row per vehicle and capture time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from tallyworks.fleet.columns import (
    ARRIVAL_ORDER,
    CAPTURE_DATE,
    CAPTURE_KEY,
    CAPTURED_AT,
    LINE_CODE,
    LINE_SIGN,
    VEHICLE_ID,
)
from tallyworks.functions.dates import parse_instant, utc_day
from tallyworks.functions.evaluation import prevent_pushdown
from tallyworks.functions.json import scalar_text
from tallyworks.functions.numbers import parse_finite, parse_integer
from tallyworks.operators.dedup import dedup_keep_first
from tallyworks.operators.joins import null_safe_anti_join, null_safe_semi_join

POSITION_COLUMNS = [
    "coleta_id",
    "line_pos",
    "vehicle_pos",
    "ingestion_timestamp_utc",
    "hora_referencia_api",
    LINE_CODE,
    LINE_SIGN,
    "sentido",
    "qtd_veiculos_linha",
    VEHICLE_ID,
    "acessivel",
    CAPTURED_AT,
    "latitude",
    "longitude",
]


def explode_vehicles(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one row of string values per vehicle, with its line's fields and both array indexes.

    A snapshot or line without vehicles produces one row with a null ``vehicle_pos``.
    """
    line_fields = {
        LINE_CODE: "line.cl",
        LINE_SIGN: "line.c",
        "sentido": "line.sl",
        "qtd_veiculos_linha": "line.qv",
    }
    return (
        snapshots.withColumn("hora_referencia_api", scalar_text("data.hr"))
        .selectExpr("*", "posexplode_outer(data.l) AS (line_pos, line)")
        .withColumns(
            {name: scalar_text(field_path) for name, field_path in line_fields.items()}
        )
        .selectExpr("*", "posexplode_outer(line.vs) AS (vehicle_pos, vehicle)")
        .withColumns(
            {
                VEHICLE_ID: scalar_text("vehicle.p"),
                "acessivel": scalar_text("vehicle.a"),
            }
        )
        .selectExpr(
            "* EXCEPT (data, line, vehicle)",
            "vehicle.ta AS timestamp_captura",
            "vehicle.py AS latitude",
            "vehicle.px AS longitude",
        )
    )


def coerce_types(positions: DataFrame) -> DataFrame:
    """Parse the string columns of flattened positions. An invalid value becomes null without affecting the others."""
    parsers = {
        LINE_CODE: parse_integer,
        "sentido": parse_integer,
        "qtd_veiculos_linha": parse_integer,
        "acessivel": lambda column: column.try_cast("boolean"),
        CAPTURED_AT: parse_instant,
        "latitude": parse_finite,
        "longitude": parse_finite,
    }
    typed_struct = struct(
        *[parse(col(name)).alias(name) for name, parse in parsers.items()]
    )
    return (
        positions.withColumn("typed", prevent_pushdown(typed_struct))
        .drop(*parsers)
        .selectExpr("* EXCEPT (typed)", "typed.*")
    )


def flatten_positions(snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Flatten snapshots to one typed row per vehicle; ``keep_empty`` also keeps one per snapshot or line without vehicles."""
    positions_df = coerce_types(explode_vehicles(snapshots))
    return (
        positions_df if keep_empty else positions_df.filter("vehicle_pos IS NOT NULL")
    )


def is_complete() -> Column:
    """Check that a position has a timestamp and coordinates. Vehicle and line may be null, and ranges are not validated."""
    return isnotnull(CAPTURED_AT) & isnotnull("latitude") & isnotnull("longitude")


def clean_positions(snapshots: DataFrame) -> DataFrame:
    """Return the complete positions, including duplicates."""
    return flatten_positions(snapshots).filter(is_complete())


def build_silver(snapshots: DataFrame) -> DataFrame:
    """Deduplicate positions to the first complete record per capture, and add the UTC capture date.

    Cleaning runs before deduplication so that an earlier incomplete record cannot displace a later valid one.
    """
    deduplicated_df = dedup_keep_first(
        clean_positions(snapshots), CAPTURE_KEY, ARRIVAL_ORDER
    )
    return deduplicated_df.withColumn(CAPTURE_DATE, utc_day(CAPTURED_AT))


def build_silver_with_audit(snapshots: DataFrame) -> DataFrame:
    """Compute the ``build_silver`` rows and audit counts of dropped records in a single pass.

    Each silver row has its source record count in ``reports``. Up to two extra rows have a null capture
    date: one counts the incomplete positions, and one, flagged ``corrupt``, counts the unparseable documents.
    """
    positions_df = flatten_positions(snapshots, keep_empty=True).filter(
        "corrupt OR vehicle_pos IS NOT NULL"
    )
    value_columns = [
        name for name in POSITION_COLUMNS if name not in ARRIVAL_ORDER + CAPTURE_KEY
    ]
    return (
        positions_df.withColumns(
            {key: when(is_complete(), col(key)) for key in CAPTURE_KEY}
        )
        .groupBy(*CAPTURE_KEY, "corrupt")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, *value_columns)).alias("first"),
            count("*").alias("reports"),
        )
        .select(
            *CAPTURE_KEY,
            "first.*",
            utc_day(CAPTURED_AT).alias(CAPTURE_DATE),
            "corrupt",
            "reports"
        )
    )


def filter_new_captures(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming captures that are not already stored; existing rows always take precedence."""
    # An anti join can only broadcast its right (existing) side. Filtering that side to the incoming keys
    # first lets a small batch be checked against full daily partitions without shuffling them.
    return null_safe_anti_join(
        incoming,
        null_safe_semi_join(existing.select(*CAPTURE_KEY), incoming, CAPTURE_KEY),
        CAPTURE_KEY,
    )
