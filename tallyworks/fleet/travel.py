"""Distance and speed per line, computed from consecutive vehicle positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count_if,
    isnotnull,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyworks.fleet.columns import CAPTURED_AT, LINE_CODE, VEHICLE_ID
from tallyworks.fleet.gold import HOUR, SESSION_GAP_SECONDS
from tallyworks.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    utc_hour,
)
from tallyworks.functions.numbers import total
from tallyworks.operators.sequences import SequenceSpec, with_lags

EARTH_RADIUS_KM = 6371
MAX_SPEED_KMH = 120


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two ``latitude``/``longitude`` structs; exactly 0 for equal points."""
    lat_term, lon_term = (
        sin(radians(end[name] - start[name]) / 2) ** 2
        for name in ("latitude", "longitude")
    )
    haversine = (
        lat_term
        + cos(radians(start["latitude"])) * cos(radians(end["latitude"])) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def line_speeds(
    silver: DataFrame,
    max_leg_seconds: int = SESSION_GAP_SECONDS,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Compute the leg count, distance, travel time and mean speed per line and UTC hour.

    A leg connects two consecutive valid positions of a vehicle on the same line, and belongs to the hour in which it ends.
    Gaps longer than ``max_leg_seconds`` are treated as signal loss and excluded. Legs faster than ``max_speed_kmh`` are
    treated as positioning errors and counted only in ``jumps``.
    """
    has_valid_coordinates = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    position = struct(CAPTURED_AT, LINE_CODE, "latitude", "longitude").alias("end")
    positions_df = silver.filter(isnotnull(VEHICLE_ID) & has_valid_coordinates).select(
        VEHICLE_ID, CAPTURED_AT, position
    )
    start, end = col("start"), col("end")
    duration_micros = micros_between(start[CAPTURED_AT], end[CAPTURED_AT])
    distance_km = haversine_km(start, end)
    is_outlier = (
        distance_km * (SECONDS_PER_HOUR * MICROS_PER_SECOND)
        > max_speed_kmh * duration_micros
    )
    return (
        with_lags(
            positions_df,
            SequenceSpec([VEHICLE_ID], [CAPTURED_AT], utc_hour(CAPTURED_AT)),
            "end",
            ["start"],
        )
        .filter(
            (start[LINE_CODE] == end[LINE_CODE])
            & (duration_micros <= max_leg_seconds * MICROS_PER_SECOND)
        )
        .groupBy(end[LINE_CODE].alias(LINE_CODE), utc_hour(CAPTURED_AT).alias(HOUR))
        .agg(
            count_if(~is_outlier).alias("legs"),
            count_if(is_outlier).alias("jumps"),
            total(when(~is_outlier, distance_km)).alias("distance_km"),
            (total(when(~is_outlier, duration_micros)) / MICROS_PER_SECOND).alias(
                "travel_seconds"
            ),
        )
        .withColumn(
            "mean_speed_kmh",
            try_divide(col("distance_km") * SECONDS_PER_HOUR, "travel_seconds"),
        )
    )
