"""The weekly and current stock fact tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    element_at,
    isnotnull,
    lit,
    pmod,
    trunc,
    when,
    year,
)

from tallyworks.inventory.columns import (
    FACT_GRAIN,
    LOT_ID,
    PRODUCT_ID,
    ROOM_ID,
    SERIES_KEY,
    WEEK,
)
from tallyworks.inventory.dimensions import get_consistent_lots
from tallyworks.operators.dedup import (
    distinct_dimension_rows,
    filter_latest_period,
    nulls_last_sort_key,
)
from tallyworks.operators.joins import skew_safe_left_join, lookup_join
from tallyworks.operators.packing import (
    cluster_within_partitions,
    pack_low_bits,
    unpack_low_bits,
)
from tallyworks.sources.raw import LEDGER, LOTS, PRODUCTS, ROOMS, RawTables

# Also the tie-break order for deduplication: keeping the lowest closing balance is the conservative choice.
MEASURES = (
    "saldo_final",
    "saidas",
    "entradas",
    "saldo_inicial",
    "valor_venda_unitario",
    "ruptura_estoque",
)

_MONTH = "mes_referencia"
_LIMIT_COLUMNS = ("limite_inferior", "limite_superior")
_ROOM_YEAR = "_room_year"


class Dimensions(NamedTuple):
    """The room, product and lot dimensions, one row per id, with or without surrogate keys."""

    rooms: DataFrame
    products: DataFrame
    lots: DataFrame

    @classmethod
    def from_raw(cls, raw: RawTables) -> "Dimensions":
        """Build dimensions from the members a warehouse load would accept, for analyses that need no surrogate keys."""
        return cls(
            distinct_dimension_rows(raw[ROOMS], ROOM_ID, []),
            distinct_dimension_rows(raw[PRODUCTS], PRODUCT_ID, []),
            get_consistent_lots(raw[LOTS]),
        )


def _select_key_columns(dimension: DataFrame, natural_key: str) -> DataFrame:
    return dimension.select(
        natural_key, *[name for name in dimension.columns if name.endswith("_key")]
    )


def _resolve_series_keys(movements: DataFrame, dimensions: Dimensions) -> DataFrame:
    movements = lookup_join(
        movements, _select_key_columns(dimensions.rooms, ROOM_ID), [ROOM_ID], "inner"
    )
    return lookup_join(
        movements,
        _select_key_columns(dimensions.products, PRODUCT_ID),
        [PRODUCT_ID],
        "inner",
    )


def _resolve_lot_keys(movements: DataFrame, dimensions: Dimensions) -> DataFrame:
    return lookup_join(
        cluster_within_partitions(movements, LOT_ID),
        _select_key_columns(dimensions.lots, LOT_ID).hint("shuffle_hash"),
        [LOT_ID],
        "inner",
    )


def resolve_dimension_keys(movements: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Inner join to the room, product and lot dimensions, adding any surrogate keys.

    The lot dimension grows with the ledger, so it is never broadcast. The result is partitioned by lot.
    """
    return _resolve_lot_keys(_resolve_series_keys(movements, dimensions), dimensions)


def _get_tiebreak_columns(measures: Sequence[str]) -> Sequence[str]:
    """Return the prefix of ``MEASURES`` that covers ``measures``.

    Lower-priority tie-breakers cannot affect the result, so they are neither read nor shuffled.
    """
    return MEASURES[: max((MEASURES.index(name) + 1 for name in measures), default=0)]


def _select_dated_rows(ledger: DataFrame, measures: Sequence[str]) -> DataFrame:
    return ledger.select(
        WEEK, *SERIES_KEY, LOT_ID, *_get_tiebreak_columns(measures)
    ).filter(isnotnull(WEEK))


def dedup_fact_grain(
    ledger: DataFrame,
    measures: Sequence[str] = MEASURES,
    extra_columns: Sequence[str] = (),
    first: Sequence[str] = (LOT_ID,),
) -> DataFrame:
    """Deduplicate the ledger to one row per series, lot and non-null week, with the given measures.

    Input already partitioned by the columns in ``first`` is not shuffled again, and is returned in that order.
    Those columns and the pass-through ``extra_columns`` must be functionally dependent on the series, lot and week.
    """
    dated_rows = ledger.filter(isnotnull(WEEK))
    group_keys = dict.fromkeys([*first, *FACT_GRAIN, *extra_columns])
    if not measures:
        return (
            dated_rows.select(*group_keys)
            .distinct()
            .select(*FACT_GRAIN, *extra_columns)
        )
    deduplicated = dated_rows.groupBy(*group_keys).agg(
        F.min(nulls_last_sort_key(_get_tiebreak_columns(measures))).alias("_least")
    )
    return deduplicated.select(
        *FACT_GRAIN, *[f"_least.{name}" for name in measures], *extra_columns
    )


def _get_extra_columns(df: DataFrame) -> list[str]:
    return [
        name for name in df.columns if name not in (*FACT_GRAIN, *MEASURES, _ROOM_YEAR)
    ]


def resolve_movements(
    ledger: DataFrame, dimensions: Dimensions, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return weekly fact rows with the given measures and no limits. The lot join and deduplication share one shuffle."""
    resolved = resolve_dimension_keys(_select_dated_rows(ledger, measures), dimensions)
    return dedup_fact_grain(resolved, measures, _get_extra_columns(resolved))


def load_weekly_movements(
    raw: RawTables, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Run ``resolve_movements`` directly on the raw tables."""
    return resolve_movements(raw[LEDGER], Dimensions.from_raw(raw), measures)


def _room_year_sort_key(date_column: str) -> Column:
    """Pack year and room into one numeric sort key, so that sorts rarely need to compare further columns."""
    return year(date_column) * lit(2**32) + pmod(ROOM_ID, lit(2**32))


def _join_limits_by_year(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Join limits as in ``attach_monthly_limits``, keeping ``_ROOM_YEAR``. The result is partitioned by it and the series.

    Joining by year keeps a lot's rows colocated in the shuffle and in storage.
    """
    monthly_min_limits = [
        F.min(when(col("_month") == month, nulls_last_sort_key(_LIMIT_COLUMNS)))
        for month in range(1, 13)
    ]
    month_start_limits = limits.filter(dayofmonth(_MONTH) == 1).withColumn(
        "_month", F.month(_MONTH)
    )
    yearly_limits = month_start_limits.groupBy(
        _room_year_sort_key(_MONTH).alias(_ROOM_YEAR), *SERIES_KEY
    ).agg(array(*monthly_min_limits).alias("_months"))
    joined = lookup_join(
        df.withColumn(_ROOM_YEAR, _room_year_sort_key(WEEK)),
        yearly_limits.hint("shuffle_hash"),
        [_ROOM_YEAR, *SERIES_KEY],
    )
    return joined.withColumns(
        {name: element_at("_months", F.month(WEEK))[name] for name in _LIMIT_COLUMNS}
    ).drop("_months")


def attach_monthly_limits(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the lowest limits dated on the first day of each row's month, preserving the row count."""
    return _join_limits_by_year(df, limits).drop(_ROOM_YEAR)


def fan_out_by_lower_limit(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Left join each row to every lower limit for its series dated anywhere in the same month."""
    monthly_limits = limits.select(
        *SERIES_KEY, trunc(_MONTH, "month").alias(_MONTH), "limite_inferior"
    )
    return skew_safe_left_join(
        df.withColumn(_MONTH, trunc(WEEK, "month")),
        monthly_limits,
        [*SERIES_KEY, _MONTH],
    ).drop(_MONTH)


def build_weekly_stock(
    ledger: DataFrame, dimensions: Dimensions, limits: DataFrame
) -> DataFrame:
    """Build the weekly fact: one row per series, lot and week, with that month's limits.

    Deduplication reuses the partitioning from the limits join. Room and product keys are added afterwards
    to keep them out of both shuffles. Each partition is sorted by year and then by series.
    """
    resolved = _resolve_lot_keys(
        pack_low_bits(_select_dated_rows(ledger, MEASURES), MEASURES), dimensions
    )
    with_limits = unpack_low_bits(
        _join_limits_by_year(cluster_within_partitions(resolved, LOT_ID), limits),
        MEASURES,
    )
    deduplicated = dedup_fact_grain(
        with_limits,
        MEASURES,
        _get_extra_columns(with_limits),
        first=[_ROOM_YEAR, *SERIES_KEY],
    )
    return _resolve_series_keys(deduplicated, dimensions)


def build_current_stock(
    ledger: DataFrame, dimensions: Dimensions, limits: DataFrame
) -> DataFrame:
    """Build the current stock fact: every ledger row in a series' latest week, once per limit dated in that month.

    The latest week is selected before dimension keys are resolved. A series whose latest rows reference
    an unknown lot therefore has no current stock rather than a stale balance.
    """
    balances = ledger.select(
        *SERIES_KEY, LOT_ID, WEEK, "saldo_inicial", "entradas", "saidas", "saldo_final"
    )
    current_stock = resolve_dimension_keys(
        filter_latest_period(balances, SERIES_KEY, WEEK), dimensions
    )
    return fan_out_by_lower_limit(current_stock, limits)
