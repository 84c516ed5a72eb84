"""Stock queries that run directly on a directory of raw tables.

Queries that load tables write to a new workspace and return the stored result.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tallyworks.functions.dates import start_of_day, timestamp_ntz_literal
from tallyworks.inventory import alerts, ledger, lots, metrics, quality
from tallyworks.inventory.columns import FACT_GRAIN, WEEK
from tallyworks.inventory.dimensions import (
    PRODUCT_DIMENSION,
    ROOM_DIMENSION,
    get_consistent_lots,
    find_conflicting_lot_rows,
)
from tallyworks.inventory.facts import (
    Dimensions,
    attach_monthly_limits,
    build_current_stock,
    resolve_movements,
    load_weekly_movements,
)
from tallyworks.operators.constraints import Rule, check_tables
from tallyworks.plans.ledger import LedgerStore
from tallyworks.plans.warehouse import Warehouse
from tallyworks.sources.raw import (
    CUSTOMERS,
    LEDGER,
    LIMITS,
    LOTS,
    PRODUCTS,
    ROOMS,
    RawTables,
)
from tallyworks.workspace import materialize, new_workspace_path

REPORTING_DATE = date(2026, 7, 6)
LOAD_TIMES = (datetime(2026, 6, 1), datetime(2026, 7, 6))

_METADATA_COLUMNS = (
    "fact_key",
    "alerta_key",
    "sala_key",
    "medicamento_key",
    "lote_key",
    "createdtm",
    "changedtm",
)
_QUANTITY_COLUMNS = (
    "saldo_inicial",
    "entradas",
    "saidas",
    "saldo_final",
    "saldo_atual",
)


def _to_report_schema(fact_df: DataFrame) -> DataFrame:
    """Drop surrogate keys and audit timestamps from a fact built from the raw ledger, and cast quantities back to 32 bits."""
    int_casts = {
        name: col(name).cast("int")
        for name in _QUANTITY_COLUMNS
        if name in fact_df.columns
    }
    return fact_df.drop(*_METADATA_COLUMNS).withColumns(int_casts)


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_workspace_path(spark, "warehouse"))


def _is_exported_before(cutoff: datetime) -> Column:
    return coalesce(col("createdt") < timestamp_ntz_literal(cutoff), lit(True))


def _backfill(
    upsert: Callable[[DataFrame, datetime], None],
    exports_df: DataFrame,
    times: Sequence[datetime],
) -> None:
    """Upsert the rows exported since the previous load at each of ``times``. The last load includes all remaining rows."""
    for load_time in times[:-1]:
        upsert(exports_df.filter(_is_exported_before(load_time)), load_time)
        exports_df = exports_df.filter(~_is_exported_before(load_time))
    upsert(exports_df, times[-1])


def _build_current_alerts(raw: RawTables, as_of: date) -> DataFrame:
    dimensions = Dimensions.from_raw(raw)
    return alerts.assign_alert_levels(
        build_current_stock(raw[LEDGER], dimensions, raw[LIMITS]),
        dimensions.lots,
        as_of,
    )


def dim_room_upsert(
    spark: SparkSession, data_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the room dimension after an incremental upsert at each of ``load_times``."""
    warehouse = _create_warehouse(spark)
    _backfill(warehouse.upsert_rooms, RawTables(spark, data_dir)[ROOMS], load_times)
    return warehouse.rooms.read()


def dim_product_upsert(
    spark: SparkSession, data_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the product dimension after an incremental upsert at each of ``load_times``."""
    warehouse = _create_warehouse(spark)
    _backfill(
        warehouse.upsert_products, RawTables(spark, data_dir)[PRODUCTS], load_times
    )
    return warehouse.products.read()


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the customer dimension after upserting a full snapshot of the master data at each of ``load_times``."""
    warehouse = _create_warehouse(spark)
    customers_df = RawTables(spark, data_dir)[CUSTOMERS]
    for load_time in load_times[:-1]:
        warehouse.upsert_customers(
            customers_df.filter(_is_exported_before(load_time)), load_time
        )
    warehouse.upsert_customers(customers_df, load_times[-1])
    return warehouse.customers.read()


def dim_lot_rebuild(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rebuild the lot dimension, excluding lots with conflicting rows."""
    warehouse = _create_warehouse(spark)
    warehouse.rebuild_lots(RawTables(spark, data_dir)[LOTS], start_of_day(as_of))
    return warehouse.lots.read()


def conflicting_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of lots excluded from the lot dimension because of conflicting values."""
    return find_conflicting_lot_rows(RawTables(spark, data_dir)[LOTS])


def dim_time_rebuild(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rebuild the time dimension from the dates in the ledger."""
    warehouse = _create_warehouse(spark)
    warehouse.rebuild_calendar(RawTables(spark, data_dir)[LEDGER], start_of_day(as_of))
    return warehouse.calendar.read()


def weekly_stock_fact(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the weekly fact: one resolved ledger row per series, lot and week, with its monthly limits."""
    raw = RawTables(spark, data_dir)
    warehouse = _create_warehouse(spark)
    warehouse.load_dimensions(raw, start_of_day(as_of))
    warehouse.rebuild_weekly(raw, start_of_day(as_of))
    return _to_report_schema(warehouse.weekly.read())


def current_stock_fact(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the current stock fact: each series' ledger rows for its latest week, with that month's lower limits."""
    raw = RawTables(spark, data_dir)
    warehouse = _create_warehouse(spark)
    warehouse.load_dimensions(raw, start_of_day(as_of))
    warehouse.rebuild_current(raw, start_of_day(as_of))
    return _to_report_schema(warehouse.current.read())


def stock_alerts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the stock-out and expiry alerts for ``as_of``, each with its reason."""
    raw = RawTables(spark, data_dir)
    warehouse = _create_warehouse(spark)
    load_time = start_of_day(as_of)
    warehouse.load_dimensions(raw, load_time)
    warehouse.rebuild_current(raw, load_time)
    # Alerts only need recent weeks, so the weekly fact is not materialized and the date filter is pushed down to the scan.
    warehouse.rebuild_alerts(
        as_of,
        load_time,
        resolve_movements(raw[LEDGER], warehouse.dimensions(), ["saidas"]),
    )
    return _to_report_schema(warehouse.alerts.read())


def warehouse_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Load the full star schema and return the control totals of its seven tables."""
    warehouse = _create_warehouse(spark)
    warehouse.refresh(RawTables(spark, data_dir), as_of)
    return warehouse.control_totals()


def fact_surrogate_keys(
    spark: SparkSession, data_dir: str, first_load_through: date = date(2026, 4, 6)
) -> DataFrame:
    """Assign gapless, stable surrogate keys to the weekly fact in two loads: through ``first_load_through``, then all rows."""
    warehouse = _create_warehouse(spark)
    weekly_df = materialize(
        load_weekly_movements(RawTables(spark, data_dir), measures=[])
    )
    warehouse.issue_fact_keys(
        weekly_df.filter(col(WEEK) <= first_load_through), load_number=1
    )
    warehouse.issue_fact_keys(weekly_df, load_number=2)
    return warehouse.fact_keys.read()


def ledger_extend(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 8, 31)
) -> DataFrame:
    """Extend the ledger with the reported flows through ``as_of`` and return the appended rows."""
    raw = RawTables(spark, data_dir)
    store = LedgerStore(spark, new_workspace_path(spark, "ledger"), raw[LEDGER])
    store.extend(raw, as_of)
    return store.rows.read_additions()


def series_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first week, last week and closing balance of each series in the ledger."""
    return ledger.series_state(RawTables(spark, data_dir)[LEDGER])


def ledger_unresolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows excluded from the weekly fact, each with its rejection reason."""
    warehouse = _create_warehouse(spark)
    warehouse.set_aside_unresolved(RawTables(spark, data_dir))
    return warehouse.unresolved.read().select(
        *FACT_GRAIN, "saidas", "saldo_final", "reason"
    )


def ledger_balance_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all weekly balances from the flows and report unmet demand."""
    return ledger.recompute_balances(
        load_weekly_movements(
            RawTables(spark, data_dir), ["saldo_inicial", "entradas", "saidas"]
        )
    )


def ledger_missing_weeks(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each series' missing weeks, both within its history and after it through ``as_of``."""
    return ledger.unreported_weeks(RawTables(spark, data_dir)[LEDGER], as_of)


def ledger_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows whose balances or stock-out flag are inconsistent."""
    return quality.audit_balances(load_weekly_movements(RawTables(spark, data_dir)))


def constraint_violations(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Sequence[Rule]] = quality.WAREHOUSE_RULES,
) -> DataFrame:
    """Count the violations of each warehouse constraint in the raw tables."""
    raw = RawTables(spark, data_dir)
    return check_tables({name: raw[name] for name in rules}, rules)


def approx_product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rooms, distinct lots and outflow quantiles per product in the raw ledger."""
    return quality.profile_products(RawTables(spark, data_dir)[LEDGER])


def fefo_lot_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lot that FEFO selects for each series and week."""
    raw = RawTables(spark, data_dir)
    return lots.pick_lot_fefo(ledger.get_series_weeks(raw[LEDGER]), raw[LOTS])


def fefo_expiry_loss(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Project the units of each lot that will expire unsold at the recent demand rate."""
    raw = RawTables(spark, data_dir)
    stock_df = lots.compute_unexpired_stock(
        raw[LOTS], raw[LEDGER], Dimensions.from_raw(raw), as_of
    )
    return lots.expiry_loss(stock_df, load_weekly_movements(raw, ["saidas"]), as_of)


def lot_expiry_flags(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Flag each lot by its days to expiry."""
    return lots.flag_lot_expiry(
        get_consistent_lots(RawTables(spark, data_dir)[LOTS]), as_of
    )


def recent_demand(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each series' mean outflow since four weeks before ``as_of``, the rate used for days of cover."""
    demand_df = alerts.compute_trailing_outflow(
        load_weekly_movements(RawTables(spark, data_dir), ["saidas"]), as_of
    )
    return demand_df.withColumn(
        "mean_outflow", try_divide("recent_outflow", "recent_rows")
    )


def alert_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count the alerts for ``as_of`` by level."""
    return alerts.alert_summary(
        _build_current_alerts(RawTables(spark, data_dir), as_of)
    )


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alert levels of all historical weeks by room and month."""
    raw = RawTables(spark, data_dir)
    dimensions = Dimensions.from_raw(raw)
    balances_df = attach_monthly_limits(
        resolve_movements(raw[LEDGER], dimensions, ["saldo_final"]), raw[LIMITS]
    )
    return alerts.alert_history(balances_df, dimensions.lots)


def alerts_by_abc_class(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize the alerts for ``as_of`` by region and ABC class to show where high-value products are at risk."""
    raw = RawTables(spark, data_dir)
    return metrics.alerts_by_abc_class(
        _build_current_alerts(raw, as_of),
        abc_curve(spark, data_dir),
        ROOM_DIMENSION.current_members(raw[ROOMS]),
        PRODUCT_DIMENSION.current_members(raw[PRODUCTS]),
    )


def abc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C."""
    return metrics.abc_curve(
        load_weekly_movements(
            RawTables(spark, data_dir), ["saidas", "valor_venda_unitario"]
        )
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory turnover per series and quarter."""
    weekly_df = load_weekly_movements(
        RawTables(spark, data_dir), ["saldo_inicial", "saidas", "saldo_final"]
    )
    return metrics.inventory_turnover(weekly_df)


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' days of cover at the end of each month."""
    return metrics.stock_coverage(
        load_weekly_movements(RawTables(spark, data_dir), ["saidas", "saldo_final"])
    )


def stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of stock-out rows per product and month."""
    return metrics.stockout_rate(load_weekly_movements(RawTables(spark, data_dir)))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive stock-out weeks per series."""
    return metrics.stockout_episodes(load_weekly_movements(RawTables(spark, data_dir)))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's demand per month of the year, relative to its overall mean."""
    return metrics.seasonality_index(
        load_weekly_movements(RawTables(spark, data_dir), ["saidas"])
    )


def movement_trend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly movements and revenue by region and category, with subtotals."""
    raw = RawTables(spark, data_dir)
    return metrics.movement_trends(
        load_weekly_movements(raw),
        ROOM_DIMENSION.current_members(raw[ROOMS]),
        PRODUCT_DIMENSION.current_members(raw[PRODUCTS]),
    )
