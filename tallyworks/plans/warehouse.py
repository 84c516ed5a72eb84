"""Load the stock star schema: dimensions, then facts, then alerts."""

import logging
from collections.abc import Mapping
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from tallyworks.forecast.limits import monthly_limits
from tallyworks.functions.dates import start_of_day
from tallyworks.functions.numbers import total
from tallyworks.inventory import schemas
from tallyworks.inventory.alerts import ALERT_LEVELS, build_stock_alerts
from tallyworks.inventory.columns import FACT_GRAIN, LOT_ID, WEEK
from tallyworks.inventory.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    ROOM_DIMENSION,
    MasterDimension,
    build_dim_lot,
    extend_dim_time,
)
from tallyworks.inventory.facts import (
    Dimensions,
    build_current_stock,
    build_weekly_stock,
)
from tallyworks.inventory.quality import find_unresolved_rows
from tallyworks.operators.constraints import Unique, enforce
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.keys import (
    max_key_subquery,
    assign_sequential_ids,
    with_row_key,
)
from tallyworks.operators.merge import with_audit_columns
from tallyworks.operators.tally import WriteMetrics
from tallyworks.session import (
    apply_runtime_defaults,
    run_concurrently,
    task_size_conf,
    tuned,
)
from tallyworks.sources.master_csv import read_master_csv
from tallyworks.sources.raw import (
    LEDGER,
    LIMITS,
    LOTS,
    PRODUCTS,
    ROOMS,
    SCHEMAS,
    RawTables,
)
from tallyworks.sources.tables import Table
from tallyworks.workspace import materialize

log = logging.getLogger(__name__)

# Ledger rows expand to about 20x their on-disk size during a sort, so larger tasks would spill.
_SORT_TASK_CONF = task_size_conf(read="32m", shuffled="8m")


class LotReport(NamedTuple):
    """Counts of loaded and conflicting rows from a lot dimension rebuild."""

    loaded: int
    conflicting_rows: int


class LimitReport(NamedTuple):
    """Counts of monthly limits written and of those dropped for overflowing their columns."""

    stored: int
    too_large: int


class AlertReport(NamedTuple):
    """Alert counts by level, and the number of stock rows with a null balance."""

    per_level: dict[str, int]
    without_balance: int


class Warehouse:
    """Stock star schema tables under a common base path.

    Each stage writes its table atomically, so an interrupted refresh is safe to rerun.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = apply_runtime_defaults(spark)
        self.folder = base_path
        self.rooms = self._table("dim_sala", schemas.DIM_ROOM_SCHEMA)
        self.products = self._table("dim_medicamento", schemas.DIM_PRODUCT_SCHEMA)
        self.customers = self._table("dim_cliente", schemas.DIM_CUSTOMER_SCHEMA)
        self.lots = self._table("dim_lote", schemas.DIM_LOT)
        self.calendar = self._table("dim_tempo", schemas.DIM_TIME)
        self.weekly = self._table("fact_estoque_semanal", schemas.WEEKLY_FACT)
        self.current = self._table("fact_estoque_atual", schemas.CURRENT_FACT)
        self.alerts = self._table("fact_alerta_estoque", schemas.ALERT_FACT)
        self.limits = self._table("limites_mensais", schemas.DERIVED_LIMITS)
        self.fact_keys = self._table("fact_keys", schemas.FACT_KEYS)
        self.conflicting_lots = self._table("rejected/conflicting_lots", SCHEMAS[LOTS])
        self.unresolved = self._table(
            "rejected/unresolved_ledger", f"{SCHEMAS[LEDGER]}, reason string"
        )
        self.without_balance = self._table(
            "rejected/stock_without_balance", schemas.CURRENT_FACT
        )

    def refresh(self, raw: RawTables, as_of: date) -> AlertReport:
        """Refresh the star schema. Each stage reads the output of earlier stages."""
        now = start_of_day(as_of)
        run_concurrently(
            self.spark,
            partial(self.load_dimensions, raw, now),
            partial(self.rebuild_calendar, raw[LEDGER], now),
        )
        run_concurrently(
            self.spark,
            partial(self.rebuild_weekly, raw, now),
            partial(self.rebuild_current, raw, now),
        )
        return self.rebuild_alerts(as_of, now)

    def star_schema(self) -> list[Table]:
        """Return the dimension and fact tables that dashboards read."""
        dimensions = [
            self.rooms,
            self.products,
            self.customers,
            self.lots,
            self.calendar,
        ]
        return [*dimensions, self.weekly, self.current, self.alerts]

    def raw_copy(self, table_name: str) -> Table:
        """Return the typed copy of a master table written by ``load_master_files``."""
        return self._table(f"raw/{table_name}", SCHEMAS[table_name])

    def load_master_files(self, csv_paths: Mapping[str, str]) -> dict[str, int]:
        """Overwrite typed raw tables from CSV exports, keyed by table name, and return their row counts."""
        load_tasks = [
            partial(
                self.raw_copy(name).replace,
                read_master_csv(self.spark, path, SCHEMAS[name]),
            )
            for name, path in csv_paths.items()
        ]
        return dict(zip(csv_paths, run_concurrently(self.spark, *load_tasks)))

    def load_dimensions(self, raw: RawTables, now: datetime) -> None:
        """Load the room, product and lot dimensions referenced by the facts."""
        run_concurrently(
            self.spark,
            partial(self.upsert_rooms, raw[ROOMS], now),
            partial(self.upsert_products, raw[PRODUCTS], now),
            partial(self.rebuild_lots, raw[LOTS], now),
        )

    def upsert_rooms(self, exports_df: DataFrame, now: datetime) -> None:
        """Merge room exports into the room dimension."""
        self._upsert(self.rooms, ROOM_DIMENSION, exports_df, now)

    def upsert_products(self, exports_df: DataFrame, now: datetime) -> None:
        """Merge product exports into the product dimension."""
        self._upsert(self.products, PRODUCT_DIMENSION, exports_df, now)

    def upsert_customers(self, exports_df: DataFrame, now: datetime) -> None:
        """Merge customer exports into the customer dimension."""
        self._upsert(self.customers, CUSTOMER_DIMENSION, exports_df, now)

    def rebuild_lots(self, lots_df: DataFrame, now: datetime) -> LotReport:
        """Overwrite the lot dimension and quarantine conflicting lots. An empty source leaves existing data unchanged."""
        if self.lots.exists() and lots_df.dropna(subset=[LOT_ID]).isEmpty():
            log.warning("no lots to load; the lot dimension stays as it is")
            return LotReport(0, 0)
        conflict_counts = []

        def audit_lots(written_df: DataFrame) -> None:
            # Shuffle only the IDs. Once materialized, the few excluded IDs can be broadcast to filter the raw rows.
            lot_ids_df = lots_df.select(LOT_ID).dropna().distinct()
            excluded_ids_df = materialize(
                lot_ids_df.join(
                    written_df.select(LOT_ID).hint("merge"), LOT_ID, "left_anti"
                )
            )
            conflicting_df = lookup_join(
                lots_df, excluded_ids_df, [LOT_ID], "left_semi"
            )
            check_unique = partial(enforce, written_df, [Unique([LOT_ID])])
            run_concurrently(
                self.spark,
                check_unique,
                lambda: conflict_counts.append(
                    self.conflicting_lots.replace(conflicting_df)
                ),
            )

        report = LotReport(
            self.lots.replace(build_dim_lot(lots_df, now), audit=audit_lots),
            *conflict_counts,
        )
        log.info("lot dimension: %s", report)
        return report

    def rebuild_calendar(self, ledger_df: DataFrame, now: datetime) -> int:
        """Rewrite the time dimension to cover the ledger's dates and return its row count.

        Existing dates keep their surrogate keys because published facts reference them. New dates get sequential keys.
        """
        existing_df = self.calendar.read()
        return self.calendar.replace(
            existing_df.unionByName(extend_dim_time(existing_df, ledger_df, WEEK, now)),
            skip_if_empty=True,
        )

    def derive_limits(self, weekly_df: DataFrame) -> LimitReport:
        """Recompute ``limits`` from historical demand; the facts can use them instead of the raw limits."""
        is_in_range = isnotnull("limite_superior")
        metrics = WriteMetrics(too_large=count_if(~is_in_range))
        report = LimitReport(
            self.limits.replace(
                metrics.watch(monthly_limits(weekly_df)).filter(is_in_range)
            ),
            **metrics.counts(),
        )
        log.info("monthly limits: %s", report)
        return report

    def dimensions(self) -> Dimensions:
        """Read the room, product and lot dimensions."""
        return Dimensions(self.rooms.read(), self.products.read(), self.lots.read())

    def rebuild_weekly(self, raw: RawTables, now: datetime) -> int:
        """Overwrite the weekly fact, using surrogate keys from the stored dimensions.

        Each file is sorted by year, to enable data skipping for queries on recent weeks, and then by
        series, so that IDs and keys compress well.
        """
        fact_df = build_weekly_stock(raw[LEDGER], self.dimensions(), raw[LIMITS])
        with tuned(self.spark, _SORT_TASK_CONF):
            return self.weekly.replace(
                with_row_key(with_audit_columns(fact_df, now), "fact_key")
            )

    def rebuild_current(self, raw: RawTables, now: datetime) -> int:
        """Overwrite the current stock fact, using surrogate keys from the stored dimensions."""
        fact_df = build_current_stock(raw[LEDGER], self.dimensions(), raw[LIMITS])
        return self.current.replace(
            with_row_key(with_audit_columns(fact_df, now), "fact_key")
        )

    def rebuild_alerts(
        self, as_of: date, now: datetime, weekly_df: DataFrame | None = None
    ) -> AlertReport:
        """Rebuild the alerts from the current stock fact and quarantine rows with a null balance.

        Recent demand comes from ``weekly_df``, which defaults to the stored weekly fact.
        """
        current_df = self.current.read()
        alerts_df = build_stock_alerts(
            current_df,
            self.weekly.read() if weekly_df is None else weekly_df,
            self.lots.read(),
            as_of,
        )
        metrics = WriteMetrics(
            **{level: count_if(col("nivel_alerta") == level) for level in ALERT_LEVELS}
        )
        timestamped_df = with_audit_columns(
            metrics.watch(alerts_df), now, changed_now=True
        )
        _, null_balance_count = run_concurrently(
            self.spark,
            lambda: self.alerts.replace(with_row_key(timestamped_df, "alerta_key")),
            lambda: self.without_balance.replace(
                current_df.filter("saldo_final IS NULL")
            ),
        )
        report = AlertReport(metrics.counts(), null_balance_count)
        log.info("alerts as of %s: %s", as_of, report)
        return report

    def set_aside_unresolved(self, raw: RawTables) -> int:
        """Quarantine the ledger rows excluded from the facts, with their rejection reasons."""
        return self.unresolved.replace(
            find_unresolved_rows(raw[LEDGER], raw[ROOMS], raw[PRODUCTS], raw[LOTS])
        )

    def issue_fact_keys(self, weekly_df: DataFrame, load_number: int) -> int:
        """Assign gapless, sequential durable keys to fact rows that lack one and return the number assigned.

        Rebuilding the weekly fact renumbers its rows. Durable keys never change, so downstream systems
        can use them to reference individual fact rows.
        """
        existing_keys_df = self.fact_keys.read()
        new_rows_df = weekly_df.select(*FACT_GRAIN).join(
            existing_keys_df, FACT_GRAIN, "left_anti"
        )
        new_keys_df = assign_sequential_ids(
            new_rows_df,
            "fact_key",
            FACT_GRAIN,
            max_key_subquery(existing_keys_df, "fact_key"),
        )
        return self.fact_keys.append(
            new_keys_df.withColumn("load_number", lit(load_number))
        )

    def control_totals(self) -> DataFrame:
        """Return the row count, control column sum and orphaned row count for each table."""
        control_columns = {
            self.rooms: "capacidade_m3",
            self.products: "preco_unitario",
            self.lots: "quantidade_inicial",
            self.calendar: "semana_numero",
            self.weekly: "saidas",
            self.current: "saldo_final",
            self.alerts: "dias_cobertura",
        }
        totals_dfs = [
            self.control_row(table.name, table.read(), column)
            for table, column in control_columns.items()
        ]
        return reduce(DataFrame.unionByName, totals_dfs)

    def control_row(
        self, table_name: str, df: DataFrame, control_column: str, *extra_aggs: Column
    ) -> DataFrame:
        """Build the ``control_totals`` row for any table, checking the referential integrity of its surrogate keys."""
        dimension_by_key = {
            "sala_key": self.rooms,
            "medicamento_key": self.products,
            "tempo_key": self.calendar,
        }
        is_orphan = lit(False)
        for key, dimension in dimension_by_key.items():
            if key in df.columns and dimension.name != table_name:
                dim_keys_df = dimension.read().select(
                    key, lit(True).alias(f"has_{key}")
                )
                df = lookup_join(df, dim_keys_df, [key])
                is_orphan = is_orphan | isnull(f"has_{key}")
        orphan_count = count_if(is_orphan)
        if "lote_key" in df.columns and table_name != self.lots.name:
            # The lot dimension is too large to broadcast, so pre-aggregate and shuffle only the row counts per lot.
            lot_counts_df = df.filter(~is_orphan).groupBy("lote_key").count()
            lot_keys_df = (
                self.lots.read()
                .select("lote_key", lit(True).alias("known"))
                .hint("merge")
            )
            unmatched_df = lot_counts_df.join(lot_keys_df, "lote_key", "left").filter(
                isnull("known")
            )
            orphan_count += unmatched_df.agg(total("count")).scalar()
        return df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            total(control_column).cast("decimal(38,4)").alias("control_total"),
            orphan_count.alias("orphan_rows"),
            *extra_aggs,
        )

    def _table(self, name: str, schema: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, compression="zstd")

    @staticmethod
    def _upsert(
        table: Table, dimension: MasterDimension, exports_df: DataFrame, now: datetime
    ) -> None:
        if (
            table.exists()
            and exports_df.dropna(subset=[dimension.natural_key]).isEmpty()
        ):
            return
        member_count = table.replace(dimension.merge(table.read(), exports_df, now))
        log.info("%s now has %d members", table.name, member_count)
