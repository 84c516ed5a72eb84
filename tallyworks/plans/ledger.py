"""Incrementally update the stored ledger from reported stock flows."""

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.inventory import schemas
from tallyworks.inventory.columns import SERIES_KEY
from tallyworks.inventory.dimensions import PRODUCT_DIMENSION
from tallyworks.inventory.ledger import extend_ledger, series_state
from tallyworks.inventory.lots import filter_candidate_lots
from tallyworks.session import apply_runtime_defaults, run_concurrently
from tallyworks.sources.raw import FLOWS, LOTS, PRODUCTS, RawTables
from tallyworks.sources.tables import Table
from tallyworks.workspace import materialize

log = logging.getLogger(__name__)


class ExtensionReport(NamedTuple):
    """Counts of ledger rows appended and of series skipped because they have no lot."""

    appended: int
    series_without_lot: int


class LedgerStore:
    """A ledger that extends the base rows in ``opening`` without copying or modifying them."""

    def __init__(self, spark: SparkSession, base_path: str, opening: DataFrame) -> None:
        self.spark = apply_runtime_defaults(spark)
        self.rows = Table(
            spark,
            f"{base_path}/estoque_movimentacao_semanal",
            schemas.EXTENDED_LEDGER,
            opening,
        )
        self.stalled = Table(
            spark, f"{base_path}/rejected/series_without_lot", schemas.STALLED_SERIES
        )

    def extend(self, raw: RawTables, as_of: date) -> ExtensionReport:
        """Append each series' missing weeks through ``as_of`` in a single write, so a rerun appends nothing.

        Series with missing weeks but no candidate lot are written to ``stalled``.
        """
        stale_series_df = materialize(
            series_state(self.rows.read()).filter(
                col("last_week") <= as_of - timedelta(weeks=1)
            )
        )
        products_df = PRODUCT_DIMENSION.current_members(raw[PRODUCTS])
        series_with_lots_df = (
            filter_candidate_lots(raw[LOTS]).select(*SERIES_KEY).distinct()
        )
        appended_count, stalled_count = run_concurrently(
            self.spark,
            lambda: self.rows.append(
                extend_ledger(
                    stale_series_df, raw[FLOWS], raw[LOTS], products_df, as_of
                )
            ),
            lambda: self.stalled.replace(
                stale_series_df.join(series_with_lots_df, SERIES_KEY, "left_anti")
            ),
        )
        report = ExtensionReport(appended_count, stalled_count)
        log.info("ledger extended through %s: %s", as_of, report)
        return report
