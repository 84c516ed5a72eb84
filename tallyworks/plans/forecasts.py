"""Run the demand models, append their results and publish them to the warehouse."""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyworks.forecast import schemas
from tallyworks.forecast.advice import build_recommendations
from tallyworks.forecast.columns import CALCULATION_DATE, FORECAST_DATE, TIER
from tallyworks.forecast.history import History
from tallyworks.forecast.predictions import (
    build_forecasts,
    build_outlook,
    has_decimal_overflow,
)
from tallyworks.forecast.publishing import (
    attach_series_keys,
    attach_time_key,
    match_recommendations,
)
from tallyworks.forecast.settings import ForecastSettings
from tallyworks.functions.dates import start_of_day, timestamp_ntz_literal
from tallyworks.inventory.columns import SERIES_KEY
from tallyworks.inventory.dimensions import extend_dim_time
from tallyworks.operators.keys import with_row_key
from tallyworks.operators.merge import with_audit_columns
from tallyworks.plans.warehouse import Warehouse
from tallyworks.session import apply_runtime_defaults, run_concurrently
from tallyworks.sources.tables import InsertReport, Table
from tallyworks.workspace import materialize

log = logging.getLogger(__name__)


class RunReport(NamedTuple):
    """Counts from a forecast run. Tiers with no series are omitted."""

    forecasts: InsertReport
    recommendations: InsertReport
    series_per_tier: dict[str, int]
    set_aside: int


class ForecastStore:
    """Forecasts and recommendations from all runs, under a common base path.

    Both are append-only, so forecasts can later be evaluated as originally issued.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = apply_runtime_defaults(spark)
        self.forecasts = Table(
            spark, f"{base_path}/previsoes", schemas.FORECASTS_SCHEMA
        )
        self.recommendations = Table(
            spark, f"{base_path}/recomendacoes_estoque", schemas.RECOMMENDATIONS_SCHEMA
        )
        self.fact = Table(
            spark, f"{base_path}/fact_estoque_forecast", schemas.FORECAST_FACT_SCHEMA
        )
        self.set_aside = Table(
            spark, f"{base_path}/rejected/series", schemas.QUARANTINED_SERIES_SCHEMA
        )

    def run(self, weekly_df: DataFrame, settings: ForecastSettings) -> RunReport:
        """Fit each series once and write the resulting forecasts and recommendations.

        Series with a decimal overflow are excluded from both and quarantined in ``set_aside``.
        """
        history = History.of(weekly_df, settings)
        if not history.row_count:
            raise ValueError(
                f"there is no history from {settings.history_start} through {settings.cutoff}"
            )
        outlook_df = materialize(build_outlook(history))
        now = start_of_day(settings.as_of)
        valid_df = outlook_df.filter(~has_decimal_overflow())
        *insert_reports, tier_counts = run_concurrently(
            self.spark,
            lambda: self.store_forecasts(
                build_forecasts(valid_df, history.last_week), settings.cutoff, now
            ),
            lambda: self.store_recommendations(
                build_recommendations(valid_df, settings.cutoff), now
            ),
            lambda: dict(
                outlook_df.groupBy(when(~has_decimal_overflow(), col(TIER)))
                .count()
                .collect()
            ),
        )
        report = RunReport(*insert_reports, tier_counts, tier_counts.pop(None, 0))
        if report.set_aside:
            quarantine_columns = {
                CALCULATION_DATE: lit(settings.cutoff),
                "reason": lit("overflow"),
            }
            self.set_aside.insert_if_absent(
                outlook_df.filter(has_decimal_overflow()).withColumns(
                    quarantine_columns
                ),
                [*SERIES_KEY, CALCULATION_DATE],
            )
            log.warning(
                "%d series have figures too large to store; see %s",
                report.set_aside,
                self.set_aside.path,
            )
        log.info(
            "series per tier through %s: %s", settings.cutoff, report.series_per_tier
        )
        return report

    def store_forecasts(
        self, forecasts_df: DataFrame, cutoff: date, now: datetime
    ) -> InsertReport:
        """Insert a run's forecasts, skipping existing (series, forecast date) keys."""
        timestamped_df = forecasts_df.withColumns(
            {"run_cutoff": lit(cutoff), "data_criacao": timestamp_ntz_literal(now)}
        )
        report = self.forecasts.insert_if_absent(
            timestamped_df, [*SERIES_KEY, FORECAST_DATE], id_column="id"
        )
        log.info("forecasts of the run through %s: %s", cutoff, report)
        return report

    def store_recommendations(
        self, recommendations_df: DataFrame, now: datetime
    ) -> InsertReport:
        """Insert recommendations, skipping existing (series, calculation date) keys."""
        timestamped_df = recommendations_df.withColumn(
            "data_criacao", timestamp_ntz_literal(now)
        )
        report = self.recommendations.insert_if_absent(
            timestamped_df, [*SERIES_KEY, CALCULATION_DATE], id_column="id"
        )
        log.info("recommendations: %s", report)
        return report

    def publish(self, warehouse: Warehouse, now: datetime) -> int:
        """Add forecast dates to the time dimension, overwrite the forecast fact and return its row count.

        The fact uses the warehouse's room, product and time surrogate keys, which are stable across refreshes.
        If no forecast has a matching recommendation, both tables are left unchanged.
        """
        dim_time = warehouse.calendar
        matched_df = match_recommendations(
            self.forecasts.read(), self.recommendations.read()
        )
        dim_time.append(
            extend_dim_time(dim_time.read(), matched_df, FORECAST_DATE, now)
        )
        keyed_df = attach_series_keys(
            matched_df, warehouse.rooms.read(), warehouse.products.read()
        )
        fact_df = with_audit_columns(
            attach_time_key(keyed_df, dim_time.read(), FORECAST_DATE), now
        )
        return self.fact.replace(with_row_key(fact_df, "fact_key"), skip_if_empty=True)
