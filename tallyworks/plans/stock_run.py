"""Recurring end-to-end stock job: master files, ledger, star schema, forecasting and publishing."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tallyworks.forecast.columns import SAFETY_MARGIN, PREDICTED, FORECAST_STEP
from tallyworks.forecast.settings import ForecastSettings
from tallyworks.functions.dates import start_of_day
from tallyworks.operators.joins import lookup_join
from tallyworks.plans.forecasts import ForecastStore
from tallyworks.plans.ledger import LedgerStore
from tallyworks.plans.warehouse import Warehouse
from tallyworks.sources.raw import CUSTOMERS, LEDGER, LIMITS, PRODUCTS, ROOMS, RawTables
from tallyworks.workspace import materialize


class StockRun:
    """Ledger, warehouse and forecast tables built on top of the ``raw`` tables, under a common base path."""

    def __init__(self, raw: RawTables, base_path: str) -> None:
        self.raw = raw
        self.ledger = LedgerStore(raw.spark, f"{base_path}/ledger", raw[LEDGER])
        self.warehouse = Warehouse(raw.spark, f"{base_path}/warehouse")
        self.forecasts = ForecastStore(raw.spark, f"{base_path}/forecasts")

    def inputs(self) -> RawTables:
        """Return the raw tables, overridden by any loaded master data, extended ledger and derived limits."""
        overrides = {
            name: self.warehouse.raw_copy(name) for name in (ROOMS, PRODUCTS, CUSTOMERS)
        }
        overrides |= {LEDGER: self.ledger.rows, LIMITS: self.warehouse.limits}
        return self.raw.replacing(
            **{
                name: table.read()
                for name, table in overrides.items()
                if table.exists()
            }
        )

    def run(self, csv_paths: Mapping[str, str], settings: ForecastSettings) -> None:
        """Run all stages for ``settings.as_of``; ``csv_paths`` maps master table names to their CSV exports.

        Each stage reads the output of earlier stages, and a failure stops the run. Every stage either overwrites
        its tables or inserts only missing rows, so reruns and restarts are idempotent.
        """
        now = start_of_day(settings.as_of)
        self.warehouse.load_master_files(csv_paths)
        self.ledger.extend(self.inputs(), settings.as_of)
        inputs = self.inputs()
        self.warehouse.refresh(inputs, settings.as_of)
        self.warehouse.upsert_customers(inputs[CUSTOMERS], now)
        self.forecasts.run(self.warehouse.weekly.read(), settings)
        self.forecasts.publish(self.warehouse, now)

    def control_totals(self) -> DataFrame:
        """Return the current control totals for the warehouse, ledger and forecast tables."""
        store = self.forecasts
        forecast_total = F.sum(PREDICTED).alias("forecast_total")
        weeks_df = self.warehouse.calendar.read().select("tempo_key", "semana_numero")
        control_specs = [
            (self.ledger.rows.name, self.ledger.rows.read(), "saldo_final"),
            (
                store.forecasts.name,
                store.forecasts.read(),
                FORECAST_STEP,
                forecast_total,
            ),
            (store.recommendations.name, store.recommendations.read(), SAFETY_MARGIN),
            (
                store.fact.name,
                lookup_join(store.fact.read(), weeks_df, ["tempo_key"]),
                "semana_numero",
                forecast_total,
            ),
        ]
        totals_dfs = [
            self.warehouse.control_totals(),
            *(self.warehouse.control_row(*spec) for spec in control_specs),
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), totals_dfs
        )
        return materialize(
            combined_df.withColumn(
                "forecast_total", zeroifnull("forecast_total").cast("decimal(38,2)")
            )
        )
