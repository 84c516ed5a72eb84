"""Forecast queries that run directly on a directory of raw tables.

Queries that persist a run write to a new workspace and return the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.forecast import advice, chain, evaluation, models, predictions
from tallyworks.forecast.columns import FEATURE_COLUMNS, OUTFLOW
from tallyworks.forecast.history import History, filter_history_window
from tallyworks.forecast.settings import ForecastSettings
from tallyworks.functions.dates import start_of_day
from tallyworks.inventory.columns import LOT_ID, SERIES_KEY, WEEK
from tallyworks.inventory.dimensions import PRODUCT_DIMENSION
from tallyworks.inventory.facts import load_weekly_movements
from tallyworks.inventory.queries import REPORTING_DATE
from tallyworks.plans.forecasts import ForecastStore
from tallyworks.plans.warehouse import Warehouse
from tallyworks.sources.raw import LEDGER, PRODUCTS, RawTables
from tallyworks.workspace import new_workspace_path

DEFAULT_SETTINGS = ForecastSettings(as_of=REPORTING_DATE)


def _load_weekly_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_weekly_movements(RawTables(spark, data_dir), [OUTFLOW])


def _run_and_store_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings
) -> ForecastStore:
    store = ForecastStore(spark, new_workspace_path(spark, "forecasts"))
    store.run(_load_weekly_outflows(spark, data_dir), settings)
    return store


def forecast_features(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the model inputs: four lagged outflows, calendar features and the holdout flag."""
    features = History.of(_load_weekly_outflows(spark, data_dir), settings).features
    return features.select(
        *SERIES_KEY, WEEK, LOT_ID, OUTFLOW, *FEATURE_COLUMNS, "ano", "is_holdout"
    )


def forecast_model_scores(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit one model per series and score it on its training and holdout weeks."""
    return models.fit_series_models(
        History.of(_load_weekly_outflows(spark, data_dir), settings)
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one run's weekly outflow forecasts with lower and upper bounds."""
    return (
        _run_and_store_forecast(spark, data_dir, settings)
        .forecasts.read()
        .drop("id", "run_cutoff", "data_criacao")
    )


def stock_recommendations(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one run's recommended stock for each series' next order cycle."""
    return (
        _run_and_store_forecast(spark, data_dir, settings)
        .recommendations.read()
        .drop("id", "data_criacao")
    )


def learned_forecast_fact(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast from the stored weekly fact and return the published fact, with recommendations and dimension keys."""
    raw = RawTables(spark, data_dir)
    warehouse_dir = new_workspace_path(spark, "warehouse")
    now = start_of_day(settings.as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    store = ForecastStore(spark, warehouse_dir)
    warehouse.load_dimensions(raw, now)
    warehouse.rebuild_calendar(raw[LEDGER], now)
    warehouse.rebuild_weekly(raw, now)
    store.run(warehouse.weekly.read(), settings)
    store.publish(warehouse, now)
    return store.fact.read().drop("fact_key", "id", "createdtm", "changedtm")


def monthly_stock_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' monthly lower and upper stock limits, derived from demand before that month."""
    warehouse = Warehouse(spark, new_workspace_path(spark, "warehouse"))
    warehouse.derive_limits(_load_weekly_outflows(spark, data_dir))
    return warehouse.limits.read()


def fallback_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return flat forecasts for series that are too short to model."""
    history = History.of(_load_weekly_outflows(spark, data_dir), settings)
    return predictions.build_forecasts(
        predictions.build_fallback_outlook(history), history.last_week
    )


def recursive_linear_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast with fixed lag weights, as a baseline for the trained models."""
    return predictions.build_linear_baseline(
        History.of(_load_weekly_outflows(spark, data_dir), settings)
    )


def demand_predictability(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each series' outflow variability with the resulting tier, safety margin and recommendation."""
    statistics = advice.compute_demand_statistics(
        filter_history_window(_load_weekly_outflows(spark, data_dir), settings)
    )
    return advice.filter_eligible_series(statistics, settings).drop("last_week")


def forecast_run_summary(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize a run: history size, forecast count and dates, and series count per tier."""
    return advice.build_forecast_summary(
        filter_history_window(_load_weekly_outflows(spark, data_dir), settings),
        settings,
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the model forecasts against later actuals, comparing the error per step with a flat baseline."""
    weekly = _load_weekly_outflows(spark, data_dir)
    return evaluation.backtest(History.of(weekly, settings), weekly)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast weekly demand per product across all rooms."""
    return chain.forecast_products(_load_weekly_outflows(spark, data_dir), settings)


def replenishment_plan(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the order quantity and cost needed to bring each series up to its recommended stock."""
    raw = RawTables(spark, data_dir)
    outlook = predictions.build_outlook(
        History.of(load_weekly_movements(raw, [OUTFLOW]), settings)
    )
    return advice.build_replenishment_plan(
        advice.build_recommendations(outlook, settings.cutoff),
        load_weekly_movements(raw, ["saldo_final"]),
        PRODUCT_DIMENSION.current_members(raw[PRODUCTS]),
    )
