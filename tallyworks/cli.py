"""Command-line interface with one subcommand per recurring job and one for ad hoc queries."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.cases import queries as case_queries
from tallyworks.cases.lookup import (
    MAX_CONCURRENT_REQUESTS,
    lookup_recorded,
    lookup_remote,
)
from tallyworks.fleet import queries as fleet_queries
from tallyworks.forecast import queries as forecast_queries
from tallyworks.forecast.settings import ForecastSettings
from tallyworks.functions.dates import start_of_day
from tallyworks.inventory import queries as inventory_queries
from tallyworks.inventory.facts import load_weekly_movements
from tallyworks.plans.cases import CaseBook
from tallyworks.plans.fleet import FleetLake
from tallyworks.plans.fleet_cycle import run_cycle
from tallyworks.plans.forecasts import ForecastStore
from tallyworks.plans.stock_run import StockRun
from tallyworks.plans.warehouse import Warehouse
from tallyworks.session import build_session
from tallyworks.sources import raw as tables
from tallyworks.sources.court_search import CourtSearchClient
from tallyworks.sources.jdbc import Database, read_sql_source, replace_rows
from tallyworks.sources.raw import RawTables
from tallyworks.sources.tables import conform_to_schema
from tallyworks.streaming.files import run_available_now
from tallyworks.streaming.fleet import stream_refresh_gold

API_KEY_ENV_VAR = "COURT_SEARCH_API_KEY"
DB_CREDENTIAL_ENV_VARS = {"user": "DATABASE_USER", "password": "DATABASE_PASSWORD"}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the four ``queries`` modules, keyed by name."""
    return {
        name: query_fn
        for module in (inventory_queries, forecast_queries, fleet_queries, case_queries)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, f"{options.store}/warehouse")


def _open_forecast_store(
    spark: SparkSession, options: argparse.Namespace
) -> ForecastStore:
    return ForecastStore(spark, f"{options.store}/forecasts")


def _open_database(options: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in DB_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(options.database, credentials)


def _create_stock_run(spark: SparkSession, options: argparse.Namespace) -> StockRun:
    return StockRun(RawTables(spark, options.raw), options.store)


def _get_export_paths(options: argparse.Namespace) -> dict[str, str]:
    return {
        tables.ROOMS: options.rooms,
        tables.PRODUCTS: options.products,
        tables.CUSTOMERS: options.customers,
    }


def _build_forecast_settings(options: argparse.Namespace) -> ForecastSettings:
    return ForecastSettings(
        options.date, options.history_start, options.settling_weeks, options.horizon
    )


def extract_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the result of a database query to a new raw table."""
    source_df = read_sql_source(
        spark, _open_database(options), options.sql, options.split_by
    )
    conform_to_schema(source_df, tables.SCHEMAS[options.table]).write.parquet(
        RawTables(spark, options.raw).path(options.table)
    )


def load_masters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load room, product and customer master data from CSV exports."""
    _open_warehouse(spark, options).load_master_files(_get_export_paths(options))


def extend_ledger(spark: SparkSession, options: argparse.Namespace) -> None:
    """Post the reported stock movements to the ledger."""
    pipeline = _create_stock_run(spark, options)
    pipeline.ledger.extend(pipeline.inputs(), options.date)


def derive_limits(spark: SparkSession, options: argparse.Namespace) -> None:
    """Derive monthly stock limits from historical demand; later refreshes use them instead of the raw limits."""
    pipeline = _create_stock_run(spark, options)
    pipeline.warehouse.derive_limits(
        load_weekly_movements(pipeline.inputs(), ["saidas"])
    )


def refresh_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the stock star schema and its alerts."""
    warehouse = _open_warehouse(spark, options)
    raw = _create_stock_run(spark, options).inputs()
    warehouse.refresh(raw, options.date)
    warehouse.upsert_customers(raw[tables.CUSTOMERS], start_of_day(options.date))
    warehouse.set_aside_unresolved(raw)


def run_forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast demand from the weekly fact table and publish the forecast fact table."""
    warehouse = _open_warehouse(spark, options)
    store = _open_forecast_store(spark, options)
    store.run(warehouse.weekly.read(), _build_forecast_settings(options))
    store.publish(warehouse, start_of_day(options.date))


def run_stock(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load master data, update the ledger, refresh the warehouse, then run and publish the forecast."""
    _create_stock_run(spark, options).run(
        _get_export_paths(options), _build_forecast_settings(options)
    )


def export_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the star schema tables to the reporting database, replacing their existing rows."""
    for table in [
        *_open_warehouse(spark, options).star_schema(),
        _open_forecast_store(spark, options).fact,
    ]:
        if table.exists():
            replace_rows(
                table.read(), _open_database(options), f"{options.schema}.{table.name}"
            )


def refresh_fleet(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new polls, if provided, and update the silver and gold layers from bronze."""
    lake = FleetLake(spark, f"{options.store}/fleet", options.multiline)
    if options.polls:
        run_cycle(
            lake, spark.read.schema(tables.SCHEMAS[tables.POLLS]).parquet(options.polls)
        )
    else:
        lake.index_bronze(options.arrival_days)
        run_available_now(stream_refresh_gold(lake))


def rebuild_fleet(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the silver and gold layers from bronze for the given capture days (default: all)."""
    lake = FleetLake(spark, f"{options.store}/fleet", options.multiline)
    if options.days:
        lake.reprocess_days(options.days)
    else:
        lake.rebuild_silver()
    lake.refresh_gold(options.days)


def run_cases(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register requested cases, fetch their statuses and refresh the registry."""
    raw = RawTables(spark, options.raw)
    if options.search_url:
        transport = CourtSearchClient(options.search_url, os.environ[API_KEY_ENV_VAR])
        search = partial(
            lookup_remote, transport=transport, open_requests=options.open_requests
        )
    else:
        search = partial(lookup_recorded, answers=raw[tables.SEARCH_RESPONSES])
    store = CaseBook(spark, f"{options.store}/cases")
    store.take_over(raw)
    store.run_day(raw[tables.REQUESTS], search, options.date)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query and write its result to Parquet or print its first rows."""
    result_df = discover_queries()[options.name](spark, options.raw)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand takes its name and help text from its handler's name and docstring."""
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    arg_specs = {
        "--raw": {"required": True, "help": "folder of the raw Parquet tables"},
        "--store": {
            "required": True,
            "help": "folder under which the jobs keep their tables",
        },
        "--date": {
            **date_kwargs,
            "default": datetime.now(UTC).date(),
            "help": "day of the run (default: today, UTC)",
        },
        "--database": {
            "required": True,
            "help": f"JDBC address; login from {', '.join(DB_CREDENTIAL_ENV_VARS.values())}",
        },
        "--sql": {"required": True, "help": "query that yields the table's columns"},
        "--split-by": {"help": "numeric or date column by which to read in parallel"},
        "--schema": {
            "default": "analytics",
            "help": "database schema to fill (default: %(default)s)",
        },
        "table": {
            "choices": sorted(tables.SCHEMAS),
            "metavar": "TABLE",
            "help": "one of: %(choices)s",
        },
        "--rooms": {"required": True, "help": "CSV export of the stock rooms"},
        "--products": {"required": True, "help": "CSV export of the products"},
        "--customers": {"required": True, "help": "CSV export of the customers"},
        "--history-start": {
            **date_kwargs,
            "default": ForecastSettings.history_start,
            "help": "first day to learn from",
        },
        "--settling-weeks": {
            "type": int,
            "default": ForecastSettings.settling_weeks,
            "help": "last weeks to ignore",
        },
        "--horizon": {
            "type": int,
            "default": ForecastSettings.horizon,
            "help": "weeks to forecast",
        },
        "--polls": {"help": "Parquet table of new polls"},
        "--multiline": {
            "action": "store_true",
            "help": "bronze holds one JSON document per file",
        },
        "--arrival-days": {
            **date_kwargs,
            "nargs": "+",
            "help": "bronze folders in which to look for new files (default: all)",
        },
        "--days": {**date_kwargs, "nargs": "+", "help": "capture days to rebuild"},
        "--search-url": {
            "help": f"live search address with {{court}} in it; its key is in ${API_KEY_ENV_VAR}"
        },
        "--open-requests": {
            "type": int,
            "default": MAX_CONCURRENT_REQUESTS,
            "help": "most searches under way at a time",
        },
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "one of the queries below",
        },
        "--output": {"help": "new folder for the result, as Parquet"},
    }
    args_by_handler = {
        extract_table: "table --database --sql --split-by --raw",
        load_masters: "--store --rooms --products --customers",
        extend_ledger: "--raw --store --date",
        derive_limits: "--raw --store",
        refresh_warehouse: "--raw --store --date",
        run_forecast: "--store --date --history-start --settling-weeks --horizon",
        run_stock: "--raw --store --rooms --products --customers --date --history-start --settling-weeks --horizon",
        export_warehouse: "--store --database --schema",
        refresh_fleet: "--store --polls --arrival-days --multiline",
        rebuild_fleet: "--store --days --multiline",
        run_cases: "--raw --store --date --search-url --open-requests",
        query: "name --raw --output",
    }

    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in args_by_handler.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **arg_specs[name])
        if handler is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name:34}{query_fn.__doc__}"
                for name, query_fn in discover_queries().items()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand. Job reports are written to the log."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)
