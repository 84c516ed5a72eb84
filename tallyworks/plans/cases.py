"""Daily case job: register requests, fetch statuses and refresh the registry."""

import logging
from collections.abc import Collection
from datetime import date, datetime, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, isnull

from tallyworks.cases import schemas
from tallyworks.cases.columns import CASE_ID, CUSTOMER_ID
from tallyworks.cases.lookup import Search, classify_responses
from tallyworks.cases.registration import (
    build_new_cases,
    build_new_customers,
    filter_valid_requests,
    validate_requests,
)
from tallyworks.cases.registry import (
    apply_latest_payloads,
    refresh_cases,
    has_unparseable_payload,
)
from tallyworks.operators.keys import max_key_subquery
from tallyworks.operators.tally import WriteMetrics
from tallyworks.session import apply_runtime_defaults, run_concurrently
from tallyworks.sources.raw import CASES, CUSTOMERS, SCHEMAS, STATUS_LOG, RawTables
from tallyworks.sources.tables import Table, empty_dataframe

log = logging.getLogger(__name__)

FETCH_TIME = time(6)
REFRESH_TIME = time(7)


class RegistrationReport(NamedTuple):
    """Request counts by registration outcome, and the number of customers created."""

    registered: int
    already_known: int
    rejected: int
    new_customers: int


class LookupReport(NamedTuple):
    """Case counts by lookup outcome."""

    hit: int
    miss: int
    error: int


class RefreshReport(NamedTuple):
    """Counts of cases refreshed and of cases skipped because their latest payload is unparseable."""

    refreshed: int
    unreadable: int


class CaseBook:
    """Customer, case registry and status log tables under a common base path."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = apply_runtime_defaults(spark)
        self.customers = Table(spark, f"{base_path}/{CUSTOMERS}", SCHEMAS[CUSTOMERS])
        self.registry = Table(spark, f"{base_path}/{CASES}", schemas.REGISTRY_SCHEMA)
        self.statuses = Table(spark, f"{base_path}/{STATUS_LOG}", SCHEMAS[STATUS_LOG])
        self.lookups = Table(spark, f"{base_path}/last_lookups", schemas.LOOKUPS_SCHEMA)
        self.rejected = Table(
            spark, f"{base_path}/rejected/requests", schemas.REJECTED_REQUESTS_SCHEMA
        )

    def take_over(
        self,
        raw: RawTables,
        table_names: Collection[str] = (CUSTOMERS, CASES, STATUS_LOG),
    ) -> None:
        """Initialize each named table from its raw table, skipping tables that already exist."""
        tables = (self.customers, self.registry, self.statuses)
        missing_tables = [
            table
            for table in tables
            if table.name in table_names and not table.exists()
        ]
        run_concurrently(
            self.spark,
            *[
                partial(table.replace, _with_missing_columns(raw[table.name], table))
                for table in missing_tables
            ],
        )

    def run_day(
        self, requests_df: DataFrame, search: Search, run_date: date
    ) -> tuple[RegistrationReport, LookupReport, RefreshReport]:
        """Run registration, status lookup and refresh in order; each reads the previous stage's output."""
        return (
            self.register(requests_df),
            self.collect_statuses(search, datetime.combine(run_date, FETCH_TIME)),
            self.refresh(datetime.combine(run_date, REFRESH_TIME)),
        )

    def add_customers(self, requests_df: DataFrame) -> int:
        """Create a customer for each new name in the valid requests and return the number created."""
        customers_df = self.customers.read()
        # An existing case may reference a missing customer, whose ID must not be reused for a new one.
        max_id = greatest(
            max_key_subquery(customers_df, CUSTOMER_ID),
            max_key_subquery(self.registry.read(), CUSTOMER_ID),
        )
        return self.customers.append(
            _with_missing_columns(
                build_new_customers(
                    filter_valid_requests(requests_df), customers_df, max_id
                ),
                self.customers,
            )
        )

    def register(self, requests_df: DataFrame) -> RegistrationReport:
        """Register requested cases that are not yet in the registry and quarantine invalid requests.

        Customers are written before their cases, so a failure in between leaves no orphaned cases,
        and rerunning the same requests inserts only the missing rows.
        """
        metrics = WriteMetrics(valid=count_if(isnull("reason")))
        rejected_count, new_customer_count = run_concurrently(
            self.spark,
            lambda: self.rejected.replace(
                metrics.watch(validate_requests(requests_df)).filter(
                    "reason IS NOT NULL"
                )
            ),
            lambda: self.add_customers(requests_df),
        )
        registry_df = self.registry.read()
        # The status log may contain orphaned rows. Skip their case IDs so they never join to a new case.
        max_id = greatest(
            max_key_subquery(registry_df, "id"),
            max_key_subquery(self.statuses.read(), CASE_ID),
        )
        new_cases_df = build_new_cases(
            filter_valid_requests(requests_df),
            self.customers.read(),
            registry_df,
            max_id,
        )
        registered_count = self.registry.append(
            _with_missing_columns(new_cases_df, self.registry)
        )
        report = RegistrationReport(
            registered_count,
            metrics.counts()["valid"] - registered_count,
            rejected_count,
            new_customer_count,
        )
        log.info("registration: %s", report)
        return report

    def collect_statuses(self, search: Search, now: datetime) -> LookupReport:
        """Look up each registered case once and append every hit to the status log, even if unchanged."""
        metrics = WriteMetrics(
            **{
                outcome: count_if(col("outcome") == outcome)
                for outcome in LookupReport._fields
            }
        )
        self.lookups.replace(
            metrics.watch(classify_responses(search(self.registry.read()), now))
        )
        self.statuses.append(self.lookups.read().filter("outcome = 'hit'"))
        report = LookupReport(**metrics.counts())
        log.info("lookups: %s", report)
        return report

    def refresh(
        self, now: datetime, statuses_df: DataFrame | None = None
    ) -> RefreshReport:
        """Atomically update cases from their latest payloads in ``statuses_df`` (default: the status log)."""
        refreshed_df = refresh_cases(
            self.registry.read(),
            self.statuses.read() if statuses_df is None else statuses_df,
            now,
        )
        metrics = WriteMetrics(
            refreshed=count_if("refreshed"),
            unreadable=count_if(has_unparseable_payload()),
        )
        self.registry.replace(metrics.watch(refreshed_df))
        report = RefreshReport(**metrics.counts())
        log.info("registry: %s", report)
        return report

    def failed_lookups(self) -> DataFrame:
        """Return the cases whose latest lookup failed, with the HTTP status if available."""
        return (
            self.lookups.read()
            .filter("outcome = 'error'")
            .select(CASE_ID, "http_status")
        )

    def unreadable_cases(self) -> DataFrame:
        """Return the cases that a refresh skips, with their unparseable payloads."""
        return apply_latest_payloads(self.registry.read(), self.statuses.read()).filter(
            has_unparseable_payload()
        )


def _with_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add any columns of the table's schema that ``df`` lacks, filled with nulls."""
    return df.unionByName(
        empty_dataframe(table.spark, table.schema), allowMissingColumns=True
    )
