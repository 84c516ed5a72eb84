"""Case queries that run directly against a directory of raw tables.

Queries that modify tables write to a fresh workspace and return the stored result. Recorded
responses in the raw tables are used in place of the live search API.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, zeroifnull

from tallyworks.cases import dockets, registry, reports
from tallyworks.cases.columns import (
    CASE_ID,
    COURT_ALIAS,
    CUSTOMER_ID,
    FETCHED_AT,
    CASE_NUMBER,
    PAYLOAD,
    REQUEST_ID,
)
from tallyworks.cases.lookup import Search, lookup_recorded
from tallyworks.cases.numbers import parse_case_numbers
from tallyworks.cases.payloads import DETAIL_COLUMNS, extract_case_fields
from tallyworks.cases.registration import (
    resolve_customers,
    filter_valid_requests,
    validate_requests,
)
from tallyworks.plans.cases import FETCH_TIME, REFRESH_TIME, CaseBook
from tallyworks.sources.raw import (
    CASES,
    CUSTOMERS,
    REQUESTS,
    SEARCH_RESPONSES,
    STATUS_LOG,
    RawTables,
)
from tallyworks.workspace import new_workspace_path

RUN_DATE = date(2026, 7, 6)


def _create_case_book(raw: RawTables, *table_names: str) -> CaseBook:
    store = CaseBook(raw.spark, new_workspace_path(raw.spark, "cases"))
    store.take_over(raw, table_names)
    return store


def _make_recorded_search(raw: RawTables) -> Search:
    return partial(lookup_recorded, answers=raw[SEARCH_RESPONSES])


def decode_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized case number and court for each request."""
    return parse_case_numbers(RawTables(spark, data_dir)[REQUESTS]).select(
        REQUEST_ID, CASE_NUMBER, COURT_ALIAS, "outcome"
    )


def rejected_case_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that fail validation, with their original values and the rejection reason."""
    requests_df = RawTables(spark, data_dir)[REQUESTS]
    return (
        validate_requests(requests_df)
        .filter("reason IS NOT NULL")
        .select(*requests_df.columns, "reason")
    )


def get_or_create_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each new customer once and return the customer id for every valid request."""
    raw = RawTables(spark, data_dir)
    store = _create_case_book(raw, CUSTOMERS)
    store.add_customers(raw[REQUESTS])
    return resolve_customers(
        filter_valid_requests(raw[REQUESTS]), raw[CUSTOMERS], store.customers.read()
    )


def register_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all requests and return the registry with each case's customer and originating request."""
    raw = RawTables(spark, data_dir)
    store = _create_case_book(raw, CUSTOMERS, CASES)
    store.register(raw[REQUESTS])
    return reports.attach_customer_names(
        store.registry.read(), store.customers.read()
    ).select(
        CASE_NUMBER,
        "id",
        CUSTOMER_ID,
        col("nome").alias("nome_cliente"),
        COURT_ALIAS,
        REQUEST_ID,
    )


def collect_case_statuses(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Look up every case, append hits to the status log, and return each lookup's outcome."""
    raw = RawTables(spark, data_dir)
    store = _create_case_book(raw, CASES, STATUS_LOG)
    store.collect_statuses(
        _make_recorded_search(raw), datetime.combine(day, FETCH_TIME)
    )
    return store.lookups.read().drop("http_status")


def refresh_cases(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Update each case from its latest payload and return the registry."""
    raw = RawTables(spark, data_dir)
    store = _create_case_book(raw, CASES)
    store.refresh(datetime.combine(day, REFRESH_TIME), raw[STATUS_LOG])
    return store.registry.read().drop(REQUEST_ID)


def unreadable_case_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases a refresh skips because their latest payload is unparseable, with that payload."""
    raw = RawTables(spark, data_dir)
    skipped_df = registry.apply_latest_payloads(raw[CASES], raw[STATUS_LOG]).filter(
        registry.has_unparseable_payload()
    )
    return skipped_df.select("id", CASE_NUMBER, "status_fetched_at", PAYLOAD)


def cases_daily_run(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Run the daily job end to end and return a per-case summary."""
    raw = RawTables(spark, data_dir)
    store = _create_case_book(raw, CUSTOMERS, CASES, STATUS_LOG)
    store.run_day(raw[REQUESTS], _make_recorded_search(raw), day)
    return (
        store.registry.read()
        .withColumnRenamed("id", CASE_ID)
        .join(store.lookups.read().select(CASE_ID, "outcome"), CASE_ID)
        .join(store.statuses.read().groupBy(CASE_ID).count(), CASE_ID, "left")
        .select(
            CASE_NUMBER,
            COURT_ALIAS,
            isnotnull(REQUEST_ID).alias("is_new"),
            "outcome",
            zeroifnull("count").alias("log_rows"),
            "data_ajuizamento",
            "grau",
            "classe_nome",
            "orgao_julgador_codigo",
            "assunto_1_nome",
            "ultima_atualizacao",
        )
    )


def cases_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2026, 6, 15)
) -> DataFrame:
    """Return a point-in-time snapshot of case details as of the end of ``day``."""
    raw = RawTables(spark, data_dir)
    snapshot_df = registry.get_cases_as_of(raw[CASES], raw[STATUS_LOG], day)
    return snapshot_df.select(
        "id", CASE_NUMBER, "status_fetched_at", "refreshed", *DETAIL_COLUMNS
    )


def case_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed case details for every parseable row in the status log."""
    details_df = extract_case_fields(RawTables(spark, data_dir)[STATUS_LOG])
    return details_df.filter("readable").select(CASE_ID, FETCHED_AT, *DETAIL_COLUMNS)


def case_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to each case's court level, class, judging body or secrecy level between fetches."""
    return reports.field_changes(RawTables(spark, data_dir)[STATUS_LOG])


def case_area(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[tuple[str, str]] = reports.AREA_KEYWORDS,
) -> DataFrame:
    """Classify each case's area of law by the first of ``keywords`` that matches its current class name."""
    raw = RawTables(spark, data_dir)
    current_df = registry.apply_latest_payloads(raw[CASES], raw[STATUS_LOG])
    return current_df.select(
        "id",
        "classe_nome",
        reports.classify_case_area("classe_nome", keywords).alias("area"),
    )


def case_kpis(spark: SparkSession, data_dir: str, day: date = RUN_DATE) -> DataFrame:
    """Return case counts and the latest update time per customer and overall, after the refresh for ``day``."""
    raw = RawTables(spark, data_dir)
    refreshed_df = registry.refresh_cases(
        raw[CASES], raw[STATUS_LOG], datetime.combine(day, REFRESH_TIME)
    )
    return reports.case_kpis(refreshed_df, raw[CUSTOMERS])


def latest_docket_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent docket entry for each registered case."""
    raw = RawTables(spark, data_dir)
    return dockets.latest_docket_entries(raw[CASES], raw[STATUS_LOG])


def docket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all docket entries for each registered case, with its customer id."""
    raw = RawTables(spark, data_dir)
    return dockets.explode_docket_entries(raw[CASES], raw[STATUS_LOG])


def new_docket_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return docket entries added after each case's first fetched docket."""
    raw = RawTables(spark, data_dir)
    return dockets.new_docket_entries(raw[CASES], raw[STATUS_LOG])
