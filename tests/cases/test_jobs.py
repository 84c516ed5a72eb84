import json
from datetime import date
from functools import partial

import pytest

from tallyworks.cases.lookup import lookup_remote
from tallyworks.plans.cases import CaseBook
from tallyworks.sources.inbox import Inbox
from tallyworks.sources.raw import CASES, CUSTOMERS, REQUESTS, STATUS_LOG, RawTables
from tallyworks.streaming.cases import stream_refresh_cases, get_registry_state_table
from tallyworks.streaming.files import raw_table_source, run_available_now
from tests.cases.records import (
    case,
    june_datetime,
    make_case_number,
    make_request,
    status,
)
from tests.support import make_df, capture_physical_plans, values


@pytest.fixture
def existing(spark, tmp_path):
    tables = {
        CUSTOMERS: make_df(
            spark,
            CUSTOMERS,
            {"cliente_id": 3, "nome": "Ana"},
            {"cliente_id": 2, "nome": "Ana"},
        ),
        CASES: make_df(spark, CASES, case(1, cliente_id=900_000, grau="stored")),
        STATUS_LOG: make_df(
            spark,
            STATUS_LOG,
            status(1, june_datetime(1), "{"),
            status(700_000, june_datetime(1), {"grau": "stray"}),
        ),
    }
    return RawTables(spark, str(tmp_path), **tables)


@pytest.fixture
def book(spark, tmp_path, existing):
    store = CaseBook(spark, str(tmp_path))
    store.take_over(existing)
    return store


@pytest.fixture
def requests(spark):
    return make_df(
        spark,
        REQUESTS,
        make_request(1, make_case_number(2), "\tAna "),
        make_request(2, make_case_number(2), "Too Late"),
        make_request(3, make_case_number(1), "Already Known"),
        make_request(4, make_case_number(3), "ana"),
        make_request(5, "123", "Bad Number"),
        make_request(6, make_case_number(4, "601"), "Bad Court"),
        make_request(7, make_case_number(5), None),
    )


def test_registration_creates_each_customer_and_case_once(book, requests):
    assert book.register(requests) == (2, 2, 3, 3)
    after_first_run = values(book.registry.read()), values(book.customers.read())
    assert book.register(requests) == (0, 4, 3, 0)
    assert (
        values(book.registry.read()),
        values(book.customers.read()),
    ) == after_first_run

    assert values(book.customers.read_additions(), "nome") == [
        "Already Known",
        "Too Late",
        "ana",
    ]
    assert values(book.registry.read().filter("pedido_id = 1"), "cliente_id") == [2]
    rejected = values(book.rejected.read(), "pedido_id", "reason")
    assert rejected == [(5, "bad_length"), (6, "unknown_court"), (7, "no_customer")]


def test_new_ids_do_not_collide_with_orphaned_foreign_keys(book, requests):
    book.register(requests)
    assert min(values(book.customers.read_additions(), "cliente_id")) > 900_000
    assert min(values(book.registry.read_additions(), "id")) > 700_000


def test_registration_resumes_after_customers_are_inserted(book, requests, existing):
    book.add_customers(requests)
    book.take_over(existing)
    assert book.register(requests) == (2, 2, 3, 0)


def test_looks_up_each_case_once_and_logs_only_hits(spark, book, requests):
    document = {
        "grau": "G2",
        "classe": {"nome": "Ação", "codigo": 7},
        "movimentos": [{}, {}],
    }
    responses = {
        make_case_number(1): (
            503,
            json.dumps({"hits": {"hits": [{"_source": document}]}}),
        ),
        make_case_number(2): (
            200,
            json.dumps({"hits": {"hits": [{"_source": document}, {"_source": {}}]}}),
        ),
        make_case_number(3): (
            200,
            json.dumps({"hits": {"hits": [{"_source": "not an object"}]}}),
        ),
    }
    call_count = spark.sparkContext.accumulator(0)

    def fake_transport(court, case_number):
        call_count.add(1)
        return responses[case_number] if court == "tjsp" else (None, None)

    search = partial(
        lookup_remote, transport=fake_transport, open_requests=1, cases_per_task=1
    )
    _, lookup_report, refresh_report = book.run_day(requests, search, date(2026, 7, 6))
    assert (
        call_count.value == 3
        and lookup_report == (1, 1, 1)
        and refresh_report == (1, 1)
    )
    assert [
        json.loads(payload)
        for payload in values(book.statuses.read_additions(), "payload_bruto")
    ] == [document]
    assert values(book.registry.read(), "grau") == ["G2", "stored", None]
    assert values(book.failed_lookups()) == [(1, 503)]
    assert values(book.unreadable_cases(), "id") == [1]

    book.run_day(requests, search, date(2026, 7, 7))
    assert book.statuses.read().count() == 4 and book.registry.read().count() == 3


def test_streaming_refresh_orders_payloads_by_fetch_time_not_arrival(spark, tmp_path):
    cases_df = make_df(
        spark, CASES, *[case(key, grau="stored") for key in (1, 2, 3, 4)]
    )
    inbox = Inbox(spark, f"{tmp_path}/inbox", f"{tmp_path}/index")
    registry_path = str(tmp_path / "registry")
    batches = [
        [status(key, june_datetime(5), {"grau": "G2"}) for key in (1, 2, 3, 99)],
        [
            status(1, june_datetime(1), {"grau": "G9"}),
            status(2, june_datetime(6), "null"),
            status(3, june_datetime(5), {"grau": "G3"}),
        ],
    ]
    for batch in batches:
        make_df(spark, STATUS_LOG, *batch).write.mode("append").parquet(inbox.folder)
        inbox.register()
        status_source = raw_table_source(inbox, STATUS_LOG)
        run_available_now(
            stream_refresh_cases(
                status_source, cases_df, registry_path, str(tmp_path / "progress")
            )
        )
    assert values(
        get_registry_state_table(cases_df, registry_path).read(),
        "id",
        "status_fetched_at",
        "refreshed",
        "grau",
    ) == [
        (1, june_datetime(5), True, "G2"),
        (2, june_datetime(6), False, "stored"),
        (3, june_datetime(5), True, "G3"),
        (4, None, False, "stored"),
    ]


def test_streaming_refresh_does_not_broadcast_cases_or_payloads(spark, tmp_path):
    cases_df = make_df(spark, CASES, case(1), case(2))
    registry_path = f"{tmp_path}/registry"
    inbox = Inbox(spark, f"{tmp_path}/inbox", f"{tmp_path}/index")
    make_df(
        spark, STATUS_LOG, status(1, june_datetime(5), {"grau": "G2"})
    ).write.parquet(inbox.folder)
    inbox.register()
    writer = stream_refresh_cases(
        raw_table_source(inbox, STATUS_LOG),
        cases_df,
        registry_path,
        f"{tmp_path}/progress",
    )
    join_plans = [
        plan
        for plan in capture_physical_plans(spark, lambda: run_available_now(writer))
        if "Join" in plan
    ]
    assert join_plans and not any("Broadcast" in plan for plan in join_plans)
    assert values(
        get_registry_state_table(cases_df, registry_path).read(), "id", "grau"
    ) == [(1, "G2"), (2, None)]
