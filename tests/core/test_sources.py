import io
import json
import os
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from tallyworks import workspace
from tallyworks.operators.constraints import ConstraintError, Unique, enforce
from tallyworks.operators.tally import WriteMetrics
from tallyworks.session import run_concurrently
from tallyworks.sources import court_search
from tallyworks.sources.master_csv import read_master_csv, write_master_csv
from tallyworks.sources.raw import PRODUCTS, SCHEMAS
from tallyworks.sources.tables import DailyTable, StateTable, Table
from tests.support import list_data_files, make_df, values

KEY_VALUE_SCHEMA = "k bigint, v string"
MONDAY = date(2026, 7, 6)
TUESDAY = date(2026, 7, 7)


def make_key_value_df(spark, **keys_by_value):
    return make_df(
        spark, KEY_VALUE_SCHEMA, *[{"k": k, "v": v} for v, k in keys_by_value.items()]
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "some table"), KEY_VALUE_SCHEMA)


def test_table_reads_latest_snapshot_plus_later_appends(spark, table):
    assert not table.exists() and table.read().isEmpty()
    assert table.append(make_key_value_df(spark, a=1)) == 1
    before_replace_df = table.read()
    assert table.replace(table.read().withColumn("v", upper("v"))) == 1
    assert table.append(make_key_value_df(spark, b=2, c=3)) == 2
    assert table.append(make_key_value_df(spark)) == 0

    assert values(table.read(), "v") == ["A", "b", "c"]
    assert values(table.read_additions(), "v") == ["b", "c"]
    assert values(before_replace_df, "v") == ["a"]
    assert table.superseded_folders() == [f"{table.path}/000000001-added"]


def test_failed_rejected_and_skipped_writes_leave_table_unchanged(spark, table):
    table.replace(make_key_value_df(spark, a=1))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS k", "if(id = 3, raise_error('lost'), 'x') AS v"
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    with pytest.raises(ConstraintError):
        table.replace(
            make_key_value_df(spark, b=2, c=2),
            audit=lambda df: enforce(df, [Unique(["k"])]),
        )
    table.replace(make_key_value_df(spark), skip_if_empty=True)
    assert values(table.read()) == [(1, "a")]

    table.replace(make_key_value_df(spark))
    assert table.read().isEmpty()


def test_table_includes_initial_rows_until_replaced(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, initial=make_key_value_df(spark, a=1)
    )
    table.append(make_key_value_df(spark, b=2))
    assert values(table.read(), "v") == ["a", "b"]
    table.replace(make_key_value_df(spark, c=3))
    assert values(table.read(), "v") == ["c"]


def test_insert_if_absent_skips_existing_keys_and_assigns_increasing_ids(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), f"id bigint, {KEY_VALUE_SCHEMA}")
    assert table.insert_if_absent(make_key_value_df(spark, a=1, b=2), ["k"], "id") == (
        2,
        0,
    )
    assert table.insert_if_absent(make_key_value_df(spark, x=2, c=3), ["k"], "id") == (
        1,
        1,
    )
    assert table.insert_if_absent(make_key_value_df(spark, x=2, c=3), ["k"], "id") == (
        0,
        2,
    )
    stored_rows = values(table.read(), "id", "v")
    assert (
        {v for _, v in stored_rows} == {"a", "b", "c"}
        and stored_rows[-1][1] == "c"
        and len(dict(stored_rows)) == 3
    )


def test_overwrite_days_replaces_only_written_partitions(spark, tmp_path):
    daily_table = DailyTable(spark, str(tmp_path / "days"), "v string, day date", "day")
    with pytest.raises(FileNotFoundError):
        daily_table.read()
    daily_table.overwrite_days(
        make_df(
            spark,
            daily_table.schema,
            {"v": "a", "day": MONDAY},
            {"v": "b", "day": TUESDAY},
        )
    )
    monday_files = list_data_files(f"{daily_table.path}/day={MONDAY}")
    daily_table.overwrite_days(
        make_df(spark, daily_table.schema, {"v": "c", "day": TUESDAY})
    )
    daily_table.append(make_df(spark, daily_table.schema, {"v": "d", "day": TUESDAY}))
    daily_table.overwrite_days(make_df(spark, daily_table.schema))

    assert daily_table.days() == [MONDAY, TUESDAY]
    assert values(daily_table.read()) == [("a", MONDAY), ("c", TUESDAY), ("d", TUESDAY)]
    assert list_data_files(f"{daily_table.path}/day={MONDAY}") == monday_files
    assert len(daily_table.read([MONDAY, date(2020, 1, 1)]).inputFiles()) == len(
        monday_files
    )
    assert daily_table.read([]).isEmpty()


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    daily_table = DailyTable(spark, str(tmp_path), "v string, day date", "day")
    uncommitted_dir = (
        tmp_path
        / "_temporary"
        / "0"
        / "task_202607060000_0000_m_000000"
        / f"day={MONDAY}"
    )
    make_df(spark, "v string", {"v": "left behind"}).write.parquet(str(uncommitted_dir))
    daily_table.append(make_df(spark, daily_table.schema, {"v": "a", "day": MONDAY}))
    assert values(daily_table.read(), "v") == ["a"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path, line_end):
    names = ["", None, " x ", 'a, "b"', '"', '""', "c:\\d\\", '\\"']
    names += ["one\ntwo", "one\r\ntwo\r", "#1", "ac\u0327ão", "null"]
    rows = [
        {"medicamento_id": 2**62 + n, "nome": name, "fabricante": name}
        for n, name in enumerate(names)
    ]
    rows += [
        {},
        {"preco_unitario": Decimal("0.50"), "armazenamento_refrigerado": False},
    ]
    input_df = make_df(
        spark, PRODUCTS, *rows, {"createdt": datetime(2018, 11, 4, 0, 30, 0, 123_999)}
    )
    expected_df = make_df(
        spark, PRODUCTS, *rows, {"createdt": datetime(2018, 11, 4, 0, 30, 0, 123_000)}
    )

    write_master_csv(input_df.repartition(3), str(tmp_path / "export"), line_end)
    assert values(
        read_master_csv(spark, str(tmp_path / "export"), SCHEMAS[PRODUCTS])
    ) == values(expected_df)
    assert all(
        path.read_text("utf-8").startswith('"medicamento_id","nome",')
        for path in list_data_files(tmp_path)
    )


def test_csv_read_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'"k","v"\r\n1,"a,b"\r\n2,\r\n3,""\r\n')
    assert values(read_master_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA)) == [
        (1, "a,b"),
        (2, None),
        (3, ""),
    ]


@pytest.mark.parametrize("content", ['"v","k"\n1,2\n', '"k","v"\none,a\n'])
def test_csv_read_fails_on_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_master_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


@pytest.mark.parametrize(
    ("replies", "answer"),
    [
        ([200], (200, "{}")),
        ([404], (404, None)),
        ([429, None, 200], (200, "{}")),
        ([503, 503, None], (None, None)),
    ],
)
def test_court_search_retries_only_transient_failures(monkeypatch, replies, answer):
    sent_requests = []

    def fake_urlopen(request, timeout):
        status = replies[len(sent_requests)]
        sent_requests.append(request)
        if status is None:
            raise URLError("unreachable")
        if status >= 400:
            raise HTTPError(request.full_url, status, "refused", None, None)
        response = io.BytesIO(b"{}")
        response.status = status
        return response

    monkeypatch.setattr(court_search.request, "urlopen", fake_urlopen)
    # The URL and API key are dummy test values.
    client = court_search.CourtSearchClient(
        "https://courts.invalid/{court}/_search", "made-up-key", pause_seconds=0
    )
    assert client("tjsp", "123") == answer and len(sent_requests) == len(replies)
    assert sent_requests[0].full_url == "https://courts.invalid/tjsp/_search"
    assert json.loads(sent_requests[0].data) == {
        "query": {"match": {"numeroProcesso": "123"}}
    }
    assert "made-up-key" in sent_requests[0].unredirected_hdrs[
        "Authorization"
    ] and "made-up-key" not in repr(client)


def test_materialize_writes_to_checkpoint_dir(spark):
    [path] = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def session_without_shared_folder(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    local_session = session_without_shared_folder("local[2]")
    assert (
        os.path.isdir(folder := workspace.get_shared_folder(local_session))
        and workspace.get_shared_folder(local_session) == folder
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session_without_shared_folder("yarn"))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_csv_read_fails_on_malformed_last_field(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'"v","at"\r\na,yesterday\r\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_master_csv(spark, str(tmp_path), "v string, at timestamp_ntz").collect()


def test_append_commits_rows_when_write_metrics_are_missing(spark, table, monkeypatch):
    monkeypatch.setattr(WriteMetrics, "counts", lambda _: {"written": 0})
    assert table.append(make_key_value_df(spark, a=1)) == 1 and values(
        table.read(), "v"
    ) == ["a"]


def test_upserts_do_not_rewrite_existing_files_until_compaction(spark, table):
    state_table = StateTable(
        table, lambda df: df.groupBy("k").agg(F.max("v").alias("v")), compact_after=3
    )
    state_table.upsert(make_key_value_df(spark, b=1, c=2))
    state_table.upsert(make_key_value_df(spark, a=1, d=2))
    assert (
        values(state_table.read()) == [(1, "b"), (2, "d")]
        and not table.superseded_folders()
    )
    state_table.upsert(make_key_value_df(spark, a=1))
    assert values(table.read()) == values(state_table.read()) == [(1, "b"), (2, "d")]
