import json
import os
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.fleet.bronze import land_snapshots, split_corrupt
from tallyworks.plans.fleet import FleetLake
from tallyworks.plans.fleet_cycle import run_cycle
from tallyworks.sources.raw import POLLS
from tallyworks.streaming import fleet as streams
from tallyworks.streaming.files import run_available_now
from tests.fleet.polls import seconds_after_noon, make_vehicle, make_bus_line, make_poll
from tests.support import list_data_files, make_df, capture_physical_plans, values

SECONDS_PER_DAY = 86_400


@pytest.fixture
def lake(spark, tmp_path):
    return FleetLake(spark, str(tmp_path))


def deliver_polls(lake, *polls):
    land_snapshots(make_df(lake.spark, POLLS, *polls), lake.bronze)
    lake.index_bronze()


def write_bronze_file(lake, name, content):
    path = Path(lake.bronze) / "data=2026-07-10" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    lake.index_bronze([date(2026, 7, 10)])
    return path


def read_gold_tables(lake):
    return values(lake.active_vehicles()), values(lake.intervals.read())


def fail_after_step(step, times=1):
    """Wrap ``step`` so that its first ``times`` calls run to completion and then raise ``OSError``."""
    remaining_failures = iter(range(times))

    def wrapped(*args):
        result = step(*args)
        if next(remaining_failures, None) is not None:
            raise OSError("stopped")
        return result

    return wrapped


def test_bronze_ingest_preserves_payloads_and_is_idempotent(spark, lake):
    body = '{\n  "z": 1.50,\r\n  "l": null, "a": "São\\nPaulo"\n}'
    first_batch = [make_poll(1, corpo=body, fonte=None), make_poll(2, corpo="null")]
    assert lake.ingest(make_df(spark, POLLS, *first_batch)) == (1, 1)
    [bronze_file] = list_data_files(lake.bronze)
    assert (
        bronze_file.parent.name == "ingest_date=2026-07-10"
        and "1.50" in bronze_file.read_text("utf-8")
    )
    document = json.loads(bronze_file.read_text("utf-8"))
    assert list(document.pop("data").items()) == list(json.loads(body).items())
    assert document == {
        "coleta_id": 1,
        "ingestion_timestamp_utc": "2026-07-10T12:05:00.000000+00:00",
        "source": None,
    }

    assert lake.ingest(
        make_df(spark, POLLS, *first_batch, make_poll(3, corpo=body))
    ) == (1, 1)
    assert values(lake.snapshots(), "coleta_id") == [1, 3] and bronze_file.exists()
    assert values(lake.quarantine.read(), "corpo", "reason") == [("null", "not_object")]


def test_stages_fail_when_input_is_missing(lake):
    write_bronze_file(lake, "_SUCCESS", "")
    for stage in (lake.rebuild_silver, lake.refresh_activity, lake.refresh_intervals):
        with pytest.raises(FileNotFoundError):
            stage()
    assert values(lake.control_totals()) == [(0,) * 7]


def test_rebuild_skips_and_counts_corrupt_files_from_external_poller(spark, tmp_path):
    lake = FleetLake(spark, str(tmp_path), multiline=True)
    body = {
        "l": [
            make_bus_line(
                1,
                make_vehicle("a", 0),
                make_vehicle("a", 0),
                make_vehicle("b", 0, ta="12:00"),
                make_vehicle("c", -SECONDS_PER_DAY),
            )
        ]
    }
    document = json.dumps(
        {"ingestion_timestamp_utc": seconds_after_noon(0).isoformat(), "data": body},
        indent=2,
    )
    write_bronze_file(lake, "sound.json", document)
    # Intentionally truncated JSON.
    write_bronze_file(lake, "cut_off.json", document[:-20])

    assert lake.rebuild_silver() == (1, 4, 1, 1, 2)
    valid_df, corrupt_df = split_corrupt(lake.snapshots())
    assert valid_df.count() == 1 and [
        Path(path).name for path in values(corrupt_df, "path")
    ] == ["cut_off.json"]
    assert values(lake.silver.read(), "prefixo_veiculo", "data_particao") == [
        ("a", date(2026, 7, 10)),
        ("c", date(2026, 7, 9)),
    ]


def test_rebuild_reports_dropped_rows_when_output_is_empty(lake):
    deliver_polls(lake, make_poll(1, make_bus_line(1, make_vehicle("a", 0, py=None))))
    assert lake.rebuild_silver() == (0, 1, 1, 0, 0) and lake.silver.days() == []


def test_reprocessing_overwrites_only_requested_partition(lake):
    deliver_polls(
        lake,
        make_poll(
            1,
            make_bus_line(1, make_vehicle("a", 0), make_vehicle("a", -SECONDS_PER_DAY)),
        ),
    )
    lake.rebuild_silver()
    previous_day_files = list_data_files(f"{lake.silver.path}/data_particao=2026-07-09")
    deliver_polls(
        lake,
        make_poll(
            2,
            make_bus_line(1, make_vehicle("b", 0), make_vehicle("b", -SECONDS_PER_DAY)),
        ),
    )
    for _ in range(2):
        lake.reprocess_days([date(2026, 7, 10)])
    assert values(lake.silver.read(), "prefixo_veiculo") == ["a", "a", "b"]
    assert (
        list_data_files(f"{lake.silver.path}/data_particao=2026-07-09")
        == previous_day_files
    )


def test_silver_merge_keeps_existing_rows_and_reads_only_new_files(lake):
    deliver_polls(
        lake,
        make_poll(2, make_bus_line(2, make_vehicle("a", 0), make_vehicle(None, 0))),
    )
    write_bronze_file(lake, "empty.json", "")
    # Intentionally malformed JSON.
    corrupt_file = write_bronze_file(lake, "corrupt.json", "{")
    run_available_now(streams.stream_merge_silver(lake, run=1))
    first_run_files = list_data_files(lake.silver.path)

    corrupt_file.write_text(
        json.dumps({"data": {"l": [make_bus_line(9, make_vehicle("never read", 0))]}})
    )
    existing_bronze_files = list_data_files(lake.bronze)
    deliver_polls(
        lake,
        make_poll(
            1,
            make_bus_line(
                1,
                make_vehicle("a", 0),
                make_vehicle(None, 0),
                make_vehicle("a", -30 * SECONDS_PER_DAY),
            ),
        ),
    )
    for late_file in list_data_files(lake.bronze) - existing_bronze_files:
        os.utime(late_file, (SECONDS_PER_DAY, SECONDS_PER_DAY))
    run_available_now(streams.stream_merge_silver(lake, run=2))
    second_run_files = list_data_files(lake.silver.path)
    run_available_now(streams.stream_merge_silver(lake, run=3))

    assert values(
        lake.silver.read(), "prefixo_veiculo", "codigo_linha", "added_in_run"
    ) == [
        ("a", 1, 2),
        ("a", 2, 1),
        (None, 2, 1),
    ]
    assert {path.parent.name for path in second_run_files ^ first_run_files} == {
        "data_particao=2026-06-10"
    }
    assert list_data_files(lake.silver.path) == second_run_files


def test_stream_handles_min_and_max_sentinel_timestamps(lake):
    times = [
        "0001-01-01T00:00:00",
        "0001-01-01T00:00:00+03:00",
        "9999-12-31T23:59:59Z",
        "9999-12-31T23:59:59-03:00",
    ]
    for poll_id in (1, 2):
        deliver_polls(
            lake,
            make_poll(
                poll_id,
                make_bus_line(
                    1, *[make_vehicle("a", 0, ta=timestamp) for timestamp in times]
                ),
            ),
        )
        run_available_now(streams.stream_refresh_gold(lake))
    assert lake.silver.days() == [date.min, date.max]
    assert lake.silver.read().count() == lake.active_vehicles().count() == 2


def test_stream_recovers_from_failure_between_silver_and_gold_without_loss_or_duplicates(
    lake,
):
    deliver_polls(
        lake,
        make_poll(
            1,
            make_bus_line(1, make_vehicle("a", -2 * SECONDS_PER_DAY)),
            make_bus_line(2, make_vehicle("a", 0)),
        ),
    )
    assert streams.list_pending_files(lake).count() == 1
    run_available_now(streams.stream_refresh_gold(lake))
    assert values(
        lake.intervals.read(), "codigo_linha", "intervalo_medio_segundos"
    ) == [(1, None), (2, 2 * SECONDS_PER_DAY)]

    deliver_polls(
        lake,
        make_poll(
            2,
            make_bus_line(1, make_vehicle("a", -SECONDS_PER_DAY), make_vehicle("a", 0)),
        ),
    )
    lake.merge_increment = fail_after_step(lake.merge_increment)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_available_now(streams.stream_refresh_gold(lake))
    assert lake.silver.read().count() == 3 and lake.active_vehicles().count() == 2
    assert values(streams.list_pending_files(lake), "ingest_date") == [
        date(2026, 7, 10)
    ]

    run_available_now(streams.stream_refresh_gold(lake))
    assert (
        lake.silver.read().count() == 3 and streams.list_pending_files(lake).isEmpty()
    )
    assert values(lake.active_vehicles(), "data_hora", "codigo_linha") == [
        (seconds_after_noon(-2 * SECONDS_PER_DAY), 1),
        (seconds_after_noon(-SECONDS_PER_DAY), 1),
        (seconds_after_noon(0), 2),
    ]
    assert values(
        lake.intervals.read(), "codigo_linha", "intervalo_medio_segundos"
    ) == [(1, SECONDS_PER_DAY), (2, SECONDS_PER_DAY)]


def test_cycle_retries_ingest_twice_then_aborts(spark, lake):
    polls_df = make_df(
        spark,
        POLLS,
        make_poll(1, make_bus_line(1, make_vehicle("a", 0), make_vehicle("a", 30))),
    )
    original_ingest = lake.ingest
    lake.ingest = fail_after_step(original_ingest, times=3)
    with pytest.raises(OSError, match="stopped"):
        run_cycle(lake, polls_df, pause_seconds=0)
    assert lake.silver.days() == []

    lake.ingest = fail_after_step(original_ingest, times=2)
    run_cycle(lake, polls_df, pause_seconds=0)
    assert values(lake.control_totals()) == [(1, 2, 1, 1, 1, 1, 1)]


def test_cycle_without_new_polls_rebuilds_missing_gold_tables(spark, lake):
    run_cycle(
        lake,
        make_df(
            spark,
            POLLS,
            make_poll(1, make_bus_line(1, make_vehicle("a", 0), make_vehicle("a", 30))),
        ),
    )
    expected_gold = read_gold_tables(lake)
    empty_lake = FleetLake(spark, f"{lake.folder}/elsewhere")
    lake.activity, lake.gap_summaries, lake.intervals = (
        empty_lake.activity,
        empty_lake.gap_summaries,
        empty_lake.intervals,
    )
    run_cycle(lake, make_df(spark, POLLS))
    assert read_gold_tables(lake) == expected_gold != ([], [])


def test_control_totals_are_point_in_time_snapshots(spark, lake):
    totals = []
    for polls in (
        [],
        [make_poll(1, make_bus_line(1, make_vehicle("a", 0)))],
        [make_poll(2, make_bus_line(1, make_vehicle("b", 0)))],
    ):
        run_cycle(lake, make_df(spark, POLLS, *polls))
        totals.append(lake.control_totals())
    combined_df = totals[0].union(totals[1]).union(totals[2])
    assert values(combined_df, "bronze_documents", "silver_rows") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_gold_tables_are_written_sorted(lake):
    lines = [
        make_bus_line(
            2,
            make_vehicle("slow", 0),
            make_vehicle("slow", 3600),
            make_vehicle("lone", 0),
        ),
        make_bus_line(1, make_vehicle("fast", 3600), make_vehicle("fast", 3601)),
    ]
    deliver_polls(lake, make_poll(1, *lines))
    lake.rebuild_silver()
    lake.refresh_gold()
    assert [row.codigo_linha for row in lake.active_vehicles().collect()] == [2, 1, 2]
    assert [row.prefixo_veiculo for row in lake.intervals.read().collect()] == [
        "fast",
        "slow",
        "lone",
    ]


def test_streamed_positions_are_written_exactly_once(spark, lake, tmp_path):
    output_path = str(tmp_path / "positions")
    deliver_polls(
        lake,
        make_poll(
            2, make_bus_line(1, make_vehicle("a", 0), make_vehicle("b", 0, px=None))
        ),
        make_poll(3, corpo="<html>"),
    )
    run_available_now(streams.stream_positions(lake, output_path))
    deliver_polls(lake, make_poll(1, make_bus_line(1, make_vehicle("a", 0))))
    run_available_now(streams.stream_positions(lake, output_path, entries_per_batch=1))
    written_files = list_data_files(output_path)
    run_available_now(streams.stream_positions(lake, output_path))
    assert values(
        streams.read_positions(spark, output_path), "coleta_id", "prefixo_veiculo"
    ) == [(1, "a"), (2, "a")]
    assert list_data_files(output_path) == written_files


def test_late_arriving_older_capture_does_not_overwrite_last_position(lake):
    newer_poll = make_poll(
        3,
        make_bus_line(
            3, make_vehicle("a", 60), make_vehicle("b", 0), make_vehicle("c", 0)
        ),
    )
    older_poll = make_poll(
        1, make_bus_line(1, make_vehicle("a", 0), make_vehicle("b", 0))
    )
    for poll in (newer_poll, older_poll):
        deliver_polls(lake, poll)
        run_available_now(streams.stream_last_positions(lake))
    assert values(lake.last_positions.read(), "prefixo_veiculo", "codigo_linha") == [
        ("a", 3),
        ("b", 1),
        ("c", 3),
    ]


def test_ingest_is_idempotent_despite_old_mtimes_and_unindexed_files(spark, lake):
    polls = [
        make_poll(poll_id, make_bus_line(1, make_vehicle("a", poll_id)))
        for poll_id in (1, 2, 3)
    ]
    lake.ingest(make_df(spark, POLLS, polls[0]))
    land_snapshots(make_df(spark, POLLS, polls[1]), lake.bronze)
    for bronze_file in list_data_files(lake.bronze):
        os.utime(bronze_file, (SECONDS_PER_DAY, SECONDS_PER_DAY))
    assert run_cycle(lake, make_df(spark, POLLS, *polls)) == (1, 0)
    assert (
        values(lake.snapshots(), "coleta_id") == [1, 2, 3]
        and lake.silver.read().count() == 3
    )


def test_corrupt_payload_cannot_inject_envelope_fields(lake):
    # Intentionally malformed JSON: the suffix tries to override the envelope's coleta_id.
    deliver_polls(
        lake,
        make_poll(
            1,
            corpo=make_poll(1, make_bus_line(1, make_vehicle("a", 0)))["corpo"]
            + ',"coleta_id":999',
        ),
    )
    assert lake.rebuild_silver() == (1, 0, 0, 0, 0)


def test_stream_reads_file_names_with_special_characters(lake):
    write_bronze_file(
        lake,
        "poll [1] {a,b}* 100%+.json",
        json.dumps({"data": {"l": [make_bus_line(1, make_vehicle("a", 0))]}}),
    )
    assert run_available_now(
        streams.stream_merge_silver(lake)
    ) and not run_available_now(streams.stream_merge_silver(lake))
    assert (
        values(lake.silver.read(), "prefixo_veiculo") == ["a"]
        and streams.list_pending_files(lake, "silver").isEmpty()
    )


def test_empty_reprocessed_day_clears_partition_and_gold_matches_full_rebuild(
    spark, lake
):
    adjacent_days_poll = make_poll(
        1,
        make_bus_line(1, make_vehicle("a", -SECONDS_PER_DAY)),
        make_bus_line(2, make_vehicle("a", SECONDS_PER_DAY)),
    )
    deliver_polls(
        lake,
        adjacent_days_poll,
        make_poll(2, make_bus_line(3, make_vehicle("a", 0), make_vehicle("gone", 0))),
    )
    lake.rebuild_silver()
    lake.refresh_gold()
    lake.reprocess_days([date(2026, 7, 10)], lake.snapshots().filter("coleta_id = 1"))
    lake.refresh_gold([date(2026, 7, 10)])

    rebuilt_lake = FleetLake(spark, f"{lake.folder}/rebuilt")
    run_cycle(rebuilt_lake, make_df(spark, POLLS, adjacent_days_poll))
    assert values(lake.silver.read()) == values(
        rebuilt_lake.silver.read()
    ) and read_gold_tables(lake) == read_gold_tables(rebuilt_lake)


def test_small_late_batch_pushes_down_filters_and_rewrites_only_affected_partitions(
    spark, lake
):
    history = [
        make_vehicle(vehicle_id, -days_ago * SECONDS_PER_DAY)
        for days_ago in range(9)
        for vehicle_id in ("a", f"only on day {days_ago}")
    ]
    run_cycle(lake, make_df(spark, POLLS, make_poll(1, make_bus_line(1, *history))))
    files_before = list_data_files(lake.activity.path)
    late_polls_df = make_df(
        spark,
        POLLS,
        make_poll(2, make_bus_line(2, make_vehicle("a", 60 - 5 * SECONDS_PER_DAY))),
    )
    plans = capture_physical_plans(spark, lambda: run_cycle(lake, late_polls_df))

    assert {
        path.parent.name for path in files_before ^ list_data_files(lake.activity.path)
    } == {"data_particao=2026-07-05"}
    epoch_hour = int(seconds_after_noon(-5 * SECONDS_PER_DAY).timestamp()) // 3600
    assert any(
        re.search(rf"PushedFilters: .*EqualTo\(epoch_hour,{epoch_hour}\)", plan)
        for plan in plans
    )
    incremental_gold = read_gold_tables(lake)
    lake.refresh_gold()
    assert read_gold_tables(lake) == incremental_gold
    assert not any(
        "from_json" in plan
        for plan in capture_physical_plans(spark, lake.control_totals)
    )


def test_per_table_gold_streams_track_processed_files_independently(lake):
    deliver_polls(
        lake,
        make_poll(1, make_bus_line(1, make_vehicle("a", 0), make_vehicle("a", 30))),
    )
    for table in ("activity", "intervals"):
        run_available_now(streams.stream_refresh_gold(lake, [table]))
    assert read_gold_tables(lake) == (
        [(1, "L1", seconds_after_noon(0), 1)],
        [("a", 1, 30.0, 1, 2)],
    )
