from datetime import date

import pytest

from tallyworks.fleet import bronze, gold, monitoring, silver, travel
from tallyworks.sources.inbox import read_path_list
from tallyworks.sources.raw import POLLS
from tests.fleet.polls import seconds_after_noon, make_vehicle, make_bus_line, make_poll
from tests.support import make_df, values


def snapshots(spark, *polls):
    return bronze.parse_poll_snapshots(make_df(spark, POLLS, *polls))


def build_silver_from_polls(spark, *polls):
    return silver.build_silver(snapshots(spark, *polls))


def test_rejected_polls_get_first_matching_reason(spark):
    # The invalid payloads are intentional.
    expected = {
        **dict.fromkeys([None, "", " \t\r\n"], "empty"),
        **dict.fromkeys(['{"l": [', "<html>", '{"l": []} {}', "\u00a0"], "malformed"),
        **dict.fromkeys(["null", "false", '[{"l": []}]'], "not_object"),
        **dict.fromkeys(["{}", '{"L": []}', '{"x": {"l": []}}'], "no_lines"),
        **dict.fromkeys(['{"l": []}', '{"l": null}', '{"l": 1, "l": 2}']),
    }
    polls_df = make_df(
        spark,
        POLLS,
        *[make_poll(poll_id, corpo=body) for poll_id, body in enumerate(expected)],
    )
    assert dict(values(bronze.validate_polls(polls_df), "corpo", "reason")) == expected


def test_flatten_emits_one_row_per_vehicle_with_its_line(spark):
    positions_df = silver.flatten_positions(
        snapshots(
            spark,
            make_poll(
                1,
                make_bus_line(7),
                make_bus_line(8, vs=None),
                "junk",
                make_bus_line(
                    "9.0",
                    make_vehicle("007", 5),
                    3,
                    make_vehicle(41, 10, a="?", py="NaN"),
                ),
            ),
            make_poll(2),
            make_poll(3, corpo='{"l": {"vs": []}}'),
        )
    )
    columns = [
        "line_pos",
        "vehicle_pos",
        "codigo_linha",
        "prefixo_veiculo",
        "acessivel",
        "timestamp_captura",
        "latitude",
    ]
    assert values(positions_df, *columns) == [
        (3, 0, 9, "007", True, seconds_after_noon(5), -23.5),
        (3, 1, 9, None, None, None, None),
        (3, 2, 9, "41", None, seconds_after_noon(10), None),
    ]


def test_deduplication_keeps_first_complete_record_per_capture(spark):
    snapshots_df = snapshots(
        spark,
        make_poll(1, make_bus_line(1, make_vehicle("a", 0, py=None))),
        make_poll(3, make_bus_line(4, make_vehicle("a", 0), make_vehicle(None, 0))),
        make_poll(
            2,
            make_bus_line(
                2,
                make_vehicle("a", 0, ta="2026-07-10T09:00:00-03:00"),
                make_vehicle(None, 0, px=999),
            ),
            make_bus_line(3, make_vehicle("a", 0)),
        ),
    )
    columns = ["prefixo_veiculo", "codigo_linha", "longitude"]
    assert values(silver.build_silver(snapshots_df), *columns) == [
        ("a", 2, -46.6),
        (None, 2, 999),
    ]
    assert values(monitoring.cleaning_report(snapshots_df)) == [
        (date(2026, 7, 10), 3, 0, 6, 1, 3, 2)
    ]


def test_captures_are_partitioned_by_utc_date(spark):
    silver_df = build_silver_from_polls(
        spark,
        make_poll(
            1, make_bus_line(1, make_vehicle("a", 0, ta="2026-07-10T22:30:00-03:00"))
        ),
    )
    assert values(silver_df, "data_particao") == [date(2026, 7, 11)]


def test_activity_counts_distinct_vehicles_excluding_null_vehicles_and_lines(spark):
    lines = [
        make_bus_line(
            1,
            make_vehicle("a", 0),
            make_vehicle("a", 9),
            make_vehicle("0a", 9),
            make_vehicle("a", 3600),
        ),
        make_bus_line(2, make_vehicle(None, 0)),
        make_bus_line(None, make_vehicle("b", 0)),
    ]
    activity_df = gold.count_active_vehicles_per_line_hour(
        build_silver_from_polls(spark, make_poll(1, *lines))
    )
    assert values(activity_df) == [
        (1, "L1", seconds_after_noon(0), 2),
        (1, "L1", seconds_after_noon(3600), 1),
        (2, "L2", seconds_after_noon(0), 0),
    ]


def test_gap_is_attributed_to_line_of_later_capture_across_hours_and_days(spark):
    lines = [
        make_bus_line(
            1, make_vehicle("a", 0), make_vehicle("a", 60.5), make_vehicle("b", 0)
        ),
        make_bus_line(None, make_vehicle("a", 3590)),
        make_bus_line(2, make_vehicle("a", 3610), make_vehicle("a", 90_010)),
    ]
    intervals_df = gold.compute_update_intervals(
        gold.gap_summaries(build_silver_from_polls(spark, make_poll(1, *lines)))
    )
    assert values(intervals_df) == [
        ("a", 1, 60.5, 1, 2),
        ("a", 2, (20 + 86_400) / 2, 2, 3),
        ("b", 1, None, 0, 1),
    ]


def test_gap_of_exactly_fifteen_minutes_does_not_end_session(spark):
    lines = [
        make_bus_line(1, make_vehicle("a", 10), make_vehicle("a", 1810.001)),
        make_bus_line(2, make_vehicle("a", 910)),
    ]
    assert values(
        gold.vehicle_sessions(build_silver_from_polls(spark, make_poll(1, *lines)))
    ) == [
        ("a", seconds_after_noon(10), seconds_after_noon(910), 2, 2, None),
        (
            "a",
            seconds_after_noon(1810.001),
            seconds_after_noon(1810.001),
            1,
            1,
            900.001,
        ),
    ]


def test_backlog_contains_listed_paths_missing_from_processed_log(spark, tmp_path):
    old_path = "data=2026-07-05/a.json"
    new_path = "data=2026-07-06/b.json"
    listing_df = make_df(
        spark, "path string", {"path": old_path}, {"path": old_path}, {"path": new_path}
    )
    processed_log = tmp_path / "record.txt"

    def get_backlog():
        return values(
            bronze.find_unprocessed_files(
                listing_df, read_path_list(spark, str(processed_log))
            )
        )

    assert len(get_backlog()) == 2
    processed_log.write_text(f"{new_path}\n{new_path}\n")
    assert get_backlog() == [(old_path, date(2026, 7, 5), 2)]


def test_string_fields_are_unaffected_by_malformed_siblings_and_null_for_arrays_and_objects(
    spark,
):
    cases = [
        (12.0, "12"),
        (7, "7"),
        ("12.0", "12.0"),
        ("[x]", "[x]"),
        ([1, 2], None),
        ({"x": 1}, None),
    ]
    polls = [
        make_poll(
            2 * index + len(malformed_lines),
            make_bus_line(1, make_vehicle(value, 0), c=value),
            *malformed_lines,
        )
        for index, (value, _) in enumerate(cases)
        for malformed_lines in ([], ["not a line"])
    ]
    actual = values(
        silver.flatten_positions(snapshots(spark, *polls)),
        "coleta_id",
        "prefixo_veiculo",
        "letreiro_linha",
    )
    assert [row[1:] for row in actual] == [
        (expected, expected) for _, expected in cases for _ in range(2)
    ]


def test_speeds_exclude_gps_jumps_long_gaps_line_changes_and_invalid_coordinates(spark):
    def make_position(seconds, latitude):
        return make_vehicle("a", seconds, py=latitude, px=0)

    first_line_positions = [
        make_position(0, 0),
        make_position(60, 0.01),
        make_position(90, 91),
        make_position(120, 0.01),
        make_position(180, 1),
        make_position(1081, 1),
    ]
    silver_df = build_silver_from_polls(
        spark,
        make_poll(
            1,
            make_bus_line(1, *first_line_positions),
            make_bus_line(2, make_position(1100, 1), make_position(1101, 2)),
        ),
    )
    assert values(travel.line_speeds(silver_df)) == [
        (
            1,
            seconds_after_noon(0),
            2,
            1,
            pytest.approx(1.1119493),
            120.0,
            pytest.approx(33.358478),
        ),
        (2, seconds_after_noon(0), 0, 1, 0.0, 0.0, None),
    ]
