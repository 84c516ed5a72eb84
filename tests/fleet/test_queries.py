import pytest

from tallyworks.definitions import load_definition
from tallyworks.fleet import queries
from tests.support import (
    assert_matches_sql,
    is_close_count,
    is_close_quantile,
    run_sql,
    values,
)

QUERY_REFERENCES = {
    queries.fleet_bronze_ingest: "bronze_documents",
    queries.fleet_capture_gaps: "capture_gaps",
    queries.fleet_cleaning_report: "cleaning_report",
    queries.fleet_day_overwrite: "reprocessed_silver_days",
    queries.fleet_fastest_reporting_vehicles: "fastest_reporting_vehicles",
    queries.fleet_feed_freshness: "feed_freshness",
    queries.fleet_first_active_hours: "first_active_hours",
    queries.fleet_flatten_positions: "flat_positions",
    queries.fleet_gold_active_vehicles: "active_vehicles",
    queries.fleet_gold_after_reprocess: "reprocessed_gold",
    queries.fleet_gold_update_intervals: "update_intervals",
    queries.fleet_line_speeds: "line_speeds",
    queries.fleet_refresh_cycle: "cycle_totals",
    queries.fleet_rejected_polls: "rejected_polls",
    queries.fleet_vehicle_sessions: "vehicle_sessions",
}


@pytest.mark.parametrize("query", QUERY_REFERENCES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), data_dir, load_definition(QUERY_REFERENCES[query])
    )


def test_approx_vehicle_counts_are_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    reference_rows = run_sql(
        data_dir, load_definition("exact_vehicle_counts")
    ).to_pylist()
    exact_counts = {tuple(row.values())[:-1]: row["vehicles"] for row in reference_rows}
    approx_counts = {
        row[:-1]: row[-1]
        for row in values(queries.approx_active_vehicles(spark, data_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        estimate >= 1 and is_close_count(estimate, exact_counts[group_key])
        for group_key, estimate in approx_counts.items()
    )


def test_approx_gap_quantiles_are_within_rank_tolerance(spark, data_dir):
    gaps_by_line = {
        row["codigo_linha"]: row["gaps"]
        for row in run_sql(data_dir, load_definition("gaps_per_line")).to_pylist()
    }
    quantile_rows = values(queries.approx_capture_gap_quantiles(spark, data_dir))
    assert [row[:2] for row in quantile_rows] == sorted(
        (line, len(gaps)) for line, gaps in gaps_by_line.items()
    )
    for line, _, *estimates in quantile_rows:
        assert all(
            is_close_quantile(estimate, probability, gaps_by_line[line])
            for estimate, probability in zip(estimates, (0.5, 0.9, 0.99))
        )
