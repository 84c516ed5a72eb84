"""Check the physical plan properties that the queries need in order to scale on a large cluster."""

import re

import pytest

from tallyworks.cases import queries as cases
from tallyworks.fleet import queries as fleet
from tallyworks.forecast import queries as forecast
from tallyworks.inventory import queries as inventory
from tests.support import get_executed_plan, capture_physical_plans, settings, values

SINGLE_PARSE_QUERIES = [
    cases.case_field_changes,
    cases.case_kpis,
    cases.case_payload_fields,
    cases.cases_as_of,
    cases.docket_table,
    cases.latest_docket_entry,
    fleet.approx_capture_gap_quantiles,
    fleet.fleet_capture_gaps,
    fleet.fleet_cleaning_report,
    fleet.fleet_fastest_reporting_vehicles,
    fleet.fleet_flatten_positions,
    fleet.fleet_line_speeds,
]

SINGLE_LEDGER_SCAN_QUERIES = [
    forecast.demand_predictability,
    inventory.abc_curve,
    inventory.alert_history,
    inventory.fefo_lot_pick,
    inventory.ledger_balance_audit,
    inventory.ledger_balance_replay,
    inventory.movement_trend_totals,
    inventory.stockout_episodes,
]


@pytest.mark.parametrize("query", SINGLE_PARSE_QUERIES)
def test_json_is_parsed_once_without_python_udfs(spark, tiny_data, query):
    plan = get_executed_plan(query(spark, tiny_data))
    assert plan.count("from_json(") == plan.count("parseJson(") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("query", SINGLE_LEDGER_SCAN_QUERIES)
def test_ledger_is_scanned_once_without_broadcasts_cartesian_joins_or_python_udfs(
    spark, tiny_data, query
):
    expected = values(query(spark, tiny_data))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, tiny_data))
        assert values(query(spark, tiny_data)) == expected
    assert len(re.findall(r"FileScan parquet \[[^]]*semana_referencia", plan)) == 1
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_history_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(forecast.demand_predictability(spark, tiny_data))
    assert (
        "GreaterThanOrEqual(semana_referencia,2023-01-01)" in plan
        and "semana_numero" not in plan
    )


def test_lags_and_models_share_one_shuffle(spark, tiny_data):
    assert (
        len(
            re.findall(
                "^Exchange",
                get_executed_plan(forecast.forecast_model_scores(spark, tiny_data)),
                re.M,
            )
        )
        == 1
    )


def test_feed_freshness_scans_and_parses_each_body_once(spark, tiny_data):
    plan = get_executed_plan(fleet.fleet_feed_freshness(spark, tiny_data))
    assert (
        plan.count("FileScan")
        == plan.count("from_json(") + plan.count("parseJson(")
        == 1
    )


def test_warehouse_load_aggregates_lots_once_and_scans_limits_once(spark, tiny_data):
    plans = capture_physical_plans(
        spark, lambda: inventory.current_stock_fact(spark, tiny_data)
    )
    assert sum("partial_min(data_validade" in plan for plan in plans) == 1
    assert (
        sum(len(re.findall("ReadSchema: .*mes_referencia", plan)) for plan in plans)
        == 1
    )


def test_replenishment_plan_reuses_lot_join_shuffle_to_deduplicate_ledger(
    spark, tiny_data
):
    plans = capture_physical_plans(
        spark, lambda: forecast.replenishment_plan(spark, tiny_data).collect()
    )
    assert plans and not any(
        re.search("hashpartitioning[^)]*semana_referencia", plan) for plan in plans
    )


def test_forecast_fact_shuffles_ledger_only_to_join_lots_and_limits(spark, tiny_data):
    plans = capture_physical_plans(
        spark, lambda: forecast.learned_forecast_fact(spark, tiny_data)
    )
    (weekly_plan,) = [plan for plan in plans if "mes_referencia" in plan]
    assert "ShuffledHashJoin" in weekly_plan and not re.search(
        "hashpartitioning[^)]*semana_referencia", weekly_plan
    )
