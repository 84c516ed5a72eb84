import pytest

from tallyworks.definitions import load_definition
from tallyworks.inventory import queries
from tests.support import (
    assert_matches_sql,
    is_close_count,
    is_close_quantile,
    run_sql,
    values,
)

QUERY_SQL_NAMES = {
    queries.abc_curve: "abc_curve",
    queries.alert_history: "alert_history",
    queries.alert_summary: "alert_summary",
    queries.alerts_by_abc_class: "alerts_by_abc_class",
    queries.conflicting_lots: "conflicting_lots",
    queries.constraint_violations: "constraint_violations",
    queries.current_stock_fact: "current_stock",
    queries.dim_time_rebuild: "time_dimension",
    queries.fact_surrogate_keys: "fact_keys",
    queries.fefo_expiry_loss: "expiry_loss",
    queries.fefo_lot_pick: "fefo_lots",
    queries.inventory_turnover: "inventory_turnover",
    queries.ledger_balance_audit: "balance_audit",
    queries.ledger_balance_replay: "replayed_balances",
    queries.ledger_extend: "ledger_extension",
    queries.ledger_missing_weeks: "unreported_weeks",
    queries.ledger_unresolved_rows: "unresolved_ledger_rows",
    queries.lot_expiry_flags: "lot_expiry_flags",
    queries.movement_trend_totals: "movement_trends",
    queries.recent_demand: "recent_demand",
    queries.seasonality_index: "seasonality_index",
    queries.series_closing_balances: "series_balance",
    queries.stock_alerts: "stock_alerts",
    queries.stock_coverage: "stock_coverage",
    queries.stockout_episodes: "stockout_episodes",
    queries.stockout_rate: "stockout_rate",
    queries.warehouse_refresh: "warehouse_control_totals",
    queries.weekly_stock_fact: "weekly_stock",
}

DIMENSION_UPSERT_CASES = [
    (queries.dim_room_upsert, "room_dimension", "sala_key"),
    (queries.dim_product_upsert, "product_dimension", "medicamento_key"),
    (queries.dim_customer_upsert, "customer_dimension", "cliente_key"),
    (queries.dim_lot_rebuild, "lot_dimension", "lote_key"),
]


@pytest.mark.parametrize("query", QUERY_SQL_NAMES)
def test_query_matches_sql_definition(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), data_dir, load_definition(QUERY_SQL_NAMES[query])
    )


@pytest.mark.parametrize(("query", "name", "key"), DIMENSION_UPSERT_CASES)
def test_dimension_matches_sql_definition_and_has_unique_keys(
    spark, data_dir, query, name, key
):
    dimension_df = query(spark, data_dir)
    assert_matches_sql(dimension_df, data_dir, load_definition(name), ignore=[key])
    keys = values(dimension_df, key)
    assert keys[0] > 0 and len(set(keys)) == len(keys)


def test_approx_product_profile_is_within_tolerance_of_exact_profile(spark, data_dir):
    exact_rows = [
        tuple(row.values())
        for row in run_sql(
            data_dir, load_definition("exact_product_profile")
        ).to_pylist()
    ]
    approx_rows = values(queries.approx_product_profile(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for (*_, approx_rooms, approx_lots, median, p95), (
        *_,
        exact_rooms,
        exact_lots,
        outflows,
    ) in zip(approx_rows, exact_rows):
        assert is_close_count(approx_rooms, exact_rooms) and is_close_count(
            approx_lots, exact_lots
        )
        assert is_close_quantile(median, 0.5, outflows) and is_close_quantile(
            p95, 0.95, outflows
        )
