import random
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import concat_ws, lit

from tallyworks.inventory import alerts, dimensions, facts, ledger, lots, metrics
from tallyworks.sources.raw import LEDGER, LIMITS, LOTS
from tests.support import evaluate_expression, make_df, values

TODAY = date(2026, 7, 6)
SERIES_KEY = {"sala_id": 1, "medicamento_id": 1}


def week_date(week_offset: int) -> date:
    return TODAY + timedelta(weeks=week_offset)


def make_movement(week_offset: int, **columns) -> dict:
    return {
        **SERIES_KEY,
        "lote_id": 1,
        "semana_referencia": week_date(week_offset),
        **columns,
    }


def make_lot(lot_id: int | None, expiry_date: date | None, **columns) -> dict:
    return {**SERIES_KEY, "lote_id": lot_id, "data_validade": expiry_date, **columns}


def make_single_id_dimensions(spark) -> facts.Dimensions:
    return facts.Dimensions(
        *[make_df(spark, f"{key} bigint", {key: 1}) for key in (*SERIES_KEY, "lote_id")]
    )


def test_first_matching_alert_rule_takes_precedence(spark):
    expected = {
        (0, Decimal(10), 5): "RUPTURA: Sem estoque disponível",
        (10, Decimal(10), 5): "CRÍTICO: Saldo abaixo do limite mínimo (10.00 un.)",
        (-1, Decimal("0.5"), 5): "CRÍTICO: Saldo abaixo do limite mínimo (0.50 un.)",
        (11, Decimal(10), 30): "VENCIMENTO PRÓXIMO: Lote vence em 30 dias",
        (20, Decimal(10), 31): "ATENÇÃO: Saldo próximo ao limite mínimo",
        (21, Decimal(10), 0): "OK: Estoque saudável",
        (-1, None, None): "OK: Estoque saudável",
    }

    def format_alert(balance, limit, days_to_expiry):
        level = alerts.alert_level(balance, limit, days_to_expiry)
        return concat_ws(": ", level, alerts.alert_reason(level, limit, days_to_expiry))

    assert evaluate_expression(
        spark, format_alert, "int decimal(10,2) int", *expected
    ) == list(expected.values())


def test_days_of_cover_rounds_half_away_from_zero_and_is_null_on_no_demand_or_overflow(
    spark,
):
    cases = [(5, 20, 3), (-5, 20, 3), (5, 0, 3), (5, None, 0), (2**31 - 1, 1, 5)]
    cover_days = evaluate_expression(
        spark, alerts.days_of_cover, "int bigint bigint", *cases
    )
    assert cover_days == [Decimal("5.3"), Decimal("-5.3"), None, None, None]


def test_trailing_outflow_starts_exactly_four_weeks_back_and_has_no_upper_bound(spark):
    weekly_df = make_df(
        spark,
        LEDGER,
        make_movement(-5, saidas=100),
        make_movement(-4, saidas=6),
        make_movement(0),
        make_movement(3, saidas=7),
    )
    assert values(alerts.compute_trailing_outflow(weekly_df, TODAY)) == [(1, 1, 13, 2)]


def test_lot_conflicts_only_when_lot_attributes_differ(spark):
    rows = [
        make_lot(1, TODAY),
        make_lot(1, TODAY, sala_id=2),
        make_lot(2, None),
        make_lot(2, None),
        make_lot(3, TODAY),
        make_lot(3, None),
    ]
    lots_df = make_df(spark, LOTS, *rows, make_lot(None, TODAY), make_lot(None, None))
    assert values(
        dimensions.get_consistent_lots(lots_df), "lote_id", "data_validade"
    ) == [(1, TODAY), (2, None)]
    assert values(dimensions.find_conflicting_lot_rows(lots_df), "lote_id") == [3, 3]


def test_weekly_and_current_facts_handle_duplicate_keys_and_mid_month_limits_differently(
    spark,
):
    movements_df = make_df(
        spark,
        LEDGER,
        make_movement(0, saldo_final=9),
        make_movement(0, saldo_final=4),
        make_movement(0),
    )
    limits_df = make_df(
        spark,
        LIMITS,
        {
            **SERIES_KEY,
            "mes_referencia": date(2026, 7, 1),
            "limite_inferior": Decimal(8),
        },
        {
            **SERIES_KEY,
            "mes_referencia": date(2026, 7, 15),
            "limite_inferior": Decimal(2),
        },
    )
    columns = ["saldo_final", "limite_inferior"]
    assert values(
        facts.build_weekly_stock(
            movements_df, make_single_id_dimensions(spark), limits_df
        ),
        *columns,
    ) == [(4, 8)]
    current_rows = values(
        facts.build_current_stock(
            movements_df, make_single_id_dimensions(spark), limits_df
        ),
        *columns,
    )
    assert current_rows == [
        (balance, limit) for balance in (4, 9, None) for limit in (2, 8)
    ]


def test_current_stock_does_not_fall_back_to_older_week_when_latest_lot_is_unknown(
    spark,
):
    movements_df = make_df(
        spark, LEDGER, make_movement(-1), make_movement(0, lote_id=99)
    )
    assert facts.build_current_stock(
        movements_df, make_single_id_dimensions(spark), make_df(spark, LIMITS)
    ).isEmpty()


def test_fefo_picks_earliest_expiry_and_falls_back_to_latest_when_all_lots_expired(
    spark,
):
    weeks_df = ledger.get_series_weeks(
        make_df(
            spark,
            LEDGER,
            make_movement(0),
            make_movement(1),
            make_movement(2),
            make_movement(0, sala_id=2),
        )
    )
    later_expiry = week_date(1) + timedelta(days=1)
    lots_df = make_df(
        spark,
        LOTS,
        make_lot(9, TODAY),
        make_lot(3, later_expiry),
        make_lot(4, later_expiry),
        make_lot(1, None),
        make_lot(None, week_date(9)),
    )
    picked_lots = values(
        lots.pick_lot_fefo(weeks_df, lots_df), "semana_referencia", "lote_id", "expired"
    )
    assert picked_lots == [
        (week_date(0), 9, False),
        (week_date(1), 3, False),
        (week_date(2), 4, True),
    ]


def test_roll_forward_balances_matches_iterative_reference(spark):
    rng, flows, expected = random.Random(5), [], []
    for room_id, balance in enumerate([10, 0, -7, 2**31 - 1]):
        for week_offset in range(40):
            inflow = rng.choice([0, 0, 25, -3])
            demand = rng.randint(-2, 15)
            recorded_opening = balance if week_offset == 0 else 999
            flows.append(
                make_movement(
                    week_offset,
                    sala_id=room_id,
                    opening=recorded_opening,
                    entradas=inflow,
                    demand=demand,
                )
            )
            outflow = min(demand, balance + inflow)
            expected.append(
                (
                    room_id,
                    week_date(week_offset),
                    balance,
                    outflow,
                    balance := balance + inflow - outflow,
                    balance == 0,
                )
            )
    schema = """
        sala_id bigint, medicamento_id bigint, lote_id bigint, semana_referencia date,
        opening int, entradas bigint, demand bigint"""
    balances_df = ledger.roll_forward_balances(make_df(spark, schema, *flows))
    columns = [
        "sala_id",
        "semana_referencia",
        "saldo_inicial",
        "saidas",
        "saldo_final",
        "ruptura_estoque",
    ]
    assert values(balances_df, *columns) == expected


def test_series_closing_balance_is_minimum_of_latest_week_even_if_null(spark):
    rows = [
        make_movement(-1, saldo_final=1),
        make_movement(0, saldo_final=8),
        make_movement(0, saldo_final=-(2**31)),
        make_movement(0),
    ]
    rows += [
        make_movement(-1, sala_id=2, saldo_final=5),
        make_movement(0, sala_id=2),
        make_movement(0, sala_id=None, saldo_final=3),
    ]
    assert values(ledger.series_state(make_df(spark, LEDGER, *rows))) == [
        (1, 1, week_date(-1), TODAY, -(2**31)),
        (2, 1, week_date(-1), TODAY, None),
    ]


def test_demand_is_allocated_across_lots_with_same_expiry_for_any_id_size(spark):
    lot_specs = [
        (1, week_date(1), 30),
        (5, week_date(4), 12),
        (70_000, week_date(4), 12),
        (2**40, week_date(4), 12),
        (2, week_date(9), 20),
    ]
    lots_df = make_df(
        spark,
        LOTS,
        *[
            make_lot(lot_id, expiry_date, quantidade_inicial=units)
            for lot_id, expiry_date, units in lot_specs
        ],
        make_lot(6, TODAY),
    )
    dims = make_single_id_dimensions(spark)._replace(
        lots=dimensions.get_consistent_lots(lots_df)
    )
    movements_df = make_df(spark, LEDGER, make_movement(0, saidas=10))
    projection_df = lots.expiry_loss(
        lots.compute_unexpired_stock(lots_df, movements_df, dims, TODAY),
        movements_df,
        TODAY,
    )
    assert values(projection_df, "lote_id", "projected_sold", "projected_loss") == [
        (1, 10, 10),
        (2, 20, 0),
        (5, 12, 0),
        (70_000, 12, 0),
        (2**40, 6, 6),
    ]


def test_cumulative_share_exactly_at_threshold_starts_next_abc_class(spark):
    def get_abc_classes(*sales):
        rows = [
            make_movement(0, medicamento_id=product_id, saidas=units)
            for product_id, units in enumerate(sales)
        ]
        curve_df = metrics.abc_curve(
            make_df(spark, LEDGER, *rows).withColumn(
                "valor_venda_unitario", lit(Decimal(1))
            )
        )
        return "".join(
            abc_class for _, abc_class in values(curve_df, "position", "abc_class")
        )

    assert get_abc_classes(80, 15, 5, None) == "ABCC"
    assert get_abc_classes(79, 15, 6) == "AAB"
    assert get_abc_classes(5, -5) == "CC"


def test_missing_week_ends_stockout_episode(spark):
    stockout_by_week = {0: True, 1: True, 2: None, 3: True, 5: True}
    weekly_df = make_df(
        spark,
        LEDGER,
        *[
            make_movement(week_offset, ruptura_estoque=is_stockout)
            for week_offset, is_stockout in stockout_by_week.items()
        ],
    )
    episodes = values(
        metrics.stockout_episodes(weekly_df), "first_week", "weeks", "ongoing"
    )
    assert episodes == [
        (week_date(0), 2, False),
        (week_date(3), 1, False),
        (week_date(5), 1, True),
    ]


def test_dashboard_metrics_match_hand_computed_values(spark):
    weekly_df = make_df(
        spark,
        LEDGER,
        make_movement(0, saldo_inicial=100, saidas=20, saldo_final=80),
        make_movement(
            1, saldo_inicial=80, saidas=10, saldo_final=70, ruptura_estoque=False
        ),
        make_movement(
            1,
            lote_id=2,
            saldo_inicial=70,
            saidas=30,
            saldo_final=40,
            ruptura_estoque=True,
        ),
        make_movement(2),
        make_movement(
            4, saldo_inicial=40, saidas=60, saldo_final=0, ruptura_estoque=True
        ),
    )
    july, august = date(2026, 7, 1), date(2026, 8, 1)
    assert values(metrics.inventory_turnover(weekly_df)) == [
        (1, 1, july, 120, 60.0, 2.0)
    ]
    assert values(metrics.stock_coverage(weekly_df)) == [
        (1, 1, july, 40, 30, Decimal("9.3")),
        (1, 1, august, 0, 60, 0),
    ]
    assert values(metrics.stockout_rate(weekly_df)) == [
        (1, july, 4, 1, 0.25, 1),
        (1, august, 1, 1, 1.0, 1),
    ]
    assert values(metrics.seasonality_index(weekly_df)) == [
        (1, 7, 3, 20.0, 20 / 30),
        (1, 8, 1, 60.0, 2.0),
    ]
