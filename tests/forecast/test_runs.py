import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyworks.forecast import advice, chain, evaluation, models, predictions, schemas
from tallyworks.forecast.boosting import BoostingParams
from tallyworks.forecast.history import History
from tallyworks.forecast.settings import ForecastSettings
from tallyworks.plans.forecasts import ForecastStore
from tallyworks.plans.warehouse import Warehouse
from tallyworks.sources.raw import LEDGER, PRODUCTS
from tests.support import (
    evaluate_expression,
    make_df,
    count_spark_jobs,
    settings,
    values,
)

LAST_WEEK = date(2026, 4, 6)
NOW = datetime(2026, 7, 6)
RUN_SETTINGS = ForecastSettings(as_of=NOW.date())


def series(room_id: int, outflows: list, ending: date = LAST_WEEK) -> list[dict]:
    ids = {"sala_id": room_id, "medicamento_id": 1, "lote_id": 1}
    return [
        {
            **ids,
            "semana_referencia": ending - timedelta(weeks=weeks_ago),
            "saidas": units,
        }
        for weeks_ago, units in enumerate(reversed(outflows))
    ]


def weekly(spark, *all_series):
    return make_df(spark, LEDGER, *[row for rows in all_series for row in rows])


def build_forecasts_from_fact(fact_df, run_settings=RUN_SETTINGS):
    history = History.of(fact_df, run_settings)
    return predictions.build_forecasts(
        predictions.build_outlook(history), history.last_week
    )


def test_coefficient_of_variation_on_threshold_falls_into_next_tier(spark):
    cases = [
        ([0, 0, 0, 0], 0, "ALTA"),
        ([None] * 4, 0, "ALTA"),
        ([-9, 1, 1, 1], 0, "ALTA"),
        ([86, 114, None, None], 14, "ALTA"),
        ([85, 115, 85, 115], 15, "MEDIA"),
        ([70, 130, 70, 130], 30, "BAIXA"),
        ([7 * 10**8, 21 * 10**8] * 20, 50, "MUY BAIXA"),
    ]
    fact_df = weekly(
        spark,
        *[series(room_id, outflows) for room_id, (outflows, _, _) in enumerate(cases)],
    )
    actual = values(
        advice.compute_demand_statistics(fact_df),
        "sala_id",
        "coeficiente_variacao",
        "nivel_previsibilidade",
    )
    assert [row[1:] for row in actual] == [
        (pytest.approx(variation), tier) for _, variation, tier in cases
    ]


def test_short_series_are_skipped_or_get_flat_forecasts_and_all_share_forecast_dates(
    spark,
):
    fact_df = weekly(
        spark,
        series(1, [1, 2, 3]),
        series(2, [1, 2, 3, 4], ending=date(2025, 1, 3)),
        series(3, [1, 2, 3, 4, 5, 6], ending=date(2026, 1, 5)),
        series(4, [9, 9, 9, 9, -3], ending=date(2026, 1, 5)),
        series(5, [8] * 30, ending=date(2026, 1, 5)),
    )
    forecasts_df = build_forecasts_from_fact(fact_df)
    assert set(
        values(
            forecasts_df,
            "sala_id",
            "limite_inferior",
            "previsao_saidas",
            "limite_superior",
        )
    ) == {
        (2, 0, 0, 0),
        (3, 5.5, 5.5, 5.5),
        (4, 0, 0, 0),
        (5, 8, 8, 8),
    }
    assert set(values(forecasts_df, "data_previsao")) == {
        LAST_WEEK + timedelta(weeks=step) for step in range(1, 13)
    }


def test_error_is_rounded_before_computing_forecast_bounds(spark):
    def evaluate_bound(name):
        cases = [(10, 1.004), (1, 2)]
        return evaluate_expression(
            spark,
            lambda *columns: predictions.forecast_bounds(*columns)[name],
            "double double",
            *cases,
        )

    assert evaluate_bound("limite_inferior") == [Decimal("8.50"), 0] and evaluate_bound(
        "limite_superior"
    ) == [Decimal("11.50"), 4]


def test_training_has_no_leakage_from_holdout_later_weeks_or_other_series(spark):
    periodic_outflows = [10, 30, 20, 50, 40] * 8

    def get_training_predictions(*all_series):
        scores_df = models.fit_series_models(
            History.of(weekly(spark, *all_series), RUN_SETTINGS)
        )
        return values(
            scores_df.filter("sala_id = 1 AND NOT is_holdout"),
            "semana_referencia",
            "prediction",
        )

    perturbed_series = [
        series(1, periodic_outflows[:-8] + [999] * 8),
        series(1, [777] * 5, date(2026, 6, 1)),
        series(2, list(range(60))),
    ]
    assert get_training_predictions(*perturbed_series) == get_training_predictions(
        series(1, periodic_outflows)
    )


def test_first_forecast_step_repeats_last_observed_week_of_periodic_series(spark):
    forecasts = values(
        build_forecasts_from_fact(weekly(spark, series(1, [10, 30, 20, 50, 40] * 12))),
        "semana_numero",
        "previsao_saidas",
    )
    assert [float(units) for _, units in forecasts] == pytest.approx(
        ([40, 10, 30, 20, 50] * 3)[:12], abs=0.1
    )


def test_series_spanning_arrow_batches_get_same_forecasts(spark, monkeypatch):
    fact_df = weekly(
        spark,
        *[
            series(room_id, [room_id * n % 17 for n in range(15 + room_id)])
            for room_id in range(9)
        ],
    )
    history = History.of(fact_df, RUN_SETTINGS)
    expected = values(models.predict_model_paths(history))
    monkeypatch.setattr(models, "_BATCH_ROWS", 12)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert (
            values(models.predict_model_paths(history)) == expected
            and len(expected) == 9
        )


def make_noisy_series(room_id: int, num_weeks: int, top: int = 200) -> list[dict]:
    rng = random.Random(room_id)
    return series(room_id, [rng.randrange(top) for _ in range(num_weeks)])


def test_oversized_series_models_match_single_task_models(spark):
    fact_df = weekly(
        spark,
        make_noisy_series(1, 160),
        make_noisy_series(2, 30),
        series(3, [1] * 5),
        make_noisy_series(4, 90, top=3),
        series(5, [7] * 60),
    )
    base_settings = replace(RUN_SETTINGS, model=BoostingParams(trees=7))
    single_task_history = History.of(fact_df, base_settings)
    distributed_history = History.of(fact_df, replace(base_settings, max_task_rows=50))
    assert single_task_history.oversized_features is None and set(
        values(distributed_history.oversized_features, "sala_id")
    ) == {1, 4, 5}
    assert values(distributed_history.features) == values(single_task_history.features)
    assert values(models.fit_series_models(distributed_history)) == values(
        models.fit_series_models(single_task_history)
    )


def test_additional_oversized_series_add_no_spark_jobs_and_match_single_task_forecasts(
    spark,
):
    base_settings = replace(RUN_SETTINGS, model=BoostingParams(trees=2, depth=2))
    job_counts = []
    for fact_df in (
        weekly(spark, make_noisy_series(1, 60)),
        weekly(
            spark,
            make_noisy_series(1, 60),
            make_noisy_series(2, 70),
            make_noisy_series(3, 80),
        ),
    ):
        distributed_history, forecast_paths = (
            History.of(fact_df, replace(base_settings, max_task_rows=50)),
            [],
        )
        job_counts.append(
            count_spark_jobs(
                spark,
                lambda: forecast_paths.extend(
                    values(models.predict_model_paths(distributed_history))
                ),
            )
        )
        assert forecast_paths == values(
            models.predict_model_paths(History.of(fact_df, base_settings))
        )
    assert job_counts[1] <= job_counts[0]


def test_series_with_decimal_overflow_is_quarantined_and_order_quantity_is_null_not_zero(
    spark, tmp_path
):
    fact_df = weekly(
        spark, series(1, [30_000_000] * 20), series(2, [10] * 20)
    ).withColumn("saldo_final", lit(5))
    store = ForecastStore(spark, str(tmp_path))
    assert store.run(fact_df, RUN_SETTINGS) == ((12, 0), (1, 0), {"ALTA": 1}, 1)
    assert values(store.set_aside.read()) == [(1, 1, LAST_WEEK, "overflow")]
    recommendations_df = advice.build_recommendations(
        predictions.build_outlook(History.of(fact_df, RUN_SETTINGS)), LAST_WEEK
    )
    plan_df = advice.build_replenishment_plan(
        recommendations_df, fact_df, make_df(spark, PRODUCTS)
    )
    assert values(plan_df, "sala_id", "order_units") == [(1, None), (2, 39)]


def test_monthly_limits_use_prior_rows_and_round_half_to_even(spark, tmp_path):
    outflows_before_april = [
        [85, 115, 85, 115],
        [1, 2, 3],
        [None] * 4,
        [-9, 1, 1, 1],
        [10] * 7 + [15],
        [30_000_000] * 4,
    ]
    fact_df = weekly(
        spark,
        *[
            series(room_id, [*outflows, 999])
            for room_id, outflows in enumerate(outflows_before_april)
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.derive_limits(fact_df) == (4, 1)
    assert values(warehouse.limits.read().drop("medicamento_id", "mes_referencia")) == [
        (0, 25, 100, 500),
        (2, 10, 0, 0),
        (3, 10, 0, 0),
        (4, 25, Decimal("10.62"), Decimal("53.12")),
    ]


def test_forecasts_are_compared_to_actuals_summed_across_lots(spark):
    forecast_values = {
        "previsao_saidas": Decimal("10.5"),
        "limite_inferior": Decimal(8),
        "limite_superior": Decimal(12),
    }
    forecast_rows = [
        {
            "sala_id": room_id,
            "medicamento_id": 1,
            "data_previsao": LAST_WEEK,
            **forecast_values,
        }
        for room_id in (1, 2, 3, 4)
    ]
    fact_df = weekly(
        spark, series(1, [99, 5]), series(1, [7]), series(2, [7]), series(3, [None])
    )
    comparison_df = evaluation.compare_forecasts_to_actuals(
        make_df(spark, schemas.FORECASTS_SCHEMA, *forecast_rows), fact_df
    )
    assert values(
        comparison_df, "sala_id", "actual", "forecast_error", "within_limits"
    ) == [
        (1, 12, -1.5, True),
        (2, 7, 3.5, False),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_run_fails_without_history(spark, tmp_path):
    with pytest.raises(ValueError, match="no history"):
        ForecastStore(spark, str(tmp_path)).run(
            weekly(spark, series(1, [1] * 9, date(2022, 1, 3))), RUN_SETTINGS
        )


def test_runs_are_append_only_and_publish_includes_all_earlier_recommendations(
    spark, tmp_path
):
    store = ForecastStore(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    fact_df = weekly(
        spark, series(1, [10] * 5 + [40] * 2, ending=LAST_WEEK + timedelta(weeks=2))
    )
    warehouse.rebuild_calendar(fact_df, NOW)
    initial_calendar = values(warehouse.calendar.read())
    assert store.publish(warehouse, NOW) == 0 and not store.fact.exists()

    assert store.run(fact_df, RUN_SETTINGS) == ((12, 0), (1, 0), {"ALTA": 1}, 0)
    assert store.run(fact_df, RUN_SETTINGS) == ((0, 12), (0, 1), {"ALTA": 1}, 0)
    assert store.run(fact_df, replace(RUN_SETTINGS, settling_weeks=11)) == (
        (2, 10),
        (1, 0),
        {"MUY BAIXA": 1},
        0,
    )
    assert values(store.forecasts.read(), "previsao_saidas") == [10] * 12 + [30] * 2
    recommendations = values(
        store.recommendations.read(), "total_previsto_12s", "estoque_recomendado_4s"
    )
    assert recommendations == [(120, 44), (360, 240)]

    assert store.publish(warehouse, NOW) == 14 + 13
    extended_calendar = values(warehouse.calendar.read())
    assert extended_calendar[:7] == initial_calendar and [
        row[0] for row in extended_calendar
    ] == list(range(1, 20))
    assert set(values(store.fact.read(), "tempo_key", "data_previsao")) == {
        row[:2] for row in extended_calendar[5:]
    }


def test_product_weeks_run_monday_to_sunday_and_missing_weeks_are_zero_filled(spark):
    monday_rows = series(1, [2] * 14, date(2026, 3, 16))
    sunday_rows = series(2, [3], date(2026, 3, 22))
    short_history_rows = [
        {**row, "medicamento_id": 2} for row in series(1, [5] * 13, date(2026, 3, 30))
    ]
    totals_df = chain.compute_weekly_totals(
        weekly(spark, monday_rows, sunday_rows, short_history_rows),
        date(2023, 1, 2),
        date(2026, 3, 30),
        1,
    )
    assert [row[2:] for row in values(totals_df)] == [(2, 1)] * 13 + [
        (5, 2),
        (0, 0),
        (0, 0),
        (None, None),
    ]
    assert chain.forecast_products(
        weekly(spark, short_history_rows), RUN_SETTINGS
    ).isEmpty()
