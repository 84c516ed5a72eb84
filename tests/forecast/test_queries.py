import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyworks.definitions import load_definition
from tallyworks.forecast import queries
from tallyworks.inventory.columns import SERIES_KEY
from tests.datasets import HOT_SERIES
from tests.support import assert_matches_sql, run_sql, values

QUERY_REFERENCES = {
    queries.demand_predictability: "predictability",
    queries.fallback_forecast: "flat_forecasts",
    queries.forecast_features: "model_features",
    queries.forecast_run_summary: "run_summary",
    queries.monthly_stock_limits: "monthly_limits",
    queries.recursive_linear_forecast: "linear_forecasts",
}


@pytest.mark.parametrize("query", QUERY_REFERENCES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), data_dir, load_definition(QUERY_REFERENCES[query])
    )


def test_models_fit_training_rows_and_beat_mean_baseline_on_holdout(
    spark, data_dir, sample_data
):
    scores_df = queries.forecast_model_scores(spark, data_dir)
    assert_matches_sql(
        scores_df,
        data_dir,
        load_definition("modelled_rows"),
        ignore=["prediction", "mae"],
    )

    scores_pdf = scores_df.toPandas()
    group_keys = [scores_pdf[name] for name in SERIES_KEY]
    model_error = (scores_pdf.saidas - scores_pdf.prediction).abs()
    baseline_error = (
        scores_pdf.saidas
        - scores_pdf.saidas.where(~scores_pdf.is_holdout)
        .groupby(group_keys)
        .transform("mean")
    ).abs()
    # Exclude the dirty dataset's hot series: it is a random third of all rows, which 100 shallow trees cannot fit.
    is_learnable = (data_dir == sample_data) | (
        scores_pdf[SERIES_KEY] != list(HOT_SERIES.values())
    ).any(axis=1)
    assert (
        model_error[~scores_pdf.is_holdout & is_learnable].sum()
        <= 0.3 * baseline_error[~scores_pdf.is_holdout & is_learnable].sum()
    )
    assert (
        model_error[scores_pdf.is_holdout].sum()
        <= baseline_error[scores_pdf.is_holdout].sum()
    )
    assert scores_pdf.mae.tolist() == pytest.approx(
        model_error.where(scores_pdf.is_holdout)
        .groupby(group_keys)
        .transform("mean")
        .tolist()
    )


def test_eligible_series_get_twelve_forecasts_within_bounds_and_consistent_recommendations(
    spark, data_dir
):
    forecasts_df = queries.demand_forecast(spark, data_dir)
    forecast_columns = ["limite_inferior", "previsao_saidas", "limite_superior"]
    assert_matches_sql(
        forecasts_df,
        data_dir,
        load_definition("forecast_dates"),
        ignore=forecast_columns,
    )
    assert all(
        0 <= lower <= predicted <= upper
        for lower, predicted, upper in values(forecasts_df, *forecast_columns)
    )
    assert queries.fallback_forecast(spark, data_dir).exceptAll(forecasts_df).isEmpty()

    totals_df = forecasts_df.groupBy(*SERIES_KEY).agg(
        F.sum("previsao_saidas").alias("all_weeks"),
        F.sum(when(col("semana_numero") <= 4, col("previsao_saidas"))).alias(
            "first_weeks"
        ),
        F.max(col("limite_superior") - col("previsao_saidas")).alias("band"),
    )
    for row in (
        queries.stock_recommendations(spark, data_dir)
        .join(totals_df, SERIES_KEY, "full")
        .collect()
    ):
        expected_stock = (
            row.first_weeks * (100 + row.estoque_adicional_percentual) / 100
        )
        assert abs(row.total_previsto_12s - row.all_weeks) <= Decimal("0.065")
        assert abs(row.media_prevista - row.all_weeks / 12) <= Decimal("0.01")
        assert abs(row.estoque_recomendado_4s - expected_stock) <= Decimal("0.045")
        assert abs(row.erro_medio * Decimal("1.5") - row.band) <= Decimal("0.01")


def test_published_fact_contains_model_forecasts_and_recommendations(spark, tiny_data):
    fact_df = queries.learned_forecast_fact(spark, tiny_data)
    columns = [
        *SERIES_KEY,
        "data_previsao",
        "previsao_saidas",
        "limite_inferior",
        "limite_superior",
        "recomendacao",
    ]
    expected_df = queries.demand_forecast(spark, tiny_data).join(
        queries.demand_predictability(spark, tiny_data), SERIES_KEY
    )
    assert values(fact_df, *columns) == values(expected_df, *columns)

    time_dimension = run_sql(tiny_data, load_definition("time_dimension")).to_pylist()
    assert set(values(fact_df, "tempo_key", "data_previsao")) <= {
        tuple(row.values())[:2] for row in time_dimension
    }


def test_backtest_mae_is_within_tolerance_of_mean_baseline(spark, sample_data):
    backtest_df = queries.forecast_backtest(spark, sample_data)
    assert_matches_sql(
        backtest_df,
        sample_data,
        load_definition("baseline_errors"),
        ignore=["model_mae", "band_coverage"],
    )

    backtest_pdf = backtest_df.toPandas()
    assert (backtest_pdf.model_mae * backtest_pdf.series_count).sum() <= 1.2 * (
        backtest_pdf.baseline_mae * backtest_pdf.series_count
    ).sum()
    assert backtest_pdf.band_coverage.between(0.5, 1).all()


def test_order_quantity_covers_shortfall_against_recommended_stock(spark, data_dir):
    plan_df = queries.replenishment_plan(spark, data_dir)
    model_dependent_columns = ["estoque_recomendado_4s", "order_units", "order_value"]
    assert_matches_sql(
        plan_df,
        data_dir,
        load_definition("stock_on_hand"),
        ignore=model_dependent_columns,
    )

    for row in plan_df.collect():
        assert row.order_units == max(
            0, math.ceil(row.estoque_recomendado_4s - row.saldo_atual)
        )
        assert row.order_value == (
            None if row.preco_unitario is None else row.order_units * row.preco_unitario
        )


def test_product_forecasts_beat_mean_baseline_and_are_deterministic(spark, data_dir):
    forecasts_df = queries.product_demand_forecast(spark, data_dir)
    product_weeks_sql = load_definition("product_weeks")
    assert_matches_sql(
        forecasts_df,
        data_dir,
        f"SELECT * EXCLUDE (actual) FROM ({product_weeks_sql})",
        ignore=["previsao_saidas"],
    )

    actuals_pdf = run_sql(data_dir, product_weeks_sql).to_pandas()[
        ["medicamento_id", "semana_numero", "actual"]
    ]
    merged_pdf = forecasts_df.toPandas().merge(actuals_pdf)
    assert (merged_pdf.previsao_saidas >= 0).all()
    assert (merged_pdf.previsao_saidas - merged_pdf.actual).abs().sum() <= 0.9 * (
        merged_pdf.baseline - merged_pdf.actual
    ).abs().sum()
    assert values(queries.product_demand_forecast(spark, data_dir)) == values(
        forecasts_df
    )
