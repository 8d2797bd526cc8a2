"""Tests for the forecasting models, using a slow reference optimiser, synthetic signals and holdout weeks."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import SMALL_FORECAST_BOOSTING, assert_same_rows, query_duckdb
from tillroll.models import forecast
from tillroll.models.seasonal import fit_seasonal, seasonal_forecast
from tillroll.operators import weekly
from tillroll.operators.forecast_metrics import forecast_errors
from tillroll.operators.shaping import create_local_dataframe
from tillroll.plans.forecasting import (
    BOOSTED_MODEL,
    SEASONAL_MODEL,
    backtest_forecasters,
)
from tillroll.queries import forecasts
from tillroll.sources.publishing import read_published
from tillroll.sources.tables import read_tables

FIRST_MONDAY = date(2009, 11, 30)


def reference_forecast(
    weeks: np.ndarray, revenue: np.ndarray, future_weeks: np.ndarray
) -> np.ndarray:
    """Forecast from the posterior mode of the published model formulation, fitted by expectation-maximisation."""
    if len(weeks) < 60 or np.ptp(revenue) == 0:
        return np.full(len(future_weeks), max(revenue.mean(), 0))
    n = len(weeks)
    span = weeks[-1] - weeks[0]
    y_scale = np.abs(revenue).max()
    changepoints = weeks[[round(j * (int(0.8 * n) - 1) / 25) for j in range(1, 26)]]

    def build_design_matrix(t: np.ndarray) -> np.ndarray:
        fourier_terms = [
            trig_fn(2 * np.pi * k * t * 7 / 365.25)
            for k in range(1, 11)
            for trig_fn in (np.sin, np.cos)
        ]
        hinge_terms = [
            np.maximum(t - changepoint, 0) / span for changepoint in changepoints
        ]
        return np.column_stack(
            [np.ones(len(t)), (t - weeks[0]) / span, *fourier_terms, *hinge_terms]
        )

    x = build_design_matrix(weeks)
    y = revenue / y_scale
    weights = np.ones(47)
    variance = 1e-4
    for _ in range(3_000):
        prior_variances = np.concatenate(
            [[25] * 2, [100] * 20, 0.1 * np.abs(weights[22:]) + 1e-12]
        )
        weights = np.linalg.solve(
            x.T @ x + np.diag(variance / prior_variances), x.T @ y
        )
        variance = (np.sqrt(n * n + 16 * ((y - x @ weights) ** 2).sum()) - n) / 8
    return np.maximum(build_design_matrix(future_weeks) @ weights * y_scale, 0)


def week_numbers(week_starts: pd.Series) -> np.ndarray:
    return (
        (pd.to_datetime(week_starts) - pd.Timestamp(FIRST_MONDAY)).dt.days // 7
    ).to_numpy()


def assert_matches_posterior_mode(
    predicted, history_pdf: pd.DataFrame, after: int | None = None
) -> None:
    history_pdf = history_pdf.sort_values("week_start")
    weeks = week_numbers(history_pdf.week_start)
    expected = reference_forecast(
        weeks, history_pdf.revenue.to_numpy(), (after or weeks[-1]) + np.arange(1, 9)
    )
    np.testing.assert_allclose(
        predicted, expected, atol=0.002 * history_pdf.revenue.abs().max()
    )


def mape(actual: pd.Series, predicted) -> float:
    return 100 * ((actual - predicted).abs() / actual.abs().clip(lower=2**-52)).mean()


def test_seasonal_fit_reports_non_convergence_at_max_steps(spark):
    revenue = np.random.default_rng(0).uniform(50, 60, 80) + np.abs(np.arange(80) - 30)
    rows = [
        (FIRST_MONDAY + timedelta(weeks=week), amount)
        for week, amount in enumerate(revenue)
    ]
    series_df = create_local_dataframe(spark, rows, "week_start date, revenue double")
    assert fit_seasonal(series_df).first().converged
    assert not fit_seasonal(series_df, max_steps=1).first().converged


def test_seasonal_forecast_recovers_synthetic_signals_or_falls_back_to_mean(spark):
    signals = {
        "line": (lambda week: 100 + 2 * week, 70),
        "wave": (
            lambda week: 500 + week + 100 * np.sin(week * 14 * np.pi / 365.25),
            150,
        ),
        "bend": (lambda week: 300 + 5 * week - 7 * max(week - 57, 0), 150),
        "falling": (lambda week: 720 - 10 * week, 70),
        "constant": (lambda week: 42, 80),
        "refunds": (lambda week: -5, 3),
    }
    rows = [
        (name, FIRST_MONDAY + timedelta(weeks=week), float(signal(week)))
        for name, (signal, length) in signals.items()
        for week in range(length)
        if week != 30
    ]
    models_df = fit_seasonal(
        create_local_dataframe(
            spark, rows, "name string, week_start date, revenue double"
        ),
        ["name"],
    )
    predictions = seasonal_forecast(models_df).collect()
    assert len(predictions) == 8 * len(signals)
    for row in predictions:
        signal, length = signals[row.name]
        assert row.week_start == FIRST_MONDAY + timedelta(weeks=length - 1 + row.step)
        assert row.method == (
            "mean" if row.name in ("constant", "refunds") else "seasonal"
        )
        assert row.forecast == pytest.approx(
            max(signal(length - 1 + row.step), 0), abs=2
        )


def test_revenue_outlook_matches_posterior_mode(spark, medium_shop):
    forecast_pdf = (
        forecasts.revenue_outlook(spark, medium_shop).orderBy("step").toPandas()
    )
    assert_matches_posterior_mode(
        forecast_pdf.forecast, query_duckdb(medium_shop, forecasts.WEEKLY_FEATURES_SQL)
    )


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_product_revenue_outlook_matches_posterior_mode(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    series_pdf = query_duckdb(data_dir, forecasts.PRODUCT_WEEKLY_FEATURES_SQL)
    product_forecasts = (
        forecasts.product_revenue_outlook(spark, data_dir)
        .orderBy("week_start")
        .toPandas()
        .groupby("stock_code")
    )
    for stock_code, history_pdf in series_pdf.groupby("stock_code"):
        forecast_pdf = product_forecasts.get_group(stock_code)
        assert set(forecast_pdf.history_weeks) == {len(history_pdf)}
        assert_matches_posterior_mode(
            forecast_pdf.forecast,
            history_pdf,
            after=week_numbers(series_pdf.week_start).max(),
        )


def test_revenue_backtest_outperforms_mean_baseline(spark, medium_shop, full_fits):
    backtest_pdf = (
        full_fits["revenue_forecast_backtest"].result().orderBy("week_start").toPandas()
    )
    train_pdf = backtest_pdf[:-8]
    test_pdf = backtest_pdf[-8:]
    assert (
        len(backtest_pdf)
        == len(query_duckdb(medium_shop, forecasts.WEEKLY_FEATURES_SQL)) - 8
    )
    assert set(train_pdf.split) == {"train"} and train_pdf.filter(
        like="forecast"
    ).isna().all(axis=None)
    assert_matches_posterior_mode(test_pdf.seasonal_forecast, train_pdf)

    errors = {
        model: mape(test_pdf.revenue, test_pdf[column])
        for model, column in forecast.FORECASTS.items()
    }
    assert max(errors.values()) < mape(test_pdf.revenue, train_pdf.revenue.mean())
    assert_same_rows(
        forecasts.forecast_errors(spark, medium_shop).select(
            "model", "mape", "is_winner"
        ),
        [
            (model, error, error == min(errors.values()))
            for model, error in errors.items()
        ],
    )
    importance_pdf = (
        forecasts.forecast_importance(spark, medium_shop).orderBy("rank").toPandas()
    )
    assert set(importance_pdf.feature) == set(weekly.FORECAST_FEATURES)
    assert (
        importance_pdf.importance.is_monotonic_decreasing
        and importance_pdf.importance.sum() == pytest.approx(1)
    )


def test_product_model_outperforms_naive_baseline_for_most_products(
    medium_shop, full_fits
):
    test_pdf = full_fits["product_boosted_forecast"].result().toPandas()
    sse_pdf = (
        test_pdf[["forecast", "revenue_lag_1w"]]
        .sub(test_pdf.revenue, axis=0)
        .pow(2)
        .groupby(test_pdf.stock_code)
        .sum()
    )
    series_pdf = query_duckdb(medium_shop, forecasts.PRODUCT_WEEKLY_FEATURES_SQL)
    assert (
        len(test_pdf) == 8 * series_pdf.query("split == 'train'").stock_code.nunique()
    )
    assert (sse_pdf.forecast < sse_pdf.revenue_lag_1w).mean() > 0.6


def test_country_backtest_selects_model_with_lower_mape(awkward_shop, full_fits):
    test_pdf = (
        full_fits["country_forecast_backtest"].result().orderBy("week_start").toPandas()
    )
    train_pdf = query_duckdb(awkward_shop, forecasts.COUNTRY_WEEKLY_FEATURES_SQL).query(
        "split == 'train'"
    )
    assert set(test_pdf.country) == set(train_pdf.country) != set()
    for country, group in test_pdf.groupby("country"):
        assert_matches_posterior_mode(
            group.seasonal_forecast, train_pdf[train_pdf.country == country]
        )
        seasonal_wins = mape(group.revenue, group.seasonal_forecast) < mape(
            group.revenue, group.boosted_forecast
        )
        assert set(group.winner) == {"seasonal" if seasonal_wins else "boosted"}


def test_saved_models_reproduce_predictions_without_holdout_leakage(
    spark, small_shop, outputs
):
    series_df = weekly.with_holdout(
        weekly.weekly_features(read_tables(spark, small_shop))
    )
    baseline_df = backtest_forecasters(
        series_df.drop("split"), outputs, boosting=SMALL_FORECAST_BOOSTING
    )
    seasonal_model = read_published(spark, outputs.model_folder(SEASONAL_MODEL))
    boosted_model = forecast.load_boosted(spark, outputs.model_folder(BOOSTED_MODEL))
    assert_same_rows(
        forecast.backtest(
            weekly.backtest_rows(series_df), seasonal_model, boosted_model
        ),
        baseline_df,
    )

    perturbed_df = series_df.withColumn(
        "revenue", expr("if(split = 'test', revenue * 9, revenue)")
    ).drop("split")
    refitted_df = backtest_forecasters(
        perturbed_df, outputs, boosting=SMALL_FORECAST_BOOSTING
    )
    assert_same_rows(refitted_df.drop("revenue"), baseline_df.drop("revenue"))


def test_forecast_errors_computes_metrics_and_selects_last_model_on_tie(spark):
    predictions_df = create_local_dataframe(
        spark, [(100.0, 110.0), (200.0, 180.0)], "revenue double, guess double"
    )
    assert_same_rows(
        forecast_errors(predictions_df, {"first": "guess", "last": "guess"}),
        [(2, "first", 10.0, 250**0.5, False), (2, "last", 10.0, 250**0.5, True)],
    )


@pytest.mark.parametrize(("weeks", "rows"), [(16, 0), (17, 9)])
def test_backtest_requires_at_least_one_training_row(spark, weeks, rows):
    sales = [
        (FIRST_MONDAY + timedelta(weeks=2 * week), Decimal(week))
        for week in range(weeks)
    ]
    series_df = weekly.with_forecast_features(
        create_local_dataframe(spark, sales, "week_start date, revenue decimal(31,2)")
    )
    assert weekly.backtest_rows(series_df).count() == rows


@pytest.mark.parametrize(
    "query",
    [
        forecasts.revenue_outlook,
        forecasts.product_revenue_outlook,
        forecasts.revenue_forecast_backtest,
        forecasts.forecast_errors,
        forecasts.forecast_importance,
        forecasts.product_boosted_forecast,
        forecasts.country_forecast_backtest,
    ],
)
def test_empty_input_returns_no_forecasts(spark, empty_shop, query):
    assert query(spark, empty_shop).collect() == []
