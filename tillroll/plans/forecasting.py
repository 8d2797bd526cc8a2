"""Backtest the forecasting models and forecast future weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models import forecast
from tillroll.models.boosting import BoostedTrees, Boosting
from tillroll.models.forecast import FORECAST_BOOSTING
from tillroll.models.seasonal import fit_seasonal, seasonal_forecast
from tillroll.operators.sampling import TEST, TRAIN, filter_split
from tillroll.operators.weekly import SHOP, backtest_rows
from tillroll.plans.outputs import Outputs
from tillroll.settings import HORIZON
from tillroll.sources.publishing import publish
from tillroll.sources.scratch import materialize

SEASONAL_MODEL = "seasonal_forecast"
BOOSTED_MODEL = "boosted_forecast"
OUTLOOK_MODEL = "outlook"


def series_output_name(name: str, by: Sequence[str]) -> str:
    """Append the grouping keys to an output name to avoid collisions, e.g. `outlook_by_stock_code`."""
    return "_by_".join([name, *by])


def backtest_forecasters(
    series_df: DataFrame,
    outputs: Outputs,
    by: Sequence[str] = SHOP,
    boosting: Boosting = FORECAST_BOOSTING,
    horizon: int = HORIZON,
) -> DataFrame:
    """Fit and save the seasonal and boosted models, holding out the last `horizon` weeks for evaluation.

    Returns the train and test rows with both forecasts. Also publishes the error metrics, the best
    model and the boosted model's feature importance.
    """
    spark = outputs.spark
    topic = series_output_name("forecast", by)
    split_df = materialize(backtest_rows(series_df, by, horizon))
    seasonal_models_df = publish(
        fit_seasonal(filter_split(split_df, TRAIN), by),
        outputs.model_folder(series_output_name(SEASONAL_MODEL, by)),
    )
    boosted_model = fit_and_save_boosted(split_df, outputs, by, boosting)
    forecasts_df = outputs.report(
        topic,
        "backtest",
        forecast.backtest(split_df, seasonal_models_df, boosted_model, by, horizon),
    )
    outputs.report_all(
        topic,
        {
            "errors": forecast.backtest_errors(forecasts_df, by, horizon),
            "feature_importance": forecast.feature_importance(spark, boosted_model),
        },
    )
    return forecasts_df


def forecast_one_step(
    series_df: DataFrame,
    outputs: Outputs,
    by: Sequence[str],
    boosting: Boosting = FORECAST_BOOSTING,
) -> DataFrame:
    """Fit and save one boosted model across all series, and return the test rows with a `forecast` column."""
    split_df = materialize(backtest_rows(series_df, by))
    return fit_and_save_boosted(split_df, outputs, by, boosting).predict(
        filter_split(split_df, TEST), "forecast"
    )


def forecast_ahead(
    weekly_df: DataFrame,
    outputs: Outputs,
    by: Sequence[str] = SHOP,
    horizon: int = HORIZON,
) -> DataFrame:
    """Fit and save a seasonal model on the full history of each series, and publish forecasts for the same future weeks."""
    models_df = publish(
        fit_seasonal(weekly_df, by),
        outputs.model_folder(series_output_name(OUTLOOK_MODEL, by)),
    )
    last_week = models_df.agg(F.max("last_week")).first()[0]
    return outputs.report(
        series_output_name("forecast", by),
        "outlook",
        seasonal_forecast(models_df, last_week, horizon),
    )


def fit_and_save_boosted(
    split_df: DataFrame,
    outputs: Outputs,
    by: Sequence[str] = SHOP,
    boosting: Boosting = FORECAST_BOOSTING,
) -> BoostedTrees:
    model = forecast.fit_boosted(split_df, by, boosting)
    forecast.save_boosted(
        outputs.spark,
        model,
        outputs.model_folder(series_output_name(BOOSTED_MODEL, by)),
    )
    return model
