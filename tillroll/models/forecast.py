"""Gradient-boosted revenue forecasting, with a backtest against the seasonal model.

The forecast horizons differ: the seasonal model predicts the whole hold-out period at once, while
the boosted model uses each week's actual lag values and so forecasts only one step ahead.
"""

from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from tillroll.functions.labels import lookup
from tillroll.models.boosting import BoostedTrees, Boosting
from tillroll.models.seasonal import seasonal_forecast
from tillroll.operators.forecast_metrics import forecast_errors
from tillroll.operators.sampling import TEST, TRAIN, filter_split
from tillroll.operators.shaping import create_local_dataframe, union_all
from tillroll.operators.weekly import FORECAST_FEATURES, SHOP
from tillroll.settings import HORIZON
from tillroll.sources.publishing import get_current_version, new_version

# Series differ in scale by orders of magnitude; more bins let a single model distinguish the large ones.
FORECAST_BOOSTING = Boosting(trees=200, depth=4, bins=256)

# Forecast column for each model. Ties go to the model listed last.
FORECASTS = {"seasonal": "seasonal_forecast", "boosted": "boosted_forecast"}


def fit_boosted(
    df: DataFrame, by: Sequence[str] = SHOP, boosting: Boosting = FORECAST_BOOSTING
) -> BoostedTrees:
    """Fit a single revenue model on the training rows of all series."""
    key_cols = [*by, "week_start"]
    return BoostedTrees.fit(
        GBTRegressor,
        filter_split(df, TRAIN),
        key_cols,
        FORECAST_FEATURES,
        "revenue",
        boosting,
    )


def save_boosted(spark: SparkSession, trees: BoostedTrees, model_dir: str) -> None:
    with new_version(spark, model_dir) as path:
        trees.save(spark, path)


def load_boosted(spark: SparkSession, model_dir: str) -> BoostedTrees:
    return BoostedTrees.load(spark, get_current_version(spark, model_dir))


def backtest(
    df: DataFrame,
    seasonal_models: DataFrame,
    boosted_model: BoostedTrees,
    by: Sequence[str] = SHOP,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return the weekly training and test rows, with both models' forecasts on the test rows.

    Test rows may skip calendar weeks, so they are joined to seasonal forecasts by position.
    """
    step = row_number().over(Window.partitionBy(*by).orderBy("week_start"))
    seasonal_df = seasonal_forecast(seasonal_models, horizon=horizon).select(
        *by, "step", col("forecast").alias(FORECASTS["seasonal"])
    )
    boosted_df = boosted_model.predict(
        filter_split(df, TEST).withColumn("step", step), FORECASTS["boosted"]
    )
    combined_df = union_all(
        [filter_split(df, TRAIN), boosted_df.join(seasonal_df, [*by, "step"])]
    )
    return combined_df.select(
        *by, "week_start", "split", "revenue", *FORECASTS.values()
    )


def backtest_errors(
    forecasts: DataFrame, by: Sequence[str] = SHOP, horizon: int = HORIZON
) -> DataFrame:
    """Return each model's error metrics, forecast horizon and winner flag for a `backtest` result."""
    steps_ahead = lookup(col("model"), {"seasonal": horizon, "boosted": 1})
    return forecast_errors(filter_split(forecasts, TEST), FORECASTS, by).select(
        *by, "model", steps_ahead.alias("steps_ahead"), "mape", "rmse", "is_winner"
    )


def feature_importance(spark: SparkSession, trees: BoostedTrees) -> DataFrame:
    """Return each feature's normalised gain-based importance and its rank."""
    importances = (
        trees.model.featureImportances.toArray().tolist() if trees.model else []
    )
    ranked = sorted(
        zip(trees.features, importances), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, rank int"
    )
