"""Forecast error metrics and model selection."""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from tillroll.operators.sampling import TEST, filter_split
from tillroll.settings import HORIZON

# Features that also serve as naive forecasts, simplest first.
BASELINES = ("revenue_lag_1w", "revenue_roll4", "revenue_roll8")


def forecast_errors(
    test_df: DataFrame,
    forecast_cols: Mapping[str, str],
    group_cols: Sequence[str] = (),
    tie: float = 0.0,
) -> DataFrame:
    """Compute `weeks`, `mape` in percent, `rmse` and `is_winner` per series and `model`.

    `forecast_cols` maps each model to its column. The lowest MAPE wins. Errors within the relative
    tolerance `tie` of the minimum count as tied, and ties go to the model listed last. Weeks with
    zero revenue are not skipped; their error is divided by the machine epsilon.
    """
    actual = col("revenue")

    def build_error_metrics(model: str) -> Column:
        residual = actual - col(forecast_cols[model])
        relative_error = F.abs(residual) / greatest(
            F.abs(actual), lit(sys.float_info.epsilon)
        )
        return struct(
            lit(model).alias("model"),
            (avg(relative_error) * 100).alias("mape"),
            sqrt(avg(residual * residual)).alias("rmse"),
        )

    model_errors = (
        test_df.groupBy(*group_cols)
        .agg(
            count("*").alias("weeks"),
            array(*map(build_error_metrics, forecast_cols)).alias("models"),
        )
        .filter("weeks > 0")
        .select(*group_cols, "weeks", posexplode("models").alias("listed", "errors"))
        .select(*group_cols, "weeks", "listed", "errors.*")
    )
    series_window = Window.partitionBy(*group_cols)
    is_best = col("mape") <= F.min("mape").over(series_window) * (1 + tie)
    return (
        model_errors.withColumn("best", when(is_best, col("listed")))
        .withColumn("is_winner", col("listed") == F.max("best").over(series_window))
        .drop("listed", "best")
    )


def baseline_errors(
    series: DataFrame, group_cols: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Compute the errors of the `BASELINES` on every series with a full holdout, as a benchmark for models."""
    errors = forecast_errors(
        filter_split(series, TEST),
        {name: name for name in BASELINES},
        group_cols,
        tie=1e-9,
    )
    return errors.filter(col("weeks") == horizon).drop("weeks")
