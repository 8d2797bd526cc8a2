"""Weekly sales time series and forecasting features.

A series covers the whole shop, one product or one country. Sales are aggregated to one row per
series and week before any window function, so window partition size is bounded by the number of weeks.
Weeks without sales have no row, and lags are measured in rows, not calendar weeks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    weekofyear,
    when,
    year,
)

from tillroll.functions.dates import truncate_to_week
from tillroll.functions.money import money_sum
from tillroll.operators.sales import order_totals
from tillroll.operators.sampling import TEST, TRAIN
from tillroll.schemas import MONEY_TYPE
from tillroll.settings import HORIZON
from tillroll.sources.tables import Tables

# Grouping keys that identify a series at each level.
SHOP = ()
PRODUCT = ("stock_code",)
COUNTRY = ("country",)

LAGS = (1, 2, 4, 8)
ROLLING_WINDOWS = (4, 8)
WARMUP_ROWS = max(*LAGS, *ROLLING_WINDOWS)
WARMUP = "warmup"

FORECAST_FEATURES = (
    *(f"revenue_lag_{lag}w" for lag in LAGS),
    *(f"revenue_roll{window_size}" for window_size in ROLLING_WINDOWS),
    "week_num",
    "year",
)


def weekly_sales(tables: Tables, by: Sequence[str] = SHOP) -> DataFrame:
    """Aggregate exact revenue, orders, customers and units per series and week (starting Monday).

    When grouping by country, sales with an unknown country are excluded.
    """
    orders_df = order_totals(tables, [key for key in by if key in PRODUCT])
    customer_weekly_df = orders_df.groupBy(
        *[key for key in by if key not in COUNTRY],
        truncate_to_week("invoice_date").alias("week_start"),
        "customer_id",
    ).agg(
        money_sum("revenue").alias("revenue"),
        count("*").alias("orders"),
        F.sum("units").alias("units"),
    )
    if "country" in by:
        customer_weekly_df = customer_weekly_df.join(
            tables.customers.dropna(), "customer_id"
        )
    return customer_weekly_df.groupBy(*by, "week_start").agg(
        money_sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        count("customer_id").alias("customers"),
        F.sum("units").alias("units_sold"),
    )


def with_forecast_features(
    weekly_df: DataFrame,
    by: Sequence[str] = SHOP,
    lags: Sequence[int] = LAGS,
    window_sizes: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Add lag, rolling mean and calendar features, excluding the current row's revenue to avoid leakage.

    Rolling means are computed exactly, rounded half-up to cents, and null until enough preceding rows exist.
    `week_num` is the ISO week, but `year` is the calendar year.
    """
    series_window = Window.partitionBy(*by).orderBy("week_start")

    def rolling_mean(window_size: int) -> Column:
        rolling_sum = col("_earlier") - F.lag("_earlier", window_size).over(
            series_window
        )
        return F.round(rolling_sum / window_size, 2).cast("double")

    prior_running_total = F.sum("revenue").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    features = {
        **{
            f"revenue_lag_{lag}w": F.lag("revenue", lag).over(series_window)
            for lag in lags
        },
        **{
            f"revenue_roll{window_size}": rolling_mean(window_size)
            for window_size in window_sizes
        },
        "week_num": weekofyear("week_start"),
        "year": year("week_start"),
    }
    return (
        weekly_df.withColumn(
            "_earlier", coalesce(prior_running_total, lit(0)).cast(MONEY_TYPE)
        )
        .withColumn("revenue", col("revenue").cast("double"))
        .withColumns(features)
        .drop("_earlier")
    )


def weekly_features(tables: Tables, by: Sequence[str] = SHOP) -> DataFrame:
    """Return weekly sales with forecast features for the whole shop, or grouped by `PRODUCT` or `COUNTRY`."""
    return with_forecast_features(weekly_sales(tables, by), by)


def with_holdout(
    series_df: DataFrame, by: Sequence[str] = SHOP, horizon: int = HORIZON
) -> DataFrame:
    """Add a `split` column: warm-up while features are incomplete, test for the last `horizon` rows, otherwise train."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("week_start"))
    series_length = count("*").over(Window.partitionBy(*by))
    split = (
        when(row_number <= WARMUP_ROWS, WARMUP)
        .when(row_number > series_length - horizon, TEST)
        .otherwise(TRAIN)
    )
    return series_df.withColumn("split", split)


def backtest_rows(
    series_df: DataFrame, by: Sequence[str] = SHOP, horizon: int = HORIZON
) -> DataFrame:
    """Return the train and test rows of every series that is long enough to have both."""
    has_train_rows = bool_or(col("split") == TRAIN).over(Window.partitionBy(*by))
    split_df = with_holdout(series_df, by, horizon).withColumn(
        "_usable", has_train_rows
    )
    return split_df.filter(col("_usable") & (col("split") != WARMUP)).drop("_usable")


def recent_weeks(weekly_df: DataFrame, n: int = HORIZON) -> DataFrame:
    """Return the shop's latest `n` trading weeks, flagging the earliest as the start of the backtest holdout."""
    latest_df = weekly_df.orderBy(desc("week_start")).limit(n)
    return latest_df.select(
        "week_start",
        col("revenue").cast(MONEY_TYPE),
        "orders",
        "customers",
        (F.row_number().over(Window.orderBy("week_start")) == 1).alias("is_split_week"),
    )
