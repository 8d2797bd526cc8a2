"""Weekly time series and revenue forecasts at shop, product and country level."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import forecast
from tillroll.models.boosting import BoostedTrees
from tillroll.models.seasonal import fit_seasonal
from tillroll.operators import weekly
from tillroll.operators.forecast_metrics import baseline_errors
from tillroll.operators.sampling import TEST, TRAIN, filter_split
from tillroll.operators.weekly import COUNTRY, PRODUCT
from tillroll.plans import forecasting as jobs
from tillroll.plans.features import export_weekly_features
from tillroll.plans.outputs import Outputs
from tillroll.queries.business import SALES_SQL
from tillroll.queries.saved_models import has_model, get_model_outputs
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_tables


def _build_series_sql(sales_sql: str, key_col: str) -> str:
    def build_rolling_mean_sql(window_size: int) -> str:
        frame = f"OVER (history ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
        return f"if(count(*) {frame} = {window_size}, round(sum(cents) {frame} / {window_size}) / 100, NULL)"

    return f"""
    SELECT {key_col}, week_start, cents / 100 AS revenue, orders, customers, units_sold,
        lag(cents, 1) OVER history / 100 AS revenue_lag_1w, lag(cents, 2) OVER history / 100 AS revenue_lag_2w,
        lag(cents, 4) OVER history / 100 AS revenue_lag_4w, lag(cents, 8) OVER history / 100 AS revenue_lag_8w,
        {build_rolling_mean_sql(4)} AS revenue_roll4, {build_rolling_mean_sql(8)} AS revenue_roll8,
        weekofyear(week_start)::INT AS week_num, year(week_start)::INT AS year,
        CASE WHEN row_number() OVER history <= 8 THEN 'warmup'
            WHEN lead(week_start, 8) OVER history IS NULL THEN 'test' ELSE 'train' END AS split
    FROM (
        SELECT {key_col}, week_start, (sum(amount) * 100)::HUGEINT AS cents, count(DISTINCT invoice_no) AS orders,
            count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units_sold
        FROM ({sales_sql}) GROUP BY ALL)
    WINDOW history AS (PARTITION BY {key_col} ORDER BY week_start)
    """


SHOP_SERIES_SQL = _build_series_sql(f"SELECT *, 1 AS shop FROM ({SALES_SQL})", "shop")

WEEKLY_FEATURES_SQL = f"SELECT * EXCLUDE (shop, split) FROM ({SHOP_SERIES_SQL})"


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop-level weekly sales with lag, rolling mean and calendar features."""
    return export_weekly_features(
        read_tables(spark, data_dir), Outputs.scratch(spark, "features")
    )


RECENT_WEEKS_SQL = f"""
SELECT *, week_start = min(week_start) OVER () AS is_split_week
FROM (SELECT week_start, sum(amount)::DECIMAL(31, 2) AS revenue, count(DISTINCT invoice_no) AS orders,
        count(DISTINCT customer_id) AS customers
    FROM ({SALES_SQL}) GROUP BY ALL ORDER BY week_start DESC LIMIT 8)
"""


def recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and customer count for the latest eight trading weeks."""
    return weekly.recent_weeks(weekly.weekly_sales(read_tables(spark, data_dir)))


PRODUCT_WEEKLY_FEATURES_SQL = _build_series_sql(SALES_SQL, "stock_code")


def product_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly forecast features per product and label the holdout split."""
    return weekly.with_holdout(
        weekly.weekly_features(read_tables(spark, data_dir), PRODUCT), PRODUCT
    )


COUNTRY_WEEKLY_FEATURES_SQL = _build_series_sql(
    f"{SALES_SQL} JOIN customers USING (customer_id) WHERE country IS NOT NULL",
    "country",
)


def country_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly forecast features per non-null country and label the holdout split."""
    return weekly.with_holdout(
        weekly.weekly_features(read_tables(spark, data_dir), COUNTRY), COUNTRY
    )


BEST_BASELINE_FORECASTER_SQL = f"""
WITH errors AS (
    SELECT stock_code, model, 100 * avg(abs(revenue - forecast) / greatest(abs(revenue), pow(2, -52))) AS mape,
        sqrt(avg(pow(revenue - forecast, 2))) AS rmse
    FROM (UNPIVOT (FROM ({PRODUCT_WEEKLY_FEATURES_SQL}) WHERE split = 'test')
        ON revenue_lag_1w, revenue_roll4, revenue_roll8 INTO NAME model VALUE forecast)
    GROUP BY ALL HAVING count(*) = 8)
SELECT * EXCLUDE lowest,
    model = max(model) FILTER (mape <= lowest * (1 + 1e-9)) OVER (PARTITION BY stock_code) AS is_winner
FROM (SELECT *, min(mape) OVER (PARTITION BY stock_code) AS lowest FROM errors)
"""


def best_baseline_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the one-week lag and rolling means as baseline forecasts for each product."""
    return baseline_errors(product_weekly_features(spark, data_dir), PRODUCT)


def revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast shop-level revenue for the next eight weeks from trend and yearly seasonality."""
    weekly_df = weekly.weekly_sales(read_tables(spark, data_dir))
    return jobs.forecast_ahead(weekly_df, Outputs.scratch(spark, "outlook")).select(
        "week_start", "step", "forecast"
    )


def product_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for the next eight weeks with one seasonal model per product."""
    weekly_df = weekly.weekly_sales(read_tables(spark, data_dir), PRODUCT)
    forecasts_df = jobs.forecast_ahead(
        weekly_df, Outputs.scratch(spark, "outlook"), PRODUCT
    )
    return forecasts_df.select(
        "stock_code", "week_start", "history_weeks", "method", "forecast"
    )


def _load_shop_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Outputs]:
    series_df = materialize(weekly.weekly_features(read_tables(spark, data_dir)))
    return series_df, get_model_outputs(series_df, "forecast")


def _load_or_fit_boosted(series_df: DataFrame, outputs: Outputs) -> BoostedTrees:
    if not has_model(outputs, jobs.BOOSTED_MODEL):
        jobs.fit_and_save_boosted(weekly.backtest_rows(series_df), outputs)
    return forecast.load_boosted(
        outputs.spark, outputs.model_folder(jobs.BOOSTED_MODEL)
    )


def revenue_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the seasonal and boosted models, and backtest both on the last eight weeks."""
    series_df, outputs = _load_shop_series(spark, data_dir)
    outputs.export("weekly_features", series_df)
    return jobs.backtest_forecasters(outputs.read_export("weekly_features"), outputs)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error metrics for the seasonal and boosted models and flag the better one."""
    series_df, outputs = _load_shop_series(spark, data_dir)
    backtest_df = weekly.backtest_rows(series_df)
    seasonal = fit_seasonal(filter_split(backtest_df, TRAIN))
    boosted = _load_or_fit_boosted(series_df, outputs)
    return forecast.backtest_errors(forecast.backtest(backtest_df, seasonal, boosted))


def forecast_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's feature importances for the lags, rolling means and calendar fields."""
    return forecast.feature_importance(
        spark, _load_or_fit_boosted(*_load_shop_series(spark, data_dir))
    )


def product_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's holdout weeks one step ahead with a single global model."""
    series_df = weekly.weekly_features(read_tables(spark, data_dir), PRODUCT)
    forecasts_df = jobs.forecast_one_step(
        series_df, Outputs.scratch(spark, "forecast"), PRODUCT
    )
    return forecasts_df.select(
        "stock_code", "week_start", "revenue", "revenue_lag_1w", "forecast"
    )


def country_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both models on each country's last eight weeks and report the better model per country."""
    series_df = weekly.weekly_features(read_tables(spark, data_dir), COUNTRY)
    forecasts_df = jobs.backtest_forecasters(
        series_df, Outputs.scratch(spark, "forecast"), COUNTRY
    )
    winners_df = (
        forecast.backtest_errors(forecasts_df, COUNTRY)
        .filter("is_winner")
        .selectExpr("country", "model AS winner")
    )
    return filter_split(forecasts_df, TEST).drop("split").join(winners_df, "country")
