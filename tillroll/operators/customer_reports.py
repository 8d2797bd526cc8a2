"""Customer reports: churn, RFM distributions, rule-based segments and cluster tiers."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, least, lit

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.functions.labels import (
    ACTIVE,
    CHURN_THRESHOLD,
    CHURNED,
    SCORECARD_ACTIONS,
    TIERS,
    lookup,
)
from tillroll.functions.money import clipped_log1p, money_sum, percent
from tillroll.operators.histogram import histogram
from tillroll.operators.ranking import number_rows
from tillroll.operators.rfm import RFM, avg_order_value, customer_rfm, with_rfm_scores
from tillroll.operators.sampling import random_order
from tillroll.operators.shaping import create_local_dataframe
from tillroll.schemas import MONEY_TYPE
from tillroll.session import run_concurrently
from tillroll.settings import SEED

WIN_BACK_TIER = "At Risk"


def overview_kpis(customers: DataFrame) -> DataFrame:
    """Compute the headline KPIs. Average order value is the mean over customers, not revenue divided by orders."""
    return customers.agg(
        money_sum(col("monetary").cast(MONEY_TYPE)).alias("total_revenue"),
        count("*").alias("total_customers"),
        (avg("churned") * 100).alias("churn_rate_pct"),
        avg(avg_order_value()).alias("avg_order_value"),
    )


def churn_summary(customers: DataFrame) -> DataFrame:
    """Return the count and share of churned and active customers, always as two rows."""
    counts = customers.agg(
        count("*").alias("everyone"),
        count_if(col("churned") == 1).alias(CHURNED),
        count_if(col("churned") == 0).alias(ACTIVE),
    )
    return counts.unpivot("everyone", [CHURNED, ACTIVE], "status", "customers").select(
        "status",
        "customers",
        percent(col("customers"), col("everyone")).alias("share_pct"),
    )


def rfm_histograms(
    customers: DataFrame, bins: int = 50, spend_cap: int = 5_000
) -> DataFrame:
    """Compute a histogram of each RFM metric, clipping spend at `spend_cap`."""
    metrics = customers.select(*[col(name).cast(MONEY_TYPE) for name in RFM])
    capped_df = metrics.withColumn("monetary", least("monetary", lit(spend_cap)))
    return histogram(
        capped_df.unpivot([], list(RFM), "metric", "value"), "value", ["metric"], bins
    )


def _with_share_pct(sizes: DataFrame) -> DataFrame:
    """Add `share_pct` to a small DataFrame with one row per segment."""
    total_customers = F.sum("customers").over(Window.partitionBy())
    return sizes.withColumn("share_pct", percent(col("customers"), total_customers))


def segment_distribution(scored_df: DataFrame) -> DataFrame:
    """Return the size and share of each rule-based segment, largest first."""
    sizes = scored_df.groupBy("segment").agg(count("*").alias("customers"))
    return _with_share_pct(sizes).orderBy(desc("customers"), "segment")


def segment_migration(orders: DataFrame, since: date, snapshot: date) -> DataFrame:
    """Count rule-based segment transitions between two snapshots and sum the revenue in between.

    Quintiles are computed per snapshot. Customers missing from the earlier one get `from_segment` `New`.
    """
    earlier_orders = orders.filter(col("invoice_date") < timestamp_ntz_literal(since))
    snapshots = [customer_rfm(earlier_orders, since), customer_rfm(orders, snapshot)]
    previous_df, current_df = run_concurrently(
        orders.sparkSession, [partial(with_rfm_scores, rfm) for rfm in snapshots]
    )
    previous_df = previous_df.selectExpr(
        "customer_id", "segment AS from_segment", "monetary AS spent_before"
    )
    return (
        current_df.join(previous_df, "customer_id", "left")
        .fillna({"from_segment": "New", "spent_before": 0})
        .groupBy("from_segment", col("segment").alias("to_segment"))
        .agg(
            count("*").alias("customers"),
            money_sum(col("monetary") - col("spent_before")).alias("revenue_since"),
        )
    )


def _include_all_tiers(tier_stats: DataFrame) -> DataFrame:
    """Return one row per tier with its `rank`, including empty tiers."""
    tiers = create_local_dataframe(
        tier_stats.sparkSession,
        enumerate(TIERS, start=1),
        "rank int, cluster_name string",
    )
    return tiers.join(tier_stats, "cluster_name", "left")


def segment_profile(clustered_df: DataFrame) -> DataFrame:
    """Return the size, mean RFM metrics and churn rate of each non-empty tier."""
    mean_cols = {
        "avg_recency": "recency",
        "avg_freq": "frequency",
        "avg_monetary": "monetary",
        "churn_rate": "churned",
    }
    return clustered_df.groupBy("cluster_name").agg(
        count("*").alias("customers"),
        *[F.round(avg(column), 2).alias(name) for name, column in mean_cols.items()],
    )


def segment_scorecard(
    clustered_df: DataFrame, actions: Mapping[str, str] = SCORECARD_ACTIONS
) -> DataFrame:
    """Return each tier's recommended action, size, share and churn percentage, best tier first."""
    tier_stats = clustered_df.groupBy("cluster_name").agg(
        count("*").alias("customers"), (avg("churned") * 100).alias("churn_pct")
    )
    return (
        _with_share_pct(_include_all_tiers(tier_stats).fillna(0, "customers"))
        .withColumn("action", lookup(col("cluster_name"), actions))
        .select("rank", "cluster_name", "action", "customers", "share_pct", "churn_pct")
        .orderBy("rank")
    )


def segment_rfm_means(clustered_df: DataFrame, long: bool = True) -> DataFrame:
    """Return mean RFM metrics with one row per tier and metric, or one row per tier if `long=False`."""
    means = clustered_df.groupBy("cluster_name").agg(
        *[F.round(avg(name), 1).alias(name) for name in RFM]
    )
    wide_df = _include_all_tiers(means).orderBy("rank").drop("rank")
    return (
        wide_df.unpivot("cluster_name", list(RFM), "metric", "mean_value")
        if long
        else wide_df
    )


def segment_sample(
    clustered_df: DataFrame, n: int = 2_000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible simple random sample for plotting recency against spend."""
    sample_df = clustered_df.orderBy(
        *random_order("customer_id", seed, "sample")
    ).limit(n)
    return sample_df.select(
        "customer_id",
        "recency",
        "monetary",
        clipped_log1p("monetary").alias("log_monetary"),
        "cluster_name",
    )


def win_back_list(
    scored_df: DataFrame, customers: DataFrame, tier: str = WIN_BACK_TIER
) -> DataFrame:
    """Return the tier's customers who are predicted to churn, with `priority` 1 for the highest probability.

    `scored_df` must contain both `cluster_name` and `churn_probability`.
    """
    churners = scored_df.filter(
        (col("cluster_name") == tier) & (col("churn_probability") >= CHURN_THRESHOLD)
    )
    audience = churners.join(customers, "customer_id", "left").select(
        "customer_id", "country", "recency", "monetary", "churn_probability"
    )
    sort_order = [desc("churn_probability"), desc("monetary"), "customer_id"]
    return number_rows(audience, sort_order, "priority").rows
