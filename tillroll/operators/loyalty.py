"""Customer loyalty metrics: repeat orders, cohort retention and churn over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    get,
    lag,
    last_day,
    lead,
    least,
    lit,
    months_between,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from tillroll.functions.dates import truncate_to_day, month_label, truncate_to_month
from tillroll.functions.money import percent
from tillroll.operators.histogram import histogram
from tillroll.operators.sales import drop_anonymous_sales
from tillroll.settings import CHURN_DAYS


def _orders_per_customer(invoices: DataFrame) -> DataFrame:
    return (
        drop_anonymous_sales(invoices)
        .groupBy("customer_id")
        .agg(count("*").alias("total_orders"))
    )


def order_frequency_distribution(invoices: DataFrame) -> DataFrame:
    """Count customers by their number of invoices."""
    grouped = _orders_per_customer(invoices).groupBy("total_orders")
    return grouped.agg(count("*").alias("num_customers")).orderBy("total_orders")


def order_count_histogram(invoices: DataFrame, bins: int = 50) -> DataFrame:
    values = _orders_per_customer(invoices).unpivot(
        [], "total_orders", "metric", "value"
    )
    return histogram(values, "value", ["metric"], bins).drop("metric")


def one_time_buyer_share(invoices: DataFrame) -> DataFrame:
    customer_count = count("*")
    one_time_count = count_if(col("total_orders") == 1)
    return _orders_per_customer(invoices).agg(
        customer_count.alias("customers"),
        one_time_count.alias("one_time_buyers"),
        percent(one_time_count, customer_count).alias("one_time_pct"),
    )


def _active_months(invoices: DataFrame) -> DataFrame:
    """Return one row per customer and active month, with their first month as `cohort_month`.

    Deduplicating first limits each window partition to one row per calendar month, regardless of invoice count.
    """
    months = drop_anonymous_sales(invoices).select(
        "customer_id", truncate_to_month("invoice_date").alias("month")
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    return months.distinct().withColumn("cohort_month", first_month)


def new_vs_returning(invoices: DataFrame) -> DataFrame:
    """Count new and returning customers per month. A customer is new throughout their first month."""
    is_new = col("month") == col("cohort_month")
    return (
        _active_months(invoices)
        .groupBy("month")
        .agg(
            count_if(is_new).alias("new_customers"),
            count_if(~is_new).alias("returning_customers"),
        )
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def cohort_retention(invoices: DataFrame, periods: int = 4) -> DataFrame:
    """Return retention per cohort, where `m<k>` counts customers active k calendar months after their first."""
    month_offset = months_between("month", "cohort_month")
    return (
        _active_months(invoices)
        .groupBy("cohort_month")
        .agg(*[count_if(month_offset == k).alias(f"m{k}") for k in range(periods)])
        .withColumn("cohort_month", month_label("cohort_month"))
        .orderBy("cohort_month")
    )


def find_inactivity_gaps(purchase_days: Column, churn_days: int = CHURN_DAYS) -> Column:
    """Find gaps of at least `churn_days` in a customer's sorted, distinct purchase dates.

    The gap after the last purchase is always included, with a null `returned_date`.
    """
    gaps = transform(
        purchase_days,
        lambda day, i: struct(
            day.alias("last_purchase_date"),
            date_add(day, churn_days).alias("alert_date"),
            get(purchase_days, i + 1).alias("returned_date"),
        ),
    )
    return F.filter(
        gaps,
        lambda gap: gap["returned_date"].isNull()
        | (gap["returned_date"] >= gap["alert_date"]),
    )


def monthly_churn(
    orders: DataFrame, today: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute the churn rate, new churn and win-backs as of the first of each month up to `today`.

    To avoid cross joining customers with snapshots, each customer contributes only their state
    transitions (acquired, churned, reactivated). Running sums give the totals at each snapshot.
    """
    transitions = _churn_movements(orders, churn_days)
    date_window = Window.orderBy("moved_on")
    last_snapshot = lit(today.replace(day=1))
    forward_fill_end = least(
        add_months(lead("moved_on").over(date_window), -1), last_snapshot
    )
    running_totals = transitions.filter(col("moved_on") <= last_snapshot).select(
        "*",
        F.sum("appeared").over(date_window).alias("customers"),
        F.sum(col("lost") - col("returned")).over(date_window).alias("churned"),
        (row_number().over(date_window) == 1).alias("is_first"),
        sequence("moved_on", forward_fill_end, expr("INTERVAL 1 MONTH")).alias(
            "snapshots"
        ),
    )
    has_transitions = (col("snapshot_date") == col("moved_on")) & ~col("is_first")
    return running_totals.withColumn("snapshot_date", explode("snapshots")).select(
        "snapshot_date",
        "customers",
        "churned",
        percent(col("churned"), col("customers")).alias("churn_pct"),
        when(has_transitions, col("lost")).otherwise(0).alias("newly_churned"),
        when(has_transitions, col("returned")).otherwise(0).alias("won_back"),
    )


def _churn_movements(orders: DataFrame, churn_days: int) -> DataFrame:
    """Count new (`appeared`), churned (`lost`) and reactivated (`returned`) customers per month start (`moved_on`)."""

    def next_snapshot(day: Column) -> Column:
        return date_add(last_day(day), 1)

    last_purchase = F.max(truncate_to_day("invoice_date"))
    customer_months = (
        drop_anonymous_sales(orders)
        .groupBy(
            "customer_id",
            next_snapshot(truncate_to_day("invoice_date")).alias("seen_on"),
        )
        .agg(next_snapshot(date_add(last_purchase, churn_days - 1)).alias("lapses_on"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("seen_on")
    seen_on = col("seen_on")
    lapses_on = col("lapses_on")
    prev_lapses_on = lag("lapses_on").over(customer_window)
    next_seen_on = lead("seen_on").over(customer_window)
    was_churned = coalesce(prev_lapses_on < seen_on, lit(False))
    stays_churned = was_churned & (lapses_on == seen_on)
    will_churn = coalesce(lapses_on < next_seen_on, lit(True))
    transition_dates = customer_months.select(
        when(prev_lapses_on.isNull(), seen_on).alias("appeared"),
        when(will_churn & ~stays_churned, lapses_on).alias("lost"),
        when(was_churned & ~stays_churned, seen_on).alias("returned"),
    )
    return (
        transition_dates.unpivot([], transition_dates.columns, "move", "moved_on")
        .groupBy("moved_on")
        .agg(
            *[
                count_if(col("move") == transition).alias(transition)
                for transition in transition_dates.columns
            ]
        )
    )
