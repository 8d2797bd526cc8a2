"""Customer features: recency, frequency and monetary value (RFM), behaviour ratios, scores and the churn label.

The snapshot date does not filter sales, so recency is negative for a customer who bought later.
For point-in-time features, pass the tables through `filter_sales_before` first.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
    percentile_approx,
    size,
    struct,
    when,
)

from tillroll.functions.dates import (
    days_until,
    timestamp_ntz_literal,
    whole_days_between,
)
from tillroll.functions.labels import rule_segment
from tillroll.functions.money import (
    split_cents_product,
    in_cents,
    rounded_money_mean,
    combine_cents_parts,
    money_sum,
    round_half_even,
)
from tillroll.operators.ranking import compute_quantile_boundaries
from tillroll.operators.sales import (
    build_baskets,
    detect_hot_keys,
    filter_sales_before,
    order_totals,
    sales_lines,
    drop_anonymous_sales,
)
from tillroll.settings import CHURN_DAYS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

RFM = ("recency", "frequency", "monetary")
QUINTILES = 5


def churn_label(recency: Column, churn_days: int) -> Column:
    return (recency >= churn_days).cast("int")


def customer_totals(orders: DataFrame, **measures: Column) -> DataFrame:
    """Return each customer's first and last purchase time, order count and exact spend.

    `measures` adds further aggregates or overrides these four by name.
    """
    default_measures = {
        "first_purchase_at": F.min("invoice_date"),
        "last_purchase_at": F.max("invoice_date"),
        "frequency": count("*"),
        "monetary": money_sum("revenue"),
    }
    agg_exprs = [
        measure.alias(name) for name, measure in (default_measures | measures).items()
    ]
    return drop_anonymous_sales(orders).groupBy("customer_id").agg(*agg_exprs)


def combine_totals(totals: DataFrame) -> DataFrame:
    """Merge `customer_totals` from disjoint sets of sales into one row per customer."""
    return totals.groupBy("customer_id").agg(
        F.min("first_purchase_at").alias("first_purchase_at"),
        F.max("last_purchase_at").alias("last_purchase_at"),
        F.sum("frequency").alias("frequency"),
        money_sum("monetary").alias("monetary"),
    )


def customer_rfm(
    orders: DataFrame, snapshot: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute `recency`, `frequency`, exact `monetary` and `churned` from order totals alone."""
    recency = days_until(snapshot, "last_purchase_at")
    return customer_totals(orders).select(
        "customer_id",
        recency.alias("recency"),
        "frequency",
        "monetary",
        churn_label(recency, churn_days).alias("churned"),
    )


def rfm_base(orders: DataFrame, snapshot: date) -> DataFrame:
    """Return the RFM measures with the column names used in the business report."""
    return (
        customer_rfm(orders, snapshot)
        .drop("churned")
        .withColumnRenamed("recency", "recency_days")
    )


def avg_order_value() -> Column:
    return round_half_even(col("monetary").cast("double") / col("frequency"), 2)


def customer_behaviour(
    tables: Tables, snapshot: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute recency, the eight behaviour features and the churn label for each customer with purchases."""
    behaviour = _derive_behaviour_features(
        _aggregate_lines_by_customer(tables, {"ever": lit(True)}).select(
            "customer_id", "ever.*"
        ),
        snapshot,
    )
    return behaviour.withColumn("churned", churn_label(col("recency"), churn_days))


def _aggregate_lines_by_customer(
    tables: Tables, periods: Mapping[str, Column]
) -> DataFrame:
    """Return one row per customer, with a struct of totals for each named line predicate in `periods`.

    Lines are pre-aggregated into baskets, so the join and aggregation process about one row per
    order, and each customer's distinct orders and products are counted in the same step.
    """
    price_cents = in_cents(col("unit_price"))
    invoice_date = col("invoice_date")
    items = tables.invoice_items
    amount_parts = (
        *split_cents_product(price_cents, col("quantity")),
        *split_cents_product(price_cents, lit(1)),
    )
    amounts = dict(
        zip(("spent_billions", "spent", "price_billions", "prices"), amount_parts)
    )
    hot_keys = detect_hot_keys(tables)
    basket_tables = tables.replacing(
        invoice_items=build_baskets(
            items.withColumns(amounts), amounts, hot_keys.invoices
        )
    )
    baskets = drop_anonymous_sales(
        sales_lines(
            basket_tables,
            counted_in=items.filter(col("invoice_no").isin(hot_keys.invoices)),
        )
    )

    subtotals, totals = [], []
    for period, in_period in periods.items():
        is_period_order = col("is_order") & in_period
        measures = {
            name: F.sum(when(is_period_order, col(name)))
            for name in (*amounts, "lines")
        }
        measures |= {
            "first": F.min(when(is_period_order, invoice_date)),
            "last": F.max(when(is_period_order, invoice_date)),
        }
        measures["orders"] = size(collect_set(when(is_period_order, col("invoice_no"))))
        measures["products"] = size(
            array_distinct(flatten(collect_set(when(in_period, col("stock_codes")))))
        )
        subtotals += [
            measure.alias(f"{period}_{name}") for name, measure in measures.items()
        ]
        subtotal_cols = {name: col(f"{period}_{name}") for name in measures}
        period_totals = struct(
            F.min(subtotal_cols["first"]).alias("first_purchase_at"),
            F.max(subtotal_cols["last"]).alias("last_purchase_at"),
            F.sum(subtotal_cols["orders"]).alias("frequency"),
            F.sum(subtotal_cols["products"]).alias("unique_products"),
            F.sum(subtotal_cols["lines"]).alias("lines"),
            combine_cents_parts(
                F.sum(subtotal_cols["spent_billions"]), F.sum(subtotal_cols["spent"])
            )
            .cast("double")
            .alias("monetary"),
            combine_cents_parts(
                F.sum(subtotal_cols["price_billions"]), F.sum(subtotal_cols["prices"])
            ).alias("summed_prices"),
        )
        totals.append(period_totals.alias(period))

    # The join distributes a customer's orders across all tasks, so map-side aggregation would not reduce the shuffle.
    salted = _salt_skewed_customers(baskets, hot_keys.customers).repartition(
        "customer_id", "piece"
    )
    return (
        salted.groupBy("customer_id", "piece")
        .agg(*subtotals)
        .groupBy("customer_id")
        .agg(*totals)
    )


def _salt_skewed_customers(baskets: DataFrame, hot_customers: list[int]) -> DataFrame:
    """Add the salt column `piece`, so that each of a customer's orders and products has exactly one salt value.

    Most customers get a single salt value. A hot customer's basket is exploded into one order row
    and one row per product, which are distributed across all tasks. Rows not marked `is_order`
    contribute only to the product count.
    """
    is_hot = col("customer_id").isin(hot_customers)
    stock_codes = col("stock_codes")
    stock_code = col("stock_code")
    codes_to_explode = when(is_hot, stock_codes).otherwise(array())
    return baskets.withColumn(
        "stock_code", explode(array_append(codes_to_explode, lit(None).cast("string")))
    ).withColumns(
        {
            "is_order": stock_code.isNull(),
            "piece": when(stock_code.isNotNull(), F.hash(stock_code))
            .when(is_hot, F.hash("invoice_no"))
            .otherwise(0),
            "stock_codes": when(~is_hot, stock_codes).when(
                stock_code.isNotNull(), array(stock_code)
            ),
        }
    )


def _derive_behaviour_features(
    totals: DataFrame, snapshot: date, *extra_cols: Column
) -> DataFrame:
    lifespan = whole_days_between("first_purchase_at", "last_purchase_at")
    return totals.select(
        "customer_id",
        days_until(snapshot, "last_purchase_at").alias("recency"),
        "frequency",
        "monetary",
        "unique_products",
        rounded_money_mean(col("summed_prices"), col("lines"))
        .cast("double")
        .alias("avg_unit_price"),
        lifespan.alias("lifespan_days"),
        avg_order_value().alias("avg_order_value"),
        round_half_even(col("frequency") / (lifespan + 1), 4).alias("purchase_rate"),
        round_half_even(col("monetary") / col("unique_products"), 2).alias(
            "revenue_per_product"
        ),
        *extra_cols,
    )


def with_rfm_scores(customers: DataFrame) -> DataFrame:
    """Add exact quintile scores, their sum and the rule-based `segment`.

    Recency is scored by value, so equal values share a score. Frequency and spend are scored by
    rank, with ties broken by customer id, so their five buckets are equally sized. Only the twelve
    quintile boundaries are collected after the sort, and scoring against them is a projection.
    """
    customers = materialize(customers)
    boundaries = compute_quantile_boundaries(customers, RFM, "customer_id", QUINTILES)

    def build_rank_conditions(measure: str) -> list[Column]:
        measure_col = col(measure).cast("double")
        return [
            (measure_col > value)
            | ((measure_col == value) & (col("customer_id") > customer_id))
            for value, customer_id in boundaries[measure]
        ]

    above_boundary = {
        "recency": [col("recency") > value for value, _ in boundaries["recency"]],
        "frequency": build_rank_conditions("frequency"),
        "monetary": build_rank_conditions("monetary"),
    }
    return _with_quintile_scores(customers, above_boundary).withColumn(
        "segment", rule_segment(col("rfm_score"))
    )


def with_approx_rfm_scores(customers: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Add quintile scores from approximate percentiles, with no sort and relative rank error of at most 1 / accuracy.

    Equal values always share a score, so some scores may be unused.
    """
    customers = materialize(customers)
    probabilities = [bucket / QUINTILES for bucket in range(1, QUINTILES)]
    values = {measure: col(measure).cast("double") for measure in RFM}
    percentile_exprs = [
        percentile_approx(value, probabilities, accuracy).alias(name)
        for name, value in values.items()
    ]
    boundaries = customers.agg(*percentile_exprs).first()
    above_boundary = {
        name: [value > boundary for boundary in boundaries[name] or []]
        for name, value in values.items()
    }
    return _with_quintile_scores(customers, above_boundary)


def _with_quintile_scores(
    customers: DataFrame, above_boundary: Mapping[str, Sequence[Column]]
) -> DataFrame:
    bucket_indices = {
        name: sum((condition.cast("int") for condition in conditions), lit(0))
        for name, conditions in above_boundary.items()
    }
    scores = {
        "r_score": QUINTILES - bucket_indices["recency"],
        "f_score": 1 + bucket_indices["frequency"],
        "m_score": 1 + bucket_indices["monetary"],
    }
    return customers.withColumns(scores).withColumn(
        "rfm_score", expr(" + ".join(scores))
    )


def customer_features(
    tables: Tables, snapshot: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build the sixteen-column feature table for the churn and segmentation models."""
    scored = with_rfm_scores(customer_behaviour(tables, snapshot, churn_days))
    return scored.select(
        *[name for name in scored.columns if name != "churned"], "churned"
    )


def build_labelled_snapshot(
    tables: Tables, cutoff: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute behaviour features before `cutoff`, with `churned` set if no order follows within `churn_days`.

    The default label uses the same time window as the features, causing target leakage that
    inflates model metrics. Here the feature and label windows do not overlap.
    """
    return build_labelled_snapshots(tables, [cutoff], churn_days)[0]


def build_labelled_snapshots(
    tables: Tables, cutoffs: Sequence[date], churn_days: int = CHURN_DAYS
) -> list[DataFrame]:
    """Return the `build_labelled_snapshot` result for each cutoff, using a single pass over the lines."""
    invoice_date = col("invoice_date")
    label_horizon = timedelta(days=churn_days)
    periods = {}
    for index, cutoff in enumerate(cutoffs):
        periods[f"before{index}"] = invoice_date < timestamp_ntz_literal(cutoff)
        periods[f"after{index}"] = (invoice_date >= timestamp_ntz_literal(cutoff)) & (
            invoice_date < timestamp_ntz_literal(cutoff + label_horizon)
        )
    order_counts = {
        name: col(name)["frequency"] for name in periods if name.startswith("after")
    }
    totals = materialize(
        _aggregate_lines_by_customer(
            filter_sales_before(tables, max(cutoffs) + label_horizon), periods
        ).withColumns(order_counts)
    )

    def build_snapshot(index: int, cutoff: date) -> DataFrame:
        buyers = totals.select(
            "customer_id", f"before{index}.*", f"after{index}"
        ).filter(col("frequency") > 0)
        return _derive_behaviour_features(
            buyers, cutoff, (col(f"after{index}") == 0).cast("int").alias("churned")
        )

    return [build_snapshot(index, cutoff) for index, cutoff in enumerate(cutoffs)]
