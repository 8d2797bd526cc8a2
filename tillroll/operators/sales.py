"""Sales: invoice items joined to their invoices. Unmatched rows are dropped and duplicates are kept."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when

from tillroll.functions.dates import truncate_to_day, timestamp_ntz_literal
from tillroll.functions.money import line_revenue, money_sum
from tillroll.operators.joins import lookup_join
from tillroll.sources.tables import Tables

# An invoice or customer is a hot key at about `HEAVY_LINES` lines, which corresponds to `_HEAVY_SAMPLE` sampled lines.
HEAVY_LINES, _HEAVY_SAMPLE = 100_000, 50


class HotKeys(NamedTuple):
    invoices: list[str]
    customers: list[int]


def sales_lines(tables: Tables, counted_in: DataFrame | None = None) -> DataFrame:
    """Join items to invoices to add `invoice_date` and `customer_id`. See `lookup_join` for `counted_in`."""
    return lookup_join(
        tables.invoice_items,
        tables.invoices,
        "invoice_no",
        ["id"],
        counted_in=counted_in,
    )


def detect_hot_keys(tables: Tables) -> HotKeys:
    """Find invoices and customers with too many lines for one group. Sample-based, so use only for skew handling."""
    sample = tables.invoice_items.select("invoice_no").sample(
        _HEAVY_SAMPLE / HEAVY_LINES, seed=0
    )
    line_counts = (
        sample.groupBy("invoice_no").count().join(tables.invoices, "invoice_no", "left")
    )
    is_hot = col("count") >= _HEAVY_SAMPLE
    hot_invoices = collect_set(when(is_hot, col("invoice_no"))).alias("invoices")
    hot_key_rows = (
        line_counts.groupBy("customer_id")
        .agg(F.sum("count").alias("count"), hot_invoices)
        .filter(is_hot)
        .collect()
    )
    return HotKeys(
        [invoice for row in hot_key_rows for invoice in row.invoices],
        [row.customer_id for row in hot_key_rows if row.customer_id is not None],
    )


def build_baskets(
    items: DataFrame, amount_cols: Iterable[str], hot_invoices: list[str]
) -> DataFrame:
    """Aggregate items per invoice into distinct `stock_codes`, a `lines` count and the sums of `amount_cols`.

    Invoices in `hot_invoices` are split into one basket per product instead, with `id` as the salt.
    """
    measures = [
        collect_set("stock_code").alias("stock_codes"),
        count("*").alias("lines"),
    ]
    measures += [F.sum(name).alias(name) for name in amount_cols]
    if not hot_invoices:
        # Grouping by the join key alone avoids another shuffle when joining to invoices.
        return items.groupBy("invoice_no").agg(lit(0).alias("id"), *measures)
    salt = when(col("invoice_no").isin(hot_invoices), F.hash("stock_code")).otherwise(0)
    return items.groupBy("invoice_no", salt.alias("id")).agg(*measures)


def invoices_with_country(tables: Tables, how: str = "inner") -> DataFrame:
    """Join invoices to customers to add `country`."""
    return lookup_join(
        tables.invoices, tables.customers, "customer_id", ["invoice_no"], how
    )


def order_totals(tables: Tables, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return totals for each invoice that has lines, optionally also grouped by the item columns in `group_cols`.

    This is the input to most reports. Aggregating before the join avoids a full shuffle of the
    largest table, prevents skew from very large invoices, and lets orders be counted without a
    distinct count.
    """
    totals = tables.invoice_items.groupBy("invoice_no", *group_cols).agg(
        money_sum(line_revenue()).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.sum("unit_price").alias("summed_prices"),
        count("*").alias("lines"),
    )
    if group_cols:
        return lookup_join(
            totals,
            tables.invoices,
            "invoice_no",
            group_cols,
            counted_in=tables.invoice_items,
        )
    return totals.join(tables.invoices, "invoice_no")


def drop_anonymous_sales(df: DataFrame) -> DataFrame:
    """Drop rows with a null `customer_id`."""
    return df.filter(col("customer_id").isNotNull())


def filter_sales_before(tables: Tables, cutoff: date) -> Tables:
    """Return the tables with invoices filtered to those strictly before `cutoff`."""
    return tables.replacing(
        invoices=tables.invoices.filter(
            col("invoice_date") < timestamp_ntz_literal(cutoff)
        )
    )


def day_after_last_invoice(invoices: DataFrame) -> date:
    """Return the day after the latest invoice, for use as the snapshot date of a historical dataset."""
    last_invoice_date = invoices.agg(F.max(truncate_to_day("invoice_date"))).first()[0]
    if last_invoice_date is None:
        raise ValueError("There are no invoices to take a snapshot date from")
    return last_invoice_date + timedelta(days=1)


def trading_years(invoices: DataFrame) -> list[int]:
    """Return the calendar years that have invoices, in ascending order."""
    return sorted(
        year for (year,) in invoices.select(F.year("invoice_date")).distinct().collect()
    )
