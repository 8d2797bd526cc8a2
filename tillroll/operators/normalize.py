"""Normalize sales lines into the four tables, and denormalize the tables back into lines.

The builders take lines that are valid for storage and `order`, the columns that uniquely order
lines in the extract. Conflicting customer, product or invoice values resolve to the first line's.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from tillroll.functions.money import line_revenue, money_sum
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import number_rows
from tillroll.operators.sales import invoices_with_country, sales_lines
from tillroll.operators.sizing import fits_broadcast
from tillroll.sources.scratch import stage_as_parquet
from tillroll.sources.tables import Tables

# Each parent table's primary key, followed by the columns taken from the first line for that key.
PARENT_COLUMNS = {
    "customers": ("customer_id", "country"),
    "products": ("stock_code", "description"),
    "invoices": ("invoice_no", "invoice_date", "customer_id"),
}
ITEM_COLUMNS = ("invoice_no", "stock_code", "quantity", "unit_price")


def first_lines(lines: DataFrame, table: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate lines by a parent table's key, keeping the first line's values and `order` columns.

    Uses an aggregate rather than a window: partial aggregation keeps one line per key in each
    task, so even a key on a third of all lines does not skew the shuffle.
    """
    key, *value_cols = PARENT_COLUMNS[table]
    first_line = F.min(struct(*order, *value_cols)).alias("first")
    return lines.groupBy(key).agg(first_line).select(key, "first.*")


def build_parent_table(lines: DataFrame, table: str, order: Sequence[str]) -> DataFrame:
    """Build the customers, products or invoices table."""
    return first_lines(lines, table, order).drop(*order)


def build_items(lines: DataFrame, order: Sequence[str], first_id: int = 1) -> DataFrame:
    """Build one item per line, including duplicates, with consecutive ids in extract order."""
    items = number_rows(lines.select(*order, *ITEM_COLUMNS), order, "id", first_id).rows
    return items.select("id", *ITEM_COLUMNS)


def build_orders(lines: DataFrame, order: Sequence[str]) -> DataFrame:
    """Build invoices with their `revenue` in a single aggregation, without building the items."""
    key, *value_cols = PARENT_COLUMNS["invoices"]
    first_line = F.min(struct(*order, *value_cols)).alias("first")
    totals = lines.groupBy(key).agg(
        first_line, money_sum(line_revenue()).alias("revenue")
    )
    return totals.select(key, "first.*", "revenue").drop(*order)


def build_sales_tables(lines: DataFrame, order: Sequence[str]) -> Tables:
    """Build an extract's invoices and items, for analysis only: item ids are non-sequential hashes for partitioning."""
    lines = stage_as_parquet(
        lines.select(*order, *ITEM_COLUMNS, "invoice_date", "customer_id")
    )
    items = lines.select(xxhash64(*order).alias("id"), *ITEM_COLUMNS)
    return Tables.of(
        invoices=build_parent_table(lines, "invoices", order), invoice_items=items
    )


def filter_new_keys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Anti-join `incoming` against `stored` on the first column of `stored`. Incoming keys must be unique."""
    join_key = stored.columns[0]
    return incoming.join(stored.select(join_key), join_key, "left_anti")


def drop_resent_lines(
    lines: DataFrame, invoices: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Drop lines whose invoice is already stored. The result is cheap to read repeatedly.

    There are usually few resent invoices, so finding their keys first lets a broadcast join avoid shuffling the lines.
    """
    if invoices.isEmpty():
        return lines
    resent_keys = stage_as_parquet(
        invoices.select("invoice_no").join(
            lines.select("invoice_no").distinct(), "invoice_no", "left_semi"
        )
    )
    new_lines = lookup_join(lines, resent_keys, "invoice_no", order, "left_anti")
    return new_lines if fits_broadcast(resent_keys) else stage_as_parquet(new_lines)


def build_rows_to_append(
    lines: DataFrame, stored: Tables, order: Sequence[str]
) -> Tables:
    """Build the rows to append to each table from lines of new invoices. Item ids continue from the stored maximum."""
    max_id = stored.invoice_items.agg(F.max("id")).first()[0] or 0
    return Tables.of(
        customers=filter_new_keys(
            build_parent_table(lines, "customers", order), stored.customers
        ),
        products=filter_new_keys(
            build_parent_table(lines, "products", order), stored.products
        ),
        invoices=build_parent_table(lines, "invoices", order),
        invoice_items=build_items(lines, order, max_id + 1),
    )


def flatten_transactions(tables: Tables, split_hot_keys: bool = True) -> DataFrame:
    """Inner join each item to its invoice, customer and product, and add its revenue.

    Customers are joined to invoices rather than to the larger items table, and products are joined
    last so that long descriptions are never shuffled with the lines. Disabling `split_hot_keys`
    returns the same rows without sampling, but leaves skew handling to adaptive query execution.
    """
    if split_hot_keys:
        lines = sales_lines(tables.replacing(invoices=invoices_with_country(tables)))
        lines = lookup_join(
            lines,
            tables.products,
            "stock_code",
            ["id"],
            counted_in=tables.invoice_items,
        )
    else:
        headers = tables.invoices.join(tables.customers, "customer_id")
        lines = tables.invoice_items.join(headers, "invoice_no").join(
            tables.products, "stock_code"
        )
    return lines.select(
        "id",
        "invoice_no",
        "invoice_date",
        "customer_id",
        "country",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
        line_revenue().alias("revenue"),
    )
