"""Queries that load CSV extracts and raw transactions into the four normalised tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, normalize
from tillroll.plans.loading import load_lines, reconcile
from tillroll.plans.outputs import Outputs
from tillroll.schemas import LINE_ORDER
from tillroll.sources import extracts
from tillroll.sources.scratch import materialize, new_scratch_path
from tillroll.sources.tables import read_table, read_tables, get_table_path


def read_storable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines that satisfy the table constraints. Shared by the `build_*` queries."""
    return cleaning.get_storable_lines(clean_transactions(spark, data_dir))


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record of the archived CSV extracts as text, with its file name and record number."""
    return extracts.read_extract_archive(read_table(spark, data_dir, "extract_files"))


def load_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived extracts to a landing directory, load them into empty tables and verify the load."""
    landing_dir = new_scratch_path(spark, "deliveries")
    file_names_df = extracts.restore_archive(
        read_table(spark, data_dir, "extract_files"), landing_dir
    )
    records_df = extracts.with_archived_names(
        extracts.read_extract_folder(spark, landing_dir), file_names_df
    )
    return load_lines(
        records_df, extracts.EXTRACT_ORDER, Outputs.scratch(spark, "load")
    ).summary()


FLAGGED_LINES_SQL = r"""
WITH present AS (
    SELECT line_id, nullif(nullif(nullif(nullif(nullif(
        COLUMNS(* EXCLUDE line_id), ''), 'NA'), 'N/A'), 'NULL'), 'NaN')
    FROM raw_transactions),
numerals AS (
    SELECT * EXCLUDE (quantity, price, customer_id),
        try_cast(regexp_extract(COLUMNS(['quantity', 'price', 'customer_id']),
            '^ *([+-]?(\d{1,14}(\.\d*)?|\.\d+)) *$', 1) AS DECIMAL(38, 20))
    FROM present),
timed AS (
    SELECT *, CASE WHEN strftime(try_cast(invoicedate AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = invoicedate
        AND invoicedate >= '0001' THEN try_cast(invoicedate AS TIMESTAMP) END AS invoice_date
    FROM numerals)
SELECT *, CASE
    WHEN customer_id IS NULL THEN 'missing_customer'
    WHEN invoice LIKE 'C%' THEN 'cancelled'
    WHEN (quantity > 0 AND price > 0) IS NOT TRUE THEN 'bad_amount'
    WHEN invoice_date IS NULL THEN 'bad_date'
    ELSE 'clean' END AS outcome
FROM timed
"""

CLEAN_TRANSACTIONS_SQL = rf"""
SELECT line_id, invoice AS invoice_no, stockcode AS stock_code,
    coalesce(regexp_replace(description, padding, '', 'g'), 'Unknown') AS description,
    quantity::DECIMAL(20, 6) AS quantity, invoice_date, price::DECIMAL(20, 6) AS unit_price,
    trunc(customer_id)::BIGINT AS customer_id, regexp_replace(country, padding, '', 'g') AS country
FROM (SELECT *, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$' AS padding FROM ({FLAGGED_LINES_SQL}))
WHERE outcome = 'clean'
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into typed sales lines, dropping anonymous, cancelled and malformed ones."""
    return cleaning.clean_lines(read_table(spark, data_dir, "raw_transactions"))


CLEANING_FUNNEL_SQL = f"""
SELECT step_no, stage,
    (SELECT count(*) FROM ({FLAGGED_LINES_SQL}) WHERE stage IN ('raw', outcome)) AS row_count
FROM (VALUES (1, 'raw'), (2, 'missing_customer'), (3, 'cancelled'), (4, 'bad_amount'),
    (5, 'bad_date'), (6, 'clean')) stages(step_no, stage)
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines dropped by each cleaning rule and the lines that remain."""
    return cleaning.cleaning_funnel(
        cleaning.parse_and_flag_lines(read_table(spark, data_dir, "raw_transactions"))
    )


SCHEMA_VIOLATIONS_SQL = f"""
SELECT line_id, rule
FROM (UNPIVOT (
    SELECT line_id,
        invoice_no IS NULL AS invoice_no_missing, stock_code IS NULL AS stock_code_missing,
        length(invoice_no) > 20 AS invoice_no_long, length(stock_code) > 20 AS stock_code_long,
        length(description) > 255 AS description_long, length(country) > 100 AS country_long,
        round(quantity) > 2147483647 AS quantity_range,
        round(unit_price, 2) > 99999999.99 AS price_range
    FROM ({CLEAN_TRANSACTIONS_SQL})
) ON COLUMNS(* EXCLUDE line_id) INTO NAME rule VALUE broken)
WHERE broken
"""


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine cleaned lines that violate the table constraints and return the rules each one fails."""
    violations_df = cleaning.schema_violations(clean_transactions(spark, data_dir))
    return (
        Outputs.scratch(spark, "validate")
        .report("load", "quarantine", violations_df)
        .select("line_id", "rule")
    )


STORABLE_LINES_SQL = f"""
SELECT * REPLACE (try_cast(round(quantity) AS INTEGER) AS quantity,
    try_cast(round(unit_price, 2) AS DECIMAL(10, 2)) AS unit_price)
FROM ({CLEAN_TRANSACTIONS_SQL}) ANTI JOIN ({SCHEMA_VIOLATIONS_SQL}) USING (line_id)
"""

BUILD_CUSTOMERS_SQL = f"""
SELECT DISTINCT ON (customer_id) customer_id, country FROM ({STORABLE_LINES_SQL}) ORDER BY line_id
"""


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customers table, taking the country from each customer's first extract line."""
    return normalize.build_parent_table(
        read_storable_lines(spark, data_dir), "customers", LINE_ORDER
    )


BUILD_PRODUCTS_SQL = f"""
SELECT DISTINCT ON (stock_code) stock_code, description FROM ({STORABLE_LINES_SQL}) ORDER BY line_id
"""


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the products table, taking the description from each stock code's first extract line."""
    return normalize.build_parent_table(
        read_storable_lines(spark, data_dir), "products", LINE_ORDER
    )


BUILD_INVOICES_SQL = f"""
SELECT DISTINCT ON (invoice_no) invoice_no, invoice_date, customer_id
FROM ({STORABLE_LINES_SQL}) ORDER BY line_id
"""


def build_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invoices table, taking the timestamp and customer from each invoice's first extract line."""
    return normalize.build_parent_table(
        read_storable_lines(spark, data_dir), "invoices", LINE_ORDER
    )


BUILD_INVOICE_ITEMS_SQL = f"""
SELECT row_number() OVER (ORDER BY line_id) AS id, invoice_no, stock_code, quantity, unit_price
FROM ({STORABLE_LINES_SQL})
"""


def build_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invoice items table, rounded to whole units and cents, with IDs from 1 in extract order."""
    lines_df = read_storable_lines(spark, data_dir).select(
        *LINE_ORDER, *normalize.ITEM_COLUMNS
    )
    return normalize.build_items(materialize(lines_df), LINE_ORDER)


MERGE_NEW_EXTRACT_SQL = f"""
WITH incoming AS (FROM ({STORABLE_LINES_SQL}) ANTI JOIN invoices USING (invoice_no)),
counts(table_name, rows_before, rows_added) AS (VALUES
    ('customers', (SELECT count(*) FROM customers),
        (SELECT count(DISTINCT customer_id) FROM incoming ANTI JOIN customers USING (customer_id))),
    ('products', (SELECT count(*) FROM products),
        (SELECT count(DISTINCT stock_code) FROM incoming ANTI JOIN products USING (stock_code))),
    ('invoices', (SELECT count(*) FROM invoices), (SELECT count(DISTINCT invoice_no) FROM incoming)),
    ('invoice_items', (SELECT count(*) FROM invoice_items), (SELECT count(*) FROM incoming)))
SELECT *, rows_before + rows_added AS rows_after,
    CASE WHEN table_name = 'invoice_items' THEN (
        SELECT sum(quantity::DECIMAL(20) * unit_price)::DECIMAL(31, 2)
        FROM (FROM invoice_items UNION ALL BY NAME FROM incoming)) END AS revenue_after
FROM counts
"""


def merge_new_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw lines into a copy of the stored tables and count the rows added to each table."""
    outputs = Outputs.scratch(spark, "merge")
    outputs.warehouse.append(read_tables(spark, data_dir))
    return load_lines(
        read_table(spark, data_dir, "raw_transactions"), LINE_ORDER, outputs
    ).changes()


RESENT_INVOICES_SQL = f"""
WITH headers AS (
    SELECT invoice_no, sent.invoice_date <> invoices.invoice_date
        OR sent.customer_id IS DISTINCT FROM invoices.customer_id AS header_differs
    FROM ({BUILD_INVOICES_SQL}) sent JOIN invoices USING (invoice_no)),
copies AS (
    SELECT * EXCLUDE (id), quantity::DECIMAL(20) * unit_price AS amount,
        row_number() OVER (PARTITION BY is_resent, invoice_no, stock_code, quantity, unit_price) AS copy_no
    FROM (SELECT *, true AS is_resent FROM ({BUILD_INVOICE_ITEMS_SQL}) UNION ALL SELECT *, false FROM invoice_items)),
paired AS (
    SELECT invoice_no, sent.amount AS sent, kept.amount AS kept
    FROM (FROM copies WHERE is_resent) sent
    FULL JOIN (FROM copies WHERE NOT is_resent) kept USING (invoice_no, stock_code, quantity, unit_price, copy_no))
SELECT invoice_no, count(sent) AS resent_lines, count(kept) AS stored_lines,
    coalesce(sum(sent), 0)::DECIMAL(31, 2) AS resent_revenue, coalesce(sum(kept), 0)::DECIMAL(31, 2) AS stored_revenue,
    count(*) - count(kept) AS extra_lines, count(*) - count(sent) AS missing_lines, header_differs,
    CASE WHEN header_differs OR extra_lines > 0 THEN 'conflict' WHEN missing_lines > 0 THEN 'partial'
        ELSE 'identical' END AS status
FROM headers JOIN paired USING (invoice_no) GROUP BY invoice_no, header_differs
"""


def reconcile_resent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile resent invoices, which a merge skips, against their stored versions."""
    source = extracts.RawSource(get_table_path(data_dir, "raw_transactions"), "parquet")
    return reconcile(
        source, read_tables(spark, data_dir), Outputs.scratch(spark, "reconcile")
    )
