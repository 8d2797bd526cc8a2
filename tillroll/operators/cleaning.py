"""Parse and validate raw text lines into typed sales lines that match the storage schema.

Cleaning uses only projections and filters, so it needs no shuffle and works on streams as well.
Columns other than the extract's fields, such as a line's position, pass through unchanged.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillroll.functions import parsing
from tillroll.operators.shaping import (
    with_pushdown_barrier,
    combine_aggregates,
    union_all,
)
from tillroll.schemas import HEADER_ALIASES, MAX_TEXT_LENGTHS

CANCELLATION_PREFIX = "C"
UNKNOWN_DESCRIPTION = "Unknown"

# Reasons for dropping a line, in rule evaluation order.
DROP_REASONS = ("missing_customer", "cancelled", "bad_amount", "bad_date")

# The smallest values that overflow an int and a decimal(10,2) after rounding.
QUANTITY_OVERFLOW = Decimal("2147483647.5")
PRICE_OVERFLOW = Decimal("99999999.995")


def normalize_columns(raw_df: DataFrame) -> DataFrame:
    """Rename the extract's columns to their canonical names."""
    names = [name.strip().lower().replace(" ", "_") for name in raw_df.columns]
    return raw_df.toDF(*[HEADER_ALIASES.get(name, name) for name in names])


def union_extracts(*extracts: DataFrame) -> DataFrame:
    """Union extracts from several periods by canonical column name, keeping duplicates."""
    return union_all(map(normalize_columns, extracts))


def parse_and_flag_lines(
    raw_df: DataFrame, date_pattern: parsing.DatePatterns = None
) -> DataFrame:
    """Parse every line and add `dropped_for`: the first rule that it fails, or null.

    Numeric columns of dropped lines are left null, because failed casts are expensive.
    """
    invoice = col("invoice_no")
    customer = col("customer_id")
    quantity = col("quantity")
    price = col("unit_price")
    drop_conditions = (
        _fails_rule(parsing.is_number(customer)),
        invoice.startswith(CANCELLATION_PREFIX),
        _fails_rule(
            parsing.is_positive_number(quantity) & parsing.is_positive_number(price)
        ),
        isnull("invoice_date"),
    )
    is_valid = isnull("dropped_for")
    return (
        normalize_columns(raw_df)
        .withColumns(
            {name: parsing.null_if_missing(col(name)) for name in MAX_TEXT_LENGTHS}
        )
        .withColumn(
            "invoice_date", parsing.to_timestamp_ntz(col("invoice_date"), date_pattern)
        )
        .withColumn("dropped_for", coalesce(*map(when, drop_conditions, DROP_REASONS)))
        .withColumns(
            {
                "description": coalesce(
                    parsing.strip(col("description")), lit(UNKNOWN_DESCRIPTION)
                ),
                "quantity": when(is_valid, parsing.to_amount(quantity)),
                "unit_price": when(is_valid, parsing.to_amount(price)),
                "customer_id": when(is_valid, parsing.to_integer(customer)),
                "country": parsing.strip(col("country")),
            }
        )
    )


def filter_valid_lines(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter(col("dropped_for").isNull()).drop("dropped_for")


def clean_lines(
    raw_df: DataFrame, date_pattern: parsing.DatePatterns = None
) -> DataFrame:
    """Return typed, non-cancelled sales lines with a customer, positive amounts and a valid timestamp."""
    return filter_valid_lines(
        with_pushdown_barrier(parse_and_flag_lines(raw_df, date_pattern))
    )


def funnel_counts(flagged_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count `raw_rows`, each of `DROP_REASONS` and `clean_rows` per group."""
    reason = col("dropped_for")
    return flagged_df.groupBy(*group_cols).agg(
        count("*").alias("raw_rows"),
        *[count_if(reason == name).alias(name) for name in DROP_REASONS],
        count_if(reason.isNull()).alias("clean_rows"),
    )


def count_line_outcomes(
    flagged_df: DataFrame, storable_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    """Return one row with the `funnel_counts` and the numbers of clean lines `quarantined`, `resent` and `loaded`."""
    funnel = funnel_counts(flagged_df)
    counts = combine_aggregates(
        funnel,
        storable_df.agg(count("*").alias("fit")),
        loaded_df.agg(count("*").alias("loaded")),
    )
    return counts.selectExpr(
        *funnel.columns,
        "clean_rows - fit AS quarantined",
        "fit - loaded AS resent",
        "loaded",
    )


def cleaning_funnel(flagged_df: DataFrame) -> DataFrame:
    """Return the overall counts as six numbered stages, where the last five sum to the first."""
    counts = funnel_counts(flagged_df)
    stages = [
        struct(
            lit(step).alias("step_no"),
            lit(name.removesuffix("_rows")).alias("stage"),
            col(name).alias("row_count"),
        )
        for step, name in enumerate(counts.columns, start=1)
    ]
    return counts.select(inline(array(*stages)))


def violates_schema() -> Column:
    """Return whether a clean line violates the storage schema. Never null."""
    return greatest(*_schema_rules().values())


def schema_violations(clean_df: DataFrame) -> DataFrame:
    """Return the lines that violate the storage schema, with one row per violated `rule`."""
    rules = [when(is_violated, name) for name, is_violated in _schema_rules().items()]
    return clean_df.filter(violates_schema()).withColumn(
        "rule", explode(array_compact(array(*rules)))
    )


def get_storable_lines(clean_df: DataFrame) -> DataFrame:
    """Return the lines that satisfy the storage schema, cast to the storage types."""
    return round_to_storage_precision(clean_df.filter(~violates_schema()))


def round_to_storage_precision(lines: DataFrame) -> DataFrame:
    """Round the quantity half-up to whole units, and the price to cents."""
    return lines.withColumns(
        {
            "quantity": F.round("quantity").try_cast("int"),
            "unit_price": col("unit_price").try_cast("decimal(10,2)"),
        }
    )


def _schema_rules() -> dict[str, Column]:
    return {
        **{
            f"{name}_missing": col(name).isNull()
            for name in ("invoice_no", "stock_code")
        },
        **{
            f"{name}_long": length(name) > limit
            for name, limit in MAX_TEXT_LENGTHS.items()
        },
        "quantity_range": _fails_rule(col("quantity") < QUANTITY_OVERFLOW),
        "price_range": _fails_rule(col("unit_price") < PRICE_OVERFLOW),
    }


def _fails_rule(rule: Column) -> Column:
    """Return whether the rule evaluates to false or null."""
    return ~rule.eqNullSafe(True)
