"""Column expressions for revenue, percentages, and half-up and half-even rounding.

Money is summed as decimals or as integer cents, so totals are exact and do not depend on row order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    lit,
    log1p,
    rint,
    try_divide,
    when,
)

from tillroll.schemas import LINE_MONEY_TYPE, MONEY_TYPE

_BILLION = 10**9


def line_revenue() -> Column:
    return (col("quantity") * col("unit_price")).cast(LINE_MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    return F.sum(amount).cast(MONEY_TYPE)


def in_cents(price: Column) -> Column:
    return (price * 100).cast("bigint")


def split_cents_product(cents: Column, multiplier: Column) -> tuple[Column, Column]:
    """Multiply cents by an integer, returning (billions of cents, remainder) to avoid overflowing a long.

    Spark sums longs several times faster than decimals of over 18 digits. Recombine the sums with
    `combine_cents_parts`.
    """

    def div_billion(amount: Column) -> Column:
        return call_function("div", amount, lit(_BILLION))

    low_product = cents % _BILLION * multiplier
    return (
        div_billion(cents) * multiplier + div_billion(low_product),
        low_product % _BILLION,
    )


def combine_cents_parts(billions: Column, remainder: Column) -> Column:
    cents = billions.cast("decimal(19,0)") * _BILLION + remainder
    return (cents * lit(Decimal("0.01"))).cast(MONEY_TYPE)


def rounded_money_mean(total: Column, count: Column) -> Column:
    """Divide a money total by a positive count, rounding the exact quotient half-up to cents.

    Rounding the result of a decimal division would round twice, which gives wrong results for large counts.
    """
    numerator = F.abs(total.cast(MONEY_TYPE)) * 200 + count
    denominator = count * 2
    abs_mean = ((numerator - numerator % denominator) / (denominator * 100)).cast(
        MONEY_TYPE
    )
    return when(total < 0, -abs_mean).otherwise(abs_mean)


def round_half_even(value: Column, places: int) -> Column:
    """Round in double precision to match NumPy: scale, round half to even, then scale back."""
    scale = 10.0**places
    return rint(value * scale) / scale


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(part * 100.0, total)


def clipped_log1p(amount_col: str) -> Column:
    """Return ln(1 + amount) to compress a long-tailed distribution. Negative amounts are clipped to 0."""
    return log1p(greatest(col(amount_col).cast("double"), lit(0.0)))
