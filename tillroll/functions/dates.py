"""Date arithmetic on TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, datediff, expr, extract, lit, trunc


def truncate_to_day(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def truncate_to_week(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(truncate_to_day(timestamp_col), "week")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the month. Group by this first, so only the aggregated rows need formatting."""
    return trunc(truncate_to_day(timestamp_col), "month")


def month_label(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyy-MM")


def days_until(snapshot: date, timestamp_col: str) -> Column:
    """Count calendar days from the timestamp's date to the snapshot; negative for dates after the snapshot."""
    return datediff(lit(snapshot), truncate_to_day(timestamp_col))


def whole_days_between(start_col: str, end_col: str) -> Column:
    """Count complete 24-hour periods. For example, 17:00 to 09:00 the next morning is 0."""
    return extract(lit("DAY"), col(end_col) - col(start_col)).cast("bigint")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal that supports predicate pushdown. Dates are treated as midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")
