"""Parse CSV files into numbered records, and records into fields.

Spark's CSV source is unsuitable for extracts: it assumes one header for all files, does not expose
a record's position, and reads each file in a single task in multiline mode.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# RFC 4180 with the usual leniency: a quote is special only at the start of a field. All
# repetitions use possessive quantifiers, so matching takes linear time and constant stack space.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}"?)?+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:(?>{_FIELD_PATTERN})(?:,|\r?\n))*+{_QUOTED_PATTERN}\z"

HeaderReader = Callable[[Column], Column]


def parse_fields(record: Column) -> Column:
    """Parse a record into an array of field values. Most records have no quotes and are simply split on commas."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is unchanged."""
    quoted, suffix = (
        regexp_extract(field, r'(?s)"((?:[^"]++|"")*+)"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def first_record(text: Column) -> Column:
    return regexp_extract(text, _RECORD_PATTERN, 0)


def ends_in_quotes(text: Column) -> Column:
    """Check whether `text` ends inside a quoted field. It must start at a record boundary."""
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES_PATTERN)


def strip_trailing_line_feed(text: Column) -> Column:
    """Adjust the end of `text` so that appending a line feed yields the same records as the original."""
    return (
        when(text.endswith("\n"), left(text, length(text) - 1))
        .when(ends_in_quotes(text), concat(text, lit('"')))
        .otherwise(concat(text, lit("\r")))
    )


def split_into_records(files_df: DataFrame, parse_header: HeaderReader) -> DataFrame:
    """Explode each file's `text` into `file_name`, `header`, 1-based `record_no` and `record`, without a shuffle."""
    return (
        files_df.withColumn("header", parse_header(first_record(col("text"))))
        .select(
            "file_name",
            "header",
            posexplode(regexp_extract_all("text", lit(_RECORD_PATTERN), 0)).alias(
                "record_no", "record"
            ),
        )
        .filter("record_no > 0")
        .withColumn("record_no", col("record_no").cast("bigint"))
    )
