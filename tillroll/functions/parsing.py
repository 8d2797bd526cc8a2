"""Lenient parsing of raw extract fields. Malformed input never raises, with or without ANSI mode."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    from_csv,
    lit,
    substring,
    substring_index,
    when,
)

# One or more Spark datetime patterns. None defaults to `DEFAULT_TIMESTAMP_FORMAT`.
DatePatterns = str | Sequence[str] | None
DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Strings that represent a missing value in an extract.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Every character with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

_DECIMAL_PATTERN = r"(?:[0-9]{1,14}(?:\.[0-9]*)?|\.[0-9]+)"


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_TOKENS), text)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace; `trim` alone leaves tabs and non-breaking spaces.

    Trimming a set of characters is slow, so it is skipped for text with visible ASCII at both ends.
    """
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number with no exponent, thousands separator or currency symbol."""
    return text.rlike(rf"\A *[+-]?{_DECIMAL_PATTERN} *\z")


def is_positive_number(text: Column) -> Column:
    """Check whether the text is a decimal number with no minus sign and at least one nonzero digit."""
    return text.rlike(rf"\A *\+?(?=[0.]*[1-9]){_DECIMAL_PATTERN} *\z")


def to_amount(text: Column) -> Column:
    return text.try_cast("decimal(20,6)")


def to_integer(text: Column) -> Column:
    """Truncate a numeric string to an integer, so that 7, 07 and 7.0 parse to the same ID."""
    return coalesce(substring_index(text, ".", 1).try_cast("bigint"), lit(0))


def to_timestamp_ntz(text: Column, patterns: DatePatterns = None) -> Column:
    """Parse a timestamp without time zone using the first pattern that matches exactly, or return null."""
    patterns = (
        [patterns]
        if isinstance(patterns, str)
        else patterns or [DEFAULT_TIMESTAMP_FORMAT]
    )
    return coalesce(
        *[
            when(
                text.rlike(_date_pattern_to_regex(pattern)),
                _parse_timestamp(text, pattern),
            )
            for pattern in patterns
        ]
    )


def _parse_timestamp(text: Column, pattern: str) -> Column:
    if pattern == DEFAULT_TIMESTAMP_FORMAT:
        return text.try_cast("timestamp_ntz")
    return from_csv(
        text, "time timestamp_ntz", {"timestampNTZFormat": pattern, "sep": "\x1f"}
    )["time"]


def _date_pattern_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a validation regex. Spark's parsers alone accept signs and extra digits."""

    def field_to_regex(field: re.Match) -> str:
        if not field[1]:
            return re.escape(field[0].strip("'") or "'")
        if field[0] == "yyyy":
            return "(?!0000)[0-9]{4}"
        return (
            f"[0-9]{{{len(field[0])},2}}"
            if field[1] in "MdHhms" and len(field[0]) <= 2
            else ".+"
        )

    return r"\A" + re.sub(r"([A-Za-z])\1*|'[^']*'|.", field_to_regex, pattern) + r"\z"
