"""Helpers for building and searching constant arrays of any length."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def constant_array(values: Sequence[int] | Sequence[str]) -> Column:
    """Build a constant array of longs or strings, passing all values to the JVM in a single call."""
    element_type = "string" if values and isinstance(values[0], str) else "bigint"
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def find_interval_index(
    value: Column, lower_bounds: Sequence[int] | Sequence[str]
) -> Column:
    """Binary search the ascending `lower_bounds` for the index of the last bound <= `value`, defaulting to 0."""
    bounds = constant_array(lower_bounds)
    steps = lit([1 << bit for bit in range(len(lower_bounds).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(bounds, index + step) <= value, index + step
        ).otherwise(index),
    )
