"""Apply Python functions to a column in slices sized independently of the session's Arrow settings."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.columns import text_or_empty

_SLICE_ROWS = 256
_SLICE_BYTES = 2**19


class WorkerCachedObject:
    """A bounded-size broadcast object, such as a model, deserialized once per Python worker and cached across tasks."""

    def __init__(self, value):
        self._slot = SparkSession.active().sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._slot.value
        if "unpacked" not in cache:
            cache["unpacked"] = pickle.loads(cache["packed"])
        return cache["unpacked"]


def slice_bounds(values: pa.Array, scale: int = 1) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) bounds that split a string or binary array by row and byte limits.

    A value that exceeds the byte limit gets its own slice.
    """
    offsets = np.concatenate(
        [
            [0],
            np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64),
        ]
    )
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(
                np.searchsorted(
                    offsets, offsets[start] + scale * _SLICE_BYTES, side="right"
                )
            )
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + scale * _SLICE_ROWS)
        yield start, stop
        start = stop


def map_values(
    column: Column, batch_fn: Callable[[list], list], result_type: str, scale: int = 1
) -> Column:
    """Apply `batch_fn`, which maps a list of values to a list of results, to a string or binary column.

    `scale` multiplies the slice size limits. Increase it for functions that need little memory per value.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)
    cached_fn = WorkerCachedObject(batch_fn)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, stop in slice_bounds(values, scale):
                yield pa.array(
                    cached_fn.value(values[start:stop].to_pylist()), arrow_type
                )

    return arrow_udf(map_slices, data_type)(column)


def map_texts(
    column: Column | str, batch_fn: Callable[[list[str]], list], result_type: str
) -> Column:
    """Apply `map_values` to a text column. Nulls are passed to `batch_fn` as empty strings."""
    return map_values(text_or_empty(column), batch_fn, result_type)
