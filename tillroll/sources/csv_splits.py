"""Parse numbered records from CSV files that are too large for a single task.

A task cannot know whether its split starts inside a quoted field, so it tracks the quote state for
both cases. The first pass keeps only boundary lines: those that may end a split, or belong to a header
or a multiline record. Executors use the splits' end states to resolve the start state of each split.
The second pass then numbers the records. The full text is never sorted or materialized.

Spark's text source strips the byte-order mark (BOM) and does not report whether the last line has a
terminator. Both are inferred by comparing the bytes read with the file size.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    greatest,
    left,
    length,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.sources.csv_records import HeaderReader, ends_in_quotes, first_record
from tillroll.sources.scratch import stage_as_parquet

MAX_RECORD_BYTES = 4 * 2**20

_SPLIT_KEYS = ["file_name", "split"]

# Possible start states of a split. "Unusual" means inside quotes or, for a file's first split, after a BOM.
_CASES = ("if_plain", "if_unusual")
_QUOTE_STATE_FIELDS = ("continues", "left_open", "records", "record_bytes")
_QUOTE_STATE_SCHEMA = "struct<continues: boolean, left_open: boolean, records: bigint, record_bytes: bigint>"
_LINE_STATE_SCHEMA = f"struct<bytes_read: bigint, may_be_last: boolean, if_plain: {_QUOTE_STATE_SCHEMA}, if_unusual: {_QUOTE_STATE_SCHEMA}>"


def parse_records_from_splits(
    lines: DataFrame,
    encoding: str,
    read_header: HeaderReader,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Parse a scan of `file_name`, `file_size`, `split` and binary `line` into the same rows as `split_into_records`.

    Raises ValueError if a multiline record exceeds `max_record_bytes`, for example after an unclosed quote.
    """
    if "\n".encode(encoding) != b"\n":
        raise ValueError(f"A large file in {encoding} cannot be cut into lines")
    line_states = _with_line_states(lines, encoding)
    multiline_filters = [
        _is_partial_record(col(case))
        & (col(f"{case}.record_bytes") <= max_record_bytes)
        for case in _CASES
    ]
    header_filters = [
        (col(f"{case}.records") == 1) & ~col(f"{case}.continues") for case in _CASES
    ]
    boundary_lines = stage_as_parquet(
        line_states.filter(greatest("may_be_last", *multiline_filters, *header_filters))
    )
    splits = stage_as_parquet(_resolve_split_start_states(boundary_lines))
    boundary_lines = _assign_record_numbers(boundary_lines, splits, encoding)
    _validate_record_sizes(boundary_lines, max_record_bytes)

    raw_text = concat("text", when(col("is_ended"), "\n").otherwise(""))
    line = struct("split", "bytes_read", raw_text.alias("text"))
    assembled = stage_as_parquet(
        boundary_lines.filter(
            _is_partial_record(col("case"))
            | (col("starts_record") & (col("record_no") == 0))
        )
        .groupBy("file_name", "record_no")
        .agg(
            first_record(concat_ws("", sort_array(collect_list(line))["text"])).alias(
                "record"
            )
        )
    )
    headers = assembled.filter("record_no = 0").select(
        "file_name", read_header(col("record")).alias("header")
    )
    splits = stage_as_parquet(splits.join(headers, "file_name"))

    single_line_df = _assign_record_numbers(line_states, splits, encoding).filter(
        col("starts_record") & ~col("case.left_open")
    )
    ends_in_crlf = col("is_ended") & col("text").endswith("\r")
    single_line_df = single_line_df.withColumn(
        "record", left("text", length("text") - ends_in_crlf.cast("int"))
    )
    first_lines = boundary_lines.filter(
        col("starts_record") & col("case.left_open")
    ).select(*_SPLIT_KEYS, "record_no")
    multiline_df = first_lines.join(assembled, ["file_name", "record_no"]).join(
        splits, _SPLIT_KEYS
    )
    columns = ["file_name", "header", "record_no", "record"]
    return (
        single_line_df.select(columns)
        .union(multiline_df.select(columns))
        .filter("record_no > 0")
    )


def _is_partial_record(quote_state: Column) -> Column:
    return quote_state["continues"] | quote_state["left_open"]


def _with_line_states(lines: DataFrame, encoding: str) -> DataFrame:
    """Add `text` and the `_LINE_STATE_SCHEMA` fields to each line. Only a few flags per line are sent to Python."""
    text = col("text")
    is_first_split = col("split") == 0
    flags = struct(
        xxhash64(*_SPLIT_KEYS).alias("split"),
        is_first_split.alias("is_first_split"),
        "size",
        text.isin("", "\r").alias("is_blank"),
        ends_in_quotes(text).alias("opens"),
        (~text.contains('"') | ends_in_quotes(concat(lit('"'), text))).alias(
            "stays_open"
        ),
        (is_first_split & ends_in_quotes(concat(lit("\ufeff"), text))).alias(
            "opens_after_mark"
        ),
    )
    line_state_udf = arrow_udf(
        _compute_line_states, _LINE_STATE_SCHEMA
    ).asNondeterministic()
    decoded = lines.withColumns(
        {
            "text": decode("line", encoding),
            "size": octet_length("line").cast("bigint") + 1,
        }
    )
    return decoded.withColumn("state", line_state_udf(flags)).select(
        *_SPLIT_KEYS, "file_size", "text", "size", "state.*"
    )


def _compute_line_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    current_split = None
    for batch in batches:
        split_boundaries = np.flatnonzero(np.diff(batch.field("split").to_numpy())) + 1
        for start, stop in pairwise([0, *split_boundaries, len(batch)]):
            flags = (np.array(field) for field in batch[start:stop].flatten())
            (
                split_keys,
                is_first_split,
                size,
                is_blank,
                opens_quote,
                stays_open,
                opens_after_bom,
            ) = flags
            after_bom = False
            if split_keys[0] != current_split:
                current_split = split_keys[0]
                bytes_read = [0]
                after_bom = is_first_split[0]
                carry_states = [(False, 0, 0), (not after_bom, 0, 0)]
            plain_states, carry_states[0] = _compute_quote_states(
                *carry_states[0], size, is_blank, opens_quote, stays_open
            )
            if after_bom:
                is_blank[0], opens_quote[0] = False, opens_after_bom[0]
            unusual_states, carry_states[1] = _compute_quote_states(
                *carry_states[1], size, is_blank, opens_quote, stays_open
            )
            bytes_read = bytes_read[-1] + np.cumsum(size)
            fields = [
                bytes_read,
                bytes_read == bytes_read[-1],
                plain_states,
                unusual_states,
            ]
            yield pa.StructArray.from_arrays(
                fields, ["bytes_read", "may_be_last", *_CASES]
            )


def _compute_quote_states(
    in_quotes: bool,
    record_count: int,
    record_bytes: int,
    size: np.ndarray,
    is_blank: np.ndarray,
    opens_quote: np.ndarray,
    stays_open: np.ndarray,
) -> tuple[pa.StructArray, tuple[bool, int, int]]:
    """Return each line's `_QUOTE_STATE_SCHEMA` struct, and the first three arguments for the next batch.

    A line either preserves the quote state, toggles it, or resets it to a fixed value. The state after
    a line is therefore the parity of the quote-opening lines since the last reset, inclusive. A line's
    `record_bytes` is its byte offset within its record.
    """
    open_count = np.cumsum(opens_quote)
    offsets = np.cumsum(size) - size
    left_open = (
        open_count
        - np.maximum.accumulate(
            np.where(
                opens_quote == stays_open, open_count - opens_quote, -int(in_quotes)
            )
        )
    ) % 2 == 1
    is_continuation = np.concatenate([[in_quotes], left_open[:-1]])
    record_count = record_count + np.cumsum(~is_continuation & ~is_blank)
    record_bytes = offsets - np.maximum.accumulate(
        np.where(is_continuation, -record_bytes, offsets)
    )
    states = pa.StructArray.from_arrays(
        [is_continuation, left_open, record_count, record_bytes], _QUOTE_STATE_FIELDS
    )
    return states, (left_open[-1], record_count[-1], record_bytes[-1] + size[-1])


def _resolve_split_start_states(boundary_lines: DataFrame) -> DataFrame:
    """Resolve each split's start state, using the same parity rule across splits as across lines."""
    last_line = max_by(struct("file_size", "bytes_read", *_CASES), "bytes_read")
    end_states = (
        boundary_lines.groupBy(*_SPLIT_KEYS)
        .agg(last_line.alias("last"))
        .select(*_SPLIT_KEYS, "last.*")
    )
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens_quote = col("if_plain.left_open")
    stays_open = col("if_unusual.left_open")
    running_totals = end_states.withColumns(
        {
            "bytes_before": zeroifnull(F.sum("bytes_read").over(preceding_window)),
            "bytes_in_lines": F.sum("bytes_read").over(file_window),
            "opened": count_if(opens_quote).over(preceding_window),
        }
    )
    has_bom = (col("file_size") > col("bytes_in_lines")).cast("int")
    last_reset = F.max(when(opens_quote == stays_open, col("opened"))).over(
        preceding_window
    )
    start_states = running_totals.withColumn(
        "is_unusual", (col("opened") - coalesce(last_reset, -has_bom)) % 2 == 1
    )
    return start_states.select(
        *_SPLIT_KEYS,
        "is_unusual",
        "bytes_before",
        zeroifnull(
            F.sum(_select_quote_state()["records"]).over(preceding_window)
        ).alias("records_before"),
        (col("file_size") - len(BOM_UTF8) * has_bom).alias("file_end"),
    )


def _select_quote_state() -> Column:
    return when(col("is_unusual"), col("if_unusual")).otherwise(col("if_plain"))


def _assign_record_numbers(
    line_states: DataFrame, splits: DataFrame, encoding: str
) -> DataFrame:
    """Add each line's resolved quote state (`case`), its `record_no`, and whether it ends with a line feed."""
    end_offset = col("bytes_before") + col("bytes_read")
    text_with_bom = concat(decode(lit(BOM_UTF8), encoding), "text")
    lines = line_states.join(splits, _SPLIT_KEYS).withColumns(
        {
            "case": _select_quote_state(),
            "is_ended": end_offset <= col("file_end"),
            "text": when(
                col("is_unusual") & (end_offset == col("size")), text_with_bom
            ).otherwise(col("text")),
        }
    )
    # A lone carriage return at the end of the file was treated as a blank line, but counts as a record.
    is_trailing_cr = ~col("case.continues") & ~col("is_ended") & (col("text") == "\r")
    return lines.withColumns(
        {
            "starts_record": (~col("case.continues") & ~col("text").isin("", "\r"))
            | is_trailing_cr,
            "record_no": col("records_before")
            + col("case.records")
            + is_trailing_cr.cast("int")
            - 1,
        }
    )


def _validate_record_sizes(boundary_lines: DataFrame, max_record_bytes: int) -> None:
    """Raise ValueError if a multiline record exceeds `max_record_bytes`.

    A record's lines are only dropped once its retained lines exceed the limit, so truncation is always detected.
    """
    sizes = (
        boundary_lines.filter(_is_partial_record(col("case")))
        .groupBy("file_name", "record_no")
        .agg(F.sum("size").alias("size"))
    )
    if oversized := sizes.filter(col("size") > max_record_bytes).first():
        raise ValueError(
            f"Record {oversized.record_no} of {oversized.file_name} runs on for more than {max_record_bytes} bytes; "
            "is a quote never closed?"
        )
