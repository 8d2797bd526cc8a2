"""Remove boilerplate lines that appear on many distinct sites.

Raw line frequency is a weak signal, since a single site may repeat its own content many times.
Licence notices and cookie banners are instead identified by their distinct site count. This is
estimated per line hash with a HyperLogLog sketch, aggregated map-side before the shuffle, so a line
on a million sites costs one small sketch per task. Exact counts are computed only for lines whose
estimate is near the threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.columns import (
    let,
    split_lines,
    row_key,
    row_salt,
    trim_whitespace,
    with_text,
)
from tillroll.llm.decisions import join_decisions
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import stage_as_parquet


@dataclass(frozen=True)
class BoilerplateSettings:
    """Settings for boilerplate detection.

    A line is boilerplate if it occurs with at least `least_sites` distinct values of the column
    named by `site`. With `copies_count_once`, the site count is capped at the number of distinct
    texts containing the line, so a document is not flagged just because many sites duplicate it.
    """

    least_sites: int = 5
    site: str = "source"
    sketch_bits: int = 10
    copies_count_once: bool = False

    @property
    def doubt(self) -> float:
        """Margin around the threshold within which estimates are recounted: six standard errors, and at least 1."""
        return max(1.0, self.least_sites * 6 * 1.04 / sqrt(2**self.sketch_bits))


def find_boilerplate_lines(
    docs: DataFrame, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Return each boilerplate line's `line_hash`, its number of `sites`, and whether that count is `exact`."""
    return _find_boilerplate_hashes(_extract_line_occurrences(docs, settings), settings)


def strip_boilerplate(
    docs: DataFrame, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Remove boilerplate lines, returning `doc_id`, the cleaned `text`, the original `n_lines` and `n_removed`.

    Lines are split on line feeds and compared by a 64-bit hash of their trimmed content. Every
    occurrence of a boilerplate line is removed; other lines, including blank ones, are kept
    unchanged and in order. A text containing only boilerplate becomes empty.

    A null text stays null and has zero lines. Null sites are excluded from site counts, but their
    rows are still cleaned. Rows with duplicate or null ids are each returned with their own text,
    other columns are ignored, and empty input returns no rows. Texts are never truncated.
    """
    return _with_removed_positions(docs, settings).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        zeroifnull(array_size(split_lines(col("row.text"))))
        .cast("long")
        .alias("n_lines"),
        zeroifnull(array_size("removed")).cast("long").alias("n_removed"),
    )


def without_boilerplate(
    docs: DataFrame, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Clean `text` as in `strip_boilerplate`, preserving all input rows and columns."""
    cleaned_df = _with_removed_positions(docs, settings).select(
        col("row").withField("text", _remaining_text()).alias("row")
    )
    return with_text(cleaned_df.select("row.*"), col("text"))


def _extract_line_occurrences(
    docs: DataFrame, settings: BoilerplateSettings
) -> DataFrame:
    """Return one row per non-blank line. Hashes are staged so that downstream steps do not rescan the text."""
    hashes = transform(
        split_lines(col("text")),
        lambda line: let(trim_whitespace(line), _hash_unless_empty),
    )
    site = col(settings.site)
    source_cols = {"site": when(site.isNotNull(), xxhash64(site))}
    if settings.copies_count_once:
        source_cols["text_hash"] = when(site.isNotNull(), xxhash64("text"))
    hashed_df = docs.select(row_key(), row_salt(), *source_cols.values(), hashes)
    lines_df = stage_as_parquet(
        hashed_df.toDF("key", "salt", *source_cols, "hashes")
    ).select(
        "key", "salt", *source_cols, posexplode("hashes").alias("position", "line_hash")
    )
    return lines_df.filter(isnotnull("line_hash"))


def _hash_unless_empty(line: Column) -> Column:
    return when(line != "", xxhash64(line))


def _find_boilerplate_hashes(
    occurrences_df: DataFrame, settings: BoilerplateSettings
) -> DataFrame:
    def count_sites(count_fn: Callable[[str], Column]) -> Column:
        return (
            least(count_fn("site"), count_fn("text_hash"))
            if settings.copies_count_once
            else count_fn("site")
        )

    min_sites = settings.least_sites
    margin = settings.doubt
    estimate = count_sites(
        lambda col_name: hll_sketch_estimate(
            hll_sketch_agg(col_name, settings.sketch_bits)
        )
    )
    candidates_df = stage_as_parquet(
        occurrences_df.groupBy("line_hash")
        .agg(estimate.alias("sites"))
        .filter(col("sites") >= min_sites - margin)
    )
    is_above_margin = col("sites") > min_sites + margin
    exact_counts_df = (
        lookup_join(
            occurrences_df,
            candidates_df.filter(~is_above_margin).select("line_hash"),
            "line_hash",
            ["salt", "position"],
        )
        .groupBy("line_hash")
        .agg(count_sites(count_distinct).alias("sites"), lit(True).alias("exact"))
        .filter(col("sites") >= min_sites)
    )
    return stage_as_parquet(
        candidates_df.filter(is_above_margin)
        .withColumn("exact", lit(False))
        .unionByName(exact_counts_df)
    )


def _with_removed_positions(
    docs: DataFrame, settings: BoilerplateSettings
) -> DataFrame:
    """Return each input row as a `row` struct, with its boilerplate line positions in `removed` (null if none)."""
    occurrences_df = _extract_line_occurrences(docs, settings)
    boilerplate_df = _find_boilerplate_hashes(occurrences_df, settings).select(
        "line_hash"
    )
    matches_df = lookup_join(
        occurrences_df, boilerplate_df, "line_hash", ["salt", "position"]
    )
    positions = collect_set("position")
    removals_df = matches_df.groupBy("key").agg(
        positions.alias("removed"), (count("*") / size(positions)).alias("copies")
    )
    return join_decisions(docs, stage_as_parquet(removals_df))


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(lines) - 1), col("removed")
        )
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    text = col("row.text")
    return when(isnull("removed"), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )
