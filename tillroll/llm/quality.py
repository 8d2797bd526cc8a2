"""Quality filtering with thresholds derived from the corpus for each language and source.

A fixed threshold on word length or symbol ratio only suits one language and type of site. Instead,
each metric is summarised per (lang, source) in a `quantile_sketch`. Tasks build partial sketches,
which are merged at the source, language and corpus levels. The thresholds are Tukey's outer fences
around the estimated quartiles, and are joined back to the documents. When a metric is zero in most
documents, its interquartile range (IQR) is zero, so the spread is also estimated from tail quantiles.
Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from tillroll.llm import quantile_sketch
from tillroll.llm.columns import (
    let,
    split_lines,
    row_salt,
    text_or_empty,
    trim_whitespace,
    split_words,
)
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import stage_as_parquet

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Tail quantiles, mapped to their distance in IQRs above the upper quartile of a normal distribution.
_TAIL_RANGES = {0.95: 0.719, 0.99: 1.225}


@dataclass(frozen=True)
class QualityRule:
    """A per-group outlier check on the ratio of two counts. Flags high values, and low ones too if `two_sided`.

    `least_spread` is a floor on the IQR. Without it, a group where most documents have no symbols
    would reject a document for containing just one.

    `occurrence` is the amount that a single occurrence adds to the count. Setting it enables a second
    upper bound, based on the tail quantiles with no IQR floor. That check discounts one occurrence.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False
    occurrence: int | None = None

    @property
    def ratio(self) -> Column:
        return try_divide(self.count, self.per)


@dataclass(frozen=True)
class QualitySettings:
    """Outlier bounds lie `reach` IQRs outside the quartiles, which are estimated with relative error `sketch_error`.

    A group with fewer than `least_documents` valid documents falls back to its language's bounds, and
    a language with too few falls back to the corpus bounds. In any group, a document is invalid
    (`base_failed`) if it has fewer than `least_words` words or over `most_repeated_percent` repeated words.

    Similarly, the 99th percentile comes from the most granular level with at least `least_tail_documents`,
    a size that leaves as many documents above it as `least_documents` leaves above the upper quartile.
    A smaller corpus has no second upper bounds.
    """

    rules: Sequence[QualityRule] = (
        QualityRule(
            "word_length", "word_chars", "n_words", least_spread=0.5, two_sided=True
        ),
        QualityRule("symbols", "n_symbols", "n_words", least_spread=0.04, occurrence=1),
        QualityRule(
            "duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.2, occurrence=1
        ),
        QualityRule(
            "repeated_words",
            "n_repeat_words",
            "n_words",
            least_spread=0.15,
            occurrence=6,
        ),
    )
    reach: float = 3.0
    least_documents: int = 50
    sketch_error: float = 0.002
    least_words: int = 50
    most_repeated_percent: int = 50
    least_tail_documents: int = 1250


def assess_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each row's `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and the names of the rules it violates.

    `word_chars` counts code points in words, `n_symbols` counts the characters #*$%&|<>,
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words`
    counts words in any word trigram that occurs more than once in the text.

    Null text is treated as empty and fails the base rules. A null language or source forms a regular
    group. Duplicate rows are each counted and returned, bounds are inclusive, other columns are
    ignored, and empty input returns no rows. Texts are never truncated.
    """
    assessed_df = _apply_quality_rules(docs, struct("doc_id"), settings)
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return assessed_df.select(
        "row.doc_id", *COUNT_COLUMNS, "base_failed", "kept", broken_rules
    )


def filter_by_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns unchanged."""
    return (
        _apply_quality_rules(docs, struct("*"), settings).filter("kept").select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, settings: QualitySettings
) -> DataFrame:
    """Evaluate the rules for each row. Counts are staged so each text is parsed once and sketches read only counts."""
    counts_df = docs.select(
        passthrough.alias("row"),
        "lang",
        "source",
        _compute_text_counts(text_or_empty()).alias("counts"),
    )
    is_too_short = col("n_words") < settings.least_words
    is_repetitive = 100 * col("n_repeat_words") > settings.most_repeated_percent * col(
        "n_words"
    )
    metrics_df = stage_as_parquet(
        counts_df.select(
            "row",
            to_json(array("lang")).alias("language"),
            to_json(array("lang", "source")).alias("group"),
            inline(array("counts")),
        ).select("*", (is_too_short | is_repetitive).alias("base_failed"), row_salt())
    )
    joined_df = lookup_join(
        metrics_df,
        stage_as_parquet(_compute_group_bounds(metrics_df, settings)),
        "group",
        ["salt"],
        "left",
    )
    violations = [
        when(_is_outlier(rule, col("fences")[rule.name]), rule.name)
        for rule in settings.rules
    ]
    assessed_df = joined_df.withColumn(
        "broken_rules", array_compact(array(*violations))
    )
    return assessed_df.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def _compute_group_bounds(
    metrics_df: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Compute each group's outlier bounds from the most granular level with enough valid documents."""
    ratios = posexplode(array(*[rule.ratio for rule in settings.rules])).alias(
        "rule", "ratio"
    )
    valid_df = metrics_df.filter(~col("base_failed"))
    group_cols = ["rule", "language", "group"]
    group_sketches = quantile_sketch.build_sketch(
        valid_df.select("language", "group", ratios),
        group_cols,
        "ratio",
        settings.sketch_error,
    )
    sketches = quantile_sketch.merge(
        group_sketches, group_cols, ["rule", "language"], ["rule"]
    )
    rule_quantiles = [
        F.max(when(col("rule") == rule_index, col("quantiles"))).alias(rule.name)
        for rule_index, rule in enumerate(settings.rules)
    ]
    quantiles_df = stage_as_parquet(
        quantile_sketch.estimate_quantiles(
            sketches, group_cols, [0.25, 0.75, *_TAIL_RANGES]
        )
        .groupBy("language", "group")
        .agg(F.max("count").alias("documents"), struct(*rule_quantiles).alias("body"))
        .withColumn(
            "tail", when(col("documents") >= settings.least_tail_documents, col("body"))
        )
    )
    eligible_quantiles = struct(
        when(col("documents") >= settings.least_documents, col("body")).alias("body"),
        "tail",
    )
    groups_df = quantiles_df.filter(isnotnull("group")).select(
        "language", "group", eligible_quantiles.alias("own")
    )
    languages_df = quantiles_df.filter(isnull("group") & isnotnull("language")).select(
        "language", eligible_quantiles.alias("wider")
    )
    corpus_quantiles = (
        quantiles_df.filter(isnull("language")).select(struct("body", "tail")).scalar()
    )
    resolved_df = lookup_join(groups_df, languages_df, "language", ["group"]).select(
        "group",
        *[
            coalesce(f"own.{field}", f"wider.{field}", corpus_quantiles[field]).alias(
                field
            )
            for field in ("body", "tail")
        ],
    )
    bounds = [
        _compute_outlier_bounds(
            rule,
            resolved_df["body"][rule.name],
            resolved_df["tail"][rule.name],
            settings,
        )
        for rule in settings.rules
    ]
    return resolved_df.select("group", struct(*bounds).alias("fences"))


def _compute_outlier_bounds(
    rule: QualityRule, body: Column, tail: Column, settings: QualitySettings
) -> Column:
    """Compute a rule's bounds. `body` and `tail` each hold [p25, p75, p95, p99]; `tail` may be from a coarser level."""
    iqr = body[1] - body[0]
    margin = settings.reach * greatest(iqr, lit(rule.least_spread))
    lower_bound = body[0] - margin if rule.two_sided else lit(0.0)
    tail_spread = greatest(
        iqr,
        (body[2] - body[1]) / _TAIL_RANGES[0.95],
        (tail[3] - tail[1]) / _TAIL_RANGES[0.99],
    )
    tail_bound = when(tail.isNotNull(), body[1] + settings.reach * tail_spread)
    return struct(
        lower_bound.alias("low"),
        (body[1] + margin).alias("high"),
        tail_bound.alias("second"),
    ).alias(rule.name)


def _is_outlier(rule: QualityRule, bounds: Column) -> Column:
    out_of_bounds = ~rule.ratio.between(bounds["low"], bounds["high"])
    if rule.occurrence is None:
        return out_of_bounds
    return out_of_bounds | (
        try_divide(col(rule.count) - rule.occurrence, rule.per) > bounds["second"]
    )


def _compute_text_counts(text: Column) -> Column:
    def build_counts(full_text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(full_text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    def split_and_count(full_text: Column) -> Column:
        lines = F.filter(
            split_lines(full_text), lambda line: trim_whitespace(line) != ""
        )
        return let(
            split_words(full_text),
            lambda words: let(
                lines, lambda lines: build_counts(full_text, words, lines)
            ),
        )

    return let(text, split_and_count)


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting the trigrams to make duplicates adjacent."""

    def count_covered_positions(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, i: Column) -> Column:
            return (trigram.words == get(sorted_trigrams, i - 1).words) | (
                trigram.words == get(sorted_trigrams, i + 1).words
            )

        duplicates = F.filter(sorted_trigrams, is_repeated)
        positions = transform(
            duplicates,
            lambda trigram: array(trigram.start, trigram.start + 1, trigram.start + 2),
        )
        return size(array_distinct(flatten(positions)))

    def count_from_trigrams(trigrams: Column) -> Column:
        sorted_trigrams = sort_array(
            transform(
                trigrams,
                lambda trigram, i: struct(trigram.alias("words"), i.alias("start")),
            )
        )
        return when(
            size(array_distinct(trigrams)) < size(trigrams),
            let(sorted_trigrams, count_covered_positions),
        ).otherwise(0)

    start_words = F.slice(words, 1, size(words) - 2)
    return let(
        transform(
            start_words,
            lambda word, i: concat_ws(" ", word, words[i + 1], words[i + 2]),
        ),
        count_from_trigrams,
    )
