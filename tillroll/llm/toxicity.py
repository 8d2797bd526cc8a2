"""Score documents for toxicity after deobfuscating leetspeak, spacing and repetition.

There is no built-in word list. The model learns which character n-grams in deobfuscated text
predict the toxic label, in any language, and scores a text by the density of those n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, sqrt

from tillroll.llm.batches import map_texts, slice_bounds
from tillroll.llm.deobfuscation import Deobfuscator
from tillroll.llm.linear import (
    LinearModel,
    as_matrix,
    balanced_sample,
    fit_logistic,
    sigmoid,
)
from tillroll.llm.ngrams import NgramSpace
from tillroll.sources.scratch import stage_as_parquet

_NGRAMS = NgramSpace(orders=(4, 5, 6, 7, 8), bits=22)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training uses at most `max_training_rows` labelled texts, untruncated, and selects `markers` n-gram features."""

    max_training_rows: int = 10_000
    markers: int = 1024


@dataclass(frozen=True)
class ToxicityMarkers:
    """N-gram features correlated with toxicity, weighted by `trust`. All other buckets map to one discarded column."""

    column_of: np.ndarray
    trust: np.ndarray

    def features(self, texts: list[str]) -> np.ndarray:
        counts = _NGRAMS.counts(texts, self.column_of, len(self.trust) + 1)[:, :-1]
        return (
            _density(counts, np.array([[len(text)] for text in texts])) * self.trust
        ).astype(np.float32)

    def feature_rows(self, texts: list[str]) -> list[np.ndarray]:
        return list(self.features(texts))


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    markers: ToxicityMarkers
    classifier: LinearModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit the character model on all of `docs` and the classifier on `labels` (`doc_id`, `toxic`).

        Labels other than 0 and 1, and labels with no matching document, are ignored. If there are
        no toxic examples, no text is classified as toxic.
        """
        deobfuscator = Deobfuscator.fit(docs)
        valid_labels = (
            labels.select("doc_id", col("toxic").cast("int"))
            .dropna()
            .filter(col("toxic").isin(0, 1))
        )
        # The sample size is capped, so it is safe to broadcast, which avoids shuffling the texts for the join.
        sampled_labels = broadcast(
            balanced_sample(
                valid_labels, "toxic", col("doc_id"), settings.max_training_rows
            )
        )
        labelled_df = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .groupBy("draw", "toxic")
            .agg(F.max("text"))
        )
        labelled_df = labelled_df.toDF("draw", "toxic", "text").repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
        sample_df = stage_as_parquet(
            labelled_df.withColumn(
                "text", map_texts("text", deobfuscator.restore_all, "string")
            )
        )

        markers = _find_markers(sample_df, settings.markers)
        features_df = sample_df.select(
            "draw",
            "toxic",
            map_texts("text", markers.feature_rows, "array<float>").alias("features"),
        )
        table = features_df.toArrow().sort_by(
            [("draw", "ascending"), ("toxic", "ascending")]
        )
        features = as_matrix(table["features"], len(markers.trust))
        return cls(
            deobfuscator, markers, _fit_classifier(features, table["toxic"].to_numpy())
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` (0 to 1) and `predicted` (1 if `score` >= 0.5), without a shuffle.

        The score is the probability of label 1 assuming balanced classes, and depends only on the
        text. Null text is scored as empty. Duplicate rows are each returned, null ids are passed
        through, other columns are ignored, and empty input returns no rows. Texts are never
        truncated.
        """
        scored_df = docs.select(
            "doc_id", map_texts("text", self.scores, "double").alias("score")
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def restore(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the deobfuscated `text` used for scoring."""
        return docs.select(
            "doc_id",
            map_texts("text", self.deobfuscator.restore_all, "string").alias("text"),
        )

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(
            self.classifier.margins(
                self.markers.features(self.deobfuscator.restore_all(texts))
            )
        )[:, 0]


def _density(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Normalise counts to [0, 1], saturating at two occurrences plus one per 500 characters."""
    return np.minimum(1, counts / (2 + lengths / 500))


def _find_markers(sample_df: DataFrame, max_markers: int) -> ToxicityMarkers:
    """Select the n-grams whose density best correlates with the label, weighted by its share in toxic texts."""
    num_rows, toxic_rate = sample_df.agg(count("*"), avg("toxic")).first()
    moments_df = sample_df.mapInArrow(
        _density_moments, "bucket long, total double, squares double, in_toxic double"
    )
    sums_df = (
        moments_df.groupBy("bucket")
        .sum("total", "squares", "in_toxic")
        .toDF(*moments_df.columns)
    )
    total, sum_squares, toxic_total = map(col, moments_df.columns[1:])
    # The smoothing constants below prevent rare n-grams from appearing highly predictive.
    correlation = (toxic_total - total * toxic_rate) / sqrt(
        sum_squares - total * total / max(num_rows, 1) + 0.25
    )
    weight = F.round((toxic_total / (total + 0.5)) ** 2, 6)
    ranked_df = sums_df.filter(correlation > 0).orderBy(
        F.round(correlation, 6).desc(), "bucket"
    )
    top_markers = ranked_df.select("bucket", weight).take(max_markers)
    bucket_to_column = np.full(
        _NGRAMS.size, len(top_markers), np.min_scalar_type(len(top_markers))
    )
    bucket_to_column[[bucket for bucket, _ in top_markers]] = np.arange(
        len(top_markers)
    )
    return ToxicityMarkers(
        bucket_to_column, np.array([weight for _, weight in top_markers])
    )


def _density_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slice_bounds(batch["text"]):
            texts, labels = (
                batch["text"][start:stop].to_pylist(),
                batch["toxic"][start:stop].to_numpy(),
            )
            keys = [
                rows.astype(np.int64) * _NGRAMS.size + buckets
                for rows, buckets in _NGRAMS.occurrences(texts)
            ]
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            rows, buckets = np.divmod(keys, _NGRAMS.size)
            density = _density(counts, np.array(list(map(len, texts)))[rows])
            buckets, index = np.unique(buckets, return_inverse=True)
            sums = [
                np.bincount(index, terms).astype(float)
                for terms in (density, density**2, density * labels[rows])
            ]
            yield pa.record_batch(
                [buckets, *sums], ["bucket", "total", "squares", "in_toxic"]
            )


def _fit_classifier(features: np.ndarray, labels: np.ndarray) -> LinearModel:
    prior_log_odds = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    if not features.size:
        return LinearModel(
            np.zeros((features.shape[1], 1), np.float32), np.array([prior_log_odds])
        )
    model = fit_logistic(
        features, labels[:, None], steps=300, ridge=0.002, lasso=0.01, positive=True
    )
    return LinearModel(model.weights, model.bias - prior_log_odds)
