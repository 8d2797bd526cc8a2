"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and one binary classifier over character n-grams is trained
per bit. Codewords differ in half their bits, so decoding tolerates a few misclassified bits.
Decoding is loss-weighted (Escalera, Pujol and Radeva 2008): the distance to a codeword is the sum
of the classifiers' losses against its bits, weighted by each classifier's accuracy on that language.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tillroll.llm.batches import map_texts
from tillroll.llm.linear import LinearModel, as_matrix, balanced_sample, fit_logistic
from tillroll.llm.ngrams import NgramSpace
from tillroll.operators.sizing import spread

UNDETERMINED = "und"

_MAX_EXHAUSTIVE_CLASSES = 6


@dataclass(frozen=True)
class LanguageSettings:
    """Training and prediction settings for language identification.

    Training uses at most `max_training_rows` untruncated texts, with an equal quota per language.
    A prediction is ambiguous if its score exceeds the second-best score by less than `least_lead`.
    """

    max_training_rows: int = 4000
    ngrams: NgramSpace = NgramSpace(orders=(1, 2, 3), bits=11)
    least_lead: float = 0.5


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    classifiers: LinearModel
    settings: LanguageSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageModel":
        """Train on deduplicated (`text`, `lang`) pairs, skipping rows with a null language or no letters."""
        valid_df = docs.select("text", "lang").filter(
            isnotnull("lang") & col("text").rlike(r"\p{L}")
        )
        sample_df = spread(
            balanced_sample(valid_df, "lang", col("text"), settings.max_training_rows),
            "draw",
        )
        profile = map_texts(
            "text",
            partial(_compute_ngram_profile_rows, ngrams=settings.ngrams),
            "array<float>",
        )
        table = sample_df.select("draw", "lang", profile.alias("profile")).toArrow()
        table = table.sort_by([("draw", "ascending"), ("lang", "ascending")])
        features = as_matrix(table["profile"], settings.ngrams.size)
        languages, label_indices = np.unique(
            np.array(table["lang"].to_pylist(), object), return_inverse=True
        )

        codewords = make_codewords(len(languages))
        if len(languages) < 2:
            empty_model = LinearModel(
                np.zeros((settings.ngrams.size, 0), np.float32), np.zeros(0)
            )
            return cls(list(languages), codewords, codewords, empty_model, settings)
        target_bits = codewords[label_indices] > 0
        classifiers = fit_logistic(features, target_bits, steps=80, ridge=0.01)
        is_correct = (classifiers.margins(features) > 0) == target_bits
        reliability = np.array(
            [
                is_correct[label_indices == index].sum(axis=0) + 1
                for index in range(len(languages))
            ]
        )
        bit_weights = reliability / reliability.sum(axis=1, keepdims=True)
        return cls(list(languages), codewords, bit_weights, classifiers, settings)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` (0 to 1) and an `ambiguous` flag per row, without a shuffle.

        Null texts and texts with no letters are labelled `und`, scored 0 and flagged as ambiguous,
        as are all texts if the training set was empty. Ties go to the language that sorts first.
        Duplicate rows and null ids are preserved, other columns are ignored, and empty input
        returns no rows. Texts are never truncated.
        """
        prediction = map_texts(
            "text",
            self.predict,
            "struct<lang_pred: string, score: double, ambiguous: boolean>",
        )
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        undetermined = (UNDETERMINED, 0.0, True)
        if not self.languages:
            return [undetermined] * len(texts)
        profiles = _compute_ngram_profiles(texts, self.settings.ngrams)
        scores = self.decode(self.classifiers.margins(profiles))
        second_best, best = np.sort(np.pad(scores, [(0, 0), (1, 0)]), axis=1)[:, -2:].T
        ambiguous = best - second_best < self.settings.least_lead
        predictions = zip(
            map(self.languages.__getitem__, scores.argmax(axis=1)),
            best.tolist(),
            ambiguous.tolist(),
        )
        return [
            prediction if has_letter else undetermined
            for prediction, has_letter in zip(predictions, profiles.any(axis=1))
        ]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's per-bit log-odds to language scores with a softmax over negative codeword distances."""
        positive_bits = self.codewords > 0
        distances = np.einsum(
            "rb,lb->rl", np.logaddexp(0, -margins), self.bit_weights * positive_bits
        )
        distances += np.einsum(
            "rb,lb->rl", np.logaddexp(0, margins), self.bit_weights * ~positive_bits
        )
        # Two codewords differ in about half their bits, so doubling the difference scales it to one classifier's log-odds.
        exp_scores = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def make_codewords(num_classes: int) -> np.ndarray:
    """Build one +1/-1 codeword per class, using an exhaustive code for few classes and a Hadamard code otherwise."""
    class_indices = np.arange(num_classes)[:, None]
    if num_classes <= _MAX_EXHAUSTIVE_CLASSES:
        bits = np.arange(1, 2 ** max(num_classes - 1, 0)) >> class_indices
    else:
        bits = np.bitwise_count(
            np.arange(1, 2 ** (num_classes - 1).bit_length()) & class_indices
        )
    return 1.0 - 2.0 * (bits & 1)


def _compute_ngram_profiles(texts: list[str], ngrams: NgramSpace) -> np.ndarray:
    """Return the square roots of the relative n-gram frequencies, giving unit vectors regardless of text length."""
    counts = ngrams.counts(texts).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _compute_ngram_profile_rows(
    texts: list[str], ngrams: NgramSpace
) -> list[np.ndarray]:
    return list(_compute_ngram_profiles(texts, ngrams))
