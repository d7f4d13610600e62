"""Rate text quality with a Bradley-Terry model, and filter at a quantile of the ratings.

A text's rating is linear in its features. The probability that one text is preferred to another is
the logistic function of their rating difference, so the weights are learned by logistic regression
on the feature differences of preference pairs. A rating depends only on the text.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.llm.tables import (
    document_id,
    limit_arrow_batches,
    join_lookup,
    sample_by_hash,
    materialize_table,
    to_utf8_bytes,
)

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"|\t",
    b"#$%&*+=@^~_\\/",
    b"()[]{}<>\"'`",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in chars for byte in range(256)] for chars in _BYTE_CLASSES], float
)
_SHORT_WORD_LENGTH = 3
N_FEATURES = 2 * (len(_BYTE_CLASSES) + 9)

# Ratings are clipped to this range and rounded down to this step, which bounds the histogram size.
LOWEST_RATING = -64.0
HIGHEST_RATING = 64.0
_RATING_STEP = 1 / 256
_L2_PENALTY = 1e-4
_NEWTON_STEPS = 50


def extract_text_features(text: bytes) -> np.ndarray:
    """Compute byte class, word length and repetition features over an entire non-blank text."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    features = np.array(
        [
            *class_counts / len(text),
            math.log(len(words)),
            math.log(word_lengths.mean()),
            np.mean(word_lengths <= _SHORT_WORD_LENGTH),
            1 - len(word_counts) / len(words),
            (max(word_counts.values()) - 1) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            1 - (len(set(zip(words, words[1:], strict=False))) + 1) / len(words),
            1 - len(set(lines)) / len(lines),
            sum(not line.endswith(b".") for line in lines) / len(lines),
        ]
    )
    return np.concatenate([features, np.sqrt(features)])


def _build_feature_matrix(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and a mask of the texts that contain words."""
    features = np.zeros((len(texts), N_FEATURES))
    has_words = np.zeros(len(texts), bool)
    for row, value in enumerate(texts):
        if (text := value.as_py()) and not text.isspace():
            features[row], has_words[row] = extract_text_features(text), True
    return features, has_words


@dataclass(frozen=True)
class Ranker:
    """A linear model (weights and intercept) that maps features to ratings."""

    weights: np.ndarray
    constant: float

    def rating(self, text: Column) -> Column:
        """Return a text's rating in log odds. Null or blank texts get `LOWEST_RATING`."""

        @F.arrow_udf("double")
        def compute_ratings(texts: pa.Array) -> pa.Array:
            features, has_words = _build_feature_matrix(texts)
            raw_ratings = features @ self.weights + self.constant
            quantized = np.floor(raw_ratings / _RATING_STEP) * _RATING_STEP
            clipped = np.clip(quantized, LOWEST_RATING + _RATING_STEP, HIGHEST_RATING)
            return pa.array(np.where(has_words, clipped, LOWEST_RATING))

        return compute_ratings(text.cast("binary"))


def build_preference_pairs(
    labels: DataFrame, max_per_label: int = 5000, pairs_per_doc: int = 8
) -> DataFrame:
    """Build `(winner_id, loser_id)` pairs of a document labelled 1 and one labelled 0.

    At most `max_per_label` documents per label are sampled by hash. Each document of the majority
    class is paired with at most `pairs_per_doc` documents of the minority class.
    """
    n_labels = labels.count()

    def sample_ids(label: int) -> np.ndarray:
        ids_df = (
            _clean_labels(labels).filter(F.col("quality") == label).select("doc_id")
        )
        return sample_by_hash(ids_df, F.xxhash64("doc_id"), max_per_label, n_labels)[
            0
        ].to_numpy()

    positives = sample_ids(1)
    negatives = sample_ids(0)
    minority, majority = sorted([positives, negatives], key=len)
    offsets, indices = np.indices(
        (min(pairs_per_doc, len(minority)), len(majority))
    ).reshape(2, -1)
    paired_ids = (
        majority[indices],
        minority[(indices + offsets) % max(len(minority), 1)],
    )
    winners, losers = paired_ids if majority is positives else reversed(paired_ids)
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": winners, "loser_id": losers})
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by id, dropping null ids, non-binary labels and conflicting labels."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    averaged_df = valid_df.groupBy(document_id()).agg(F.avg("quality").alias("quality"))
    return averaged_df.filter(F.col("quality").isin(0, 1))


def fit_ranker(docs: DataFrame, pairs: DataFrame, max_pairs: int = 40_000) -> Ranker:
    """Fit a ranker on at most `max_pairs` of the `(winner_id, loser_id)` rows in `pairs`.

    Pairs with an unknown, null or blank document are skipped; duplicate pairs count each time.
    Features are averaged over texts that share an id. With no pairs, all non-blank texts rate 0.
    """
    limit_arrow_batches(docs.sparkSession)
    id_cols = [
        F.col(name).cast("long").alias(name) for name in ("winner_id", "loser_id")
    ]
    valid_df = pairs.select(*id_cols).dropna()
    pair_hash = F.xxhash64("winner_id", "loser_id")
    sample = np.column_stack(
        sample_by_hash(valid_df, pair_hash, max_pairs, pairs.count()).columns
    )
    ids, features = _features_by_id(docs, np.unique(sample))
    sample = sample[np.isin(sample, ids).all(axis=1)]
    if not len(sample):
        return Ranker(np.zeros(N_FEATURES), 0.0)
    winners, losers = features[np.searchsorted(ids, sample.T)]
    feature_std = np.maximum(features.std(axis=0), 0.01)
    weights = fit_bradley_terry((winners - losers) / feature_std) / feature_std
    return Ranker(weights, -float(np.median(features @ weights)))


def _features_by_id(docs: DataFrame, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted `ids` that have a non-blank text, and their features."""

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        features, has_words = _build_feature_matrix(texts)
        return pa.array(list(features), pa.list_(pa.float64()), mask=~has_words)

    # Small enough to broadcast: at most two ids per sampled pair.
    ids_df = F.broadcast(docs.sparkSession.createDataFrame(pa.table({"doc_id": ids})))
    texts_df = docs.select(document_id(), to_utf8_bytes("text")).join(
        ids_df, "doc_id", "left_semi"
    )
    means = [F.avg(F.col("features")[index]) for index in range(N_FEATURES)]
    features_df = texts_df.select("doc_id", compute_features("text").alias("features"))
    table = (
        features_df.groupBy("doc_id")
        .agg(*means)
        .toArrow()
        .drop_null()
        .sort_by("doc_id")
    )
    return table["doc_id"].to_numpy(), np.column_stack(table.columns[1:])


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit weights that minimize the L2-regularized logistic loss on winner-minus-loser features."""
    n_pairs, n_features = differences.shape
    penalty = _L2_PENALTY * n_pairs + 0.1

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
        step = np.linalg.solve(
            hessian + penalty * np.eye(n_features),
            differences.T @ error_prob - penalty * weights,
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights


@dataclass(frozen=True)
class Threshold:
    """A cutoff that rejects texts rated below `rating`, a fraction `quantile` of the corpus."""

    rating: float
    quantile: float

    def score(self, rating: Column, score_at_threshold: float = 0.5) -> Column:
        """Convert a rating to a win probability that is `score_at_threshold` at the threshold."""
        odds = score_at_threshold / (1 - score_at_threshold)
        return odds / (odds + F.exp(self.rating - rating))


def quantile_threshold(
    ratings: DataFrame, quantile: float | None = None, labels: DataFrame | None = None
) -> Threshold:
    """Compute an exact quantile threshold over all `(doc_id, rating)` rows in `ratings`.

    With `quantile`, reject as many documents as possible without exceeding that fraction. With
    `labels`, use the quantile that misclassifies the fewest labelled documents. Tied ratings are
    never split, and texts without words are always rejected.
    """
    if (quantile is None) == (labels is None):
        raise ValueError("give either a quantile or labels")
    df = ratings.select(document_id(), "rating")
    if labels is None:
        df = df.withColumn("quality", F.lit(None).cast("int"))
    else:
        df = join_lookup(df, _clean_labels(labels), "doc_id", "left")
    aggs = (
        F.count("*"),
        F.count_if(F.col("quality") == 1),
        F.count_if(F.col("quality") == 0),
    )
    histogram = df.groupBy("rating").agg(*aggs).toArrow()

    # Candidate threshold i lies between the ratings grid[i] and grid[i + 1].
    grid = np.arange(LOWEST_RATING, HIGHEST_RATING + _RATING_STEP, _RATING_STEP)
    counts = np.zeros((3, len(grid)), np.int64)
    counts[:, np.searchsorted(grid, histogram["rating"])] = np.array(
        histogram.columns[1:]
    )
    rejected, false_negatives, true_negatives = counts.cumsum(axis=1)
    if labels is None:
        cutoff_index = max(
            np.searchsorted(rejected, quantile * rejected[-1], "right") - 1, 0
        )
    elif true_negatives[-1] == true_negatives[0]:
        cutoff_index = 0
    else:
        errors = false_negatives - true_negatives
        best_indices = np.flatnonzero(errors == errors.min())
        cutoff_index = best_indices[len(best_indices) // 2]
    rejected_fraction = rejected[cutoff_index] / max(rejected[-1], 1)
    return Threshold(
        float(grid[cutoff_index] + _RATING_STEP / 2), float(rejected_fraction)
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted ranker, its `ratings` for a corpus, and the threshold derived from them."""

    ranker: Ranker
    ratings: DataFrame
    threshold: Threshold

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to rows above the threshold. Re-rating them is cheaper than shuffling texts."""
        return docs.filter(self.ranker.rating(F.col("text")) > self.threshold.rating)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_per_label: int = 5000,
) -> QualityClassifier:
    """Train on `labels` `(doc_id, quality)`, rate `docs` `(doc_id, text)` and select a threshold.

    The ranker is fitted on at most `max_per_label` documents per label; the threshold uses all
    documents and labels. Every input row is rated, regardless of its id or length. Null and blank
    texts are rejected, and if no label is 0 all others pass. Other columns are ignored.
    """
    ranker = fit_ranker(docs, build_preference_pairs(labels, max_per_label))
    ratings = materialize_table(
        docs.select(document_id(), ranker.rating(F.col("text")).alias("rating"))
    )
    threshold = quantile_threshold(
        ratings, quantile, labels if quantile is None else None
    )
    return QualityClassifier(ranker, ratings, threshold)
