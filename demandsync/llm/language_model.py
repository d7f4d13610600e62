"""Score documents with an n-gram model smoothed by deleted interpolation.

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of
each order (Jelinek and Mercer, 1980). The weights are bucketed by the longest context seen in
training and the log2 of its count. They are fitted by expectation-maximisation on a fold of the
training documents, using leave-one-document-out counts.

Text is tokenized on ASCII whitespace, with A-Z lower-cased and one end token per document.
No n-gram is pruned, and the counts are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.llm.ngram_counts import (
    COUNTED,
    TUNING,
    UNSEEN,
    Segment,
    count_ngrams,
    counts_by_token,
    write_segments,
)
from demandsync.llm.tables import document_id, join_lookup

MAX_ORDER = 3
# Number of log2 quantization levels for counts and estimates. The last level represents 0.
_LEVELS = 64
# Add-k smoothing constant for the unigram baseline.
_BASELINE_K = 0.1
# Prior strength, in tokens, that shrinks a bucket's weights toward those of its context length.
_PRIOR_TOKENS = 5.0
_EM_STEPS, _EM_TOLERANCE = 200, 1e-5
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class TrainingTotals:
    """The model order and the training set's document count, token count and vocabulary size."""

    order: int
    documents: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        """The uniform probability over the vocabulary plus one out-of-vocabulary token."""
        return 1 / (self.vocabulary + 1)

    def estimates(
        self, segment: Segment, responses: pa.Table, deleted: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's count and bucket, and one row of probability estimates per order.

        With `deleted`, each document's own n-grams are excluded from its counts (leave-one-out).
        """
        n_tokens = len(segment.tokens)
        context_counts = self.tokens - deleted * np.repeat(
            segment.lengths, segment.lengths
        )
        buckets = np.where(context_counts > 0, _LEVELS, 0)
        estimates = np.empty((self.order, n_tokens))
        for order in range(1, self.order + 1):
            counts = counts_by_token(segment, responses, order, deleted)
            estimates[order - 1] = counts / np.maximum(context_counts, 1)
            if order == 1:
                token_counts = counts
            else:
                buckets = np.where(
                    context_counts > 0,
                    order * _LEVELS + np.frexp(context_counts)[1],
                    buckets,
                )
            # Every token except the end token has a successor, so n-gram counts equal context counts.
            context_counts = segment.previous(counts, self.documents - deleted)
        return token_counts, buckets, estimates


@dataclass(frozen=True)
class ScoredCorpus:
    """Document `scores` and per-bucket interpolation `weights` (uniform first, then each order)."""

    scores: DataFrame
    weights: np.ndarray
    totals: TrainingTotals


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    tuning_folds: int = 10,
    segment_bytes: int = 4 * 1024 * 1024,
) -> ScoredCorpus:
    """Train on the `(doc_id, text)` rows where `is_training` is true, and score all rows.

    Training documents are hashed by id into `tuning_folds` folds, one of which tunes the weights.
    Each row, including duplicates, gets `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, `score` (the log10 probability of its full text) and `base_score`
    (the same under an add-0.1 unigram model). Training documents are scored with their own n-grams
    counted, so compare held-out documents only with each other.

    Null text is treated as empty and has only the end token. Without training documents, both
    scores are 0. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    in_tuning_fold = F.pmod(F.xxhash64(document_id()), F.lit(tuning_folds)) == 0
    role = F.when(
        is_training, F.when(in_tuning_fold, TUNING).otherwise(COUNTED)
    ).otherwise(UNSEEN)
    segments = write_segments(docs, role, segment_bytes)

    train_flag = (F.col("role") != UNSEEN).cast("long")
    total_tokens, n_train_docs, n_train_tokens = _collect_sums(
        segments,
        F.col("n_tokens"),
        train_flag * F.size("lengths"),
        train_flag * F.col("n_tokens"),
    )
    counts_by_order = [
        count_ngrams(segments, n, total_tokens) for n in range(1, order + 1)
    ]
    totals = TrainingTotals(
        order,
        n_train_docs,
        n_train_tokens,
        *_collect_sums(counts_by_order[0], F.col("n_distinct")),
    )
    responses = reduce(DataFrame.unionByName, counts_by_order).drop("n_distinct")
    weights = fit_weights(*_held_out_counts(segments, responses, totals))

    def score_segment(row: pa.StructScalar, responses: pa.Table) -> pa.Table:
        segment = Segment.read(row)
        counts, buckets, estimates = totals.estimates(segment, responses)
        interpolated_probs = weights[buckets, 0] * totals.uniform
        for n, estimate in enumerate(estimates, 1):
            interpolated_probs += weights[buckets, n] * estimate
        baseline_probs = (counts + _BASELINE_K) / (
            totals.tokens + _BASELINE_K * (totals.vocabulary + 1)
        )
        n_docs = len(segment.lengths)
        return pa.table(
            {
                "doc_id": row["doc_ids"].values,
                "held_out": np.full(n_docs, row["role"].as_py() == UNSEEN),
                "n_tokens": segment.lengths,
                "n_known": np.add.reduceat(counts > 0, segment.starts, dtype=np.int64),
                "train_tokens": np.full(n_docs, totals.tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), segment.starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), segment.starts),
            }
        )

    return ScoredCorpus(
        _apply_with_ngram_counts(segments, responses, score_segment, _SCORES_SCHEMA),
        weights,
        totals,
    )


def _collect_sums(df: DataFrame, *columns: Column) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _apply_with_ngram_counts(
    segments: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.StructScalar, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def apply_to_segment(segment: pa.Table, responses: pa.Table) -> pa.Table:
        return func(segment.to_struct_array()[0], responses)

    cogrouped = segments.groupBy("segment").cogroup(responses.groupBy("segment"))
    return cogrouped.applyInArrow(apply_to_segment, schema)


def _held_out_counts(
    segments: DataFrame, responses: DataFrame, totals: TrainingTotals
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a histogram of the tuning tokens by bucket and estimates, as input to `fit_weights`.

    Estimates are quantized to powers of two, so the number of cells is O(log^4 n) in the corpus
    size and stays below 2.5 million for up to 10^13 tokens.
    """
    shape = ((totals.order + 1) * _LEVELS, *[_LEVELS] * totals.order)

    def build_histogram(row: pa.StructScalar, responses: pa.Table) -> pa.Table:
        _, buckets, estimates = totals.estimates(
            Segment.read(row), responses, deleted=True
        )
        levels = np.rint(-np.log2(np.maximum(estimates, 0.5 ** (_LEVELS - 1)))).astype(
            np.int64
        )
        cell_counts = np.unique(
            np.ravel_multi_index((buckets, *levels), shape), return_counts=True
        )
        return pa.table(list(cell_counts), ["cell", "count"])

    tuning_segments = segments.filter(F.col("role") == TUNING)
    tuning_responses = join_lookup(
        responses, tuning_segments.select("segment"), "segment", "left_semi"
    )
    histograms = _apply_with_ngram_counts(
        tuning_segments, tuning_responses, build_histogram, "cell long, count long"
    )
    cell_counts = (
        histograms.groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("cell")
    )
    buckets, *levels = np.unravel_index(cell_counts["cell"].to_numpy(), shape)
    estimates = [np.where(level < _LEVELS - 1, 0.5**level, 0) for level in levels]
    uniform = np.full(len(buckets), totals.uniform)
    return (
        buckets,
        np.column_stack([uniform, *estimates]),
        cell_counts["count"].to_numpy(),
    )


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's mixture weights from the held-out `counts` of each row of `estimates`.

    Weights are first fitted per context length. These act as the prior for that length's buckets,
    and as the fallback for buckets without held-out tokens. An order whose context is unseen gets
    zero weight.
    """
    order_mask = np.tri(estimates.shape[1])
    uniform_prior = order_mask / order_mask.sum(axis=1, keepdims=True)
    weights_by_length = _expectation_maximisation(
        buckets // _LEVELS, estimates, counts, uniform_prior
    )
    return _expectation_maximisation(
        buckets, estimates, counts, weights_by_length.repeat(_LEVELS, axis=0)
    )


def _expectation_maximisation(
    groups: np.ndarray, estimates: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    weights = prior
    for _ in range(_EM_STEPS):
        joint = weights[groups] * estimates
        weighted_posteriors = joint * (counts / joint.sum(axis=1))[:, None]
        expected_counts = np.column_stack(
            [
                np.bincount(groups, posterior, len(prior))
                for posterior in weighted_posteriors.T
            ]
        )
        expected_counts = expected_counts + _PRIOR_TOKENS * prior
        prev_weights = weights
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights
