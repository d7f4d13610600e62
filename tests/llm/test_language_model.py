"""Test scores against a pure Python reference, and interpolation weights on held-out text."""

from __future__ import annotations

import zlib
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandsync.llm.language_model import fit_weights, score_documents
from demandsync.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    run_reference_sql,
    tokenize_words,
)
from tests.support import collect_sorted

COLUMNS = [
    "doc_id",
    "n_tokens",
    "held_out",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
]


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *tokenize_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def compute_reference_scores(
    rows: list[tuple], is_training, weights: np.ndarray
) -> list[tuple]:
    train_trigrams = [
        gram
        for doc_id, text, *_ in rows
        if is_training(doc_id)
        for gram in extract_trigrams(text)
    ]
    ngram_counts = Counter(gram[skip:] for gram in train_trigrams for skip in range(3))
    context_counts = Counter(
        gram[skip:2] for gram in train_trigrams for skip in range(3)
    )
    vocab_size = len({gram[2] for gram in train_trigrams}) + 1

    def compute_probability(gram: tuple) -> float:
        suffixes = [gram[skip:] for skip in (2, 1, 0) if context_counts[gram[skip:2]]]
        bucket = 64 * len(suffixes) + (
            context_counts[suffixes[-1][:-1]].bit_length() if len(suffixes) > 1 else 0
        )
        estimates = [
            1 / vocab_size,
            *(ngram_counts[ngram] / context_counts[ngram[:-1]] for ngram in suffixes),
        ]
        return weights[bucket, : len(estimates)] @ estimates

    scores = []
    for doc_id, text, *_ in rows:
        unigram_counts = [ngram_counts[gram[2:]] for gram in extract_trigrams(text)]
        base_score = sum(
            log10((count + 0.1) / (len(train_trigrams) + 0.1 * vocab_size))
            for count in unigram_counts
        )
        score = sum(log10(compute_probability(gram)) for gram in extract_trigrams(text))
        stats = (
            len(unigram_counts),
            not is_training(doc_id),
            sum(map(bool, unigram_counts)),
            len(train_trigrams),
        )
        scores.append((doc_id, *stats, pytest.approx(base_score), pytest.approx(score)))
    return sorted(scores, key=lambda row: (row[0] is not None, row[0], row[1]))


def test_edge_case_scores_match_reference(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (i, generate_text(i, i % 30), None) for i in range(10, 70)
    ]
    docs = documents(spark, rows)
    scored = score_documents(
        docs, F.col("doc_id") % 5 != 0, tuning_folds=3, segment_bytes=2000
    )
    expected = compute_reference_scores(
        rows, lambda doc_id: bool(doc_id and doc_id % 5), scored.weights
    )
    assert collect_sorted(scored.scores, *COLUMNS) == expected

    # Each estimate sums to 1 over the vocabulary, so with these weights the mixture does too.
    assert np.allclose(scored.weights.sum(axis=1), 1)
    assert (
        not scored.weights[: 3 * 64, 3].any() and not scored.weights[: 2 * 64, 2].any()
    )
    rescored = score_documents(
        docs.coalesce(1), F.col("doc_id") % 5 != 0, tuning_folds=3
    )
    assert np.array_equal(rescored.weights, scored.weights)


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0, 0], [0, 0.1, 0.9, 0]]
    ).T
    true_weights = {130: [0.2, 0.7, 0.1], 135: [0.2, 0.1, 0.7]}
    counts = np.concatenate(
        [10**6 * components @ mixture for mixture in true_weights.values()]
    )
    weights = fit_weights(
        np.repeat(list(true_weights), 4), np.tile(components, (2, 1)), counts
    )
    assert weights[list(true_weights)] == pytest.approx(
        np.array(list(true_weights.values())), abs=0.005
    )
    assert weights[140] == pytest.approx([0.2, 0.4, 0.4], abs=0.005)


def test_ordered_text_scores_higher_than_shuffled_text(spark):
    rng = Random(0)

    def sample_markov_chain() -> list[str]:
        words = rng.choices(range(12), k=2)
        while len(words) < 80:
            words.append((words[-2] + 5 * words[-1] + (rng.random() < 0.2)) % 12)
        return list(map(str, words))

    ordered_words = sample_markov_chain()
    texts = [
        ordered_words,
        rng.sample(ordered_words, 80),
        *(sample_markov_chain() for _ in range(100)),
    ]
    docs = documents(spark, [(i, " ".join(text), None) for i, text in enumerate(texts)])
    scores = score_documents(docs, F.col("doc_id") > 1).scores.filter("held_out")
    (_, ordered_base, ordered_score), (_, shuffled_base, shuffled_score) = (
        collect_sorted(scores, "doc_id", "base_score", "score")
    )
    assert ordered_base == pytest.approx(shuffled_base)
    assert shuffled_score < ordered_base < 2 * ordered_score


def test_sample_scores_match_reference_and_improve_on_baseline(spark, small_source):
    rows = [
        tuple(row.values())
        for row in run_reference_sql(small_source, "FROM documents").to_pylist()
    ]
    expected = compute_reference_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10, np.ones((256, 4))
    )
    actual = collect_sorted(language_model_scores(spark, small_source), *COLUMNS)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert sum(row[-1] - row[-2] for row in actual if row[2]) > 0


def test_handles_empty_training_set_and_empty_corpus(spark):
    scores = score_documents(
        documents(spark, [(1, "a b", None)]), F.lit(False), order=2
    ).scores
    assert collect_sorted(scores, *COLUMNS) == [(1, 3, True, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), F.lit(True), order=1).scores.isEmpty()
