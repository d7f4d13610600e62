"""Tests for the quality classifier: Bradley-Terry fitting, thresholds and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandsync.llm import quality
from demandsync.llm.queries import (
    is_held_out,
    quality_scores,
    read_table,
    training_labels,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import create_df, collect_sorted

LABELS_SCHEMA = "doc_id long, quality int"
CLEAN_DOCUMENTS = [(100 + i, generate_text(20 + 9 * i, i), "s") for i in range(30)]
# Synthetic text, deliberately corrupted for the test.
LOW_QUALITY_DOCUMENTS = [
    (200 + i, generate_text(20 + 25 * i, i).upper().replace(" ", "!! "), "s")
    for i in range(10)
]


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.7, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    winner_minus_loser = np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    assert quality.fit_bradley_terry(winner_minus_loser) == pytest.approx(
        true_weights, abs=0.06
    )


def test_preference_pairs_are_capped_and_skip_invalid_labels(spark):
    rows = [(doc_id, int(doc_id >= 3)) for doc_id in range(50)] + [
        (None, 0),
        (60, None),
        (2, 1),
        (0, 0),
    ]
    pairs = quality.build_preference_pairs(
        create_df(spark, LABELS_SCHEMA, rows), max_per_label=10
    ).collect()
    assert len(set(pairs)) == len(pairs) == 20
    assert {pair.loser_id for pair in pairs} == {0, 1}
    assert all(3 <= pair.winner_id < 50 for pair in pairs)


def test_quantile_threshold_does_not_split_ties(spark):
    values = [0.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0]
    ratings_df = create_df(spark, "doc_id long, rating double", list(enumerate(values)))
    for quantile, n_rejected in [(0.0, 0), (0.4, 1), (0.5, 4), (1.0, 8)]:
        threshold = quality.quantile_threshold(ratings_df, quantile)
        assert sum(value < threshold.rating for value in values) == n_rejected
        assert threshold.quantile == n_rejected / 8


def test_classifier_is_accurate_on_held_out_documents(spark, medium_source):
    scores_df = quality_scores(spark, medium_source)
    scores_pdf = scores_df.join(
        read_table(spark, medium_source, "labels"), "doc_id", "left"
    ).toPandas()
    assert len(scores_pdf) == 1000 and scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out & scores_pdf.quality.notna()]
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.97
    assert training_labels(spark, medium_source).where(is_held_out(5)).isEmpty()


def test_handles_edge_case_documents(spark):
    docs = documents(
        spark, CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS + EDGE_CASE_DOCUMENTS
    )
    label_rows = [
        (row[0], int(row in CLEAN_DOCUMENTS))
        for row in CLEAN_DOCUMENTS[::2] + LOW_QUALITY_DOCUMENTS[::2]
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [*label_rows, (1, 1), (6, 1), (999, 0), (None, None)]
    )
    classifier = quality.fit_classifier(docs, labels_df)
    assert classifier.ratings.where(F.col("rating").between(-64, 64)).count() == 50
    filtered_df = classifier.keep(docs)
    assert filtered_df.columns == docs.columns
    ids = [doc_id for (doc_id,) in collect_sorted(filtered_df, "doc_id")]
    assert (
        set(ids) >= {None, *(row[0] for row in CLEAN_DOCUMENTS)} and ids.count(6) == 3
    )
    assert not set(ids) & {1, 2, 3, *(row[0] for row in LOW_QUALITY_DOCUMENTS)}


def test_handles_empty_labels_or_documents(spark):
    empty_labels_df = create_df(spark, LABELS_SCHEMA, [])
    docs = documents(spark, EDGE_CASE_DOCUMENTS[:5])
    assert collect_sorted(
        quality.fit_classifier(docs, empty_labels_df).keep(docs), "doc_id"
    ) == [(4,), (5,)]
    labels_df = create_df(spark, LABELS_SCHEMA, [(1, 0), (2, 1)])
    assert quality.fit_classifier(documents(spark, []), labels_df).ratings.isEmpty()
