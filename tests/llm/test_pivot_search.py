"""Tests for pivot-based top-k search against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from demandsync.llm.pivot_search import (
    CandidateBlock,
    build_pivot_table,
    quantize,
    top_k,
)
from demandsync.llm.queries import nearest_vectors
from demandsync.llm.statements import NEAREST_VECTORS
from tests.llm.corpus import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, to_multiset, create_df, collect_sorted

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def run_pivot_search(spark, candidates, queries, k, **options):
    candidates_df, queries_df = (
        with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
        for rows in (candidates, queries)
    )
    return to_multiset(
        top_k(build_pivot_table(candidates_df, n_pivots=6), queries_df, k, **options)
    )


def compute_reference_top_k(candidates, queries, k):
    def clamped_dot_product(left, right):
        dot_product = sum(x * y for x, y in zip(left, right, strict=False))
        return max(-(2**63), min(dot_product, 2**63 - 1))

    candidates, queries = (
        [row for row in rows if None not in row] for rows in (candidates, queries)
    )
    results = Counter()
    for query_id, query in queries:
        top_matches = sorted(
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )[:k]
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        )
    return results


def test_top_k_handles_ties_and_varied_norms_across_tiles(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (900, 3)) * rng.choice([1, 1, 5], (900, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    assert run_pivot_search(
        spark, rows, rows[::2], 7, block_rows=300
    ) == compute_reference_top_k(rows, rows[::2], 7)


def test_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-99, 99, (20, 16)).repeat(200, 0) + rng.integers(
        -5, 5, (4000, 16)
    )
    distances = np.linalg.norm(vectors[:, None] - vectors[::200], axis=2)
    block = CandidateBlock(
        np.arange(4000), vectors, distances, (vectors**2).sum(axis=1).max()
    )
    for query_id in (7, 1234, 3999):
        bounds = block.upper_bounds(vectors[query_id], distances[query_id])
        assert (bounds >= vectors @ vectors[query_id]).all()
        ids, _, n_scored = block.best(vectors[query_id], distances[query_id], 5, None)
        assert (
            ids.tolist()
            == np.argsort(-vectors @ vectors[query_id], kind="stable")[:5].tolist()
        )
        assert n_scored < 4000 / 5


def test_three_pass_search_handles_blocks_smaller_than_k(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-2, 3, (50, 2)).tolist()))
    assert run_pivot_search(
        spark, rows, rows[:4], 12, block_rows=5
    ) == compute_reference_top_k(rows, rows[:4], 12)


def test_score_threshold_is_inclusive_and_prunes_distant_block():
    vectors = np.array([[9, 0], [8, 1], [8, -1], [7, 0]])
    pivots = np.array([[10, 0], [-10, 0]])
    block = CandidateBlock(
        np.arange(4), vectors, np.linalg.norm(vectors[:, None] - pivots, axis=2), 100
    )
    near_result, far_result = (
        block.best(q, np.linalg.norm(q - pivots, axis=1), 4, None, 80) for q in pivots
    )
    assert near_result[0].tolist() == [0, 1, 2]
    assert (far_result[0].tolist(), far_result[2]) == ([], 0)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [1.0, -float("inf")],
    ]
    embeddings_df = create_df(
        spark, "vec_id long, embedding array<float>", list(enumerate(vectors))
    )
    actual = collect_sorted(
        embeddings_df.withColumn("vector", quantize(F.col("embedding"))),
        "vec_id",
        "vector",
    )
    assert [vector for _, vector in actual] == [[128, -1], [], None, None, None, None]


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1, 2, 3]),
        (1, [1, 2, 3]),
        (2, [4]),
        (3, []),
        (4, None),
        (None, [9, 9, 9]),
        (5, [0, 0, 0]),
        (-6, [2**55 + 1, 1, 1]),
        (7, [-(2**62), 5, 5, 5]),
    ]
    assert run_pivot_search(spark, rows, rows, 9) == compute_reference_top_k(
        rows, rows, 9
    )


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    single_row = [(1, [1, 2])]
    for candidates, queries in [
        ([], single_row),
        (single_row, []),
        (single_row, single_row),
    ]:
        assert not run_pivot_search(spark, candidates, queries, 5)


def test_nearest_vectors_match_reference_sql_on_sample_data(spark, small_source):
    assert_same_rows(
        nearest_vectors(spark, small_source),
        run_reference_sql(small_source, NEAREST_VECTORS),
    )
