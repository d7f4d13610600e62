"""Exact top-k search by integer inner product, using a table of precomputed pivot distances.

By the triangle inequality, |d(q, p) - d(x, p)| <= d(q, x) for every pivot p, and the largest of
these lower bounds gives an upper bound on the inner product, (|q|^2 + |x|^2 - d(q, x)^2) / 2.
Candidates are scored in descending order of upper bound, until the next bound is below the k-th
best score (after Mico, Oncina and Vidal, 1994). How much this prunes depends on how clustered the
vectors are.

Query blocks are paired with table blocks in tiles of bounded size, and only each tile's top rows
are merged. The table is searched in passes of increasing size, and each pass uses a query's k-th
best score so far as its threshold. A query therefore emits a few times k rows per pass, not k per
tile, and prunes more as the table grows. Only the pivots are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from demandsync.llm.tables import sample_by_hash, materialize_table

# Bounds are widened by this fraction of the squared norms, which far exceeds the rounding error.
_TOLERANCE = 1e-6
_INITIAL_BATCH_SIZE = 64
# Each pass multiplies the total number of blocks searched by this factor.
_PASS_GROWTH = 8
_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Multiply each component by `scale` and floor it. Return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(
        doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_cols = F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    return vectors.select(*typed_cols).dropna()


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=-1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    n_dims = min(vectors.shape[1], pivots.shape[1])
    products = vectors[:, :n_dims].astype(np.float64) @ pivots[:, :n_dims].T.astype(
        np.float64
    )
    return np.sqrt(
        np.maximum(_squares(vectors)[:, None] + _squares(pivots) - 2 * products, 0)
    )


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Materialize the vectors with pivot distances and a salt that differs even for duplicates."""

    @F.arrow_udf("array<double>")
    def compute_distances(batch: pa.Array) -> pa.Array:
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(pivots)
        return pa.ListArray.from_arrays(
            offsets, _distances(_to_padded_matrix(batch), pivots).ravel()
        )

    salt = F.xxhash64(F.monotonically_increasing_id())
    return materialize_table(
        vectors.withColumn("distances", compute_distances("vector")).withColumn(
            "spread", salt
        )
    )


@dataclass(frozen=True)
class PivotTable:
    """The pivots and the indexed vectors, each with its distances to the pivots."""

    pivots: np.ndarray
    rows: DataFrame


def build_pivot_table(
    vectors: DataFrame, n_pivots: int = 32, sample_size: int = 2048
) -> PivotTable:
    """Build an index over `(vec_id, vector)` rows of integer vectors.

    Pivots are selected by farthest-first traversal of `sample_size` rows sampled by hash; the
    selection only affects speed. Rows with a null id or vector are dropped.
    """
    valid_df = _filter_valid_vectors(vectors)
    sample_table = sample_by_hash(
        valid_df, F.xxhash64("vec_id"), sample_size, vectors.count()
    )
    sample = _to_padded_matrix(sample_table["vector"])
    pivot_indices = []
    min_dists = np.sqrt(_squares(sample))
    for _ in range(min(n_pivots, len(sample))):
        pivot_indices.append(min_dists.argmax())
        min_dists = np.minimum(
            min_dists, _distances(sample, sample[pivot_indices[-1:]])[:, 0]
        )
    return PivotTable(
        sample[pivot_indices], _with_distances(valid_df, sample[pivot_indices])
    )


def top_k(
    table: PivotTable,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the `k` highest inner products per query as `(query_id, rank, vec_id, score)`.

    `queries` has the columns `(vec_id, vector)`. Ranks start at 1, and ties go to the smaller
    `vec_id`. With `exclude_self`, rows with the query's id are excluded. A query with fewer than
    `k` candidates returns all of them, and one with a null id or vector returns none.

    Duplicate rows are treated as separate queries and candidates. Shorter vectors are zero-padded,
    and scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = _with_distances(_filter_valid_vectors(queries), table.pivots)
    n_row_blocks = table.rows.count() // block_rows + 1
    n_query_blocks = query_df.count() // block_rows + 1
    index_df = table.rows.withColumn(
        "row_block", F.pmod("spread", F.lit(n_row_blocks)).cast("int")
    )
    query_df = query_df.withColumn(
        "query_block", F.pmod("spread", F.lit(n_query_blocks)).cast("int")
    )
    search = _TileSearch(k, exclude_self, _squares(table.pivots).max(initial=0))
    rank = F.row_number().over(
        Window.partitionBy("spread").orderBy(F.desc("score"), "vec_id")
    )

    top_df, blocks = None, range(1)
    bounded_query_df = query_df.withColumn("floor", F.lit(_LONG.min))
    while True:
        matches_df = search.over(
            bounded_query_df, range(n_query_blocks), index_df, blocks
        )
        merged_df = (
            matches_df
            if top_df is None
            else matches_df.unionByName(top_df.drop("rank"))
        )
        top_df = merged_df.withColumn("rank", rank).filter(F.col("rank") <= k)
        blocks = range(blocks.stop, min(_PASS_GROWTH * blocks.stop, n_row_blocks))
        if not blocks:
            return top_df.select("query_id", "rank", "vec_id", "score")
        top_df = materialize_table(top_df)
        kth_scores_df = (
            top_df.filter(F.col("rank") == k).select("spread", "score").hint("merge")
        )
        min_score = F.coalesce("score", F.lit(_LONG.min))
        bounded_query_df = (
            query_df.join(kth_scores_df, "spread", "left")
            .withColumn("floor", min_score)
            .drop("score")
        )


@dataclass(frozen=True)
class _TileSearch:
    """Finds each query's top `k` rows per tile, among those scoring at least its `floor`."""

    k: int
    skip_own: bool
    pivot_square: float

    def over(
        self,
        queries: DataFrame,
        query_blocks: range,
        candidates: DataFrame,
        row_blocks: range,
    ) -> DataFrame:
        """Search the tiles of the given blocks. The `spread` column identifies each query."""
        tile_keys = ["row_block", "query_block"]
        # Tiles are small but compute-heavy, so partitions must not be coalesced by size.
        n_partitions = min(4 * len(query_blocks) * len(row_blocks), 200_000)

        def group_by_tile(df: DataFrame, block_col: str, blocks: range) -> GroupedData:
            block_ids = F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])))
            return (
                df.withColumn(block_col, block_ids)
                .repartition(n_partitions, *tile_keys)
                .groupBy(*tile_keys)
            )

        candidates = candidates.filter(
            F.col("row_block").between(row_blocks[0], row_blocks[-1])
        )
        query_tiles = group_by_tile(queries, "row_block", row_blocks)
        return query_tiles.cogroup(
            group_by_tile(candidates, "query_block", query_blocks)
        ).applyInArrow(
            lambda queries, candidates: self._in_tile(queries, candidates),
            "query_id long, spread long, vec_id long, score long",
        )

    def _in_tile(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        results = [np.zeros((4, 0), np.int64)]
        if len(queries) and len(candidates):
            block = CandidateBlock(
                candidates["vec_id"].to_numpy(),
                _to_padded_matrix(candidates["vector"]),
                _table(candidates),
                self.pivot_square,
            )
            query_cols = (
                queries[name].to_pylist() for name in ("vec_id", "spread", "floor")
            )
            for query_id, salt, min_score, vector, distances in zip(
                *query_cols,
                _to_padded_matrix(queries["vector"]),
                _table(queries),
                strict=True,
            ):
                excluded_id = query_id if self.skip_own else None
                ids, scores, _ = block.best(
                    vector, distances, self.k, excluded_id, min_score
                )
                results.append(
                    np.stack(np.broadcast_arrays(query_id, salt, ids, scores))
                )
        return pa.table(
            list(np.hstack(results)), ["query_id", "spread", "vec_id", "score"]
        )


def _table(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["distances"]).to_numpy().reshape(len(rows), -1)


class CandidateBlock:
    """A block of pivot table rows, laid out in memory for repeated queries."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        distances: np.ndarray,
        max_pivot_sq_norm: float,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._doubles = vectors.astype(np.float64)
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._gaps = np.empty_like(self._by_pivot)
        self._squares = _squares(vectors)
        self._pivot_square = max_pivot_sq_norm

    def upper_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each row's inner product with `query`."""
        diffs = np.subtract(self._by_pivot, distances[:, None], out=self._gaps)
        min_distance = np.abs(diffs, out=diffs).max(axis=0, initial=0)
        sq_norms = self._squares + _squares(query)
        return (sq_norms - min_distance**2) / 2 + _TOLERANCE * (
            sq_norms + self._pivot_square
        )

    def best(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        excluded_id: int | None,
        min_score: int = _LONG.min,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids and scores at or above `min_score`, and the scored row count."""
        bounds = np.maximum(self.upper_bounds(query, distances), _LONG.min)
        candidates = np.flatnonzero(bounds >= min_score)
        order = candidates[np.argsort(-bounds[candidates])]
        if excluded_id is not None:
            order = order[self._ids[order] != excluded_id]
        ids = scores = np.zeros(0, np.int64)
        n_scored, kth_score = 0, min_score
        while n_scored < len(order) and bounds[order[n_scored]] >= kth_score:
            batch = order[n_scored : max(3 * n_scored, _INITIAL_BATCH_SIZE)]
            batch = batch[bounds[batch] >= kth_score]
            n_scored += len(batch)
            batch_scores = self._scores(batch, query)
            ids = np.concatenate([ids, self._ids[batch[batch_scores >= kth_score]]])
            scores = np.concatenate([scores, batch_scores[batch_scores >= kth_score]])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(scores) == k:
                kth_score = scores[-1]
        return ids, scores, n_scored

    def _scores(self, row_indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        n_dims = min(len(query), self._vectors.shape[1])
        query = query[:n_dims]
        # Integer sums are exact in float64 below 2^53, and no partial sum exceeds |q| |x|.
        if self._squares[row_indices].max() * _squares(query) < 2.0**104:
            doubles = self._doubles.take(row_indices, axis=0)[:, :n_dims]
            return (doubles @ query.astype(np.float64)).astype(np.int64)
        exact_scores = self._vectors[row_indices, :n_dims].astype(
            object
        ) @ query.astype(object)
        return np.clip(exact_scores, _LONG.min, _LONG.max).astype(np.int64)
