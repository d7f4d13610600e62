"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Fingerprints are first deduplicated, then joined on their Golay keys and verified by Hamming
distance. Each bucket emits a spanning forest instead of all matching pairs, so the edge count is
linear in the bucket size rather than quadratic. The groups are the graph's connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandsync.llm import golay
from demandsync.llm.tables import (
    document_id,
    limit_arrow_batches,
    join_lookup,
    get_shuffle_partitions,
    materialize_table,
    text_hash,
    restore_columns,
    wrap,
)
from demandsync.operators.graphs import connected_components
from demandsync.operators.groups import first_in_group
from demandsync.operators.skew import join_many_to_one

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_FINGERPRINTS_PER_BUNDLE = 20_000


@dataclass(frozen=True)
class SimHashRules:
    """The shingle size in words, and the maximum Hamming distance between matching fingerprints.

    A bucket with more than `bucket_size` fingerprints is split into chunks, and every pair of
    chunks is compared in some task. Splitting does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    bucket_size: int = 32_768

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= golay.MAX_DISTANCE:
            raise ValueError(f"the keys cover distances from 0 to {golay.MAX_DISTANCE}")
        if min(self.shingle_words, self.bucket_size) < 1:
            raise ValueError("shingles and buckets cannot be empty")


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in over half of a text's XXH64 shingle hashes, counting duplicates.

    A-Z is lower-cased, and words are split on ASCII whitespace. A text shorter than one shingle is
    treated as a single shingle, and a text without words hashes to 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit `simhash` as a long. A null text hashes to 0."""

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [simhash(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Compute `text_hash`, `fingerprint`, `group` and `component_id` for each `(doc_id, text)` row.

    `component_id` is the smallest id in the document's connected component, or null if all its ids
    are null. `group` is the component's smallest fingerprint. Null and blank texts have
    fingerprint 0 and are matched like any others. Duplicate rows are preserved.
    """
    limit_arrow_batches(docs.sparkSession)
    fingerprint_col = fingerprint(F.col("text"), rules.shingle_words).alias(
        "fingerprint"
    )
    return group_fingerprints(
        materialize_table(docs.select(document_id(), text_hash(), fingerprint_col)),
        rules,
    )


def group_fingerprints(
    fingerprints: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Add `group` and `component_id` to a materialized table `(doc_id, fingerprint, ...)`."""
    distinct_df = materialize_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(
        build_spanning_edges(distinct_df.select("fingerprint"), rules)
    )
    roots_df = roots_df.withColumnRenamed("node", "fingerprint").hint("merge")
    grouped_df = materialize_table(
        distinct_df.join(roots_df, "fingerprint", "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")
        )
    )
    component_ids_df = materialize_table(
        grouped_df.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    lookup_df = join_many_to_one(
        grouped_df.drop("first_id"), component_ids_df, ["group"]
    )
    return join_many_to_one(fingerprints, lookup_df, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group, with all its columns.

    Null ids sort last, and exact duplicates are reduced to one. See `find_near_duplicate_groups`.
    """
    key = F.struct("doc_id", "text_hash").alias("key")
    members_df = materialize_table(
        find_near_duplicate_groups(docs, rules).groupBy("group", key).count()
    )
    canonical_df = first_in_group(
        members_df, ["group"], [F.col("key.doc_id").isNull(), "key"]
    )
    # Most rows are kept, so anti-join the texts against the smaller set of keys to drop.
    drop_keys_df = members_df.join(
        canonical_df.filter(F.col("count") == 1), "key", "left_anti"
    ).select("key")
    keyed_df = wrap(docs, F.struct(document_id(), text_hash()).alias("key"))
    deduped_df = join_lookup(keyed_df, drop_keys_df, "key", "left_anti")
    is_duplicate = F.col("count") > 1
    if not members_df.filter(is_duplicate).isEmpty():
        duplicates_df = join_lookup(
            keyed_df,
            canonical_df.filter(is_duplicate).select("key"),
            "key",
            "left_semi",
        )
        deduped_df = deduped_df.unionByName(duplicates_df.dropDuplicates(["key"]))
    return restore_columns(deduped_df)


def build_spanning_edges(fingerprints: DataFrame, rules: SimHashRules) -> DataFrame:
    """Build edges `(a, b)` that span each connected component of matching distinct fingerprints."""
    keys_df = fingerprints.mapInArrow(_with_fuzzy_keys, "key int, fingerprint long")
    hot_keys_df = (
        keys_df.groupBy("key")
        .agg(F.ceil(F.count("*") / rules.bucket_size).alias("n_pieces"))
        .filter(F.col("n_pieces") > 1)
    )
    n_chunks = F.coalesce("n_pieces", F.lit(1))
    chunk_id = F.pmod(F.xxhash64("fingerprint"), n_chunks)
    other_chunk_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("n_pieces") - 1), chunk_id
    )
    # A hash collision between two cells (chunk pairs) only causes extra comparisons.
    cell = F.xxhash64("key", F.least(chunk_id, "other"), F.greatest(chunk_id, "other"))
    n_bundles = max(
        fingerprints.count() // _FINGERPRINTS_PER_BUNDLE,
        4 * get_shuffle_partitions(fingerprints),
    )
    cells_df = (
        join_lookup(keys_df, hot_keys_df, "key", "left")
        .withColumn("other", F.explode_outer(other_chunk_ids))
        .select(cell.alias("cell"), "fingerprint")
        .withColumn("bundle", F.pmod("cell", F.lit(n_bundles)))
    )
    max_distance = rules.max_distance

    def build_edges(bundle: pa.Table) -> pa.Table:
        hashes = bundle["fingerprint"].to_numpy()
        a, b = _spanning_forest(
            bundle["cell"].to_numpy(), hashes.view(np.uint64), max_distance
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells_df.groupBy("bundle").applyInArrow(build_edges, "a long, b long")


def _with_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = golay.fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _spanning_forest(
    cells: np.ndarray, hashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each fingerprint with the smallest one connected to it by verified matches within cells.

    By the pigeonhole principle, fingerprints within `max_distance` agree on at least one of
    `max_distance + 1` bands of bits. Each cell is therefore sorted by one band at a time, and only
    fingerprints with the same band value are compared.
    """
    _, cells, sizes = np.unique(cells, return_inverse=True, return_counts=True)
    cells, hashes = cells[sizes[cells] > 1], hashes[sizes[cells] > 1]
    distinct, nodes = np.unique(hashes.view(np.int64), return_inverse=True)
    parents = np.arange(len(distinct))
    for first_bit in range(max_distance + 1):
        bands = hashes & sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        order = np.lexsort((bands, cells))
        same_as_next = np.append(
            (np.diff(cells[order]) == 0) & (np.diff(bands[order]) == 0), False
        )
        sorted_hashes = hashes[order]
        sorted_nodes = nodes[order]
        left = np.arange(len(order))
        for offset in count(1):
            left = left[same_as_next[left + offset - 1]]
            if not len(left):
                break
            matches = left[
                np.bitwise_count(sorted_hashes[left] ^ sorted_hashes[left + offset])
                <= max_distance
            ]
            _union_sets(parents, sorted_nodes[matches], sorted_nodes[matches + offset])
    roots = _find_roots(parents, np.arange(len(distinct)))
    is_non_root = roots != np.arange(len(distinct))
    return distinct[is_non_root], distinct[roots[is_non_root]]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = ancestors
    return ancestors


def _union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(parents, a, b)
