"""Tests for shard balance, key movement during rebalancing and slot assignment."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from demandsync.llm.arrays import splitmix64
from demandsync.llm.queries import shard_placement
from demandsync.llm.sharding import (
    Node,
    assign_shards,
    map_keys_to_shards,
    build_regular_tree,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, run_reference_sql
from tests.support import to_multiset, collect_sorted, session_settings

KEYS = splitmix64(np.arange(40_000, dtype=np.uint64))


def assert_contiguous_slots(df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted(df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_sizes_are_proportional_to_weights():
    weights = np.array([3.0, 0.5, *[1.0] * 21])
    counts = np.bincount(
        map_keys_to_shards(KEYS, build_regular_tree(23, weights={0: 3.0, 1: 0.5}))
    )
    expected = len(KEYS) * weights / weights.sum()
    assert (abs(counts - expected) < 4 * expected**0.5).all()


@pytest.mark.parametrize("n_shards", [1, 4, 5, 19, 20, 21, 39, 40, 41])
def test_adding_shard_moves_keys_only_to_new_shard(n_shards):
    before, after = (
        map_keys_to_shards(KEYS, build_regular_tree(n))
        for n in (n_shards, n_shards + 1)
    )
    assert set(before) == set(range(n_shards))
    assert set(after[after != before]) == {n_shards}
    assert np.mean(after != before) == pytest.approx(1 / (n_shards + 1), rel=0.15)


def test_rebalancing_is_limited_to_reweighted_subtrees():
    before = map_keys_to_shards(KEYS, build_regular_tree(60))
    after_rack_reweight = map_keys_to_shards(
        KEYS, build_regular_tree(60, weights={5: 1.5, 6: 0.5})
    )
    moved = after_rack_reweight != before
    assert {*before[moved], *after_rack_reweight[moved]} == set(range(5, 10))

    after_weight_increase = map_keys_to_shards(
        KEYS, build_regular_tree(60, weights={5: 3.0})
    )
    moved = after_weight_increase != before
    assert (after_weight_increase[moved] < 20).all()
    assert (after_weight_increase[moved & (before < 20)] // 5 == 1).all()


def test_rejects_duplicate_node_names_and_zero_weights():
    with pytest.raises(ValueError, match="same name"):
        Node.over("rack", [Node("a", 1, shard=0), Node("a", 1, shard=1)])
    with pytest.raises(ValueError, match="positive"):
        build_regular_tree(3, weights={1: 0})


def test_edge_case_rows_get_contiguous_slots_independent_of_partitioning(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, "the same text", "hot") for doc_id in range(10, 300)
    ]
    sharded_df = assign_shards(documents(spark, rows), build_regular_tree(3))
    assert to_multiset(sharded_df.select("doc_id", "text", "source")) == Counter(rows)
    assert_contiguous_slots(sharded_df)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_rows = to_multiset(
            assign_shards(
                documents(spark, rows[::-1], partitions=1), build_regular_tree(3)
            )
        )
    assert rerun_rows == to_multiset(sharded_df)
    assert assign_shards(documents(spark, []), build_regular_tree(3)).collect() == []


def test_null_id_rows_are_distributed_across_slots(spark):
    rows = [(i if i % 3 else None, f"text {i}", "s") for i in range(900)]
    sharded_df = assign_shards(documents(spark, rows), build_regular_tree(1))
    nulls_per_bucket = Counter(
        row.slot // 100 for row in sharded_df.where("doc_id is null").collect()
    )
    assert len(nulls_per_bucket) == 9
    assert max(nulls_per_bucket.values()) < 60


def test_shard_files_contain_ordered_slot_ranges(spark, tmp_path):
    docs = documents(spark, [(doc_id, "x", "s") for doc_id in range(50)])
    sharded_df = assign_shards(docs, build_regular_tree(2))
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    files = sorted((tmp_path / "shards" / "shard=1").glob("*/*.parquet"))
    slots_per_file = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert len(slots_per_file[0]) == 10
    assert sum(slots_per_file, []) == list(range(sharded_df.where("shard = 1").count()))


def test_shard_placement_on_sample_data(spark, medium_source):
    placement_df = shard_placement(spark, medium_source)
    assert_contiguous_slots(placement_df)
    placement_pdf = placement_df.orderBy("doc_id").toPandas()
    expected_sizes = run_reference_sql(
        medium_source, "SELECT strlen(text) + 16 FROM documents ORDER BY doc_id"
    )
    assert placement_pdf["size"].tolist() == expected_sizes[0].to_pylist()
    assert set(placement_pdf.shard) == set(range(40))
    assert set(
        placement_pdf.grown_shard[placement_pdf.grown_shard != placement_pdf.shard]
    ) == {40}
