"""Assign documents to shards by rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential arrival time from a hash of the document id and its
own name, with a rate equal to its weight, and the earliest is selected (as in Weil et al., "CRUSH",
2006). Changing a weight therefore only moves documents into or out of that subtree.

Adding a shard would normally increase the weight of its rack and region, moving documents to their
existing shards as well. To avoid this, a rack can hold vacant leaves with the same weight as the
shards that will fill them. When a traversal ends at a vacant leaf, the region adds another draw to
its time and retries. Filling a leaf or adding a region then only moves documents to the new shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandsync.llm.arrays import splitmix64
from demandsync.llm.tables import (
    document_id,
    text_hash,
    add_prefix_sum,
    restore_columns,
    wrap,
)

VACANT = -1


@dataclass(frozen=True)
class Node:
    """A region, a rack, or a leaf that can hold a shard. Names must be unique among siblings."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int = VACANT

    def __post_init__(self) -> None:
        if not self.weight > 0:
            raise ValueError(f"{self.name} needs a positive weight")
        if len({child.name for child in self.children}) < len(self.children):
            raise ValueError(f"two children of {self.name} have the same name")

    @classmethod
    def over(cls, name: str, children: Sequence[Node]) -> Node:
        """Create a parent node whose weight is the sum of its children's weights."""
        return cls(name, sum(child.weight for child in children), tuple(children))

    @property
    def has_shards(self) -> bool:
        """Whether this node or any of its descendants holds a shard."""
        return self.shard != VACANT or any(child.has_shards for child in self.children)

    def _own_keys(self, keys: np.ndarray) -> np.ndarray:
        return splitmix64(keys ^ np.uint64(xxh64_intdigest(self.name.encode())))

    def draw(self, keys: np.ndarray) -> np.ndarray:
        """Return this node's exponential arrival time for each key."""
        return -np.log(((self._own_keys(keys) >> 12) + 0.5) / 2**52) / self.weight

    def descend(self, keys: np.ndarray) -> np.ndarray:
        """Route each key through this subtree and return its shard, or `VACANT`."""
        shards = np.full(len(keys), self.shard, np.int32)
        if self.children:
            keys = self._own_keys(keys)
            child_indices = np.argmin(
                [child.draw(keys) for child in self.children], axis=0
            )
            for child_index in np.unique(child_indices):
                mask = child_indices == child_index
                shards[mask] = self.children[child_index].descend(keys[mask])
        return shards


def build_regular_tree(
    n_shards: int,
    shards_per_rack: int = 5,
    racks_per_region: int = 4,
    weights: Mapping[int, float] | None = None,
) -> Node:
    """Arrange shards 0, 1, ... into equal-sized racks and regions. Shard weights default to 1."""
    if min(n_shards, shards_per_rack, racks_per_region) < 1:
        raise ValueError("a tree needs at least one shard, rack and region")

    def make_leaf(shard_id: int) -> Node:
        weight = (weights or {}).get(shard_id, 1.0)
        return Node(
            f"shard-{shard_id}",
            weight,
            shard=shard_id if shard_id < n_shards else VACANT,
        )

    def group_nodes(level: str, nodes: list[Node], size: int) -> list[Node]:
        starts = range(0, len(nodes), size)
        return [Node.over(f"{level}-{i // size}", nodes[i : i + size]) for i in starts]

    region_size = shards_per_rack * racks_per_region
    leaves = [
        make_leaf(shard_id)
        for shard_id in range(-(-n_shards // region_size) * region_size)
    ]
    racks = group_nodes("rack", leaves, shards_per_rack)
    return Node.over("root", group_nodes("region", racks, racks_per_region))


def map_keys_to_shards(keys: np.ndarray, tree: Node) -> np.ndarray:
    """Map each uint64 key to the non-vacant shard with the earliest arrival time in any region."""
    shards = np.full(len(keys), VACANT, np.int32)
    min_times = np.full(len(keys), np.inf)
    for region in (region for region in tree.children if region.has_shards):
        pending = np.arange(len(keys))
        hashes = keys
        times = np.zeros(len(keys))
        while len(pending):
            times = times + region.draw(hashes)
            is_earlier = times < min_times[pending]
            pending = pending[is_earlier]
            hashes = hashes[is_earlier]
            times = times[is_earlier]
            candidates = region.descend(hashes)
            filled = candidates != VACANT
            shards[pending[filled]], min_times[pending[filled]] = (
                candidates[filled],
                times[filled],
            )
            pending = pending[~filled]
            hashes = splitmix64(hashes[~filled])
            times = times[~filled]
    return shards


def shard_for_id(doc_id: Column, tree: Node) -> Column:
    """Return the shard for an id, including null. It depends only on the id and the tree."""
    if not any(region.has_shards for region in tree.children):
        raise ValueError("the tree has no shard")

    @F.arrow_udf("int")
    def compute_shards(keys: pa.Array) -> pa.Array:
        return pa.array(map_keys_to_shards(keys.to_numpy().view(np.uint64), tree))

    return compute_shards(F.xxhash64(doc_id.cast("long")))


def assign_shards(docs: DataFrame, tree: Node, ties: Column | None = None) -> DataFrame:
    """Add each document's `shard` and its `slot` in that shard: 0, 1, ... in pseudorandom order.

    Existing columns with these names are overwritten, and all others are kept. Rows with the same
    `doc_id`, including null, go to the same shard. The tiebreaker `ties`, by default a hash of
    `text`, distributes them across slots and therefore tasks; only rows equal in both are kept
    adjacent. Identical texts with different ids are distributed like any other rows. Empty input
    produces empty output.
    """
    ties = text_hash() if ties is None else ties
    wrapped_df = wrap(
        docs,
        shard_for_id(F.col("doc_id"), tree).alias("shard"),
        F.xxhash64(document_id(), ties, F.lit("slot")).alias("turn"),
        ties.alias("ties"),
    )
    slotted_df = add_prefix_sum(
        wrapped_df, "slot", F.lit(1), ["shard"], F.col("turn"), ["ties"]
    )
    return restore_columns(slotted_df, {"shard": F.col("shard"), "slot": F.col("slot")})


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new table partitioned as `shard=S/run=R/`, one slot-sorted file per slot range."""
    runs_df = assigned_df.withColumn("run", F.expr(f"slot div {int(rows_per_file)}"))
    sorted_df = runs_df.repartition("shard", "run").sortWithinPartitions(
        "shard", "run", "slot"
    )
    sorted_df.write.partitionBy("shard", "run").parquet(path)
