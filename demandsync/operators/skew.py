"""Hot key detection, and skew-aware repartitioning and joins.

Adaptive query execution (AQE) only splits skewed join partitions once they reach hundreds of
megabytes (tens of millions of narrow rows), and never when one side is an aggregate.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.session import materialize

_log = logging.getLogger(__name__)

# Session config for the minimum row count of a hot key. If unset, the threshold is the size of an
# average shuffle partition, but at least `_DEFAULT_HOT_KEY_THRESHOLD`.
HOT_KEY_ROWS_CONF = "spark.demandsync.hotKeyRows"
_DEFAULT_HOT_KEY_THRESHOLD = 100_000
# Expected number of sampled rows for a key at the threshold; gives a sampling error of about 10%.
_PROBE_HITS = 100
# Small enough that a task can sort its rows several times, even as text, without spilling.
_ROWS_PER_TASK = 250_000


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the minimum row count of a hot key for the session of `df`."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, None) or _DEFAULT_HOT_KEY_THRESHOLD
    )


def _get_partition_count_if_large(df: DataFrame, row_count: int) -> int | None:
    if row_count <= _ROWS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism:
        return None
    shuffle_partitions = _get_shuffle_partitions(df)
    return shuffle_partitions * math.ceil(
        row_count / _ROWS_PER_TASK / shuffle_partitions
    )


def gather(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by `key`, so that operations on finer-grained groups need no further shuffle.

    For large inputs, the partition count is derived from `row_count`. AQE would size partitions by
    compressed bytes, which is unreliable because co-located rows compress very well.
    """
    num_partitions = _get_partition_count_if_large(df, row_count)
    return (
        df.repartition(num_partitions, *key) if num_partitions else df.repartition(*key)
    )


@dataclass(frozen=True)
class KeySkewStats:
    """An estimated row count and a condition matching the hot values of `key`, if any."""

    key: Sequence[str]
    row_count: int
    is_hot: Column | None

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by `key`. Skipped if a key is hot; later steps then shuffle by finer keys."""
        return gather(df, self.key, self.row_count) if self.is_hot is None else df


def estimate_key_skew(
    df: DataFrame,
    key: Sequence[str],
    add_key: Callable[[DataFrame], DataFrame] = lambda sample_df: sample_df,
) -> KeySkewStats:
    """Detect hot keys by sampling. `add_key` adds any key columns that must be joined onto `df`.

    This triggers a Spark job that samples the key columns. The estimate only affects how rows are
    processed, never the result. It reports at most as many keys as there are shuffle partitions,
    since any further key has fewer rows than an average partition.
    """
    configured_threshold = df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, None)
    threshold = get_hot_key_threshold(df)
    min_hits = min(_PROBE_HITS, threshold)
    shuffle_partitions = _get_shuffle_partitions(df)

    key_hash = F.xxhash64(*key)
    sampled_keys = add_key(df.sample(min_hits / threshold, seed=0)).select(
        key_hash.alias("key")
    )
    frequent_keys = (
        sampled_keys.rollup("key").count().filter(F.col("count") >= min_hits)
    )
    key_counts = dict(
        frequent_keys.orderBy(F.desc("count")).take(shuffle_partitions + 1)
    )
    # The hash is never null, so the null key is the rollup's grand total.
    sample_size = key_counts.pop(None, 0)
    hot_hashes = [
        hash_value
        for hash_value, count in key_counts.items()
        if configured_threshold or count >= sample_size / shuffle_partitions
    ]
    if hot_hashes:
        _log.info("spreading %d hot values of %s", len(hot_hashes), ", ".join(key))
    return KeySkewStats(
        key,
        sample_size * threshold // min_hits,
        key_hash.isin(hot_hashes) if hot_hashes else None,
    )


@dataclass
class PartitionLayout:
    """A hash partitioning by `key`, shared by all steps of a run.

    If each step chose its own partition count, the same rows would be shuffled repeatedly.
    `tasks`, the partition count, is None until the first step sets it, and stays None if a key is
    hot.
    """

    key: Sequence[str]
    tasks: int | None = None

    def settle(self, df: DataFrame, add_key: Callable[[DataFrame], DataFrame]) -> None:
        """Set the partition count from the estimated size of `df`; see `estimate_key_skew`.

        No later step should have more rows than `df`.
        """
        spark = df.sparkSession
        skew_stats = estimate_key_skew(df, self.key, add_key)
        default_partitions = min(
            spark.sparkContext.defaultParallelism, _get_shuffle_partitions(df)
        )
        num_partitions = (
            _get_partition_count_if_large(df, skew_stats.row_count)
            or default_partitions
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self.tasks = (
            min(num_partitions, max_buckets) if skew_stats.is_hot is None else None
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by `key` if `tasks` is set. Data already in this layout is not shuffled."""
        return df.repartition(self.tasks, *self.key) if self.tasks else df


def build_hot_key_condition(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a condition matching the hot keys of `df`, or None if there are none."""
    return estimate_key_skew(df, key).is_hot


def join_many_to_one(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-aware inner or left join to a lookup with one row per key, or a small fixed number.

    Hot-key rows often come from a single file, so they are repartitioned round-robin and then
    broadcast joined; the number of hot keys bounds the broadcast size. All other rows use a
    sort-merge join, as both sides grow with the data and their compressed size is a poor estimate.
    `df` is read more than once, so it should be a scan or materialized.
    """
    if df.select(*key).dtypes != lookup_df.select(*key).dtypes:
        raise TypeError(
            f"{key} must have the same types on both sides, or they would hash apart"
        )
    if how == "inner":
        # Null is often the most frequent join key, and never matches.
        df = df.filter(reduce(and_, (F.col(name).isNotNull() for name in key)))
    skew_stats = estimate_key_skew(df, key)
    is_hot = skew_stats.is_hot
    if is_hot is None:
        return skew_stats.gather(df).join(lookup_df.hint("merge"), list(key), how)
    lookup_df = materialize(lookup_df)
    non_hot_joined = df.filter(~is_hot).join(lookup_df.hint("merge"), list(key), how)
    hot_df = df.filter(is_hot).repartition(_get_shuffle_partitions(df))
    return non_hot_joined.unionByName(
        hot_df.join(F.broadcast(lookup_df.filter(is_hot)), list(key), how)
    )
