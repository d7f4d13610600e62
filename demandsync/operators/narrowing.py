"""Filter large tables by a set of keys, at scan time when the set is small enough."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.functions.amounts import coalesce_zero
from demandsync.session import materialize

_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ROW = 32

# Bloom filter block sizing. These values give a false positive rate of about 3%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 64


def _literal(value: object) -> Column:
    """Build a literal, keeping datetimes naive; `F.lit` would apply the system time zone."""
    return (
        F.lit(str(value)).cast("timestamp_ntz")
        if isinstance(value, datetime)
        else F.lit(value)
    )


class KeyFilter:
    """A reusable filter that computes statistics on `keys` once to filter other tables cheaply.

    Each column's min and max form a pushdown predicate for skipping files and row groups, and the
    estimated size decides whether the keys are broadcast. `keys` should be a scan or materialized.
    """

    def __init__(self, keys: DataFrame) -> None:
        key_cols = keys.columns
        size_bytes, min_values, max_values = keys.agg(
            coalesce_zero(
                F.sum(F.octet_length(F.concat_ws("", *key_cols)) + _BYTES_PER_ROW)
            ),
            F.struct(*map(F.min, key_cols)),
            F.struct(*map(F.max, key_cols)),
        ).first()
        self.keys = keys
        self._is_small = size_bytes <= _BROADCAST_BYTES
        self._in_range = F.lit(True)
        for name, low, high in zip(key_cols, min_values, max_values, strict=True):
            self._in_range &= F.col(name).between(_literal(low), _literal(high))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key on all key columns, using a left semi join."""
        keys = F.broadcast(self.keys) if self._is_small else self.keys
        return df.filter(self._in_range).join(keys, keys.columns, "left_semi")

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Approximate `keep` for rows that will be joined to the keys downstream.

        Never shuffles: if the keys are too large to broadcast, only the range filter is applied.
        """
        return self.keep(df) if self._is_small else df.filter(self._in_range)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` with a Bloom filter on `keys`. A downstream join must drop the false positives.

    `df` is not shuffled, even if the keys are too large to broadcast. Each key sets one bit in
    each word of one block. The filter is capped at the broadcast size limit, beyond which the
    false positive rate rises. `keys` should be a scan or materialized.
    """
    key_cols = keys.columns
    if df.select(key_cols).dtypes != keys.dtypes:
        raise TypeError(
            f"{key_cols} must have the same types on both sides, or they would hash apart"
        )
    max_blocks = _BROADCAST_BYTES // (8 * _WORDS_PER_BLOCK + _BYTES_PER_ROW)
    num_blocks = max(1, min(math.ceil(keys.count() / _KEYS_PER_BLOCK), max_blocks))
    block_id = F.pmod(F.hash(*key_cols), F.lit(num_blocks))
    word_hashes = (
        F.shiftright(F.xxhash64(*key_cols), 6 * i) for i in range(_WORDS_PER_BLOCK)
    )
    masks = {
        f"_word{i}": F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), word_hash.bitwiseAND(63)
        )
        for i, word_hash in enumerate(word_hashes)
    }
    # Shuffle the raw keys, since partial aggregation would produce as many rows, but much wider.
    partitioned_keys = keys.withColumn("_block", block_id).repartition("_block")
    blocks = partitioned_keys.groupBy("_block").agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )
    bit_checks = [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    bloom_filter = F.broadcast(materialize(blocks))
    return df.join(
        bloom_filter, [block_id == F.col("_block"), *bit_checks], "left_semi"
    )
