"""Mix sources to target weights, in fixed-length blocks of words.

1. `pack_blocks` concatenates each source's documents in hash order and splits them into blocks.
2. `sample_mix` samples how many slots of each output shard go to each source, and maps a source's
   slots to its blocks through a pseudorandom permutation that changes every epoch.
3. `Mix` joins blocks to slots by index.

Only sizes and positions are shuffled until a caller requests the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.llm.arrays import positions_in_runs, splitmix64
from demandsync.llm.tables import (
    document_id,
    materialize_table,
    text_hash,
    add_prefix_sum,
    restore_columns,
    wrap,
)
from demandsync.llm.words import SPACE

# Weights are configured per source, so the list of sources must be small enough to collect.
MAX_SOURCES = 100_000
_FEISTEL_STEPS = 6
_SLOTS = (
    "shard long, slot long, source_no long, epoch long, block long, block_words long"
)

Source = str | None


@dataclass(frozen=True)
class PackedSources:
    """Each document's `size` and `offset` within its source, and each source's size, in words.

    `sizes` is sorted by source in code point order, nulls last.
    """

    documents: DataFrame
    sizes: dict[Source, int]
    block_words: int


def pack_blocks(
    docs: DataFrame, block_words: int = 1024, seed: int = 0
) -> PackedSources:
    """Pack `(doc_id, source, text)` rows into blocks. Only a source's last block can be partial.

    Words are separated by ASCII whitespace. Null or blank text has size 0 and belongs to no block,
    while long text spans multiple blocks. A null source is treated as its own source. Duplicate
    rows are treated as separate documents.
    """
    if block_words < 1:
        raise ValueError("a block holds at least one word")
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{SPACE}]+")), F.lit(0)
    ).cast("long")
    doc_sizes = materialize_table(
        docs.select(document_id(), "source", text_hash(), word_count.alias("size"))
    )
    source_totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    sizes = dict(source_totals.take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before weighting them"
        )
    key_cols = ["doc_id", "text_hash"]
    sort_key = F.xxhash64(*key_cols, F.lit(seed))
    doc_offsets = add_prefix_sum(
        doc_sizes, "offset", F.col("size"), ["source"], sort_key, key_cols
    )
    return PackedSources(materialize_table(doc_offsets), sizes, block_words)


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate `total_words` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed to the other sources. A source without a weight gets a target of 0.
    If all sources are exhausted, the targets sum to less than `total_words`.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total_words)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = remaining_words * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def sample_mix(
    packed: PackedSources,
    weights: Mapping[Source, float],
    total_words: int | None = None,
    max_epochs: int = 3,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample `total_words` words (default: the corpus size) into shards of `shard_blocks` slots.

    Each source meets its target to the nearest word, since its last slot is truncated. No block is
    repeated until its whole source has been used. The result is deterministic for a given input and
    seed, regardless of partitioning. An input without words yields an empty mix.
    """
    spark = packed.documents.sparkSession
    word_budget = sum(packed.sizes.values()) if total_words is None else total_words
    targets = compute_source_targets(packed.sizes, weights, word_budget, max_epochs)
    sources = pa.table(
        {
            "source": pa.array(list(packed.sizes), pa.string()),
            "source_no": np.arange(len(targets)),
            "source_size": np.array(list(packed.sizes.values()), np.int64),
            "target": np.array(list(targets.values()), np.float64),
        }
    )
    schedule = SlotSchedule(
        sources["source_size"].to_numpy(),
        np.array([round(target) for target in targets.values()], np.int64),
        packed.block_words,
        shard_blocks,
        seed,
    )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(schedule.slots, batch["id"].to_pylist())

    slots = spark.range(schedule.n_shards).mapInArrow(generate_slots, _SLOTS)
    return Mix(packed, spark.createDataFrame(sources), slots)


@dataclass(frozen=True)
class SlotSchedule:
    """The assignment of blocks to slots. Any task can compute any shard without shared state."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)

    @property
    def quotas(self) -> np.ndarray:
        """The number of slots that each source needs."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def n_shards(self) -> int:
        """The number of shards; the last may be partial."""
        return int(-(-self.quotas.sum() // self.shard_blocks))

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count in all preceding shards, and in this shard.

        The shard range is repeatedly bisected, and a multinomial draw splits its slots between the
        halves. Counts therefore vary between shards but still sum to the quotas.
        """
        counts = self.quotas
        preceding_counts = np.zeros_like(counts)
        low, high = 0, self.n_shards
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = np.zeros_like(counts)
            while (
                n_unassigned := (middle - low) * self.shard_blocks - lower_counts.sum()
            ):
                capacity = counts - lower_counts
                lower_counts += np.minimum(
                    capacity, rng.multinomial(n_unassigned, capacity / capacity.sum())
                )
            if shard < middle:
                high, counts = middle, lower_counts
            else:
                low = middle
                preceding_counts = preceding_counts + lower_counts
                counts = counts - lower_counts
        return preceding_counts, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the shard's slots, each with its assigned block and word limit."""
        preceding_counts, counts = self.source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        source_size = self.sizes[source]
        epoch, index_in_epoch = np.divmod(
            preceding_counts[source] + positions_in_runs(counts),
            self._blocks(source_size),
        )
        # The partial block is last in each epoch, so a slot's index determines the words consumed so far.
        remaining_words = (
            self.wanted[source]
            - epoch * source_size
            - index_in_epoch * self.block_words
        )
        n_full_blocks = source_size // self.block_words
        is_full = index_in_epoch < n_full_blocks
        key = splitmix64(
            splitmix64((source << 32 | epoch).astype(np.uint64)) ^ self.seed
        )
        block = index_in_epoch.copy()
        block[is_full] = permute(
            index_in_epoch[is_full], n_full_blocks[is_full], key[is_full]
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(source)
                ),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "block_words": np.minimum(remaining_words, self.block_words),
            }
        )


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map `index` element-wise through a pseudorandom permutation of `range(size)` seeded by `key`.

    A Feistel network permutes the range padded to the next power of four, and is reapplied while
    the result is out of range (cycle walking; Black and Rogaway, 2002). The permutation is never
    materialized in memory.
    """
    half_bits = ((np.frexp(size - 1)[1] + 1) // 2).astype(np.uint64)
    result = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        round_key = key[pending]
        for _ in range(_FEISTEL_STEPS):
            round_key = splitmix64(round_key)
            left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
        result[pending] = left << bits | right
        pending = pending[result[pending] >= size[pending]]
    return result.astype(np.int64)


@dataclass(frozen=True)
class Mix:
    """A sampled mix, which can be read as spans, per-document totals, text blocks or documents."""

    packed: PackedSources
    sources: DataFrame
    slots: DataFrame

    def _documents(self) -> DataFrame:
        # Safe to broadcast: at most MAX_SOURCES rows.
        sources = F.broadcast(self.sources.withColumnRenamed("source", "name"))
        return self.packed.documents.join(
            sources, F.col("source").eqNullSafe(F.col("name"))
        )

    def _pieces(self, how: str) -> DataFrame:
        """Split documents at block boundaries and join each fragment to its block's slots."""
        length = self.packed.block_words
        blocks = F.expr(
            f"sequence(offset div {length}, (offset + size - 1) div {length})"
        )
        fragments = (
            self._documents()
            .filter(F.col("size") > 0)
            .withColumn("block", F.explode(blocks))
        )
        offset = F.col("offset")
        block_start = F.col("block") * length
        start = F.greatest(offset, block_start)
        stop = F.least(
            offset + F.col("size"), block_start + F.coalesce("block_words", F.lit(0))
        )
        return fragments.join(
            self.slots.hint("merge"), ["source_no", "block"], how
        ).withColumns(
            {
                "position": start - block_start,
                "first_word": start - offset,
                "n_words": F.greatest(stop - start, F.lit(0)),
            }
        )

    def spans(self) -> DataFrame:
        """Return each sampled document span with its shard, slot and `position` in the slot."""
        placement_cols = ["shard", "slot", "position", "source", "epoch"]
        span_cols = ["doc_id", "text_hash", "first_word", "n_words"]
        return (
            self._pieces("inner")
            .filter(F.col("n_words") > 0)
            .select(*placement_cols, *span_cols)
        )

    def taken_words(self) -> DataFrame:
        """Return each input row with its number of sampled words, summed over all epochs."""
        output_cols = ["doc_id", "size", "source_size", "target"]
        fragments_by_doc = self._pieces("left").groupBy(
            *output_cols, "source", "offset"
        )
        sampled_counts = fragments_by_doc.agg(F.sum("n_words").alias("taken")).select(
            *output_cols, "taken", "source"
        )
        empty_docs = (
            self._documents()
            .filter(F.col("size") == 0)
            .withColumn("taken", F.col("size"))
        )
        return sampled_counts.union(empty_docs.select(sampled_counts.columns))

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Assemble each slot's `text` from the packed `docs`, separating documents with newlines."""
        span = F.struct("first_word", "n_words", "shard", "slot", "position")
        joined = self._with_spans(docs, span, [])
        span_texts = joined.withColumn(
            "text", _extract_spans(F.col("row.text"), F.col("spans"))
        )
        fragments = span_texts.select(
            "row.source", F.inline(F.arrays_zip("spans", "text"))
        )
        sorted_fragments = F.array_sort(
            F.collect_list(F.struct("spans.position", "text"))
        )
        return fragments.groupBy("spans.shard", "spans.slot", "source").agg(
            F.sum("spans.n_words").alias("n_words"),
            F.array_join(sorted_fragments["text"], "\n").alias("text"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of the packed `docs` once per epoch that samples any of its words.

        Text is unchanged unless the last epoch samples only part of it, in which case it is reduced
        to the sampled spans, joined by newlines. Rows with the same id, source and text are treated
        as interchangeable.
        """
        joined = self._with_spans(docs, F.struct("first_word", "n_words"), ["epoch"])
        text = F.col("row.text")
        partial_text = F.array_join(_extract_spans(text, F.col("spans")), "\n")
        return restore_columns(
            joined, {"text": F.when(F.col("is_whole"), text).otherwise(partial_text)}
        )

    def _with_spans(
        self, docs: DataFrame, span: Column, extra_group_cols: list[str]
    ) -> DataFrame:
        """Join each document to its collected spans, so its text is shuffled and split only once."""
        # Two long hashes form a null-safe key, and let the deduplication and join share one shuffle.
        join_keys = ["origin", "text_hash"]
        origin_hash = F.xxhash64(document_id(), "source").alias("origin")
        spans = (
            self._pieces("inner")
            .filter(F.col("n_words") > 0)
            .groupBy(origin_hash, "text_hash", "offset", *extra_group_cols)
            .agg(
                F.array_sort(F.collect_list(span)).alias("spans"),
                (F.sum("n_words") == F.max("size")).alias("is_whole"),
            )
        )
        return (
            wrap(docs, origin_hash, text_hash())
            .dropDuplicates(join_keys)
            .join(spans.hint("merge"), join_keys)
        )


def _extract_spans(text: Column, spans: Column) -> Column:
    """Extract the text of each span, preserving its internal whitespace."""
    words = F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+[{SPACE}]*"), 0)

    def slice_spans(words: Column) -> Column:
        def slice_span(span: Column) -> Column:
            span_words = F.slice(words, span["first_word"] + 1, span["n_words"])
            return F.rtrim(F.array_join(span_words, ""), F.lit(" \t\n\v\f\r"))

        return F.transform(spans, slice_span)

    # Bind the words to a lambda argument so the regex is evaluated once, not once per span.
    return F.transform(F.array(words), slice_spans)[0]
