"""A positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document. Each row is a segment: a few megabytes of documents, their
terms, and each term's positions. It is built and searched without a shuffle, and frequent terms
do not cause task skew because their postings are distributed across all segments.

Tokenization lowercases A-Z and treats each run of letters, digits and non-ASCII characters as a
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.llm.arrays import (
    from_varints,
    offsets,
    positions_in_runs,
    slice_by_weight,
    to_varints,
)
from demandsync.llm.tables import (
    document_id,
    limit_arrow_batches,
    materialize_table,
    text_hash,
    add_prefix_sum,
    to_utf8_bytes,
)
from demandsync.llm.words import LOWER_CASE_ALPHANUMERIC, split_batches, split_words

# `terms` is space-delimited. `frequencies` holds one varint per term and `gaps` one per posting:
# the delta from the term's previous position. Positions run across all documents in the segment.
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, text_hashes array<long>, lengths array<long>, "
    "terms binary, frequencies binary, gaps binary"
)
_POSITION_BITS = 32
_CANDIDATE_BATCH_SIZE = 500_000


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Index the full text of each `(doc_id, text)` row and write the index as Parquet.

    Pass a new `path` to persist the index for later searches. Null and blank texts are indexed as
    empty documents. Each row is a separate document, even if its id is duplicated, and is never
    split across segments.
    """
    limit_arrow_batches(docs.sparkSession)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_segment, split_batches(batches, "text", segment_bytes))

    segments_df = docs.select(
        document_id(), text_hash(), to_utf8_bytes("text")
    ).mapInArrow(build_segments, _SEGMENT_SCHEMA)
    return materialize_table(
        segments_df.withColumn("segment", F.monotonically_increasing_id()),
        path,
        wide=True,
    )


def _build_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"].to_pylist(), LOWER_CASE_ALPHANUMERIC)
    keys = np.sort(
        words.tokens.astype(np.int64) << _POSITION_BITS | np.arange(len(words.tokens))
    )
    positions = keys & (1 << _POSITION_BITS) - 1
    frequencies = np.bincount(words.tokens)
    gaps = np.diff(positions, prepend=0)
    list_starts = offsets(frequencies)[:-1]
    gaps[list_starts] = positions[list_starts]
    row_offsets = [0, len(docs)]
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays(row_offsets, docs["doc_id"]),
            "text_hashes": pa.ListArray.from_arrays(row_offsets, docs["text_hash"]),
            "lengths": pa.ListArray.from_arrays(row_offsets, words.lengths),
            "terms": [b" ".join(words.vocabulary.to_numpy(zero_copy_only=False))],
            "frequencies": [to_varints(frequencies)[0].tobytes()],
            "gaps": [to_varints(gaps)[0].tobytes()],
        }
    )


def indexed_documents(index_df: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `text_hash` and `n_words`, keyed by `(segment, doc_no)`."""
    doc_structs = F.arrays_zip("doc_ids", "text_hashes", "lengths")
    return index_df.select(
        "segment", F.posexplode(doc_structs).alias("doc_no", "doc")
    ).select(
        "segment",
        "doc_no",
        F.col("doc.doc_ids").alias("doc_id"),
        F.col("doc.text_hashes").alias("text_hash"),
        F.col("doc.lengths").alias("n_words"),
    )


def find_passages(
    index_df: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    block_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Find passages in the indexed documents that match windows of `items` `(item_id, text)`.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    It matches as an exact phrase or, with `slop`, as any minimal span containing its words in
    order with at most `slop` other words between them. Overlapping matches for an item are merged
    into one passage, returned as a `(segment, doc_no, doc_id, item_id, start, stop)` row. `start`
    and `stop` are zero-based word offsets, and `stop` is exclusive.

    Items without words match nothing, and item rows are deduplicated. Items are broadcast in
    blocks of at most `block_bytes` plus one item, and the index is scanned once per block.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("a window has at least one word, and slop cannot be negative")
    spark = index_df.sparkSession
    texts_df = (
        items.select("item_id", to_utf8_bytes("text"))
        .filter(F.length("text") > 0)
        .distinct()
    )
    offsets_df = add_prefix_sum(
        texts_df, "before", F.length("text"), [], F.xxhash64("item_id", "text")
    )
    blocks_df = materialize_table(
        offsets_df.withColumn("block", F.expr(f"before div {int(block_bytes)}"))
    )
    schema = (
        "segment long, doc_no int, doc_id long, "
        f"item_id {texts_df.schema['item_id'].dataType.simpleString()}, start long, stop long"
    )
    result_dfs = []
    for block in range((blocks_df.agg(F.max("block")).first()[0] or 0) + 1):
        block_items = (
            blocks_df.filter(F.col("block") == block)
            .select("item_id", "text")
            .toArrow()
        )
        broadcast_items = spark.sparkContext.broadcast(block_items)

        def search_partition(
            batches: Iterator[pa.RecordBatch], broadcast_items=broadcast_items
        ) -> Iterator[pa.RecordBatch]:
            windows = _Windows(broadcast_items.value, window_words)
            for batch in batches:
                for segment in batch.to_struct_array():
                    yield _search_segment(segment, windows, slop)

        result_dfs.append(
            materialize_table(
                index_df.drop("text_hashes").mapInArrow(search_partition, schema)
            )
        )
        broadcast_items.destroy()
    return reduce(DataFrame.unionByName, result_dfs)


class _Windows:
    """A tokenized block of items, with each sliding window's item index, start and length."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.words = split_words(items["text"].to_pylist(), LOWER_CASE_ALPHANUMERIC)
        item_lengths = self.words.lengths
        n_windows = np.maximum(item_lengths - window_words + 1, item_lengths > 0)
        self.items = np.repeat(np.arange(len(item_lengths)), n_windows)
        self.starts = offsets(item_lengths)[self.items] + positions_in_runs(n_windows)
        self.lengths = np.minimum(item_lengths, window_words)[self.items]

    def within(self, terms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item indices and term ids of windows containing only `terms`, grouped by length."""
        term_ids = pc.index_in(self.words.vocabulary, terms).fill_null(-1).to_numpy()
        tokens = term_ids[self.words.tokens].astype(np.int64)
        cumulative_missing = offsets(tokens < 0)
        in_vocabulary = (
            cumulative_missing[self.starts + self.lengths]
            == cumulative_missing[self.starts]
        )
        for length in np.unique(self.lengths[in_vocabulary]):
            mask = in_vocabulary & (self.lengths == length)
            window_terms = tokens[self.starts[mask, None] + np.arange(length)]
            unique_windows = np.unique(
                np.column_stack([self.items[mask], window_terms]), axis=0
            )
            yield unique_windows[:, 0], unique_windows[:, 1:]


class _Spans(NamedTuple):
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class _Postings:
    """A segment's postings as sorted, packed (term, position) keys with a sentinel at each end."""

    keys: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def read(cls, segment: pa.StructScalar) -> _Postings:
        frequencies = from_varints(segment["frequencies"].as_py())
        prefix_sums = offsets(from_varints(segment["gaps"].as_py()))
        bases = (np.arange(len(frequencies)) << _POSITION_BITS) - prefix_sums[
            offsets(frequencies)[:-1]
        ]
        keys = prefix_sums[1:] + np.repeat(bases, frequencies)
        return cls(np.concatenate([[-(2**62)], keys, [2**62]]), frequencies)

    def nearest(
        self, terms: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each term's nearest position strictly past `positions` in the given `direction`.

        If there is none, the result is a position far outside the segment.
        """
        bases = terms << _POSITION_BITS
        indices = np.searchsorted(self.keys, bases + positions + (direction > 0)) - (
            direction < 0
        )
        sentinel = 1 << _POSITION_BITS - 1
        return np.clip(self.keys[indices] - bases, -sentinel, sentinel)

    def occurrences(self, windows: np.ndarray, slop: int) -> Iterator[_Spans]:
        """Yield matching spans by intersecting each window's posting lists, rarest term first."""
        rarest_first = np.argsort(self.frequencies[windows], axis=1, kind="stable")
        anchors = windows[np.arange(len(windows)), rarest_first[:, 0]]
        list_starts = offsets(self.frequencies) + 1
        n_candidates = self.frequencies[anchors]
        for batch in slice_by_weight(n_candidates, _CANDIDATE_BATCH_SIZE):
            window_idx = np.repeat(
                np.arange(batch.start, batch.stop), n_candidates[batch]
            )
            postings = self.keys[
                list_starts[anchors[window_idx]]
                + positions_in_runs(n_candidates[batch])
            ]
            start = (postings & (1 << _POSITION_BITS) - 1) - rarest_first[window_idx, 0]
            for term_offsets in rarest_first.T[1:]:
                expected = start + term_offsets[window_idx]
                actual = self.nearest(
                    windows[window_idx, term_offsets[window_idx]],
                    expected - slop - 1,
                    1,
                )
                window_idx = window_idx[actual <= expected + slop]
                start = start[actual <= expected + slop]
            stop = start + windows.shape[1]
            if slop:
                start, stop = self._shortest(
                    windows[window_idx], rarest_first[window_idx, 0], start
                )
            is_match = (start >= 0) & (stop - start <= windows.shape[1] + slop)
            yield _Spans(window_idx[is_match], start[is_match], stop[is_match])

    def _shortest(
        self, windows: np.ndarray, anchor_offset: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find a minimal span containing each window's terms in order.

        Scan backward from the anchor to the first term, forward to the last, then backward again,
        taking the nearest posting at each step. The start is negative if there is no ordered match.
        """
        term_offsets = range(windows.shape[1])
        first = start + anchor_offset
        for offset in reversed(term_offsets):
            first = np.where(
                offset < anchor_offset,
                self.nearest(windows[:, offset], first, -1),
                first,
            )
        last = first - 1
        for offset in term_offsets:
            last = self.nearest(windows[:, offset], last, 1)
        first = last + 1
        for offset in reversed(term_offsets):
            first = self.nearest(windows[:, offset], first, -1)
        return np.where(last < len(self.keys), first, -1), last + 1


def _merge_spans(span_batches: list[_Spans]) -> _Spans:
    """Merge overlapping spans that have the same owner."""
    owners, starts, stops = map(np.concatenate, zip(*span_batches, strict=True))
    bases = owners << _POSITION_BITS
    starts = np.sort(bases + starts)
    stops = np.sort(bases + stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= stops[:-1]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    mask = (1 << _POSITION_BITS) - 1
    return _Spans(starts >> _POSITION_BITS, starts & mask, stops & mask)


def _search_segment(
    segment: pa.StructScalar, windows: _Windows, slop: int
) -> pa.RecordBatch:
    postings = _Postings.read(segment)
    terms = pc.split_pattern(segment["terms"].cast(pa.large_binary()), " ").values
    doc_starts = offsets(segment["lengths"].values.to_numpy())
    passages = _Spans(*np.zeros((3, 0), np.int64))
    for items, window_terms in windows.within(terms):
        for window_idx, start, stop in postings.occurrences(window_terms, slop):
            in_one_doc = stop <= doc_starts[np.searchsorted(doc_starts, start, "right")]
            matches = _Spans(
                items[window_idx[in_one_doc]], start[in_one_doc], stop[in_one_doc]
            )
            passages = _merge_spans([passages, matches])
    doc_no = np.searchsorted(doc_starts, passages.starts, "right") - 1
    return pa.record_batch(
        {
            "segment": pa.repeat(segment["segment"], len(doc_no)),
            "doc_no": doc_no.astype(np.int32),
            "doc_id": segment["doc_ids"].values.take(doc_no),
            "item_id": windows.item_ids.take(passages.owners),
            "start": passages.starts - doc_starts[doc_no],
            "stop": passages.stops - doc_starts[doc_no],
        }
    )
