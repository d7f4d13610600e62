"""Compute the training-set count of every n-gram in a corpus.

The corpus is materialized once as segments of dictionary-encoded tokens. For each order, a segment
pre-aggregates its n-grams and emits their sorted hashes as requests, partitioned by hash range.
Each range sums the counts and responds to each segment with only the totals, in request order. A
hash is therefore shuffled once per segment regardless of its frequency, and each returned total
takes about one byte.

N-grams are identified by 64-bit hashes. With 10^13 n-grams, one in two million has a collision.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from demandsync.llm.arrays import from_varints, offsets, splitmix64, to_varints
from demandsync.llm.tables import (
    document_id,
    get_shuffle_partitions,
    materialize_table,
    to_utf8_bytes,
)
from demandsync.llm.words import LOWER_CASE, split_batches, split_words

# Document roles. COUNTED and TUNING documents both contribute to the training counts.
COUNTED, TUNING, UNSEEN = range(3)

_SEGMENT_SCHEMA = (
    "role int, doc_ids array<long>, lengths array<long>, n_tokens long, "
    "vocabulary binary, tokens binary"
)
_COUNT_REQUEST_SCHEMA = "hash_range long, segment long, hashes binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "hash_range long, segment long, totals binary, n_distinct long"
# Words never contain whitespace, so these sentinel tokens cannot collide with a word.
_START, _END = b"\t", b"\n"
_TOKENS_PER_RANGE = 1_000_000


def write_segments(docs: DataFrame, role: Column, segment_bytes: int) -> DataFrame:
    """Tokenize and materialize documents as single-role segments of about `segment_bytes` of text."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers_by_role: dict[int, list[pa.RecordBatch]] = defaultdict(list)
        for chunk in split_batches(batches, "text", max(segment_bytes // 8, 1)):
            for role in chunk["role"].unique().to_pylist():
                buffers_by_role[role].append(
                    chunk.filter(pc.equal(chunk["role"], role))
                )
                if (
                    sum(batch.nbytes for batch in buffers_by_role[role])
                    >= segment_bytes
                ):
                    yield _encode_segment(pa.concat_batches(buffers_by_role.pop(role)))
        yield from (
            _encode_segment(pa.concat_batches(buffer))
            for buffer in buffers_by_role.values()
        )

    input_df = docs.select(
        role.cast("int").alias("role"), document_id(), to_utf8_bytes("text")
    )
    segments = input_df.mapInArrow(tokenize, _SEGMENT_SCHEMA)
    return materialize_table(
        segments.withColumn("segment", F.monotonically_increasing_id()), wide=True
    )


def _encode_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode one segment row, compressing vocabulary and tokens so they also stay small in shuffles."""
    words = split_words(docs["text"].to_pylist(), LOWER_CASE)
    vocabulary = b" ".join([*words.vocabulary.to_numpy(zero_copy_only=False), _END])
    tokens = np.insert(words.tokens, offsets(words.lengths)[1:], len(words.vocabulary))
    byte_planes = tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.record_batch(
        {
            "role": docs["role"][:1],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": pa.ListArray.from_arrays([0, len(docs)], words.lengths + 1),
            "n_tokens": [len(tokens)],
            "vocabulary": [zstandard.compress(vocabulary, 1)],
            "tokens": [zstandard.compress(byte_planes.tobytes(), 1)],
        }
    )


@dataclass(frozen=True)
class Segment:
    """The token hashes and per-document token counts for a batch of documents."""

    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> Segment:
        """Decode a row produced by `write_segments`."""
        words = zstandard.decompress(row["vocabulary"].as_py()).split(b" ")
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"].as_py()), np.uint8
        )
        tokens = byte_planes.reshape(4, -1).T.ravel().view("<u4")
        return cls(hashes[tokens], row["lengths"].values.to_numpy())

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return offsets(self.lengths)[:-1]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, with padding at the start of each document."""
        if order == 1:
            return self.tokens
        context = self.previous(self.ngrams(order - 1), xxh3_64_intdigest(_START))
        return splitmix64(context) + self.tokens


def count_ngrams(segments: DataFrame, order: int, n_tokens: int) -> DataFrame:
    """Compute and materialize the training counts of each segment's n-grams for `counts_by_token`.

    The `n_distinct` column sums to the number of distinct training n-grams.
    """
    n_ranges = max(n_tokens // _TOKENS_PER_RANGE, 4 * get_shuffle_partitions(segments))

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield _build_count_requests(row, order, n_ranges)

    requests = segments.drop("doc_ids").mapInArrow(
        generate_requests, _COUNT_REQUEST_SCHEMA
    )
    responses = requests.groupBy("hash_range").applyInArrow(
        _build_count_responses, _COUNT_RESPONSE_SCHEMA
    )
    return materialize_table(responses).withColumn("order", F.lit(order))


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Split `data` at `byte_offsets` into an Arrow binary array, without a Python loop."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _concat_binary(values: pa.ChunkedArray) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(values)], values.combine_chunks())
    return pc.binary_join(list_array, pa.scalar(b"", values.type))[0].as_buffer()


def _build_count_requests(
    row: pa.StructScalar, order: int, n_ranges: int
) -> pa.RecordBatch:
    hashes, counts = np.unique(Segment.read(row).ngrams(order), return_counts=True)
    encoded, byte_offsets = to_varints(counts * (row["role"].as_py() != UNSEEN))
    range_ids = ((hashes >> 32) * n_ranges >> 32).astype(np.int64)
    boundaries = np.flatnonzero(np.diff(range_ids, prepend=-1, append=-1))
    return pa.record_batch(
        {
            "hash_range": range_ids[boundaries[:-1]],
            "segment": pa.repeat(row["segment"], len(boundaries) - 1),
            "hashes": _to_binary_array(hashes, boundaries * hashes.itemsize),
            "counts": _to_binary_array(encoded, byte_offsets[boundaries]),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    hashes = np.frombuffer(_concat_binary(questions["hashes"]), np.uint64)
    ngram_ids = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(
        ngram_ids, from_varints(_concat_binary(questions["counts"]))
    ).astype(np.int64)
    encoded, byte_offsets = to_varints(totals[ngram_ids])
    boundaries = (
        offsets(pc.binary_length(questions["hashes"]).to_numpy()) // hashes.itemsize
    )
    n_distinct = np.zeros(len(questions), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    return pa.table(
        {
            "hash_range": questions["hash_range"],
            "segment": questions["segment"],
            "totals": _to_binary_array(encoded, byte_offsets[boundaries]),
            "n_distinct": n_distinct,
        }
    )


def counts_by_token(
    segment: Segment, responses: pa.Table, order: int, leave_one_out: bool = False
) -> np.ndarray:
    """Return the training count of the n-gram ending at each token, from the segment's responses.

    `leave_one_out` excludes occurrences in the token's own document.
    """
    sorted_responses = responses.filter(pc.equal(responses["order"], order)).sort_by(
        "hash_range"
    )
    totals = from_varints(_concat_binary(sorted_responses["totals"]))
    ngram_ids = np.unique(segment.ngrams(order), return_inverse=True)[1]
    if not leave_one_out:
        return totals[ngram_ids]
    doc_indices = np.repeat(np.arange(len(segment.lengths)), segment.lengths)
    _, pair_ids, in_doc_counts = np.unique(
        doc_indices << 32 | ngram_ids, return_inverse=True, return_counts=True
    )
    return totals[ngram_ids] - in_doc_counts[pair_ids]
