"""Split texts into words and dictionary-encode them within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandsync.llm.arrays import slice_by_weight

# ASCII whitespace characters, for use inside a regex character class.
SPACE = r"\x20\x09-\x0D"

# Byte translation tables that lowercase A-Z. The second also maps non-alphanumeric ASCII
# characters to spaces, making them word delimiters.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)


class Words(NamedTuple):
    """The words of a batch of texts as vocabulary indices, with the word count of each text."""

    vocabulary: pa.Array
    tokens: np.ndarray
    lengths: np.ndarray


def split_words(texts: Iterable[bytes | None], translation: bytes) -> Words:
    """Apply a translation table to UTF-8 texts and split on whitespace. Nulls yield no words."""
    trimmed = [(text or b"").translate(translation).strip() or None for text in texts]
    words = pc.ascii_split_whitespace(
        pa.array(trimmed, pa.large_binary()).view(pa.large_string())
    )
    return dictionary_encode_words(words)


def dictionary_encode_words(words: pa.ListArray) -> Words:
    """Dictionary-encode `words`, which holds one list of words per text."""
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    lengths = pc.list_value_length(words).fill_null(0).to_numpy().astype(np.int64)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so `column` exceeds `max_bytes` by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, max_bytes):
            yield batch[row_slice]
