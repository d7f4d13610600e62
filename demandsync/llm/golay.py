"""Fuzzy keys from the binary Golay code: fingerprints within Hamming distance 4 always share a key.

The code is perfect: every 23-bit word is within distance 3 of exactly one of its 4,096 codewords.
A word and its one-bit neighbours decode to either one or six distinct codeword indices. Two words
within distance 2 share a neighbour, and therefore an index.

A 64-bit fingerprint is split into three segments. If at most four bits differ, excluding the
segment with the most differences leaves at most two across the other two. Each key therefore
combines the indices of two segments, with at most one bit flipped across the pair. This gives
about 28 keys of 24 bits per fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
# Generator polynomial of the cyclic (23, 12) code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
    )
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
    )
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def nearby_indices(words: np.ndarray, width: int = _LENGTH) -> np.ndarray:
    """Return each word's codeword index, followed by those of its one-bit neighbours."""
    flip_masks = np.array([0, *(1 << bit for bit in range(width))], np.int32)
    errors = _SYNDROME_TABLE[
        _compute_syndromes(words)[:, None] ^ _compute_syndromes(flip_masks)
    ]
    return (words[:, None] ^ flip_masks ^ errors) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each 64-bit fingerprint's distinct keys, as parallel (input position, key) arrays."""
    indices = [
        nearby_indices(
            (fingerprints >> offset & (1 << width) - 1).astype(np.int32), width
        )
        for offset, width in _SEGMENTS
    ]
    keys = []
    for pair_id, (first, second) in enumerate(combinations(indices, 2)):
        prefixes = (pair_id << _INDEX_BITS | first) << _INDEX_BITS
        keys += [prefixes | second[:, :1], prefixes[:, :1] | second]
    sorted_keys = np.sort(np.hstack(keys), axis=1)
    is_first_occurrence = np.diff(sorted_keys, axis=1, prepend=-1) != 0
    return np.nonzero(is_first_occurrence)[0], sorted_keys[is_first_occurrence]
