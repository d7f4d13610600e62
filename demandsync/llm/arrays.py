"""Small NumPy steps that several operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size in turn."""
    starts = offsets(sizes)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices over all items, each weighing less than `limit` without its last item."""
    if len(weights):
        cuts = np.flatnonzero(np.diff(offsets(weights)[:-1] // limit)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), len(weights)]):
            yield slice(start, stop)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers: the SplitMix64 step (Steele et al., 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers as bytes of seven bits each, and the `offsets` of the integers."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    at, rest = starts[:-1], values
    while len(rest):
        goes_on = rest > 127
        data[at] = (rest & 127) | (goes_on << 7)
        at, rest = at[goes_on] + 1, rest[goes_on] >> 7
    return data, starts


def from_varints(encoded: bytes) -> np.ndarray:
    """The integers of one or more outputs of `to_varints`, laid end to end."""
    data = np.frombuffer(encoded, np.uint8)
    at = np.concatenate([[0], np.flatnonzero(data < 128) + 1])[:-1]
    values = (data[at] & 127).astype(np.int64)
    unfinished = np.flatnonzero(data[at] > 127)
    step = 0
    while len(unfinished):
        step += 1
        following = data[at[unfinished] + step]
        values[unfinished] |= (following & 127).astype(np.int64) << 7 * step
        unfinished = unfinished[following > 127]
    return values
