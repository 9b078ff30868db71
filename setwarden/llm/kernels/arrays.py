"""Small helpers for NumPy and Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator, for multiplicative hashing.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, a bijective bit mixer."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start, ..., start + length - 1` into one array."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.cumsum(np.fromiter((0, *lengths), np.int64))


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices weighing at most `limit`, not counting their last element."""
    starts = run_starts((np.cumsum(weights, dtype=np.int64) - weights) // limit)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)])]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `text`, so that memory usage scales with `max_bytes`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slices_by_weight(sizes, max_bytes):
            yield batch[row_slice]
            # Workers are reused across tasks and would otherwise hold on to their peak memory.
            pa.default_memory_pool().release_unused()


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of every 8-byte sliding window as a little-endian uint64."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at the offsets in `starts`."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
