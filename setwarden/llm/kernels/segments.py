"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is its minimizer, the smallest hash among its fixed-length substrings (Roberts et
al., 2004). It depends only on the window's bytes, and adjacent windows usually share it. A segment
is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from setwarden.llm.kernels.arrays import (
    HASH_MULTIPLIERS,
    mix64,
    sliding_uint64_view,
    concat_ranges,
)
from setwarden.llm.kernels.suffix_array import permuted_lcp, build_suffix_array

_CHUNK_SIZE = 1 << 15
_NO_OWNER = np.iinfo(np.int64).max


class Segments(NamedTuple):
    """Per-segment arrays: text row, start offset in the concatenated texts, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    def select(self, indexer: np.ndarray) -> Segments:
        return Segments(*(column[indexer] for column in self))

    def split(self, max_windows: np.ndarray | int) -> Segments:
        """Split each segment into parts of at most `max_windows` windows."""
        limits = np.broadcast_to(max_windows, self.starts.shape)
        n_parts = -(-self.n_windows // limits)
        parent_indices = np.repeat(np.arange(len(n_parts)), n_parts)
        parts = self.select(parent_indices)
        limits = limits[parent_indices]
        part_offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * limits
        sizes = np.minimum(parts.n_windows - part_offsets, limits)
        return parts._replace(starts=parts.starts + part_offsets, n_windows=sizes)


def anchor_length(window: int) -> int:
    """Return the length of the substrings hashed to select an anchor, about half the window size."""
    return max(window // 16, 1) * 8


def windows_per_segment(window: int) -> float:
    """Return the expected number of windows per segment for non-repetitive text."""
    return (window - anchor_length(window) + 2) / 2


def split_into_segments(data: bytes, offsets: np.ndarray, window: int) -> Segments:
    """Split the texts concatenated in `data` into segments that cover each window exactly once."""
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        min_hashes = _sliding_min_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], window
        )
        is_segment_start = is_boundary[chunk_start : chunk_start + len(min_hashes)]
        is_segment_start[0] |= not np.array_equal(min_hashes[:1], minimizers[-1][-1:])
        is_segment_start[1:] |= min_hashes[1:] != min_hashes[:-1]
        starts.append(np.flatnonzero(is_segment_start) + chunk_start)
        minimizers.append(min_hashes[starts[-1] - chunk_start])
    starts = np.concatenate(starts)
    rows = np.searchsorted(offsets, starts, "right") - 1
    n_windows = np.diff(starts, append=len(data) - window + 1)
    segments = Segments(rows, starts, n_windows, mix64(np.concatenate(minimizers)))
    return segments.select(starts < start_limits[rows])


def hash_windows(data: bytes, starts: np.ndarray, window: int) -> np.ndarray:
    """Hash the full contents of the window at each of `starts`."""
    words = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in (*range(0, window - 8, 8), window - 8):
        hashes = mix64(hashes + words[starts + shift])
    return hashes


def find_min_owners(
    data: bytes, offsets: np.ndarray, owners: np.ndarray, window: int
) -> np.ndarray:
    """For each window start in the concatenated segments, return the minimum owner of identical windows.

    Identical windows form a run in the suffix array, where adjacent suffixes have a common prefix
    of at least `window` bytes.
    """
    n_windows = np.diff(offsets) - window + 1
    window_owners = np.full(len(data), _NO_OWNER)
    window_owners[concat_ranges(offsets[:-1], n_windows)] = np.repeat(owners, n_windows)
    sa = build_suffix_array(data)
    runs = np.flatnonzero(permuted_lcp(data, sa)[sa] < window)
    window_owners[sa] = np.repeat(
        np.minimum.reduceat(window_owners[sa], runs), np.diff(runs, append=len(data))
    )
    return window_owners


def _sliding_min_hashes(data: bytes, window: int) -> np.ndarray:
    length = anchor_length(window)
    words = sliding_uint64_view(data) * HASH_MULTIPLIERS[0]
    n_hashes = len(data) - length + 1
    words ^= words >> 32
    hashes = np.zeros(n_hashes, np.uint64)
    for shift in range(0, length, 8):
        hashes += words[shift : shift + n_hashes]
        hashes *= HASH_MULTIPLIERS[1]
    span, target_span = 1, window - length + 1
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
