"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and longest common prefixes (LCP).

A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. An S-type suffix
that follows an L-type suffix is leftmost S-type (LMS). Once the LMS suffixes are sorted, two passes
induce the order of all other suffixes. The same two passes sort the substrings between LMS
positions. If those are not unique, their ranks form a reduced text of at most half the length,
which is sorted recursively.
"""

from __future__ import annotations

import numpy as np

from setwarden.llm.kernels.arrays import sliding_uint64_view, concat_ranges

_PENDING = -1


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. `data` must be under 2 GiB."""
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = np.frombuffer(data, np.uint8)
    text[:-1] += 1
    return _sais(text)[1:] if data else np.empty(0, np.int32)


def permuted_lcp(data: bytes, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array `sa`, in text order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous position,
    so only the remaining (irreducible) positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    symbols = np.frombuffer(data, np.uint8)
    words = sliding_uint64_view(data + bytes(16))
    predecessors = np.full(size, size, np.int32)
    predecessors[sa[1:]] = sa[:-1]
    irreducible = (
        (predecessors == 0)
        | (predecessors == size)
        | (symbols[predecessors - 1] != np.roll(symbols, 1))
    )
    irreducible[:1] = True

    match_ends = np.zeros(size, np.int32)
    starts = np.flatnonzero(irreducible)
    prev_starts, lcp = predecessors[starts], 0
    while len(starts):
        difference = words[starts + lcp] ^ words[prev_starts + lcp]
        equal_bytes = np.bitwise_count(~difference & (difference - 1)) >> 3
        n_matched = np.minimum(
            equal_bytes, size - lcp - np.maximum(starts, prev_starts)
        )
        match_ends[starts] = starts + lcp + n_matched
        starts = starts[n_matched == 8]
        prev_starts = prev_starts[n_matched == 8]
        lcp = lcp + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sais(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique zero sentinel."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_ascending = text[run_ends] < text[run_ends + 1]
    is_s_type = np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms)
    del run_ends, is_ascending

    sa = _induced_sort(text, is_s_type, lms[np.argsort(text[lms], kind="stable")])
    sorted_lms = sa[is_lms[sa]]
    names = _name_lms_substrings(
        text, lms, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    if names.max() + 1 < len(lms):
        sorted_lms = lms[_sais(names)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _name_lms_substrings(
    text: np.ndarray, lms: np.ndarray, sort_order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank in `sort_order`, so equal substrings share a name."""
    starts = lms[sort_order]
    lengths = (np.diff(lms, append=lms[-1]) + 1)[sort_order]
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[candidates]
    same_symbol = (
        text[concat_ranges(starts[candidates], sizes)]
        == text[concat_ranges(starts[candidates + 1], sizes)]
    )
    is_new = np.ones(len(lms), bool)
    is_new[candidates + 1] = ~np.logical_and.reduceat(
        same_symbol, np.cumsum(sizes) - sizes
    )
    names = np.empty(len(lms), np.int32)
    names[sort_order] = np.cumsum(is_new) - 1
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """Place the given LMS suffixes, then induce the L-type suffixes followed by the S-type suffixes."""
    # Within each symbol's bucket, L-type slots come before S-type slots.
    slot_counts = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
    is_s_slot = np.repeat(np.arange(len(slot_counts)) % 2 == 1, slot_counts)
    ends = np.cumsum(slot_counts)
    heads = ends[::2] - slot_counts[::2]
    s_heads = ends[::2]
    tails = ends[1::2]
    prev_symbols = np.roll(text, 1)
    prev_is_s_type = np.roll(is_s_type, 1)

    sa = is_s_slot.astype(np.int32) + _PENDING
    _append_to_buckets(sa, s_heads.copy(), text[lms], lms)
    _induce_pass(sa, heads, prev_symbols * ~prev_is_s_type)
    sa[1:][is_s_slot[1:]] = _PENDING
    _induce_pass(sa[::-1], len(text) - tails, prev_symbols * prev_is_s_type)
    return sa


def _induce_pass(sa: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray) -> None:
    """Scan `sa` and append each entry's preceding suffix to its bucket, skipping bucket zero.

    All entries before the first pending slot are final, so they are processed as one block.
    """
    pos, lookahead = 0, 256
    while pos < len(sa):
        block = sa[pos : pos + lookahead]
        min_index = block.argmin()
        if block[min_index] == _PENDING:
            block = block[:min_index]
        pos = pos + len(block)
        lookahead = 2 * len(block) + 256
        buckets = prev_buckets.take(block)
        inducing_indices = buckets.nonzero()[0]
        keys = buckets.take(inducing_indices).astype(np.int64) << 32 | inducing_indices
        keys.sort()
        _append_to_buckets(sa, heads, keys >> 32, block[keys & 0xFFFFFFFF] - 1)


def _append_to_buckets(
    sa: np.ndarray, heads: np.ndarray, buckets: np.ndarray, starts: np.ndarray
) -> None:
    """Write suffixes to the next free slots of their buckets. The input must be sorted by bucket."""
    slots = (
        heads.take(buckets) + np.arange(len(buckets)) - buckets.searchsorted(buckets)
    )
    sa[slots] = starts
    np.add.at(heads, buckets, 1)
