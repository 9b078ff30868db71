"""Find passages within a small edit distance of known items, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each
step emits the current byte, and a random bit indexed by step and byte decides whether to advance.
Walks over two similar strings diverge at an edit and soon resynchronize, so a small edit distance
becomes a small Hamming distance. Sampling a few positions of the embedding gives a locality-sensitive
hash (LSH) key, and repeating over several walks finds a similar string with any desired probability.

A search has three steps:

1. Generate item-length candidate windows. Unless it is very repetitive, an item has more distinct
   blocks than allowed edits, so some blocks match exactly and indicate where it starts.
2. Embed each window and look up its keys in the item index.
3. Verify each key collision by computing the exact edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

from setwarden.llm.kernels.arrays import (
    HASH_MULTIPLIERS,
    mix64,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slices_by_weight,
)

BLOCK_BYTES = 8
KEYS_PER_WALK = 8
# (walks, sampled positions per key), from the most selective to one that matches almost anything.
LSH_SCHEMES = ((4, 12), (8, 12), (8, 9), (16, 9), (16, 7), (24, 5), (32, 3), (32, 1))

_STEPS_PER_BYTE = 2
_NUM_TRIALS = 400
_SCAN_BYTES = 1 << 18
_EMBEDDING_BYTES = 1 << 23


class WalkIndex:
    """An LSH index over the sampled CGK embeddings of a set of items."""

    def __init__(
        self, items: Sequence[bytes], n_walks: int, n_samples: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        self.n_walks = n_walks
        self._width = max(map(len, items))
        # One random bit per (step, walk, byte value), which decides whether the walk advances.
        self._moves = rng.integers(
            256, size=(_STEPS_PER_BYTE * self._width, n_walks * 32)
        )
        self._moves = self._moves.astype(np.uint8)
        self._places = rng.random((n_samples, n_walks, KEYS_PER_WALK, 1))
        offsets = lengths_to_offsets(map(len, items))
        key_batches = self._keys(
            b"".join(items), offsets[:-1], np.diff(offsets), offsets
        )
        keys = np.concatenate([keys for _, keys in key_batches]).ravel()
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._owners = (order // (n_walks * KEYS_PER_WALK)).astype(np.int32)

    def collisions(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the `(window, item)` pairs that share a key. Windows are clipped to their text."""
        pairs = set()
        for batch_start, keys in self._keys(data, starts, lengths, offsets):
            key_indices, entries = _find_key_matches(self._sorted_keys, keys.ravel())
            windows = batch_start + key_indices // keys.shape[1]
            pairs.update(zip(windows.tolist(), self._owners[entries].tolist()))
        return pairs

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed zero-terminated rows of bytes into an array indexed by (step, walk, row)."""
        flat = windows.ravel()
        positions = np.tile(
            np.arange(len(windows)) * windows.shape[1], (self.n_walks, 1)
        )
        table_offsets = np.arange(self.n_walks)[:, None] * 256
        embeddings = np.empty(
            (_STEPS_PER_BYTE * (windows.shape[1] - 1), *positions.shape), np.uint8
        )
        for step, symbols in enumerate(embeddings):
            moves = np.unpackbits(self._moves[step])
            moves[::256] = 0
            symbols[:] = flat.take(positions)
            positions += moves.take(table_offsets + symbols)
        return embeddings

    def _keys(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(first window index, keys)` in bounded batches, with one row of keys per window."""
        symbols = np.frombuffer(data, np.uint8)
        ends = np.minimum(
            starts + lengths, offsets[np.searchsorted(offsets, starts, "right")]
        )
        walk_ids = np.arange(self.n_walks)[:, None, None]
        table_ids = np.arange(self.n_walks * KEYS_PER_WALK).reshape(self.n_walks, -1, 1)
        embedding_sizes = np.full(
            len(starts), _STEPS_PER_BYTE * self._width * self.n_walks
        )
        for batch in slices_by_weight(embedding_sizes, _EMBEDDING_BYTES):
            positions = starts[batch, None] + np.arange(lengths[batch].max() + 1)
            embeddings = self.embed(
                symbols.take(positions, mode="clip") * (positions < ends[batch, None])
            )
            keys = mix64(((table_ids << 32) + lengths[batch]).astype(np.uint64))
            for sample_fractions in self._places:
                steps = (sample_fractions * _STEPS_PER_BYTE * lengths[batch]).astype(
                    np.int64
                )
                keys = (
                    keys + embeddings[steps, walk_ids, np.arange(len(positions))]
                ) * HASH_MULTIPLIERS[0]
            yield batch.start, (keys >> 32).astype(np.uint32).reshape(
                -1, len(positions)
            ).T


class EditSearch:
    """Finds passages that differ from one of `items` in at most `edit_rate` of its bytes.

    Items must be at least `BLOCK_BYTES` long, and neither items nor texts may contain a zero byte.
    Items of similar length share a `WalkIndex`, using the cheapest of `LSH_SCHEMES` that reaches
    `recall` on trial copies with the maximum number of edits. Exact copies are always found.
    """

    def __init__(
        self, items: Sequence[bytes], edit_rate: float, recall: float, seed: int
    ) -> None:
        self.items = items
        self._lengths = np.array([len(item) for item in items], np.int64)
        n_blocks = self._lengths // BLOCK_BYTES
        self.budgets = np.minimum(
            (self._lengths * edit_rate + 1e-9).astype(np.int64), n_blocks - 1
        )

        item_ids = np.repeat(np.arange(len(items)), n_blocks)
        block_offsets = concat_ranges(np.zeros_like(n_blocks), n_blocks) * BLOCK_BYTES
        blocks = sliding_uint64_view(b"".join(items))[
            lengths_to_offsets(self._lengths)[item_ids] + block_offsets
        ]
        order = np.argsort(blocks, kind="stable")
        # Deduplicate blocks within each item, keeping the first occurrence.
        order = order[run_starts(blocks[order], item_ids[order])]
        self._blocks = blocks[order]
        self._owners = item_ids[order]
        self._shifts = block_offsets[order]
        self._intact = np.maximum(np.bincount(self._owners) - self.budgets, 1)
        self._spare_bits = 64 - (len(run_starts(self._blocks)).bit_length() + 6)
        self._present = np.zeros(1 << (64 - self._spare_bits), bool)
        self._present[self._slots(blocks)] = True

        self._size_class = np.log2(self._lengths).astype(np.int64)
        self._indexes = {}
        for size_class in np.unique(self._size_class).tolist():
            members = np.flatnonzero(self._size_class == size_class)
            self._indexes[size_class] = members, self._tuned_index(
                members, recall, seed
            )

    def search(self, texts: Sequence[bytes]) -> list[tuple[int, int, int]]:
        """Return `(text index, item index, edit distance)` for each item found in a text."""
        data = b"".join(texts)
        offsets = lengths_to_offsets(map(len, texts))
        candidates = defaultdict(list)
        for starts, item_ids in self._windows(data, offsets):
            for size_class, (members, index) in self._indexes.items():
                in_class = self._size_class[item_ids] == size_class
                window_starts = starts[in_class]
                window_items = item_ids[in_class]
                for window, member in index.collisions(
                    data, window_starts, self._lengths[window_items], offsets
                ):
                    if (item_id := int(members[member])) == window_items[window]:
                        text_id = (
                            int(
                                np.searchsorted(offsets, window_starts[window], "right")
                            )
                            - 1
                        )
                        candidates[text_id, item_id].append(
                            int(window_starts[window] - offsets[text_id])
                        )
        scored_candidates = (
            (text_id, item_id, self._distance(texts[text_id], item_id, starts))
            for (text_id, item_id), starts in sorted(candidates.items())
        )
        return [
            match for match in scored_candidates if match[2] <= self.budgets[match[1]]
        ]

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks * HASH_MULTIPLIERS[0]) >> self._spare_bits).view(np.int64)

    def _windows(
        self, data: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate windows as `(start positions, item ids)`."""
        view = sliding_uint64_view(data)
        pending = []
        n_pending = 0
        chunk_size = _SCAN_BYTES + 2 * int(self._lengths.max())
        for chunk_start in range(0, len(view), _SCAN_BYTES):
            pending.append(
                self._align(
                    view[chunk_start : chunk_start + chunk_size], chunk_start, offsets
                )
            )
            n_pending += pending[-1].shape[1]
            if n_pending >= _SCAN_BYTES or chunk_start + _SCAN_BYTES >= len(view):
                starts, item_ids = np.unique(np.concatenate(pending, axis=1), axis=1)
                unique_indices = self._distinct(data, offsets, starts, item_ids)
                yield starts[unique_indices], item_ids[unique_indices]
                pending, n_pending = [], 0

    def _distinct(
        self, data: bytes, offsets: np.ndarray, starts: np.ndarray, item_ids: np.ndarray
    ) -> list[int]:
        """Return window indices, deduplicated by text, item and content (including context)."""
        text_ids = np.searchsorted(offsets, starts, "right")
        max_edits = self.budgets[item_ids]
        bounds = zip(
            np.maximum(starts - max_edits, 0),
            starts + self._lengths[item_ids] + max_edits,
        )
        content_hashes = (
            xxhash.xxh128_intdigest(data[low:high]) for low, high in bounds
        )
        return list(
            {
                key: i for i, key in enumerate(zip(text_ids, item_ids, content_hashes))
            }.values()
        )

    def _align(
        self, view: np.ndarray, chunk_start: int, offsets: np.ndarray
    ) -> np.ndarray:
        positions = np.flatnonzero(self._present.take(self._slots(view)))
        hits, entries = _find_key_matches(self._blocks, view[positions])
        diagonals = (
            (self._owners[entries] << 40) + positions[hits] - self._shifts[entries]
        )
        order = np.argsort(diagonals)
        selected = order[self._agreeing(diagonals[order], entries[order])]
        positions = positions[hits[selected]] + chunk_start
        entries = entries[selected]
        text_starts = offsets[np.searchsorted(offsets, positions, "right") - 1]
        starts = np.maximum(positions - self._shifts[entries], text_starts)
        return np.stack([starts, self._owners[entries]])

    def _agreeing(self, diagonals: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return a mask of the hits where enough distinct blocks agree on an item's start."""
        item_ids = self._owners[entries]
        band_ends = np.searchsorted(
            diagonals, diagonals + self.budgets[item_ids], "right"
        )
        band_starts = np.flatnonzero(
            band_ends - np.arange(len(band_ends)) >= self._intact[item_ids]
        )
        band_ends = band_ends[band_starts]
        item_ids = item_ids[band_starts]
        block_bits = np.append(1 << self._shifts[entries] // BLOCK_BYTES % 63, 0)
        seen_masks = np.bitwise_or.reduceat(
            block_bits, np.stack([band_starts, band_ends], axis=1).ravel()
        )[::2]
        blocks_per_bit = -(-(self._lengths[item_ids] // BLOCK_BYTES) // 63)
        has_enough_blocks = (
            np.bitwise_count(seen_masks) * blocks_per_bit >= self._intact[item_ids]
        )
        covered_until = np.zeros(len(entries), np.int64)
        covered_until[band_starts[has_enough_blocks]] = band_ends[has_enough_blocks]
        return np.maximum.accumulate(covered_until) > np.arange(len(entries))

    def _distance(self, text: bytes, item_id: int, starts: list[int]) -> int:
        """Return the minimum edit distance between the item and any passage near the windows."""
        pattern = self.items[item_id]
        max_edits = int(self.budgets[item_id])
        regions: list[list[int]] = []
        for start in sorted(starts):
            if not regions or start - max_edits > regions[-1][1]:
                regions.append([max(start - max_edits, 0), 0])
            regions[-1][1] = start + len(pattern) + max_edits
        return min(infix_distance(pattern, text[low:high]) for low, high in regions)

    def _tuned_index(self, members: np.ndarray, recall: float, seed: int) -> WalkIndex:
        rng = np.random.default_rng(seed + 1)
        sampled = rng.integers(0, len(members), _NUM_TRIALS)
        copies = [
            _apply_random_edits(self.items[item_id], self.budgets[item_id], rng)
            for item_id in members[sampled]
        ]
        data = b"".join(copies)
        offsets = lengths_to_offsets(map(len, copies))
        # Add a margin of two standard errors so that sampling noise does not select a weak scheme.
        min_hits = (
            min(recall + 2 * math.sqrt(recall * (1 - recall) / _NUM_TRIALS), 1)
            * _NUM_TRIALS
        )
        for n_walks, n_samples in LSH_SCHEMES:
            index = WalkIndex(
                [self.items[item_id] for item_id in members], n_walks, n_samples, seed
            )
            pairs = index.collisions(
                data, offsets[:-1], self._lengths[members[sampled]], offsets
            )
            if len(pairs & set(enumerate(sampled.tolist()))) >= min_hits:
                break
        return index


def infix_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text` (Myers, 1999)."""
    match_masks = defaultdict(int)
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    all_ones = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = all_ones, 0
    min_distance = distance = len(pattern)
    for byte in text:
        match_bits = match_masks[byte] | vert_neg
        diag_zero = (((match_bits & vert_pos) + vert_pos) ^ vert_pos) | match_bits
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_neg = (horiz_pos << 1) & diag_zero & all_ones
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & all_ones
    return min_distance


def _find_key_matches(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `(key indices, table indices)` for every match between `keys` and a sorted table."""
    low = np.searchsorted(table, keys)
    matched = np.flatnonzero(table.take(low, mode="clip") == keys)
    counts = np.searchsorted(table, keys[matched], "right") - low[matched]
    return np.repeat(matched, counts), concat_ranges(low[matched], counts)


def _apply_random_edits(item: bytes, n_edits: int, rng: np.random.Generator) -> bytes:
    """Return a copy with random insertions, deletions and substitutions, plus trailing padding."""
    edited = bytearray(item)
    for op_draw, position_draw, byte_draw in rng.random((n_edits, 3)).tolist():
        position = int(position_draw * len(edited))
        byte = item[int(byte_draw * len(item))]
        edited[position : position + (op_draw < 2 / 3)] = [byte] * (op_draw > 1 / 3)
    return bytes(edited) + item[:n_edits]
