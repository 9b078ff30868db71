"""Hamming distance search over 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

Split two fingerprints into m segments arranged in a ring. If they differ in at most t bits, there
is a start segment from which every chain of l consecutive segments differs in at most l * t / m
bits. When m > t, such a chain begins with a matching segment and has m - t matching segments early
on. Those segments form a join key, and the chain's distance thresholds then prune the candidate
pairs that share the key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np

from setwarden.llm.kernels.arrays import concat_ranges, slices_by_weight

_PAIR_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class PigeonringScheme:
    """A split of fingerprints into `n_segments`, for finding pairs within `max_distance` bits."""

    n_segments: int
    max_distance: int

    @classmethod
    def sized_for(cls, n_fingerprints: int, max_distance: int) -> PigeonringScheme:
        """Return the scheme with the fewest segments whose keys are long enough to limit collisions."""
        for n_equal in (2, 3, 4):
            key_bits = 64 * n_equal / (max_distance + n_equal)
            if n_fingerprints <= 32 * 2**key_bits:
                break
        return cls(max_distance + n_equal, max_distance)

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of `length` segments."""
        return length * self.max_distance // self.n_segments

    def segments_from(self, start: int) -> list[int]:
        """Return the bit masks of all segments in ring order, beginning at `start`."""
        boundaries = [
            1 << (64 * i // self.n_segments) for i in range(self.n_segments + 1)
        ]
        masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
        return masks[start:] + masks[:start]

    def keys(self) -> list[tuple[int, int]]:
        """Return the `(start, mask)` pairs that define the join keys. Fingerprints within
        `max_distance` match under at least one mask, with a viable chain from its start segment.
        """
        lengths = range(1, self.n_segments + 1)
        patterns = [
            equal_segments
            for equal_segments in combinations(
                range(self.n_segments), self.n_segments - self.max_distance
            )
            if all(
                n - sum(i < n for i in equal_segments) <= self.budget(n)
                for n in lengths
            )
        ]
        return [
            (start, sum(self.segments_from(start)[i] for i in equal_segments))
            for start in range(self.n_segments)
            for equal_segments in patterns
        ]

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs within budget on every chain shorter than the full ring."""
        chain_masks = [
            list(accumulate(self.segments_from(start)))
            for start in range(self.n_segments)
        ]
        candidates = np.arange(len(differences))
        for length, masks in enumerate(np.array(chain_masks, np.uint64).T[:-1], 1):
            distances = np.bitwise_count(
                differences[candidates] & masks[starts[candidates]]
            )
            candidates = candidates[distances <= self.budget(length)]
        return candidates

    def close_pairs(
        self,
        fingerprints: np.ndarray,
        starts: np.ndarray,
        candidate_offsets: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index pairs that pass the chain filter and are within `max_distance`, in batches.

        Each fingerprint is compared with `counts` candidates starting at `candidate_offsets`.
        """
        for batch in slices_by_weight(counts, _PAIR_BATCH_SIZE):
            left = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            right = concat_ranges(candidate_offsets[batch], counts[batch])
            differences = fingerprints[left] ^ fingerprints[right]
            matches = self.viable(differences, starts[left])
            matches = matches[
                np.bitwise_count(differences[matches]) <= self.max_distance
            ]
            yield left[matches], right[matches]


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each node points to its component's smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
