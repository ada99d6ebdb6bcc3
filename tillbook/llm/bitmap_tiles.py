"""Find similar sets within a tile, using the bitmap filter (Sandes et al., 2020) to skip most exact intersections.

A set's signature has one bit per hash bucket, set if the bucket holds an odd number of its elements. Shared elements
cancel under XOR, so the Hamming distance of two signatures is at most the size of the sets' symmetric difference.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tillbook.llm.arrays import parent_indices
from tillbook.llm.shingle_prefixes import min_overlap

_BITS_PER_ELEMENT = 4


def build_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build each set's bitmap signature as a row of 64-bit words. The width scales with the tile's mean set size."""
    num_sets = len(offsets) - 1
    num_words = _BITS_PER_ELEMENT * len(elements) // (64 * num_sets) + 1
    bitmaps = np.zeros(num_sets * num_words, np.uint64)
    word_idx = parent_indices(offsets) * num_words + (
        (elements >> 6) % np.uint64(num_words)
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (elements & 63))
    return bitmaps.reshape(num_sets, num_words)


def compute_overlap_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of the probe set and each candidate set."""
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (sizes[probe] + sizes[candidates] - hamming_distances) // 2,
        np.minimum(sizes[probe], sizes[candidates]),
    )


def _intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    return int(np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b))


class Tile:
    """A batch of sorted, non-empty sets. ``component`` tracks each set's connected component as links are found."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self._sets = np.split(elements, offsets[1:-1])
        self._sizes = np.diff(offsets)
        self._bitmaps = build_signatures(elements, offsets)
        self.component = np.arange(len(self._sizes))

    def links(
        self, probe: int, candidates: np.ndarray, threshold: Fraction, all_pairs: bool
    ) -> Iterator[tuple[int, float]]:
        """Yield each candidate whose Jaccard similarity to the probe set meets ``threshold``, with that similarity.

        Pairs already in the same connected component are skipped unless ``all_pairs`` is true.
        """
        if not all_pairs:
            candidates = candidates[self.component[candidates] != self.component[probe]]
        size_sums = self._sizes[probe] + self._sizes[candidates]
        required_overlap = min_overlap(size_sums, threshold / (1 + threshold))
        for i in np.flatnonzero(
            compute_overlap_bounds(self._bitmaps, self._sizes, probe, candidates)
            >= required_overlap
        ).tolist():
            candidate = candidates.item(i)
            if all_pairs or self.component[candidate] != self.component[probe]:
                overlap = _intersection_size(self._sets[probe], self._sets[candidate])
                if overlap >= required_overlap[i]:
                    self.component[self.component == self.component[candidate]] = (
                        self.component[probe]
                    )
                    yield candidate, overlap / (size_sums.item(i) - overlap)
