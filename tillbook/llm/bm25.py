"""A BM25 inverted index with threshold retrieval using block-max WAND (Ding and Suel, 2011)."""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

import numpy as np

from tillbook.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    find_sorted_indices,
    concat_ranges,
    run_offsets,
    hash_slots,
)

_K1, _B = 1.2, 0.75
_FILTER_BITS = 22
_EXHAUSTED = 2**62


@dataclass(slots=True)
class _PostingsCursor:
    """A cursor over one term's postings in ``[first, end)``, pointing to ``entry`` at position ``place``."""

    entry: int
    place: int
    first: int
    end: int
    first_block: int
    most: float


class Bm25Index:
    """An inverted index of hashed terms. Scores are normalized by each entry's self-score to allow a single threshold.

    Args:
        terms: The concatenated term hashes of all entries, including duplicates.
        offsets: The entry boundaries in ``terms``.
        block: The number of postings per block. Each block stores its maximum score.
    """

    def __init__(self, terms: np.ndarray, offsets: np.ndarray, block: int = 32) -> None:
        lengths = np.diff(offsets)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        entries = parent_indices(offsets)[order]
        pair_offsets = run_offsets(terms, entries)
        terms = terms[pair_offsets[:-1]]
        self._entries = entries[pair_offsets[:-1]]
        term_freq = np.diff(pair_offsets)
        self._postings = run_offsets(terms)
        self._terms, doc_freq = terms[self._postings[:-1]], np.diff(self._postings)

        idf = np.repeat(
            np.log1p((len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5)), doc_freq
        )
        length_norm = _K1 * (
            1 - _B + _B * lengths[self._entries] * len(lengths) / max(offsets[-1], 1)
        )
        scores = idf * term_freq * (_K1 + 1) / (term_freq + length_norm)
        self._scores = scores / np.bincount(self._entries, scores)[self._entries]

        block_counts = -(-doc_freq // block)
        self._block = block
        self._blocks = sizes_to_offsets(block_counts)
        block_starts = np.repeat(
            self._postings[:-1], block_counts
        ) + block * concat_ranges(0, block_counts)
        self._block_most = np.maximum.reduceat(self._scores, block_starts)
        self.term_most = np.maximum.reduceat(self._scores, self._postings[:-1])
        self._maybe_known = np.zeros(2**_FILTER_BITS, bool)
        self._maybe_known[hash_slots(self._terms, _FILTER_BITS)] = True

    def known_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term IDs of the term hashes found in the index."""
        positions = np.flatnonzero(self._maybe_known[hash_slots(terms, _FILTER_BITS)])
        term_ids = find_sorted_indices(self._terms, terms[positions])
        return positions[term_ids >= 0], term_ids[term_ids >= 0]

    def _advance(self, cursor: _PostingsCursor, target: int) -> None:
        cursor.place = bisect_left(self._entries, target, cursor.place, cursor.end)
        cursor.entry = (
            self._entries.item(cursor.place)
            if cursor.place < cursor.end
            else _EXHAUSTED
        )

    def _block_at(self, cursor: _PostingsCursor, target: int) -> tuple[float, int]:
        """Return the maximum score of the block that would contain ``target``, and the first entry after that block."""
        num_blocks = -(-(cursor.end - cursor.first) // self._block)
        for block in range((cursor.place - cursor.first) // self._block, num_blocks):
            last_entry = self._entries.item(
                min(cursor.first + (block + 1) * self._block, cursor.end) - 1
            )
            if last_entry >= target:
                return self._block_most.item(cursor.first_block + block), last_entry + 1
        return 0.0, _EXHAUSTED

    def search(self, query: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Return ``(entry, score)`` for each entry scoring at least ``threshold`` on a query of distinct term IDs."""
        starts = self._postings[query]
        fields = (
            self._entries[starts],
            starts,
            starts,
            self._postings[query + 1],
            self._blocks[query],
        )
        cursors = list(
            map(
                _PostingsCursor,
                *(field.tolist() for field in fields),
                self.term_most[query].tolist()
            )
        )
        hits = []
        while True:
            cursors.sort(key=attrgetter("entry"))
            bounds = accumulate(cursor.most for cursor in cursors)
            pivot = next(
                (
                    cursor.entry
                    for cursor, bound in zip(cursors, bounds)
                    if bound >= threshold
                ),
                _EXHAUSTED,
            )
            if pivot == _EXHAUSTED:
                return hits
            active = [cursor for cursor in cursors if cursor.entry <= pivot]
            block_maxima, block_ends = zip(
                *(self._block_at(cursor, pivot) for cursor in active), strict=True
            )
            if sum(block_maxima) < threshold:
                target = min(
                    *block_ends,
                    (
                        cursors[len(active)].entry
                        if len(active) < len(cursors)
                        else _EXHAUSTED
                    )
                )
            elif active[0].entry < pivot:
                target = pivot
            else:
                score = sum(self._scores.item(cursor.place) for cursor in active)
                target = pivot + 1
                if score >= threshold:
                    hits.append((pivot, score))
            for cursor in active:
                self._advance(cursor, target)
