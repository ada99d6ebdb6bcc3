"""Sort suffixes by bucket-pointer refinement (Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction", 2007).

Suffixes are first bucketed by their leading q bytes, and each has a pointer to its bucket. A bucket with a common
prefix of ``offset`` bytes is refined by sorting on the pointers of the suffixes ``offset`` bytes later. Pointers are
updated as soon as a batch of buckets is split, so later batches sort on finer keys and converge sooner.
"""

from itertools import pairwise

import numpy as np

from tillbook.llm.arrays import distinct, run_offsets
from tillbook.llm.words import uint64_windows

Q = 8
_SUFFIXES_PER_BATCH = 2**16


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` bytes, treating the data as zero-padded."""
    qgrams = uint64_windows(data, ">").astype(np.uint64)
    suffixes = np.argsort(qgrams)
    # A pointer is its bucket's first slot plus one. Zero is the end-of-data sentinel and sorts first.
    pointers = np.zeros(len(data) + 1, np.int64)

    def split_buckets(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys, and return the slots of buckets with multiple suffixes."""
        bounds = run_offsets(sorted_keys)
        sizes = np.diff(bounds)
        pointers[suffixes[slots]] = np.repeat(slots[bounds[:-1]] + 1, sizes)
        return slots[np.repeat(sizes > 1, sizes)]

    def refine_buckets(slots: np.ndarray, offset: int) -> None:
        """Recursively sort the buckets in ``slots``, each of which has a common prefix of ``offset`` bytes."""
        if offset >= depth or not len(slots):
            return
        first_slots = pointers[suffixes[slots[::_SUFFIXES_PER_BATCH]]] - 1
        tied_slots = []
        for start, end in pairwise(
            [*distinct(np.searchsorted(slots, first_slots)).tolist(), len(slots)]
        ):
            batch = slots[start:end]
            batch_suffixes = suffixes[batch]
            keys = pointers[batch_suffixes] << 32 | pointers.take(
                batch_suffixes + offset, mode="clip"
            )
            order = np.argsort(keys, kind="stable")
            suffixes[batch] = batch_suffixes[order]
            tied_slots.append(split_buckets(batch, keys[order]))
        del slots, batch
        refine_buckets(np.concatenate(tied_slots), 2 * offset)

    refine_buckets(split_buckets(np.arange(len(data)), qgrams[suffixes]), Q)
    return suffixes


def group_equal_windows(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the equal ``length``-byte windows at ``is_start``. Return starts in suffix order and group offsets."""
    suffixes = suffix_array(data, length)
    starts = suffixes[is_start[suffixes]]
    qgrams = uint64_windows(data)
    match_idx = np.arange(1, len(starts))
    for offset in (length - Q, *range(0, length - Q, Q)):
        match_idx = match_idx[
            qgrams[starts[match_idx] + offset] == qgrams[starts[match_idx - 1] + offset]
        ]
    return starts, np.delete(np.arange(len(starts) + 1), match_idx)
