"""Sparse count matrix and logistic function shared by the linear classifiers."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import list_sums, sizes_to_offsets, run_offsets
from tillbook.llm.frames import iter_batch_slices


class SparseRows(NamedTuple):
    """A CSR matrix: row r has ``counts[i]`` at column ``columns[i]`` for i in ``offsets[r]:offsets[r + 1]``."""

    columns: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def tally(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Build a matrix by counting the occurrences of each (row, column) pair."""
        keys = np.sort(rows << 32 | columns)
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        offsets = np.searchsorted(keys, np.arange(num_rows + 1) << 32)
        return cls(keys.astype(np.int32), np.diff(runs).astype(np.int32), offsets)

    @classmethod
    def of(
        cls, texts: pa.Array, featurize: Callable[[pa.Array], "SparseRows"]
    ) -> "SparseRows":
        """Featurize texts one slice at a time and stack the results. Requires at least one text."""
        columns, counts, offsets = zip(
            *(featurize(texts[chunk]) for chunk in iter_batch_slices(texts)),
            strict=True
        )
        sizes = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
        return cls(
            np.concatenate(columns), np.concatenate(counts), sizes_to_offsets(sizes)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry."""
        return list_sums(values, self.offsets)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))
