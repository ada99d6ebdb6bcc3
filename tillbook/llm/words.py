"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    list_sums,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padding the end of the data."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as an index into a flattened 256 by 256 lookup table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    windows = uint64_windows(data)
    sizes = ends - starts
    hashes = mix64(windows[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    )
    long_idx = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_idx] - 1) // 8
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    block_sizes = np.minimum(
        np.repeat(sizes[long_idx], extra_blocks) - block_offsets, 8
    )
    blocks = (
        windows[np.repeat(starts[long_idx], extra_blocks) + block_offsets]
        & _PREFIX_MASKS[block_sizes]
    )
    hashes[long_idx] += list_sums(
        mix64(blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        sizes_to_offsets(extra_blocks),
    )
    return mix64(hashes)


class Words(NamedTuple):
    """The words of a batch. Word i is ``data[starts[i]:ends[i]]``; text t has words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def _runs(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    prev_in_word = np.concatenate(([False], in_word))
    next_in_word = np.concatenate((in_word, [False]))
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    return Words(
        data,
        starts,
        np.flatnonzero(is_boundary & prev_in_word),
        np.searchsorted(starts, offsets),
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = utf8_bytes(texts)
    return _runs(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def split_by_category(texts: pa.Array, categories: str) -> Words:
    """Extract runs of characters in the given Unicode major categories, such as ``LM`` for letters and marks."""
    data, offsets = utf8_bytes(texts)
    ascii_table = bytes(
        code < 0x80 and unicodedata.category(chr(code))[0] in categories
        for code in range(256)
    )
    in_word = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    lead_idx = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_idx] >= 0xE0).astype(np.int64) + (data[lead_idx] >= 0xF0)
    codes, inverse = np.unique(
        uint64_windows(data)[lead_idx] & _PREFIX_MASKS[sizes], return_inverse=True
    )
    characters = (code.to_bytes(4, "little").decode()[0] for code in codes.tolist())
    in_category = np.array(
        [unicodedata.category(character)[0] in categories for character in characters],
        bool,
    )
    in_word[concat_ranges(lead_idx, sizes)] = np.repeat(in_category[inverse], sizes)
    return _runs(data, offsets, in_word)


def casefolded_words(texts: pa.Array) -> Words:
    """Extract case-folded runs of letters, marks and digits."""
    casefolded = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
    )
    return split_by_category(casefolded, "LMN")


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int, short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram hashes in order, and the per-text offsets.

    If ``short`` is set, a text with at least one but fewer than ``n`` tokens yields them all as a single n-gram.
    """
    token_counts = np.diff(offsets)
    starts = offsets[:-1] + (n - 1) * np.arange(len(token_counts))
    size = len(hashes) + (n - 1) * len(token_counts)
    padded = np.zeros(size + n, np.uint64)
    padded[concat_ranges(starts, token_counts)] = hashes
    ngram_hashes = np.full(size, n, np.uint64)
    for shift in range(n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += padded[shift : shift + size]
    ngram_counts = np.maximum(
        token_counts - n + 1, np.minimum(token_counts, int(short))
    )
    return mix64(ngram_hashes[concat_ranges(starts, ngram_counts)]), sizes_to_offsets(
        ngram_counts
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, and the per-text offsets.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``width`` words
    yields them all as a single shingle, and a text with no words yields none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    shingles, offsets = ngrams(words.hashes(), words.offsets, width, short=True)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    unique_idx = run_offsets(shingles, parent_indices(offsets))[:-1]
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)


class Segments(NamedTuple):
    """Dictionary-encoded segments: the dictionary (``distinct``), indices into it (``which``) and per-text offsets."""

    distinct: list[str]
    which: np.ndarray
    offsets: np.ndarray


def split_segments(
    data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
) -> Segments:
    """Split texts after byte i wherever ``split_after[i]`` is true. Splits must fall on character boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = binary_array(data, bounds).dictionary_encode()
    dictionary = (
        encoded.dictionary.cast(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return Segments(
        dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )
