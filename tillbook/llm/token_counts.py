"""Count the byte-level BPE tokens in each text without materializing them.

Each word starts as a linked list with one symbol per byte. The lowest-ranked adjacent pair is popped from a heap and
merged until none remain. The token count is the number of bytes minus the number of merges.
"""

import json
import re
import string
from collections.abc import Callable
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.arrays import list_sums
from tillbook.llm.frames import map_texts
from tillbook.llm.words import byte_pairs, split_segments, utf8_bytes

_SEGMENT_CACHE_SIZE = 2**19
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Symbols 0 to 255 are bytes. 256 is a sentinel that never merges and terminates both ends of the linked list.
_EDGE = 256


class Merges(NamedTuple):
    """A BPE merge table: ``ranks[left][right]`` is a pair's merge rank and ``results[rank]`` the merged symbol."""

    ranks: list[dict[int, int]]
    results: list[int]

    @classmethod
    def of(cls, pairs: list[list[str]]) -> "Merges":
        """Build the table from merge pairs, where printable bytes map to themselves and the rest to U+0100 and up."""
        unprintable = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        alphabet = [
            chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        vocab = {
            token: token_id
            for token_id, token in enumerate(
                dict.fromkeys([*alphabet, "", *map("".join, pairs)])
            )
        }
        ranks = [{} for _ in vocab]
        for rank, (left, right) in enumerate(pairs):
            ranks[vocab[left]][vocab[right]] = rank
        return cls(ranks, [vocab[left + right] for left, right in pairs])


def count_word_tokens(word: bytes, merges: Merges) -> int:
    """Count a word's tokens by applying merges in ascending rank order, breaking ties from left to right."""
    ranks, results = merges
    symbols, num_tokens = [*word, _EDGE], len(word)
    next_pos = [*range(1, len(symbols))]
    prev_pos = [*range(-1, len(word))]
    # Current rank of the pair starting at each position. Heap entries with a different rank are stale.
    pair_ranks = [*(ranks[left].get(right) for left, right in pairwise(symbols)), None]
    heap = [rank << 32 | pos for pos, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        rank, pos = entry >> 32, entry & 0xFFFFFFFF
        if pair_ranks[pos] != rank:
            continue
        removed_pos = next_pos[pos]
        left_pos = prev_pos[pos]
        right_pos = next_pos[removed_pos]
        next_pos[pos], prev_pos[right_pos], pair_ranks[removed_pos] = (
            right_pos,
            pos,
            None,
        )
        merged = symbols[pos] = results[rank]
        num_tokens -= 1
        pair_ranks[left_pos] = rank = ranks[symbols[left_pos]].get(merged)
        if rank is not None:
            heappush(heap, rank << 32 | left_pos)
        pair_ranks[pos] = rank = ranks[merged].get(symbols[right_pos])
        if rank is not None:
            heappush(heap, rank << 32 | pos)
    return num_tokens


def _word_ends(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that always span a word boundary, unless the first ends a non-ASCII space."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[0x21:, [*b" \n"]] = True
    is_boundary[
        np.ix_([*string.ascii_letters.encode()], [*string.punctuation.encode()])
    ] = True
    for first, second in (
        pair for token in special_tokens for pair in pairwise(token.encode())
    ):
        is_boundary[first, second] = False
    return is_boundary.ravel()


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        )
        and not any(
            re.search(r"\s", token["content"]) for token in spec["added_tokens"]
        )
    )


class TokenCounter:
    """Count tokens using the merges and special tokens of a ``tokenizer.json`` file.

    Raises:
        ValueError: If the file does not describe a plain byte-level BPE tokenizer.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(
                f"{path} is not a byte-level BPE without normalisation or affixes."
            )
        merges = spec["model"]["merges"]
        self._merges = Merges.of(
            [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        )
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._word_ends = _word_ends(special_tokens)

    @cached_property
    def _count_segment(self) -> Callable[[str], int]:
        # Use the tokenizer's own pre-tokenizer so letters and digits are classified identically on any Unicode version.
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        merges = self._merges
        special_re = self._specials

        @lru_cache(_SEGMENT_CACHE_SIZE)
        def count_segment(segment: str) -> int:
            if segment.removeprefix(" ").isalpha():
                return count_word_tokens(segment.encode(), merges)
            parts = special_re.split(segment)
            words = (
                part[start:end].encode()
                for part in parts
                for _, (start, end) in pre_tokenize(part)
            )
            return (
                len(parts) - 1 + sum(count_word_tokens(word, merges) for word in words)
            )

        return count_segment

    def count(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, splitting at word boundaries and counting each distinct segment once."""
        data, offsets = utf8_bytes(texts)
        split_after = self._word_ends[byte_pairs(data)]
        non_ascii_idx = np.flatnonzero(split_after & (data[:-1] >= 0x80))
        split_after[non_ascii_idx] = ~np.isin(
            data[non_ascii_idx - 1], _WIDE_SPACE_BYTES
        )
        segments = split_segments(data, offsets, split_after)
        counts = np.fromiter(
            map(self._count_segment, segments.distinct),
            np.int64,
            len(segments.distinct),
        )
        return pa.array(list_sums(counts[segments.which], segments.offsets))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``n_tokens`` column, excluding BOS and EOS tokens. Requires no shuffle.

    Null or empty texts have zero tokens, and a special token inside a text counts as one. Runs in O(n log n) for
    a word of any length n.
    """
    return docs.withColumn(
        "n_tokens", map_texts(docs, TokenCounter(tokenizer_path).count, "bigint")
    )
