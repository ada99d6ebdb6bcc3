"""Test repeated passage removal against a brute-force sliding-window count."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    check_passthrough_and_collect,
)
from tests.support import to_multiset
from tillbook.llm.repeated_passages import remove_repeated_passages
from tillbook.llm.suffix_array import suffix_array


def remove_passages_reference(
    texts: list[str | None], window_size: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in removed_runs], kept_bytes))
    return results


def _assert_matches_reference(
    spark, rows: list[tuple], window_size: int, **options
) -> None:
    actual = check_passthrough_and_collect(
        remove_repeated_passages(documents(spark, rows), window_size, **options),
        "removed",
        "kept",
    )
    expected = remove_passages_reference([text for _, text in rows], window_size)
    assert to_multiset(actual) == to_multiset(
        (*row, *result) for row, result in zip(rows, expected, strict=True)
    )


@pytest.mark.parametrize("part_bytes", [2**20, 3000])
def test_removes_exactly_the_repeated_windows(spark, part_bytes):
    rng = Random(8)
    passage = random_text(rng, 70)
    base_text = random_text(rng, 600)
    digits = "".join(rng.choices("0123456789", k=600))
    texts = [
        f"{random_text(rng, rng.randint(0, 50))} {passage} {random_text(rng, 30)}"
        for _ in range(60)
    ]
    texts += [
        replace_random_words(rng, base_text, n_edits) for n_edits in (0, 1, 5, 20)
    ]
    texts += [
        f"{(intra_doc_repeat := random_text(rng, 50))} {random_text(rng, 40)} {intra_doc_repeat}",
        "ab" * 100,
        "cd" * 101,
        "é" * 101,
        "z" * 201,
    ]
    texts += [
        f"<{digits[:199]}>",
        f"[{digits[:199]}]",
        f"<{digits[200:400]}>",
        digits[200:400],
        "short",
        "short",
    ]
    # Windows must not span document boundaries.
    texts += [
        digits[400:],
        f"{random_text(rng, 50)}{digits[400:500]}",
        f"{digits[500:]}{random_text(rng, 50)}",
    ]
    _assert_matches_reference(
        spark, [*enumerate(texts), *make_edge_case_rows()], 200, part_bytes=part_bytes
    )


def test_short_windows_over_binary_alphabet(spark):
    rng = Random(9)
    texts = ["".join(rng.choices("a\0", k=rng.randint(0, 90))) for _ in range(150)]
    _assert_matches_reference(spark, list(enumerate(texts)), 17, part_bytes=500)


@given(st.text("ab", max_size=300))
def test_suffixes_are_sorted(text):
    data = text.encode()
    actual = suffix_array(np.frombuffer(data, np.uint8), len(data))
    assert actual.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


def test_pointer_updates_across_batches_preserve_suffix_order():
    rng = Random(10)
    blocks = [rng.randbytes(rng.randint(5, 90)).hex() for _ in range(30)]
    data = "".join(rng.choices(blocks, k=2500)).encode()
    windows = [
        data[start : start + 200]
        for start in suffix_array(np.frombuffer(data, np.uint8), 200).tolist()
    ]
    assert len(windows) > 3 * 2**16 and windows == sorted(windows)
