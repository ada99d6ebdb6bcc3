"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    check_passthrough_and_collect,
)
from tests.support import to_multiset
from tillbook.llm.bitmap_tiles import compute_overlap_bounds, build_signatures
from tillbook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from tillbook.llm.words import shingle_sets


def _shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def _brute_force_similar_pairs(
    rows: list[tuple], similarity: SimilarityConfig
) -> dict[tuple[str, str], Fraction]:
    shingles_by_text = {
        text: shingles
        for _, text in rows
        if (shingles := _shingles(text, similarity.width))
    }
    overlaps = {
        (a, b): len(shingles_by_text[a] & shingles_by_text[b])
        for a, b in combinations(shingles_by_text, 2)
    }
    scores = {
        (a, b): Fraction(
            overlap, len(shingles_by_text[a]) + len(shingles_by_text[b]) - overlap
        )
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: score for pair, score in scores.items() if score >= similarity.fraction
    }


def _expected_groups(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    components = {text: {text} for _, text in rows}
    for a, b in _brute_force_similar_pairs(rows, similarity):
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)

    def get_min_doc_id(text: str) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other_text in rows
                if other_text in components[text] and doc_id is not None
            ),
            default=None,
        )

    shingle_counts = {
        text: len(_shingles(text, similarity.width)) for text in components
    }
    return [
        (
            doc_id,
            text,
            shingle_counts[text],
            get_min_doc_id(text) if shingle_counts[text] else doc_id,
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, texts = Random(5), []
    for n_words in (1, 2, 4, 12, 30, 58, 90, 200):
        base_text = random_text(rng, n_words)
        texts += [
            base_text,
            base_text.upper(),
            base_text.replace(" ", "\t\n "),
            f"{base_text} {random_text(rng, n_words // 9)}",
        ]
        texts += [
            replace_random_words(rng, base_text, n_edits)
            for n_edits in range(1, min(n_words, 5))
        ]
    # Add a transitive chain with disjoint ends, a cluster straddling the threshold, and boilerplate on unrelated texts.
    chain_words = random_text(rng, 150).split()
    cluster_text = random_text(rng, 120)
    footer = random_text(rng, 40)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 90, 3)]
    texts += [
        replace_random_words(rng, cluster_text, rng.randint(0, 3)) for _ in range(150)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[-40:]]
    texts += [f"{random_text(rng, rng.randint(0, 12))} {footer}" for _ in range(80)]
    return [*enumerate(rng.sample(texts, len(texts))), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9, tile_shingles=4000), SimilarityConfig()]
)
def test_groups_match_connected_components(spark, rows, similarity):
    grouped_df = group_near_duplicates(documents(spark, rows), similarity)
    first_id_by_text = {text or "": doc_id for doc_id, text in reversed(rows)}
    expected = [
        (*row, first_id_by_text[row[1] or ""])
        for row in _expected_groups(rows, similarity)
    ]
    assert to_multiset(
        check_passthrough_and_collect(
            grouped_df, "n_shingles", "component_id", "first_copy_id"
        )
    ) == to_multiset(expected)


def test_every_similar_pair_is_emitted_once_across_tiles(spark, rows):
    similarity = SimilarityConfig(3, 0.85, tile_shingles=6000)
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    expected = [
        (*sorted((first_id_by_text[a], first_id_by_text[b])), float(score))
        for (a, b), score in _brute_force_similar_pairs(rows, similarity).items()
    ]
    assert len(expected) > 500
    assert to_multiset(
        similar_pairs(documents(spark, rows), similarity)
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    groups = _expected_groups(rows, SimilarityConfig())
    canonical_rows = {
        (doc_id, text)
        for doc_id, text, n_shingles, component_id in groups
        if n_shingles and doc_id == component_id
    }
    blank_rows = [
        (doc_id, text) for doc_id, text, n_shingles, _ in groups if not n_shingles
    ]
    assert to_multiset(
        check_passthrough_and_collect(drop_near_duplicates(documents(spark, rows)))
    ) == to_multiset([*canonical_rows, *blank_rows])


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(n_words))
        for prefix, n_words in (("a", 10), ("a", 9), ("b", 9), ("b", 8))
    ]
    grouped_df = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(1, 0.9)
    )
    assert dict(grouped_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_bitmaps_give_tight_upper_bound_on_overlap():
    rng = Random(6)
    texts = [
        base_text := random_text(rng, 300),
        *(replace_random_words(rng, base_text, n_edits) for n_edits in range(40)),
    ]
    shingles, offsets = shingle_sets(pa.array(texts), 3)
    bounds = compute_overlap_bounds(
        build_signatures(shingles, offsets), np.diff(offsets), 0, np.arange(len(texts))
    )
    slack = bounds - [
        len(_shingles(base_text, 3) & _shingles(text, 3)) for text in texts
    ]
    assert slack.min() >= 0 and slack[:10].max() < 6
