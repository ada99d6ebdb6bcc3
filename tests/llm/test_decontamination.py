"""Test block-max WAND against exhaustive scoring, and leak detection on contaminated and clean documents."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    check_passthrough_and_collect,
)
from tests.support import to_multiset
from tillbook.llm.arrays import mix64, sizes_to_offsets
from tillbook.llm.bm25 import Bm25Index
from tillbook.llm.decontamination import drop_contaminated, find_leaks
from tillbook.session import create_literal_df

BENCHMARK_SCHEMA = "item_id string, question string, answer string"


@pytest.mark.parametrize("block", [1, 4, 64])
def test_search_finds_every_entry_above_the_threshold(block):
    rng = Random(block)
    weights = [1 / (rank + 1) for rank in range(150)]
    entries = [
        rng.choices(range(150), weights, k=rng.randint(1, 40)) for _ in range(300)
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = sum(map(len, entries)) / len(entries)

    def bm25(entry: list[int], query: set[int]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        return sum(
            math.log(1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
            if term in query
        )

    index = Bm25Index(
        mix64(np.concatenate(entries)),
        sizes_to_offsets(np.array([len(entry) for entry in entries])),
        block,
    )
    for _ in range(30):
        query, threshold = set(
            rng.choices(range(150), weights, k=rng.randint(1, 80))
        ), rng.uniform(0.1, 0.9)
        normalized_scores = {
            i: bm25(entry, query) / bm25(entry, set(entry))
            for i, entry in enumerate(entries)
        }
        actual = index.search(
            index.known_terms(mix64(np.array(list(query))))[1], threshold
        )
        assert dict(actual) == pytest.approx(
            {i: score for i, score in normalized_scores.items() if score >= threshold}
        )


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], dict[str, list[str]]]:
    """Return benchmark rows and a mapping from each test text to the item IDs it leaks."""
    rng = Random(11)
    question = random_text(rng, 30)
    answer = random_text(rng, 14)
    long_text = random_text(rng, 400)
    short_text = "straße über ölmühle weg"
    items = [("qa", question, answer)] * 2 + [
        ("long", long_text, None),
        ("twin", long_text, ""),
        ("short", short_text, "no"),
    ]
    items += [
        ("blank", None, None),
        ("tiny", "ba", "be"),
        *((f"other{n}", random_text(rng, 25), None) for n in range(40)),
    ]

    def pad_with_random_text(passage: str) -> str:
        return f"{random_text(rng, rng.randint(0, 300))} {passage} {random_text(rng, rng.randint(0, 300))}"

    expected_leaks = {pad_with_random_text(question): ["qa"] for _ in range(70)} | {
        random_text(rng, 500): [] for _ in range(30)
    }
    return items, expected_leaks | {
        question: ["qa"],
        pad_with_random_text(question.upper().replace(" ", ",\n")): ["qa"],
        pad_with_random_text(replace_random_words(rng, question, 3)): ["qa"],
        pad_with_random_text(answer): ["qa"],
        pad_with_random_text(f"{short_text.upper()} {long_text}"): [
            "long",
            "short",
            "twin",
        ],
        f"{random_text(rng, 30_000)} {question}": ["qa"],
        pad_with_random_text(" ".join(long_text.split()[10:23])): ["long", "twin"],
        pad_with_random_text(" ".join(long_text.split()[10:22])): [],
        pad_with_random_text(" ".join(question.split()[:8])): [],
        pad_with_random_text(" ".join(reversed(question.split()))): [],
    }


@pytest.mark.parametrize("index_bytes", [2**20, 6000])
def test_finds_injected_leaks_without_false_positives(spark, planted, index_bytes):
    items, expected_leaks = planted
    rows = [*enumerate(expected_leaks), (None, items[0][1]), *make_edge_case_rows()]
    result_df = find_leaks(
        documents(spark, rows),
        create_literal_df(spark, items, BENCHMARK_SCHEMA),
        index_bytes=index_bytes,
    )
    actual = [
        (doc_id, text, [leak.item_id for leak in leaks])
        for doc_id, text, leaks in check_passthrough_and_collect(result_df, "leaks")
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, text, expected_leaks.get(text, [])) for doc_id, text in rows
    )


def test_question_and_answer_overlap_are_computed_separately(spark):
    question, answer = (" ".join(f"{prefix}{n}" for n in range(20)) for prefix in "qa")
    texts = [question, answer, f"{question} so {' '.join(answer.split()[:5])}"]
    result_df = find_leaks(
        documents(spark, enumerate(texts)),
        create_literal_df(spark, [("x", question, answer)], BENCHMARK_SCHEMA),
    )
    overlaps_df = result_df.selectExpr(
        "doc_id", "leaks[0].question_overlap", "leaks[0].answer_overlap"
    )
    assert to_multiset(overlaps_df) == to_multiset(
        [(0, 1.0, 0.0), (1, 0.0, 1.0), (2, 1.0, 0.25)]
    )


@pytest.mark.parametrize("has_items", [True, False])
def test_only_contaminated_documents_are_dropped(spark, planted, has_items):
    items, expected_leaks = planted
    rows = [*enumerate(expected_leaks), *make_edge_case_rows()]
    clean_df = drop_contaminated(
        documents(spark, rows),
        create_literal_df(spark, items if has_items else [], BENCHMARK_SCHEMA),
    )
    assert to_multiset(check_passthrough_and_collect(clean_df)) == to_multiset(
        row for row in rows if not (has_items and expected_leaks.get(row[1]))
    )
