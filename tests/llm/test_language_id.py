"""Test forward-backward against brute-force enumeration, and word-level language ID on synthetic languages."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    labelled,
    make_edge_case_rows,
    check_passthrough_and_collect,
    words,
)
from tests.support import to_multiset
from tillbook.llm.chains import forward_backward
from tillbook.llm.language_id import fit_languages, identify_languages

SYLLABLES = {
    "north": ["sk", "or", "vind", "hj", "ul", "ång", "tr"],
    "south": ["la", "ción", "mi", "do", "que", "ña", "re"],
    "east": ["жи", "ко", "ст", "ра", "ль", "ны", "ве"],
}


def _random_language_text(rng: Random, language: str, n_words: int) -> str:
    """Generate text in the given language, with every fourth word replaced by one shared across all languages."""
    tokens = words(rng, n_words, SYLLABLES[language])
    return " ".join("taxi" if i % 4 == 2 else word for i, word in enumerate(tokens))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    examples = [
        (_random_language_text(rng, language, 80), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    return fit_languages(
        labelled(
            spark,
            [*examples, ("word", None), (None, "north"), ("123", "digits")],
            "string",
        )
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 4, 4, 9, 11])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        path_scores = [
            emissions[range(start, end), path].sum()
            + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        weights = np.exp(path_scores)
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[range(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(emissions, offsets, transitions),
        (marginals, transition_counts),
        strict=True,
    ):
        assert actual == pytest.approx(expected)


def test_identifies_language_spans_in_code_switched_text(spark, model):
    rng = Random(2)
    expected_spans = [
        ("south", 0, 12),
        ("north", 12, 400),
        ("east", 412, 8),
        ("south", 420, 20),
    ]
    text = ". ".join(
        _random_language_text(rng, language, n_words)
        for language, _, n_words in expected_spans
    ).upper()
    actual = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [tuple(span) for span in actual.lang_spans] == expected_spans
    assert (actual.lang_pred, actual.lang_score) == (
        "north",
        pytest.approx(400 / 440, abs=0.01),
    )
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_texts_without_letters_are_undetermined(spark, model):
    rows = check_passthrough_and_collect(
        identify_languages(documents(spark, make_edge_case_rows()), model),
        "lang_pred",
        "lang_score",
        "lang_spans",
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(make_edge_case_rows())
    for _, text, language, score, _ in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_model_without_training_data_predicts_undetermined(spark):
    result_df = identify_languages(
        documents(spark, [(1, "some words")]),
        fit_languages(labelled(spark, [], "string")),
    )
    assert result_df.first().lang_pred == "und"
