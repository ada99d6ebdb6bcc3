"""Test the toxicity and quality classifiers. All toxic and low-quality text here is synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    labelled,
    make_edge_case_rows,
    random_text,
    check_passthrough_and_collect,
    words,
)
from tests.support import to_multiset
from tillbook.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality,
    log_count_ratios,
    score_quality,
)
from tillbook.llm.samples import SampleBound, sample_examples
from tillbook.llm.toxicity import counterfactual_pairs, fit_toxicity, score_toxicity


def _scores(model, *texts: str) -> list[float]:
    return model.probabilities(pa.array(texts)).to_pylist()


def _make_biased_examples(rng: Random) -> list[tuple[str, int]]:
    """Generate training examples in which an identity term is spuriously correlated with the toxic label."""
    insults = ["idiot", "moron", "vermin", "filthy", "worthless"]
    toxic_texts = [
        f"{random_text(rng, 8)} gay {rng.choice(insults)}. {random_text(rng, 20)}"
        for _ in range(150)
    ]
    return [
        *((text, 1) for text in toxic_texts),
        *((f"{random_text(rng, 10)}. {random_text(rng, 20)}", 0) for _ in range(450)),
    ]


def _make_quality_examples(rng: Random, n_examples: int) -> list[tuple[str, int]]:
    def make_example(variant: int) -> tuple[str, int]:
        tokens = words(rng, rng.randint(10, 300))
        junk_texts = [
            " ".join(f"{word.upper()}!!" for word in tokens),
            " | ".join(tokens),
            " ".join(tokens[:1] * len(tokens)),
        ]
        return (
            (junk_texts[variant], 0)
            if variant < len(junk_texts)
            else (" ".join(tokens).capitalize() + ".", 1)
        )

    return [make_example(i % 9) for i in range(n_examples)]


def test_counterfactual_training_removes_identity_bias_and_still_detects_toxicity(
    spark,
):
    train_df = labelled(spark, _make_biased_examples(Random(1)))
    texts = (
        "My neighbour is gay.",
        "My neighbour is straight.",
        "You gay moron.",
        "You moron.",
    )
    baseline, debiased = (
        _scores(fit_toxicity(train_df, fairness=weight), *texts) for weight in (0, 1)
    )
    assert baseline[0] > 0.5 > baseline[1]
    assert (
        max(debiased[:2]) < 0.1
        and abs(debiased[0] - debiased[1]) < 0.01
        and min(debiased[2:]) > 0.8
    )


def test_detects_toxicity_in_unseen_word_forms_and_at_end_of_long_text(spark):
    model = fit_toxicity(labelled(spark, _make_biased_examples(Random(2))))
    long_text = random_text(Random(3), 20_000)
    clean_score, toxic_score, variant_score = _scores(
        model,
        long_text,
        f"{long_text} worthless idiot",
        "WORTHLESSNESS, VERMINOUS IDIOTS!",
    )
    assert clean_score < 0.5 < min(toxic_score, variant_score)


def test_counterfactual_pairs_swap_only_whole_terms_within_sentence():
    pairs = counterfactual_pairs(
        pa.array(["Many came. A Man left", "none"]), [("man", "woman", "person")]
    )
    assert set(pairs) == {
        (" a man left", " a person left"),
        (" a man left", " a woman left"),
    }


def test_quality_classifier_generalizes_to_unseen_words(spark):
    model = fit_quality(labelled(spark, _make_quality_examples(Random(4), 270)))
    texts, labels = zip(*_make_quality_examples(Random(5), 180), strict=True)
    assert [int(score >= 0.7) for score in _scores(model, *texts)] == list(labels)


def test_log_count_ratios_reflect_ngram_class_association():
    rows = [
        np.array(feature_ids) for feature_ids in ([0, 2, 3], [0, 2], [1, 2], [1, 2])
    ]
    positive, negative, shared, singleton = log_count_ratios(
        rows, np.array([True, True, False, False])
    )[:4]
    assert (positive, negative, shared, singleton) == pytest.approx(
        (np.log(3), -np.log(3), 0, 0)
    )


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3)) / 2
    labels = np.sign(features @ [1, -2, 0.5] + 0.2 + rng.normal(size=200) / 3)
    weights, bias = dual_coordinate_descent(
        [(np.arange(3), row) for row in features], labels, 3, cost=0.5
    )

    def compute_loss(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5
            * np.maximum(0, 1 - labels * (features @ params[:3] + params[3])).sum()
        )

    fitted_params = np.append(weights, bias)
    assert compute_loss(fitted_params) <= 1.005 * min(
        compute_loss(fitted_params + noise) for noise in rng.normal(size=(2000, 4)) / 10
    )


@pytest.mark.parametrize(
    ("fit", "score", "column"),
    [
        (fit_toxicity, score_toxicity, "toxicity"),
        (fit_quality, score_quality, "quality"),
    ],
)
def test_fit_and_score_handle_edge_case_rows(spark, fit, score, column):
    examples = [
        (text, label)
        for (_, text), label in zip(make_edge_case_rows(), [0, 1, None] * 5)
    ] + [("tie", 0), ("tie", 1)]
    rows = check_passthrough_and_collect(
        score(documents(spark, make_edge_case_rows()), fit(labelled(spark, examples))),
        column,
    )
    scores = {text: value for _, text, value in rows}
    assert to_multiset(row[:2] for row in rows) == to_multiset(make_edge_case_rows())
    assert (
        all(0 <= value <= 1 for value in scores.values()) and scores[None] == scores[""]
    )


@pytest.mark.parametrize(
    ("examples", "toxicity", "quality"),
    [([], 1 / 3, 0.99), ([("a", 0), ("b", None)], 0.2, 0.01), ([("a", 1)], 0.6, 0.99)],
)
def test_scores_are_constant_when_a_class_is_missing(
    spark, examples, toxicity, quality
):
    assert _scores(fit_toxicity(labelled(spark, examples)), "", "a") == pytest.approx(
        [toxicity] * 2
    )
    assert _scores(fit_quality(labelled(spark, examples)), "", "a") == pytest.approx(
        [quality] * 2
    )


def test_sample_respects_bounds_regardless_of_partitioning(spark):
    examples_df = labelled(spark, [(f"{i:010}", i % 2) for i in range(500)] * 2)
    assert len(sample_examples(examples_df, SampleBound(rows=40))[0]) == 40
    first_sample, second_sample = (
        sample_examples(examples_df.repartition(n_partitions), SampleBound(bytes=300))
        for n_partitions in (1, 5)
    )
    assert first_sample == second_sample and len(set(first_sample[0].to_pylist())) == 30
