"""Score texts for toxicity with a classifier trained to be insensitive to identity terms.

The model is a sparse logistic regression on words and their stems. Labelled data tends to mention some groups mostly
in abusive texts, so a naive fit learns their names as toxic features. To counter this, every labelled sentence with an
identity term is paired with copies in which the term is swapped, and the squared logit difference is added to the loss
(counterfactual logit pairing: Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.arrays import mix64, sizes_to_offsets, parent_indices, hash_slots
from tillbook.llm.frames import map_texts, iter_batch_slices
from tillbook.llm.samples import SampleBound, sample_examples
from tillbook.llm.sparse import SparseRows, sigmoid
from tillbook.llm.words import uint64_windows, casefolded_words

# Groups of interchangeable terms. Each ends with a neutral word, which anchors the group's scores to neutral text.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "other",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "other",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
        "european",
        "other",
    ),
    ("blind", "deaf", "disabled", "elderly", "female", "male", "other"),
    (
        "muslims",
        "jews",
        "christians",
        "hindus",
        "gays",
        "immigrants",
        "refugees",
        "women",
        "men",
        "people",
    ),
    ("woman", "man", "girl", "boy", "jew", "immigrant", "refugee", "person"),
)

_BITS = 22
_STEM_BYTES = (4, 5, 6, 7, 8)
_CANDIDATE_FEATURES = 1000
_SWAPS_PER_MENTION = 3
# Matches a sentence. Long sentences are split at the first word boundary after 300 characters.
_SENTENCE = re.compile(r"[^.!?\n]{1,300}\w*")
_MAX_SWEEPS = 200


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashed features for whole words and for their fixed-length byte prefixes."""
    words = casefolded_words(texts)
    text_idx = parent_indices(words.offsets)
    sizes = words.ends - words.starts
    yield text_idx, hash_slots(words.hashes(), _BITS)
    prefixes = uint64_windows(words.data)[words.starts]
    for size in _STEM_BYTES:
        word_idx = np.flatnonzero(sizes >= size)
        yield text_idx[word_idx], hash_slots(
            mix64(prefixes[word_idx] << (64 - 8 * size)), _BITS
        )


def _count_all_features(texts: pa.Array) -> SparseRows:
    return SparseRows.tally(
        *map(np.concatenate, zip(*_extract_features(texts), strict=True)), len(texts)
    )


def _count_known_features(texts: pa.Array, known: np.ndarray) -> SparseRows:
    """Count the features in the sorted array ``known``. Output columns are indices into that array."""
    is_known = np.zeros(2**_BITS, bool)
    is_known[known] = True
    matches = [
        (text_idx[mask := is_known[features]], features[mask])
        for text_idx, features in _extract_features(texts)
    ]
    text_idx, features = map(np.concatenate, zip(*matches, strict=True))
    return SparseRows.tally(text_idx, np.searchsorted(known, features), len(texts))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression on ``log(1 + count)`` of a small, sorted set of hashed features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows = _count_known_features(texts, self.features)
        return pa.array(
            sigmoid(
                self.bias
                + rows.sums(self.weights[rows.columns] * np.log1p(rows.counts))
            )
        )


def counterfactual_pairs(
    texts: pa.Array, groups: Sequence[Sequence[str]]
) -> list[tuple[str, str]]:
    """Pair sentences containing an identity term with copies that swap in other terms of its group, round-robin."""
    replacements = {
        term: cycle([other for other in reversed(group) if other != term])
        for group in groups
        for term in group[:-1]
    }
    if not replacements:
        return []
    term_re = re.compile(rf"\b(?:{'|'.join(map(re.escape, replacements))})\b")
    lowercased = pc.utf8_lower(texts)
    matching_texts = lowercased.filter(
        pc.match_substring_regex(lowercased, "|".join(map(re.escape, replacements)))
    )
    return [
        (sentence, re.sub(rf"\b{re.escape(term)}\b", replacement, sentence))
        for text in matching_texts.to_pylist()
        for sentence in _SENTENCE.findall(text)
        for term in dict.fromkeys(term_re.findall(sentence))
        for replacement in islice(replacements[term], _SWAPS_PER_MENTION)
    ]


def _select_features_by_chi2(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Select the features whose presence is most associated with the label, by the chi-squared statistic."""
    class_counts = np.zeros((2, 2**_BITS), np.int32)
    for chunk in iter_batch_slices(texts):
        rows = _count_all_features(texts[chunk])
        np.add.at(
            class_counts.ravel(),
            labels[chunk][parent_indices(rows.offsets)] << _BITS | rows.columns,
            np.int32(1),
        )
    candidates = np.flatnonzero(class_counts[0] + class_counts[1] > 1)
    doc_freq = class_counts[:, candidates].sum(axis=0)
    scores = (class_counts[1, candidates] - doc_freq * labels.mean()) ** 2 / (
        doc_freq * (len(labels) - doc_freq) + 1
    )
    return np.sort(candidates[np.argsort(-scores, kind="stable")[:_CANDIDATE_FEATURES]])


def _group_by_column(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
) -> list[tuple]:
    """Return each column's row indices and values, summing duplicate entries and dropping zeros."""
    keys, inverse = np.unique(
        columns.astype(np.int64) << 32 | rows, return_inverse=True
    )
    sums = np.bincount(inverse, values, len(keys))
    keys, sums = keys[sums != 0], sums[sums != 0]
    bounds = sizes_to_offsets(np.bincount(keys >> 32, minlength=width))[1:-1]
    return list(
        zip(np.split(keys & 0xFFFFFFFF, bounds), np.split(sums, bounds), strict=True)
    )


def _log_count_entries(
    texts: pa.Array, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = SparseRows.of(texts, partial(_count_known_features, known=known))
    return parent_indices(rows.offsets), rows.columns, np.log1p(rows.counts)


def _coordinate_descent(
    inputs: list,
    diffs: list,
    labels: np.ndarray,
    num_pairs: int,
    fairness: float,
    sparsity: float,
):
    """Minimise ``log loss + fairness * squared logit differences / 2 + sparsity * |weights|`` by coordinate descent.

    Toxic texts are rare, so sample weights are inversely proportional to the square root of the class frequency.
    """
    weights = np.zeros(len(inputs))
    bias = 0.0
    logits = np.zeros(len(labels))
    logit_diffs = np.zeros(num_pairs)
    sample_weights = np.sqrt(0.5 / np.where(labels, labels.mean(), 1 - labels.mean()))
    for sweep in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        is_full_sweep = sweep % 10 == 0
        for column in range(len(weights)) if is_full_sweep else np.flatnonzero(weights):
            (rows, values), (pair_idx, diff) = inputs[column], diffs[column]
            probs = sigmoid(logits[rows])
            weighted_values = values * sample_weights[rows]
            gradient = (
                weighted_values @ (probs - labels[rows])
                + fairness * diff @ logit_diffs[pair_idx]
            )
            hessian = (
                weighted_values * values @ (probs * (1 - probs) + 1e-3)
                + fairness * diff @ diff
            )
            target = weights[column] - gradient / hessian
            step = min(
                max(
                    np.sign(target) * max(abs(target) - sparsity / hessian, 0)
                    - weights[column],
                    -1,
                ),
                1,
            )
            weights[column] += step
            logits[rows] += step * values
            logit_diffs[pair_idx] += step * diff
        probs = sigmoid(logits)
        step = min(
            max(
                sample_weights
                @ (labels - probs)
                / (sample_weights * probs @ (1 - probs) + 1e-3),
                -1,
            ),
            1,
        )
        bias, logits = bias + step, logits + step
        if is_full_sweep and np.abs(weights - prev_weights).max(initial=0) < 1e-3:
            break
    return weights, bias


def fit_toxicity(
    labelled: DataFrame,
    bound: SampleBound = SampleBound(),
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    sparsity: float = 0.2,
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample of ``text`` and ``label`` rows (1 is toxic).

    Rows with a null label are dropped and null texts are treated as empty. Unless both classes are present, the
    model predicts the smoothed fraction of toxic examples for every text, which is 1/3 for an empty sample.

    Args:
        identity_terms: Groups of interchangeable lowercase terms, each ending with a neutral word.
        fairness: The weight of the counterfactual logit pairing penalty; 0 disables it.
        sparsity: The weight of the L1 penalty.
    """
    texts, labels = sample_examples(labelled, bound)
    is_toxic = (labels.to_numpy(zero_copy_only=False) == 1).astype(np.int64)
    known = (
        _select_features_by_chi2(texts, is_toxic)
        if 0 < is_toxic.sum() < len(is_toxic)
        else np.zeros(0, np.int64)
    )
    if not len(known):
        return ToxicityModel(
            known,
            np.zeros(0),
            float(
                np.log((is_toxic.sum() + 0.5) / (len(is_toxic) - is_toxic.sum() + 1))
            ),
        )

    pairs = counterfactual_pairs(texts, identity_terms) or [("", "")]
    rows, columns, values = _log_count_entries(
        pa.array([sentence for pair in pairs for sentence in pair]), known
    )
    diffs = _group_by_column(
        rows // 2, columns, np.where(rows % 2, -values, values), len(known)
    )
    inputs = _group_by_column(*_log_count_entries(texts, known), len(known))
    weights, bias = _coordinate_descent(
        inputs, diffs, is_toxic, len(pairs), fairness, sparsity
    )
    return ToxicityModel(known[weights != 0], weights[weights != 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for the full text. Null or empty texts get the model's base rate."""
    return docs.withColumn("toxicity", map_texts(docs, model.probabilities, "double"))
