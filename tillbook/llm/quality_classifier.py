"""Score text quality with a support vector machine on naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between high- and low-quality texts (Wang and Manning,
"Baselines and Bigrams", 2012). A linear hinge-loss model is fitted to the scaled rows by dual coordinate descent
(Hsieh et al., 2008), and Platt scaling converts its margin to a probability.

N-grams are extracted from both words and word shapes. A shape encodes a word's case, its trailing punctuation and
whether it repeats the previous word, so the model can detect all-caps text, markup and keyword stuffing even in
out-of-vocabulary words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import mix64, parent_indices, hash_slots
from tillbook.llm.frames import map_texts
from tillbook.llm.samples import SampleBound, sample_examples
from tillbook.llm.sparse import SparseRows, sigmoid
from tillbook.llm.words import Words, ngrams, split_on_whitespace

SAMPLE_BOUND = SampleBound(rows=8_000, bytes=16 * 2**20)

_BITS = 21
_MAX_EPOCHS = 40
_TOLERANCE = 0.05
_CALIBRATION_FOLDS = 4
# Map each byte to its shape class: uppercase letters, digits and all other letters each collapse to one class.
_BYTE_TO_SHAPE = np.arange(256)
_BYTE_TO_SHAPE[ord("A") : ord("Z") + 1], _BYTE_TO_SHAPE[ord("0") : ord("9") + 1] = ord(
    "A"
), ord("0")
_BYTE_TO_SHAPE[ord("a") : ord("z") + 1] = _BYTE_TO_SHAPE[0x80:] = ord("a")


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(hashes) + 1, np.int64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = 0
    shapes = is_repeat[:-1]
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_TO_SHAPE[words.data[positions]]
    return mix64(shapes)


def _extract_binary_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features: word unigrams and bigrams, shape unigrams to trigrams, and a log-scale word count."""
    words = split_on_whitespace(texts)
    hashes = words.hashes()
    shapes = _hash_word_shapes(words, hashes)
    features = [
        ngrams(tokens, words.offsets, n)
        for tokens, max_n in ((hashes, 2), (shapes, 3))
        for n in range(1, max_n + 1)
    ]
    features.append(
        (mix64(np.frexp(np.diff(words.offsets))[1]), np.arange(len(texts) + 1))
    )
    rows = np.concatenate([parent_indices(offsets) for _, offsets in features])
    return SparseRows.tally(
        rows,
        hash_slots(np.concatenate([values for values, _ in features]), _BITS),
        len(texts),
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM: the log-count ratio and weight of each hashed n-gram, plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        rows = _extract_binary_features(texts)
        ratios = self.ratios[rows.columns].astype(np.float64)
        margins = rows.sums(ratios * self.weights[rows.columns]) / np.sqrt(
            rows.sums(ratios**2) + 1
        )
        return pa.array(sigmoid(self.slope * margins + self.intercept))


def log_count_ratios(rows: list[np.ndarray], is_positive: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each n-gram's relative document frequency in positive versus negative examples.

    N-grams found in fewer than two texts get 0. Smoothing splits two pseudo-counts in proportion to class size, so
    rare n-grams are not biased towards either class.
    """
    counts = np.zeros((2, 2**_BITS), np.float32)
    for columns, label in zip(rows, is_positive.tolist(), strict=True):
        counts[int(label), columns] += 1
    class_sizes = np.bincount(is_positive, minlength=2).astype(np.float32)[:, None] + 1
    frequencies = counts / class_sizes + 2 / class_sizes.sum()
    return np.where(counts.sum(axis=0) > 1, np.log(frequencies[1] / frequencies[0]), 0)


def _scale_features(
    columns: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scale a row's indicators by their ratios and approximately L2-normalise them so long texts do not dominate."""
    columns = columns[ratios[columns] != 0]
    values = ratios[columns]
    return columns, values / np.sqrt(values @ values + 1)


def dual_coordinate_descent(
    rows: list[tuple], signs: np.ndarray, width: int, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|w|^2 + b^2) / 2 + cost * hinge loss`` over sparse rows."""
    weights = np.zeros(width, np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            (columns, values), sign = rows[i], signs[i]
            gradient = sign * (float(weights[columns] @ values) + bias) - 1
            if (duals[i] == 0 and gradient >= 0) or (
                duals[i] == cost and gradient <= 0
            ):
                continue
            new_dual = min(
                max(duals[i] - gradient / (float(values @ values) + 1), 0), cost
            )
            step, duals[i] = float((new_dual - duals[i]) * sign), new_dual
            weights[columns] += step * values
            bias = bias + step
            max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _fit_margin(
    rows: list[np.ndarray], is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray, float]:
    ratios = log_count_ratios(rows, is_positive)
    scaled = [_scale_features(columns, ratios) for columns in rows]
    return ratios, *dual_coordinate_descent(
        scaled, np.where(is_positive, 1.0, -1.0), len(ratios), cost
    )


def _held_out_margins(
    rows: list[np.ndarray], is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each example's out-of-fold margin, since in-sample margins would be overconfident."""
    margins = np.zeros(len(rows))
    folds = np.argsort(np.argsort(is_positive, kind="stable")) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        ratios, weights, bias = _fit_margin(
            [rows[i] for i in train_indices], is_positive[train_indices], cost
        )
        for i in np.flatnonzero(folds == fold):
            columns, values = _scale_features(rows[i], ratios)
            margins[i] = weights[columns] @ values + bias
    return margins


def _calibrate(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method on smoothed targets."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack((margins, np.ones(len(margins))))
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return float(coefficients[0]), float(coefficients[1])


def fit_quality(
    labelled: DataFrame, bound: SampleBound = SAMPLE_BOUND, cost: float = 1.0
) -> QualityModel:
    """Fit a quality model on a bounded sample of ``text`` and ``label`` rows, where label 1 means high quality.

    Rows with a null label are dropped and null text is treated as empty. With no negative examples, every text
    scores 0.99; with only negative examples, every text scores 0.01.
    """
    texts, labels = sample_examples(labelled, bound)
    is_positive = labels.to_numpy(zero_copy_only=False) == 1
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(2**_BITS, np.float32)
        return QualityModel(
            zeros, zeros, 0.0, float(np.log(99 if is_positive.all() else 1 / 99))
        )
    columns, _, offsets = SparseRows.of(texts, _extract_binary_features)
    rows = np.split(columns, offsets[1:-1])
    slope, intercept = _calibrate(
        _held_out_margins(rows, is_positive, cost), is_positive
    )
    if slope <= 0:
        # Too few examples for an out-of-sample signal, so fall back to an uncalibrated sigmoid.
        slope, intercept = 1.0, 0.0
    ratios, weights, bias = _fit_margin(rows, is_positive, cost)
    return QualityModel(ratios, weights, slope, intercept + slope * bias)


def score_quality(
    docs: DataFrame, model: QualityModel, output: str = "quality"
) -> DataFrame:
    """Add the probability that each full text is high quality. Null or empty text is scored on length alone."""
    return docs.withColumn(output, map_texts(docs, model.probabilities, "double"))
