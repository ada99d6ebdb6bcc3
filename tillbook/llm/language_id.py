"""Word-level language identification with a linear-chain conditional random field.

Each word's features are its affixes, byte n-grams and lexicon membership. Learned transitions use context to
disambiguate words shared by several languages, and forward-backward computes per-word probabilities.
Training needs only document-level labels: code-switched examples are synthesized by concatenating word spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillbook.llm.arrays import (
    distinct,
    list_array,
    list_sums,
    mix64,
    sizes_to_offsets,
    parent_indices,
    find_sorted_indices,
    concat_ranges,
    run_offsets,
    hash_slots,
    struct_array,
)
from tillbook.llm.chains import forward_backward
from tillbook.llm.frames import map_texts, unique_column_name, sanitize_text
from tillbook.llm.samples import SampleBound, sample_examples
from tillbook.llm.words import Words, split_by_category, uint64_windows

UNDETERMINED = "und"
SAMPLE_BOUND = SampleBound(rows=4_000, bytes=4 * 2**20)

# Split texts into sequences of this many words, so one long text needs no more time steps than many short ones.
_CHAIN_WORDS = 256
_BITS = 18
_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (2, 3)
_LEXICON_MIN_DOC_FREQ = 3
_LONGEST_RUN = 24
_RUNS_PER_CHAIN = 3
_CHAINS_PER_STEP = 96
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.2
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<lang: string, first_word: bigint, words: bigint>>>"


@dataclass(frozen=True)
class _Vocabulary:
    """Dictionary-encoded texts: the distinct words, the word ID at each position (``which``) and the text offsets."""

    words: Words
    hashes: np.ndarray
    which: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Vocabulary":
        words = split_by_category(pc.utf8_lower(texts), "LM")
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        positions = np.empty(len(encoded.dictionary), np.int64)
        positions[word_ids] = np.arange(len(word_ids))
        distinct_words = words._replace(
            starts=words.starts[positions], ends=words.ends[positions]
        )
        return cls(
            distinct_words, encoded.dictionary.to_numpy(), word_ids, words.offsets
        )

    def features(
        self, lexicon: np.ndarray, language_set_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed features of each distinct word, and their offsets."""
        data, starts, ends, _ = self.words
        windows = uint64_windows(data)
        sizes = ends - starts
        ones = np.ones(len(starts), np.int64)

        def pack_bytes(positions: np.ndarray, size: np.ndarray | int) -> np.ndarray:
            return windows[positions] << np.uint64(64 - 8 * size)

        feature_groups = [
            (
                np.append(language_set_hashes, np.uint64(0))[
                    find_sorted_indices(lexicon, self.hashes)
                ],
                ones,
            )
        ]
        for affix_sizes in (np.minimum(sizes, size) for size in _AFFIX_LENGTHS):
            feature_groups += [
                (pack_bytes(starts, affix_sizes), ones),
                (pack_bytes(ends - affix_sizes, affix_sizes), ones),
            ]
        for size in _NGRAM_LENGTHS:
            counts = np.maximum(sizes - size + 1, 0)
            feature_groups.append(
                (pack_bytes(concat_ranges(starts, counts), size), counts)
            )

        offsets = sizes_to_offsets(sum(counts for _, counts in feature_groups))
        features = np.empty(offsets[-1], np.int32)
        write_offsets = offsets[:-1].copy()
        for group_id, (values, counts) in enumerate(feature_groups):
            features[concat_ranges(write_offsets, counts)] = hash_slots(
                mix64(values + np.uint64(group_id)), _BITS
            )
            write_offsets += counts
        return features, offsets


def _scores(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            list_sums(language_weights.take(features), offsets)
            for language_weights in weights
        ]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with per-language feature weights, transition scores and lexicons.

    Attributes:
        lexicon: The sorted hashes of words that are common in at least one language.
        holders: For each lexicon word, a hash of the set of languages in which it is common.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    holders: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's dominant language, that language's expected fraction of words, and the language spans."""
        vocabulary = _Vocabulary.of(texts)
        scores = _scores(self.weights, *vocabulary.features(self.lexicon, self.holders))
        offsets = vocabulary.offsets
        sizes = np.diff(vocabulary.offsets)
        text_indices = parent_indices(offsets)
        positions = concat_ranges(0, sizes)
        chain_offsets = np.append(
            np.flatnonzero(positions % _CHAIN_WORDS == 0), len(positions)
        )
        marginals, _ = forward_backward(
            scores.take(vocabulary.which, axis=0), chain_offsets, self.transitions
        )

        fractions = (
            list_sums(marginals.astype(np.float64), offsets)
            / np.maximum(sizes, 1)[:, None]
        )
        names = pa.array(self.languages, pa.string())
        predictions = marginals.argmax(axis=1)
        runs = run_offsets(predictions, text_indices)
        spans = struct_array(
            lang=names.take(predictions[runs[:-1]]),
            first_word=positions[runs[:-1]],
            words=np.diff(runs),
        )
        return struct_array(
            lang=names.take(fractions.argmax(axis=1)),
            score=fractions.max(axis=1).round(5),
            spans=list_array(np.searchsorted(runs, offsets), spans),
        )


def _build_lexicons(
    vocabulary: _Vocabulary, text_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build lexicons of words that meet the minimum document frequency in a language.

    Rarer words are excluded so that the model still learns from spelling features.
    """
    text_word_pairs = distinct(
        parent_indices(vocabulary.offsets) << 32 | vocabulary.which
    )
    language_word_pairs, doc_freq = np.unique(
        text_labels[text_word_pairs >> 32] << 32 | text_word_pairs & 0xFFFFFFFF,
        return_counts=True,
    )
    frequent_pairs = language_word_pairs[doc_freq >= _LEXICON_MIN_DOC_FREQ]
    language_set_hashes = np.zeros(len(vocabulary.hashes), np.uint64)
    np.add.at(
        language_set_hashes, frequent_pairs & 0xFFFFFFFF, mix64(frequent_pairs >> 32)
    )
    order = np.argsort(vocabulary.hashes)
    order = order[language_set_hashes[order] != 0]
    return vocabulary.hashes[order], language_set_hashes[order]


def _sample_training_chains(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sequences from random word spans. Return each word's position and text index, and the sequence offsets."""
    sizes = np.diff(offsets)
    text_indices = rng.choice(np.flatnonzero(sizes), _CHAINS_PER_STEP * _RUNS_PER_CHAIN)
    run_lengths = np.minimum(
        rng.integers(1, _LONGEST_RUN + 1, len(text_indices)), sizes[text_indices]
    )
    starts = offsets[text_indices] + rng.integers(
        0, sizes[text_indices] - run_lengths + 1
    )
    return (
        concat_ranges(starts, run_lengths),
        np.repeat(text_indices, run_lengths),
        sizes_to_offsets(run_lengths)[::_RUNS_PER_CHAIN],
    )


def _train(
    model: LanguageModel, vocabulary: _Vocabulary, text_labels: np.ndarray
) -> None:
    """Train the model in place with AdaGrad, maximizing the conditional likelihood of synthetic sequences."""
    features, offsets = vocabulary.features(model.lexicon, model.holders)
    sizes = np.diff(offsets)
    rng = np.random.default_rng(0)
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(model.transitions)
    for _ in range(_TRAINING_STEPS):
        positions, text_indices, chain_offsets = _sample_training_chains(
            vocabulary.offsets, rng
        )
        word_ids, labels = vocabulary.which[positions], text_labels[text_indices]
        batch_features = features[concat_ranges(offsets[word_ids], sizes[word_ids])]
        batch_offsets = sizes_to_offsets(sizes[word_ids])
        # The gradient is the expected counts minus the observed counts.
        errors, transition_grad = forward_backward(
            _scores(model.weights, batch_features, batch_offsets),
            chain_offsets,
            model.transitions,
        )
        errors[np.arange(len(labels)), labels] -= 1
        successors = np.delete(np.arange(len(labels)), chain_offsets[:-1])
        np.subtract.at(transition_grad, (labels[successors - 1], labels[successors]), 1)

        feature_ids, inverse = np.unique(batch_features, return_inverse=True)
        weight_grad = np.stack(
            [
                np.bincount(inverse, np.repeat(error, sizes[word_ids]))
                for error in errors.T
            ]
        )
        weight_grad_sq[:, feature_ids] += weight_grad**2
        model.weights[:, feature_ids] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[:, feature_ids])
        )
        transition_grad_sq += transition_grad**2
        model.transitions[:] -= (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
        )


def fit_languages(
    labelled: DataFrame, bound: SampleBound = SAMPLE_BOUND
) -> LanguageModel:
    """Fit a model on a bounded sample of rows with ``text`` and ``label``, the document-level language.

    Rows with a null label or no letters are excluded. If no rows remain, the model predicts only ``und``.
    """
    texts, labels = sample_examples(
        labelled.filter(sanitize_text().rlike(r"\p{L}")), bound
    )
    names, text_labels = np.unique(
        np.array(labels.to_pylist(), str), return_inverse=True
    )
    languages = tuple(names.tolist()) or (UNDETERMINED,)
    vocabulary = _Vocabulary.of(texts)
    weights = np.zeros((len(languages), 2**_BITS), np.float32)
    transitions = np.zeros((len(languages),) * 2)
    model = LanguageModel(
        languages, weights, transitions, *_build_lexicons(vocabulary, text_labels)
    )
    if len(vocabulary.which):
        _train(model, vocabulary, text_labels)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans``, computed from the full text without a shuffle.

    The prediction is the language with the highest expected fraction of words, with ties broken by name, and the
    score is that fraction. Spans are runs of words with the same most likely language, with zero-based word
    positions. Texts that are null or contain no letters get ``und`` with a score of 0.
    """
    result_col = unique_column_name(docs, "identified")
    result = col(result_col)
    has_letter = sanitize_text().rlike(r"\p{L}")
    output_cols = {
        "lang_pred": when(has_letter, result["lang"]).otherwise(UNDETERMINED),
        "lang_score": when(has_letter, result["score"]).otherwise(0.0),
        "lang_spans": result["spans"],
    }
    return (
        docs.withColumn(result_col, map_texts(docs, model.identify, _RESULT_SCHEMA))
        .withColumns(output_cols)
        .drop(result_col)
    )
