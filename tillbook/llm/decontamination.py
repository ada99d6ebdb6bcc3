"""Detect benchmark items that have leaked into training documents.

Items are stored in a BM25 index of word trigrams, ignoring case and punctuation. Each document is split into
overlapping passages, and each passage is used as a query to retrieve all items above a score threshold.
A candidate is confirmed as a leak if the document overlaps sufficiently with its question or answer.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from tillbook.functions.expressions import named
from tillbook.functions.money import sum_or_zero
from tillbook.llm.arrays import (
    distinct,
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tillbook.llm.bm25 import Bm25Index
from tillbook.llm.frames import (
    TEXT_DIGEST,
    map_texts,
    with_join_hint,
    store,
    sanitize_text,
    join_text_attributes,
)
from tillbook.llm.words import ngrams, casefolded_words
from tillbook.operators.reshape import union_by_name

_WORDS_PER_TERM = 3
# Long items are split into index entries of at most this many terms. Passages are twice as long and use this stride,
# so any entry quoted in a document is fully contained in one passage.
_TERMS_PER_ENTRY = 64
_MAX_INDEX_BYTES = 8 * 2**20
_MEASURES = ("bm25", "question_overlap", "answer_overlap")


class LeakRule(NamedTuple):
    """Thresholds for classifying a benchmark item as leaked.

    Attributes:
        min_score: The minimum BM25 score for retrieval, as a fraction of the item's self-score.
        min_overlap: The minimum fraction of question or answer words covered by matching terms.
        min_words: The minimum number of matching words, to rule out chance matches. Shorter items must match in full.
        long_quote: The number of consecutive matching words that counts as a leak regardless of the overlap fraction.
    """

    min_score: float = 0.15
    min_overlap: float = 0.5
    min_words: int = 10
    long_quote: int = 13

    def is_met(self, overlaps: Sequence["_Overlap"]) -> bool:
        """Return whether an item's question and answer overlaps qualify as a leak."""
        shared_counts, word_counts, quote_lengths = zip(*overlaps, strict=True)
        meets_min_words = sum(shared_counts) >= min(self.min_words, sum(word_counts))
        meets_min_overlap = any(
            overlap.words and overlap.share >= self.min_overlap for overlap in overlaps
        )
        return (meets_min_words and meets_min_overlap) or max(
            quote_lengths
        ) >= self.long_quote


class _Overlap(NamedTuple):
    """Word counts for a question or answer: matched (``shared``), total (``words``) and longest match (``quote``)."""

    shared: int = 0
    words: int = 0
    quote: int = 0

    @property
    def share(self) -> float | None:
        return self.shared / self.words if self.words else None


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = casefolded_words(texts)
    return ngrams(words.hashes(), words.offsets, _WORDS_PER_TERM)


class LeakFinder:
    """A leak detector that indexes a table of ``item_id``, ``question`` and ``answer``."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._type = pa.list_(
            pa.struct(
                {
                    "item_id": items["item_id"].type,
                    **dict.fromkeys(_MEASURES, pa.float64()),
                }
            )
        )
        # Field i is the question of item i, and field i + len(items) is its answer.
        fields = pa.concat_arrays(
            [items[name].combine_chunks() for name in ("question", "answer")]
        )
        terms, self._fields = _terms(fields)
        field_ids = parent_indices(self._fields)
        sizes = np.diff(self._fields)
        entry_offsets = run_offsets(
            field_ids,
            concat_ranges(0, sizes)
            * -(-sizes // _TERMS_PER_ENTRY)[field_ids]
            // sizes[field_ids],
        )
        self._index = Bm25Index(terms, entry_offsets)
        self._item_of_entry = field_ids[entry_offsets[:-1]] % max(len(items), 1)
        self._field_terms = self._index.known_terms(terms)[1]

    def _retrieve(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], list[tuple[float, np.ndarray]]]:
        """Return the scores and term IDs of the matching passages, keyed by text index and item index."""
        terms, offsets = _terms(texts)
        positions, term_ids = self._index.known_terms(terms)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        passage_offsets = sizes_to_offsets(np.diff(offsets) // _TERMS_PER_ENTRY + 2)
        passage_ids = (
            passage_offsets[text_indices]
            + (positions - offsets[text_indices]) // _TERMS_PER_ENTRY
        )
        passage_terms = distinct(
            np.concatenate(
                (passage_ids << 32 | term_ids, passage_ids + 1 << 32 | term_ids)
            )
        )
        query_offsets = run_offsets(passage_terms >> 32)
        term_ids = passage_terms & 0xFFFFFFFF
        # Vectorize WAND's first step: a passage has no pivot if its maximum term scores sum to less than the threshold.
        has_pivot = (
            list_sums(self._index.term_most[term_ids], query_offsets)
            >= self._rule.min_score
        )
        candidates = defaultdict(list)
        for query_idx in np.flatnonzero(has_pivot).tolist():
            query_terms = term_ids[
                query_offsets[query_idx] : query_offsets[query_idx + 1]
            ]
            text_idx = (
                int(
                    np.searchsorted(
                        passage_offsets,
                        passage_terms[query_offsets[query_idx]] >> 32,
                        "right",
                    )
                )
                - 1
            )
            for entry, score in self._index.search(query_terms, self._rule.min_score):
                candidates[text_idx, self._item_of_entry.item(entry)].append(
                    (score, query_terms)
                )
        return candidates

    def _overlap(self, field_id: int, query_terms: set[int]) -> _Overlap:
        terms = self._field_terms[
            self._fields[field_id] : self._fields[field_id + 1]
        ].tolist()
        if not terms:
            return _Overlap()
        matched = np.array([term in query_terms for term in terms])
        covered = np.convolve(matched, np.ones(_WORDS_PER_TERM, bool))
        longest_run = (
            np.diff(np.flatnonzero(~matched), prepend=-1, append=len(matched)).max() - 1
        )
        return _Overlap(
            int(covered.sum()),
            len(covered),
            longest_run and int(longest_run) + _WORDS_PER_TERM - 1,
        )

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the verified leaks for each text."""
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), passages in self._retrieve(texts).items():
            scores, terms = zip(*passages, strict=True)
            query_terms = set(np.concatenate(terms).tolist())
            overlaps = [
                self._overlap(field_id, query_terms)
                for field_id in (item_idx, item_idx + len(self._ids))
            ]
            if self._rule.is_met(overlaps):
                leaks[text_idx].append(
                    (
                        self._ids[item_idx],
                        round(max(scores), 6),
                        *(overlap.share for overlap in overlaps),
                    )
                )
        return pa.array(leaks, self._type)


def _find_leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, index_bytes: int
) -> DataFrame:
    """Return ``digest`` and ``leaks`` for contaminated texts, scanning the documents once per size-bounded index shard."""
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        "item_id", sanitize_text("question").alias("question"), answer.alias("answer")
    ).distinct()
    (total_bytes,) = items.selectExpr(
        sum_or_zero("octet_length(question) + octet_length(answer) + 32")
    ).first()
    num_shards = total_bytes // index_bytes + 1
    measures_ddl = ", ".join(f"{name}: double" for name in _MEASURES)
    result_type = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, {measures_ddl}>>"

    def search_shard(shard: int) -> DataFrame:
        finder = LeakFinder(
            items.filter(pmod(xxhash64(*items.columns), num_shards) == shard).toArrow(),
            rule,
        )
        matches = docs.select(
            *named(digest=TEXT_DIGEST),
            map_texts(docs, finder.find, result_type).alias("leaks"),
        )
        # An inner explode would make Spark add a filter that runs the search a second time.
        return store(
            matches.select("digest", explode_outer("leaks").alias("leak"))
            .dropna()
            .distinct()
        )

    leaks = union_by_name([search_shard(shard) for shard in range(num_shards)])
    return store(
        leaks.groupBy("digest").agg(*named(leaks="sort_array(collect_list(leak))"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = _MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``leaks``, an array of ``item_id``, ``bm25``, ``question_overlap`` and ``answer_overlap``, sorted by ID.

    Null or empty texts have no leaks. A question or answer that is null or has fewer than three words never matches
    and has a null overlap. Duplicate items count once, but identical items with different IDs are all reported.

    Args:
        benchmark: Items with ``item_id``, ``question`` and an optional ``answer`` column.
        index_bytes: The approximate number of benchmark bytes per broadcast index shard.
    """
    leaks = _find_leaks_by_text(docs, benchmark, rule, index_bytes)
    docs, attrs_col = join_text_attributes(docs, with_join_hint(leaks))
    empty_array = array().cast(leaks.schema["leaks"].dataType)
    return docs.withColumn(
        "leaks", coalesce(col(attrs_col)["leaks"], empty_array)
    ).drop(attrs_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a leak."""
    docs, attrs_col = join_text_attributes(
        docs,
        with_join_hint(
            _find_leaks_by_text(docs, benchmark, rule, _MAX_INDEX_BYTES).select(
                "digest"
            )
        ),
    )
    return docs.filter(isnull(attrs_col)).drop(attrs_col)
