"""Select the shingles to use as join keys in a text similarity join (prefix filtering).

If all sets use the same sort order, two sets with a Jaccard similarity of at least t share a shingle that is in the
first ``1 - t`` of the larger set and in the first ``(1 - t) / (1 + t)`` of the smaller set (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Shingles are sorted by document frequency across
the corpus, so boilerplate comes last and most texts have a prefix that no other text shares.

Each shingle is identified by a token, its truncated hash. Collisions can add candidates but never drop one.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.money import sum_or_zero
from tillbook.llm.arrays import list_sums, concat_ranges, run_offsets
from tillbook.llm.frames import iter_batch_slices, sanitize_text
from tillbook.llm.packed import PACKED_SCHEMA, pack, unpack
from tillbook.llm.words import shingle_sets

# ``spread`` is the bit length of the token's document frequency, or 0 if it has not been computed yet.
_POSTING_DTYPE = np.dtype(
    [("token", np.int64), ("text_no", np.int64), ("spread", np.uint8)]
)
_MAX_SPREAD = 255
# A token found in this many texts of one slice is marked as common and not counted further, to avoid bucket skew.
_COMMON_IN_SLICE = 16
_POSTINGS_PER_BUCKET = 2**20


def min_overlap(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Compute ``ceil(ratio * size)`` with exact integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def _postings(
    text_no: np.ndarray, texts: pa.Array, width: int, num_buckets: int
) -> pa.RecordBatch:
    """Build postings bucketed by token. All but one of a common token's postings are bucketed by text instead."""
    shingles, offsets = shingle_sets(texts, width)
    tokens = (shingles % np.uint64(num_buckets << 32)).view(np.int64)
    postings = np.zeros(len(tokens), _POSTING_DTYPE)
    postings["token"], postings["text_no"] = tokens, np.repeat(
        text_no, np.diff(offsets)
    )

    order = np.argsort(tokens)
    runs = run_offsets(tokens[order])
    common = np.flatnonzero(np.diff(runs) >= _COMMON_IN_SLICE)
    first_idx = order[runs[common]]
    rest_idx = order[concat_ranges(runs[common] + 1, np.diff(runs)[common] - 1)]
    postings["spread"][first_idx] = postings["spread"][rest_idx] = _MAX_SPREAD
    bucket_ids = tokens >> 32
    bucket_ids[rest_idx] = postings["text_no"][rest_idx] % num_buckets
    return pack(postings, bucket_ids)


def _find_shared_postings(rows: pa.Table, num_buckets: int) -> pa.Table:
    """Count a bucket's tokens, keep the postings of tokens found in multiple texts, and rebucket them by text."""
    postings = unpack(rows, _POSTING_DTYPE)
    tokens = np.ascontiguousarray(postings["token"])
    order = np.argsort(tokens)
    runs = run_offsets(tokens[order])
    is_common = list_sums(postings["spread"][order].astype(np.int64), runs) > 0
    postings["spread"][order] = np.repeat(
        np.where(is_common, _MAX_SPREAD, np.frexp(np.diff(runs))[1]), np.diff(runs)
    )
    shared = postings[postings["spread"] > 1]
    return pa.Table.from_batches([pack(shared, shared["text_no"] % num_buckets)])


def _select_prefix_tokens(
    rows: pa.Table, texts: pa.Table, threshold: Fraction
) -> pa.Table:
    """Select the shared tokens in each text's prefix. Shingles unique to the text sort first."""
    postings = unpack(rows, _POSTING_DTYPE)
    texts = texts.sort_by("text_no")
    text_no = texts["text_no"].to_numpy()
    sizes = texts["size"].to_numpy()
    text_idx = np.searchsorted(text_no, postings["text_no"])
    num_unshared = sizes - np.bincount(text_idx, minlength=len(sizes))
    long_prefix_len = sizes - min_overlap(sizes, threshold) + 1
    short_prefix_len = sizes - min_overlap(sizes, 2 * threshold / (1 + threshold)) + 1

    is_candidate = (num_unshared < long_prefix_len)[text_idx]
    postings = postings[is_candidate]
    text_idx = text_idx[is_candidate]
    order = np.lexsort((postings["token"], postings["spread"], text_idx))
    tokens = postings["token"][order]
    text_idx = text_idx[order]
    rank = num_unshared[text_idx] + concat_ranges(0, np.diff(run_offsets(text_idx)))
    in_prefix = rank < long_prefix_len[text_idx]
    tokens = tokens[in_prefix]
    text_idx = text_idx[in_prefix]
    rank = rank[in_prefix]
    columns = {"token": tokens, "text_no": text_no[text_idx], "size": sizes[text_idx]}
    return pa.table(
        columns
        | {
            "own_share": num_unshared[text_idx] / sizes[text_idx],
            "hosting": rank < short_prefix_len[text_idx],
        }
    )


def prefix_tokens(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each text's shared prefix tokens, given a materialized table of ``text_no``, ``text`` and set ``size``.

    The number of buckets scales with the corpus so that each holds about a million postings.

    Returns:
        ``token``, ``text_no`` and ``size``; ``own_share``, the fraction of shingles unique to the text; and
        ``hosting``, whether the token is also in the shorter prefix used for the smaller text of a pair.
    """
    (num_shingles,) = texts.selectExpr(sum_or_zero("size")).first()
    num_buckets = (
        max(
            num_shingles // _POSTINGS_PER_BUCKET,
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        | 1
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield _postings(
                    batch["text_no"][batch_slice].to_numpy(),
                    batch["text"][batch_slice],
                    width,
                    num_buckets,
                )

    def find_shared(rows: pa.Table) -> pa.Table:
        return _find_shared_postings(rows, num_buckets)

    def select_prefixes(rows: pa.Table, sizes: pa.Table) -> pa.Table:
        return _select_prefix_tokens(rows, sizes, threshold)

    postings = texts.select("text_no", sanitize_text().alias("text")).mapInArrow(
        emit_postings, PACKED_SCHEMA
    )
    shared = postings.groupBy("bucket").applyInArrow(find_shared, PACKED_SCHEMA)
    sizes = texts.select(
        (col("text_no") % num_buckets).alias("bucket"), "text_no", "size"
    )
    schema = (
        "token bigint, text_no bigint, size bigint, own_share double, hosting boolean"
    )
    return (
        shared.groupBy("bucket")
        .cogroup(sizes.groupBy("bucket"))
        .applyInArrow(select_prefixes, schema)
    )
