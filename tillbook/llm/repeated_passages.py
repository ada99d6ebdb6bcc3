"""Remove exact duplicate passages from a corpus using a partitioned suffix array.

A window is the first ``length`` bytes of a suffix, and its anchor (minimiser) is the minimum hash of its shorter
substrings. Equal windows have equal anchors, so suffixes can be partitioned by anchor and sorted independently.
Adjacent windows usually share an anchor and are shuffled together as one piece of text. A piece whose anchor occurs
only once cannot contain a duplicate, so its bytes are never shuffled.

Skewed anchors with too many pieces for one task are split into shards. Each shard is sorted independently, and
duplicates across shards are then found by comparing one 128-bit hash per distinct window.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline_outer,
    lit,
    octet_length,
)

from tillbook.functions.expressions import named
from tillbook.functions.money import sum_or_zero
from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    struct_array,
)
from tillbook.llm.frames import (
    distinct_texts,
    with_join_hint,
    store,
    materialize_and_release,
    iter_batch_slices,
    join_text_attributes,
)
from tillbook.llm.spans import SPANS_SCHEMA, merge_spans, replace_spans
from tillbook.llm.suffix_array import Q, group_equal_windows
from tillbook.llm.words import uint64_windows, utf8_bytes
from tillbook.operators.duplicates import find_duplicate_rows
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import union_by_name
from tillbook.session import ship_library

_PART_BYTES = 2**20
_ANCHORING_BYTES = 2**17
# Periodic text repeats one anchor indefinitely, so cap each piece at roughly this many windows.
_PIECE_WINDOWS = 4096
_MATCH_SCHEMA = "text_no bigint, start bigint, end bigint, window_hash binary"


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _split_by_anchor(texts: pa.Array, length: int) -> pa.Array:
    """Split each text into runs of windows that share an ``anchor``.

    Each run has its start offset (``first``), window count (``windows``) and anchor occurrence count (``uses``).
    """
    data, offsets = utf8_bytes(texts)
    hashes, gram_size = mix64(uint64_windows(data)), Q
    while 6 * gram_size <= length:
        hashes = (
            hashes[:-gram_size] * (GOLDEN_RATIO_64 + np.uint64(gram_size))
            + hashes[gram_size:]
        )
        gram_size = 2 * gram_size
    # Store the position in the low 32 bits so that ties resolve to the leftmost hash.
    sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    min_keys = _sliding_min(sort_keys, length - gram_size + 1)[
        concat_ranges(offsets[:-1], window_counts)
    ]

    key_offsets = run_offsets(min_keys)
    window_offsets = sizes_to_offsets(window_counts)
    anchors = hashes[min_keys[key_offsets[:-1]] & 0xFFFFFFFF]
    text_indices = np.searchsorted(window_offsets, key_offsets[:-1], "right") - 1
    starts = key_offsets[:-1] - window_offsets[text_indices]
    piece_offsets = run_offsets(anchors, text_indices, starts // _PIECE_WINDOWS)
    pieces = struct_array(
        anchor=anchors[piece_offsets[:-1]].view(np.int64),
        first=starts[piece_offsets[:-1]].astype(np.int32),
        windows=np.diff(key_offsets[piece_offsets]).astype(np.int32),
        uses=np.diff(piece_offsets).astype(np.int32),
    )
    return list_array(
        np.searchsorted(text_indices[piece_offsets[:-1]], np.arange(len(texts) + 1)),
        pieces,
    )


def _find_candidate_pieces(texts: DataFrame, length: int, part_bytes: int) -> DataFrame:
    """Return the pieces whose anchor occurs more than once, with the number of ``shards`` that anchor needs."""

    def split_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _split_by_anchor(texts[chunk], length)
                for chunk in iter_batch_slices(texts, _ANCHORING_BYTES)
            ]
        )

    split_udf = arrow_udf(
        split_batch,
        "array<struct<anchor: bigint, first: int, windows: int, uses: int>>",
    )
    pieces = store(texts.select("text_no", inline_outer(split_udf("bytes"))))
    aggregations = named(
        all_uses="sum(uses)", shards=f"ceil(sum(windows + {length}) / {part_bytes})"
    )
    repeated_anchors = (
        pieces.groupBy("anchor").agg(*aggregations).filter("all_uses > 1")
    )
    return store(
        lookup(
            pieces.drop("uses"), repeated_anchors.drop("all_uses"), "anchor", "inner"
        )
    )


def _build_spans(
    pieces: pa.Table,
    relative_starts: np.ndarray | int,
    sizes: np.ndarray,
    hashes: list | None = None,
) -> pa.Table:
    """Build one span per piece, converting piece-relative offsets to offsets in the source text."""
    start = pieces["first"].to_numpy().astype(np.int64) + relative_starts
    window_hash = pa.array(hashes or [None] * len(start), pa.binary())
    return pa.table(
        {
            "text_no": pieces["text_no"],
            "start": start,
            "end": start + sizes,
            "window_hash": window_hash,
        }
    )


def _find_repeats_by_sorting(pieces: pa.Table, length: int) -> pa.Table:
    """Return the repeated spans in ``pieces``, plus a hashed span for each distinct window of a sharded anchor."""
    data, offsets = utf8_bytes(pieces["piece"].combine_chunks())
    origins = pieces.select(["text_no", "first"])
    piece_indices = parent_indices(offsets)

    def build_spans_at(
        positions: np.ndarray, sizes: np.ndarray | int, hashes: list | None = None
    ) -> pa.Table:
        return _build_spans(
            origins.take(piece_indices[positions]),
            positions - offsets[piece_indices[positions]],
            sizes,
            hashes,
        )

    is_start = np.zeros(len(data), bool)
    is_repeat = np.zeros(len(data), bool)
    is_start[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    starts, group_offsets = group_equal_windows(data, is_start, length)
    is_repeat[starts] = np.repeat(np.diff(group_offsets) > 1, np.diff(group_offsets))
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=False, append=False)).reshape(-1, 2).T
    )

    distinct_starts = starts[group_offsets[:-1]]
    distinct_starts = distinct_starts[
        pieces["sharded"].to_numpy()[piece_indices[distinct_starts]]
    ]
    hashes = [
        xxhash.xxh3_128_digest(data[start : start + length])
        for start in distinct_starts.tolist()
    ]
    return pa.concat_tables(
        [
            build_spans_at(run_starts, run_ends - run_starts + length - 1),
            build_spans_at(distinct_starts, length, hashes),
        ]
    )


def _find_repeats_in_partition(pieces: pa.Table, length: int) -> pa.Table:
    """Find the repeated spans in one partition.

    Duplicate pieces are reported in full. Only one copy is sorted, and only if another piece could match it.
    """
    piece_ids = pieces["piece"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        piece_ids, return_index=True, return_counts=True
    )
    duplicates = pieces.filter(counts[piece_ids] > 1)
    distinct = pieces.take(first_indices)
    anchors = distinct["anchor"].to_numpy()
    to_sort = distinct.filter(
        np.isin(anchors, anchors[counts == 1]) | distinct["sharded"].to_numpy()
    )
    duplicate_spans = _build_spans(
        duplicates, 0, pc.binary_length(duplicates["piece"]).to_numpy()
    )
    return (
        pa.concat_tables([duplicate_spans, _find_repeats_by_sorting(to_sort, length)])
        if len(to_sort)
        else duplicate_spans
    )


def _find_repeated_spans(texts: DataFrame, length: int, part_bytes: int) -> DataFrame:
    """Return possibly overlapping spans covering every window that occurs more than once in the distinct texts."""
    candidates = _find_candidate_pieces(texts, length, part_bytes)
    (total_bytes,) = candidates.selectExpr(sum_or_zero(f"windows + {length}")).first()
    num_partitions = max(
        total_bytes // part_bytes, texts.sparkSession.sparkContext.defaultParallelism
    )
    candidates_by_text = candidates.groupBy("text_no").agg(
        *named(wanted="collect_list(struct(anchor, first, windows, shards))")
    )
    pieces_expr = f"""transform(wanted, it -> named_struct(
        'part', pmod(xxhash64(it.anchor, pmod(xxhash64(text_no, it.first), it.shards)), {num_partitions}),
        'anchor', it.anchor, 'first', it.first, 'sharded', it.shards > 1,
        'piece', substring(bytes, it.first + 1, it.windows + {length - 1})))"""
    candidate_texts = texts.join(
        with_join_hint(store(candidates.select("text_no").distinct())),
        "text_no",
        "left_semi",
    )
    pieces = candidate_texts.join(candidates_by_text, "text_no").selectExpr(
        "text_no", f"inline({pieces_expr})"
    )

    def process_partition(rows: pa.Table) -> pa.Table:
        return _find_repeats_in_partition(rows, length)

    matches = store(
        pieces.groupBy("part").applyInArrow(process_partition, _MATCH_SCHEMA)
    )
    cross_shard_matches = find_duplicate_rows(
        matches.filter("window_hash IS NOT NULL"), ["window_hash"]
    )
    return union_by_name(
        df.select("text_no", "start", "end")
        for df in (matches.filter("window_hash IS NULL"), cross_shard_matches)
    )


def _find_spans_to_remove(docs: DataFrame, length: int, part_bytes: int) -> DataFrame:
    """Return ``digest`` and ``spans`` to remove for each affected text. Exact duplicate texts are removed in full."""
    eligible_docs = docs.filter(octet_length(col("text").cast("string")) >= length)
    texts = store(
        distinct_texts(eligible_docs).selectExpr(
            "digest", "copies", "text_no", "binary(text) AS bytes"
        )
    )
    duplicate_spans = texts.filter("copies > 1").select(
        "text_no", *named(start="0L", end="bigint(octet_length(bytes))")
    )
    spans = union_by_name(
        [
            duplicate_spans,
            _find_repeated_spans(texts.select("text_no", "bytes"), length, part_bytes),
        ]
    )
    return (
        merge_spans(spans, "text_no")
        .join(texts.select("text_no", "digest"), "text_no")
        .select("digest", "spans")
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, part_bytes: int = _PART_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    All occurrences are removed. They may overlap or be in the same document, but never cross document boundaries.
    Duplicate rows count as repeats. Null text is treated as empty, and text shorter than ``length`` is unchanged.

    Args:
        length: Minimum passage length in bytes. Must be at least 8.
        part_bytes: Approximate number of bytes a task sorts at once. Does not affect the result.

    Returns:
        The documents with ``removed``, the maximal removed spans as byte offsets ``start`` and ``end`` (exclusive),
        and ``kept``, the remaining bytes. ``kept`` is binary because a span may end inside a multi-byte character.
    """
    if length < Q:
        raise ValueError(f"Passages must be at least {Q} bytes long.")
    ship_library(docs.sparkSession)
    spans = materialize_and_release(
        docs.sparkSession, lambda: _find_spans_to_remove(docs, length, part_bytes)
    )
    joined, attributes_col = join_text_attributes(docs, with_join_hint(spans))
    removed = col(attributes_col)["spans"]
    remaining = replace_spans(
        coalesce(col("text").cast("string"), lit("")), removed
    ).cast("binary")
    return joined.withColumns(
        {"removed": coalesce(removed, array().cast(SPANS_SCHEMA)), "kept": remaining}
    ).drop(attributes_col)
