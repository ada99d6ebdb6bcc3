"""Fingerprint texts with bottom-k sketches: the k smallest shingle hashes (Broder 1997; Beyer et al. 2007).

A sketch is a sorted array of 63-bit hashes, so merging and estimation use plain Spark SQL. A sketch with fewer
than k hashes contains the whole set and gives exact estimates. Otherwise the error is on the order of
``1 / sqrt(k)``. Sketches are comparable if they use the same ``k`` and shingle width.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    collect_list,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    sort_array,
    transform,
    try_divide,
    when,
)

from tillbook.llm.arrays import list_array, sizes_to_offsets, concat_ranges
from tillbook.llm.frames import map_texts, unique_column_name
from tillbook.llm.words import shingle_sets
from tillbook.operators.ordering import top_k_per_group

SKETCH_SIZE = 64
_HASH_RANGE = 2.0**63


def _bottom_k(texts: pa.Array, k: int, width: int) -> pa.Array:
    shingles, offsets = shingle_sets(texts, width)
    sizes = np.minimum(np.diff(offsets), k)
    return list_array(
        sizes_to_offsets(sizes),
        (shingles[concat_ranges(offsets[:-1], sizes)] >> 1).view(np.int64),
    )


def add_fingerprints(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    width: int = 5,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``sketch``, the bottom-k sketch of each text's ``width``-word shingles, without a shuffle.

    Null, empty or blank texts get an empty sketch. Other texts shorter than ``width`` words have a single shingle.

    Args:
        columns: A mapping of output columns to source text columns, to add instead of ``sketch``.
    """
    sketch_func, columns = partial(_bottom_k, k=k, width=width), columns or {
        "sketch": "text"
    }
    return docs.withColumns(
        {
            name: map_texts(docs, sketch_func, "array<bigint>", text_col)
            for name, text_col in columns.items()
        }
    )


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(sort_array(array_union(a, b)), 1, k)


def merge_sketches(
    df: DataFrame, group_cols: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per group, such as the pages of a book or the documents from a source.

    Groups are hash-partitioned and reduced to ``k`` hashes per task before the final merge, so they can be any size.
    """
    keys = df.select(*group_cols)
    hash_col = unique_column_name(keys, "hash")
    rank_col = unique_column_name(keys, "rank")
    hashes = df.select(*group_cols, explode_outer("sketch").alias(hash_col)).distinct()
    smallest_hashes = top_k_per_group(
        hashes, k, group_cols, [asc_nulls_last(hash_col)], rank_col
    )
    return smallest_hashes.groupBy(*group_cols).agg(
        sort_array(collect_list(hash_col)).alias("sketch")
    )


def _common_hash_threshold(a: Column, b: Column, k: int) -> Column:
    """Return the hash value up to which both sketches contain every element of their sets."""
    return least(get(a, k - 1), get(b, k - 1), lit(2**63 - 1))


def _ratio_within_threshold(
    subset: Column, superset: Column, threshold: Column
) -> Column:
    return try_divide(
        *(
            array_size(F.filter(hashes, lambda x: x <= threshold))
            for hashes in (subset, superset)
        )
    )


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
    estimate = _ratio_within_threshold(
        array_intersect(a, b), array_union(a, b), _common_hash_threshold(a, b, k)
    )
    return when(a == b, 1.0).otherwise(estimate)


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the first set that is contained in the second.

    Returns 1 if the first set is empty, and null if the second is so much larger that no estimate is possible.
    """
    return when(array_size(a) == 0, 1.0).otherwise(
        _ratio_within_threshold(
            array_intersect(a, b), a, _common_hash_threshold(a, b, k)
        )
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles."""
    return coalesce(
        (k - 1) * _HASH_RANGE / (get(sketch, k - 1) + 1.0),
        array_size(sketch).cast("double"),
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hexadecimal string with 16 digits per hash."""
    return lower(array_join(transform(sketch, lambda x: lpad(F.hex(x), 16, "0")), ""))
