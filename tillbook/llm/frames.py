"""Shared DataFrame utilities for the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from tillbook.functions.expressions import named, quoted
from tillbook.llm.arrays import sizes_to_offsets, run_offsets
from tillbook.operators.joins import broadcast_if_small
from tillbook.session import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    session_settings,
    ship_library,
)

# Content hash that identifies a text independently of row IDs, so duplicates are processed only once.
TEXT_DIGEST = "substring(unhex(sha2(coalesce(string(text), ''), 256)), 1, 16)"

# Bytes of text that a task processes at a time. A slice may exceed this to include all of its last document.
SLICE_BYTES = 2 * 2**20
_FACTS_BROADCAST_BYTES = 16 * 2**20

TextFunction = Callable[[pa.Array], pa.Array]

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to pass to Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return expr(f"make_valid_utf8(coalesce(string({quoted(column)}), ''))")


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries to keep intermediate arrays small. Individual texts are never split."""
    bounds = run_offsets(
        sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // max_bytes
    ).tolist()
    return map(slice, bounds, bounds[1:])


def _broadcast_function(docs: DataFrame, func: TextFunction) -> Broadcast:
    """Broadcast a function and its bound model, so each worker receives them once and reuses them across tasks."""
    ship_library(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(func)


def _apply_udf_once(udf: Callable, result_type: str, text_col: str) -> Column:
    # Mark the UDF nondeterministic so Spark does not inline it into every filter and expression that uses its result.
    return arrow_udf(udf, result_type).asNondeterministic()(sanitize_text(text_col))


def map_texts(
    docs: DataFrame, func: TextFunction, result_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` to whole texts as an Arrow UDF, slice by slice. Calls in the same projection share one worker."""
    broadcast_func = _broadcast_function(docs, func)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts)
            ]
        )

    return _apply_udf_once(map_batch, result_type, text_col)


def map_texts_streamed(docs: DataFrame, func: TextFunction, result_type: str) -> Column:
    """Like ``map_texts``, but stream each slice's result as it completes. Use when output is larger than input."""
    broadcast_func = _broadcast_function(docs, func)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            broadcast_func.value(texts[batch_slice])
            for texts in batches
            for batch_slice in iter_batch_slices(texts)
        )

    return _apply_udf_once(map_batches, result_type, "text")


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a large DataFrame with zstd compression and immediately clean up its shuffle files."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, folder)


def materialize_and_release(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` with ``store``, then release its intermediate tables."""
    folder = create_scratch_folder(spark, "result")
    with scratch_scope(spark):
        return store(compute(), folder)


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Use a broadcast join for a materialized table if its measured size is small, and a shuffle join otherwise."""
    return broadcast_if_small(materialized_df, _FACTS_BROADCAST_BYTES)


def distinct_texts(docs: DataFrame, **extra_aggs: str) -> DataFrame:
    """Deduplicate by ``text``, adding ``digest``, ``copies``, any extra aggregates and a ``text_no`` ID.

    Duplicates are combined before the shuffle, so a group of any size shuffles one row per task. ``text_no`` is
    stable only after the result is materialized.
    """
    aggs = named(
        text="first(coalesce(string(text), ''))", copies="count(*)", **extra_aggs
    )
    texts = docs.groupBy(*named(digest=TEXT_DIGEST)).agg(*aggs)
    return texts.withColumn("text_no", monotonically_increasing_id())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_text_attributes(docs: DataFrame, attrs: DataFrame) -> tuple[DataFrame, str]:
    """Left join attributes to documents on the text ``digest``, as one struct column that is null if unmatched.

    In a shuffle join, adaptive query execution handles the skew from large groups of duplicates.

    Returns:
        The joined documents and the name of the new column.
    """
    attrs_col = unique_column_name(docs, "facts")
    digest_col = unique_column_name(docs, "digest")
    packed_attrs = attrs.select(struct(*attrs.columns).alias(attrs_col))
    # Add the join key as a column so each text is hashed once and is only shuffled if the result needs it.
    keyed_docs = docs.withColumn(digest_col, expr(TEXT_DIGEST))
    return (
        keyed_docs.join(
            packed_attrs, col(digest_col) == col(attrs_col)["digest"], "left"
        ).drop(digest_col),
        attrs_col,
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string. Null IDs are in no fold."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")
