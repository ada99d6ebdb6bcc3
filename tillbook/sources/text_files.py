"""Read large text files as segments distributed across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tillbook.functions.expressions import named
from tillbook.operators.joins import broadcast_if_small, lookup
from tillbook.operators.reshape import union_by_name
from tillbook.session import materialize
from tillbook.sources.file_sets import FileSet, source_path


def read_segments(
    files: FileSet, separator: str, /, **derived_columns: str
) -> DataFrame:
    """Split files of any size on a separator, without shuffling their text.

    Returns:
        ``file``; ``block``, the offset of the segment's input split; ``piece_no``, its 0-based index in the file;
        ``pieces``, the file's segment count; ``text``, without the separator; and the ``derived_columns``, which are
        SQL expressions on the text that are materialized with it.
    """
    raw_segments = files.text(lineSep=separator)
    # Split boundaries depend on the current cluster size, so a second scan could number the rows differently.
    segments = materialize(
        raw_segments.select(
            source_path().alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("text"),
        ).select("*", *named(**derived_columns))
    )
    block_stats = segments.groupBy("file", "block").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    file_window = Window.partitionBy("file")
    preceding_count = F.sum("size").over(file_window.orderBy("block")) - col("size")
    block_offsets = block_stats.select(
        "file",
        "block",
        (preceding_count - col("first")).alias("shift"),
        F.sum("size").over(file_window).alias("pieces"),
    )
    segments_with_offsets = join_summaries(segments, block_offsets, ["file", "block"])
    return segments_with_offsets.select(
        "file",
        "block",
        *named(piece_no="serial + shift"),
        "pieces",
        "text",
        *derived_columns,
    )


def join_summaries(
    segments: DataFrame, summaries: DataFrame, join_keys: str | Sequence[str]
) -> DataFrame:
    """Join each segment to its file or block summary, broadcasting the summaries if they are small enough."""
    return lookup(
        segments, broadcast_if_small(materialize(summaries)), join_keys, "inner"
    )


def with_file_states(segments: DataFrame, file_states: DataFrame) -> DataFrame:
    """Join segments to their file's state where ``gives_records`` is true. Other files get one state-only row."""
    file_states = materialize(file_states)
    readable_segments = lookup(
        segments,
        broadcast_if_small(file_states.filter("gives_records")),
        "file",
        "inner",
    )
    return union_by_name(
        [readable_segments, file_states.filter("NOT gives_records")], fill_missing=True
    )
