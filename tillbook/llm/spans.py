"""Merge byte spans and remove or replace them in texts, using only built-in Spark SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    expr,
    get,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
    when,
)

from tillbook.functions.expressions import named

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array per key.

    Each key identifies one text, so group size is bounded by text length.
    """
    window_prefix = (
        f"PARTITION BY {key} ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    is_run_start = (
        f"coalesce(start > max(end) OVER ({window_prefix} 1 PRECEDING), true)"
    )
    return (
        spans.select(key, "start", "end", *named(opens=is_run_start))
        .withColumn("run", expr(f"count_if(opens) OVER ({window_prefix} CURRENT ROW)"))
        .groupBy(key, "run")
        .agg(*named(start="bigint(min(start))", end="bigint(max(end))"))
        .groupBy(key)
        .agg(*named(spans="sort_array(collect_list(struct(start, end)))"))
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each of the sorted, disjoint byte spans with ``replacement``. Null ``spans`` leave the text as is."""

    def join_gaps(data: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            end = coalesce(get(spans, index)["start"], octet_length(data))
            return substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        return array_join(
            transform(sequence(lit(0), array_size(spans)), extract_gap), replacement
        )

    # Bind the bytes to a lambda variable so they are copied once per text instead of once per span.
    return when(spans.isNull(), text).otherwise(
        transform(array(text.cast("binary")), join_gaps)[0]
    )
