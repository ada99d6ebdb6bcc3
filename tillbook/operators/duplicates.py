"""Find, count and deduplicate rows that share a key. All key comparisons are null-safe.

Partial aggregation runs before the shuffle, so a hot key contributes only one row per task. Additional per-key
aggregates are passed as keyword arguments that map column names to SQL expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillbook.functions.expressions import named, quoted
from tillbook.functions.money import sum_or_zero
from tillbook.operators.joins import lookup
from tillbook.session import materialize


def count_rows_per_key(
    df: DataFrame, keys: Sequence[str], /, **extra_aggs: str
) -> DataFrame:
    """Return one row per distinct key, with its row count as ``copies`` and any extra aggregates."""
    return df.groupBy(*keys).agg(*named(copies="count(*)", **extra_aggs))


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], /, **extra_aggs: str
) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's row count as ``copies`` and any extra aggregates."""
    return lookup(
        df,
        count_rows_per_key(df, keys, **extra_aggs).filter("copies > 1"),
        keys,
        "inner",
        match_null=True,
    )


def isolate_rows_by_key(
    df: DataFrame, keys: Sequence[str], condition: str = "copies > 1"
) -> DataFrame:
    """Materialize the rows whose key satisfies ``condition``, which selects duplicate keys by default.

    Matching keys are found first, shuffling only the key columns. If few match, the rows are selected without a
    shuffle; if none match, the other columns are never read.
    """
    matched_keys = materialize(
        count_rows_per_key(df, keys).filter(condition).select(*keys)
    )
    return (
        df.limit(0)
        if matched_keys.isEmpty()
        else materialize(lookup(df, matched_keys, keys, "left_semi", match_null=True))
    )


def rows_with_null_or_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    """Materialize rows with a null or duplicate key. Only these can violate a primary key or be exact duplicates."""
    return isolate_rows_by_key(df, [key], f"copies > 1 OR {quoted(key)} IS NULL")


def summarise_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting the duplicate keys, their rows, and the rows that deduplication would remove."""
    counts = named(
        nombre_groupes="count(*)",
        nombre_lignes=sum_or_zero("copies"),
        copies_en_trop=sum_or_zero("copies - 1"),
    )
    return count_rows_per_key(df, keys).filter("copies > 1").agg(*counts)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order_by: str,
    columns: Sequence[str],
    extra_aggs: Mapping[str, str],
) -> DataFrame:
    non_key_cols = ", ".join(quoted(name) for name in columns if name not in keys)
    deduplicated = df.groupBy(*keys).agg(
        *named(_row=f"{agg_func}(struct({non_key_cols}), {order_by})", **extra_aggs)
    )
    output_cols = (
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in columns
    )
    return deduplicated.selectExpr(*output_cols, *map(quoted, extra_aggs))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str] = (),
    /,
    **extra_aggs: str,
) -> DataFrame:
    """Return ``columns`` (default: all) from each key's row with the lowest ``order_by``, preserving nulls."""
    return _one_per_key(df, keys, "min_by", order_by, columns or df.columns, extra_aggs)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str] = (),
    /,
    **extra_aggs: str,
) -> DataFrame:
    """Return ``columns`` (default: all) from each key's row with the highest ``order_by``, preserving nulls."""
    return _one_per_key(df, keys, "max_by", order_by, columns or df.columns, extra_aggs)
