"""Join large fact tables with potentially skewed keys to reference tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    isnotnull,
    lit,
    trunc,
)

from tillbook.errors import DuplicateKeyError
from tillbook.functions.expressions import named, quoted
from tillbook.functions.money import sum_or_zero
from tillbook.operators.reshape import union_by_name

MAX_BROADCAST_BYTES = 64 * 2**20


def lookup(
    facts: DataFrame,
    reference: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_null: bool = False,
    where: str = "true",
) -> DataFrame:
    """Join ``facts`` to ``reference`` so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join partition only if both sides read directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join to an aggregate on the same key meets
    neither condition, so one task processes the hot key. Null-safe equality partitions by derived
    expressions, which meets both; Spark still broadcasts ``reference`` if its runtime size is small enough.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_null: Whether null join keys match each other.
        where: An additional SQL join condition that may use columns from both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_null:
        reference = reference.dropna(subset=keys)
    key_aliases = {key: f"_entry_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    joined = facts.join(
        reference.withColumnsRenamed(key_aliases),
        expr(f"{key_condition} AND ({where})"),
        how,
    )
    return joined.drop(*key_aliases.values())


def lookup_unique(facts: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Left join after validating that the reference key is unique, so each fact row appears exactly once.

    Raises:
        DuplicateKeyError: If ``reference`` has any duplicate key, even one that no fact row uses.
    """
    duplicate_count, example = (
        reference.groupBy(key)
        .count()
        .filter("count > 1")
        .agg(count("*"), F.min(key))
        .first()
    )
    if duplicate_count:
        raise DuplicateKeyError(
            f"{key} is not unique: {duplicate_count} value(s) repeat, such as {example!r}."
        )
    return lookup(facts, reference, key)


def anti_join(facts: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Return the fact rows whose key is null or missing from ``reference``."""
    return lookup(facts, reference.select(key).distinct(), key, "left_anti")


def flag_orphans(
    facts: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column that is true where the key is non-null and missing from ``parents``."""
    parent_keys = parents.select(key).distinct().withColumn(flag_col, lit(False))
    return lookup(facts, parent_keys, key).withColumn(
        flag_col, coalesce(flag_col, isnotnull(key))
    )


def count_orphan_keys(facts: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return each key in ``facts`` that is missing from ``parents``, with its row count as ``copies``.

    Null is treated as a regular key. Both sides are unioned and aggregated once, which avoids a join.
    """
    keys = union_by_name(
        [
            facts.selectExpr(quoted(key), "false AS known"),
            parents.selectExpr(quoted(key), "true AS known"),
        ]
    )
    return (
        keys.groupBy(key)
        .agg(*named(copies="count(*)", known="bool_or(known)"))
        .filter("NOT known")
        .drop("known")
    )


def _monthly_periods(
    facts: DataFrame, history: DataFrame, key: str, valid_from_col: str
) -> DataFrame:
    """Split history into ``[_from, _until)`` periods per key and ``_month``, with the effective row as ``_in_force``."""
    row_struct = (
        f"struct({', '.join(quoted(name) for name in history.columns if name != key)})"
    )
    changes = history.select(
        key, *named(_from=quoted(valid_from_col), _change=row_struct)
    ).dropna(subset="_from")
    month_starts = facts.select(key, *named(_from="_month")).distinct()
    window = f"PARTITION BY {quoted(key)} ORDER BY _from NULLS FIRST, _change IS NULL"
    period_cols = named(
        _month="trunc(_from, 'month')",
        _until=f"lead(_from) OVER ({window})",
        _in_force=f"last(_change) IGNORE NULLS OVER ({window} ROWS UNBOUNDED PRECEDING)",
    )
    return (
        union_by_name([changes, month_starts], fill_missing=True)
        .select(key, "_from", *period_cols)
        .dropna(subset="_in_force")
    )


def lookup_as_of(
    facts: DataFrame, history: DataFrame, key: str, date_col: str, valid_from_col: str
) -> DataFrame:
    """Join each fact row to its key's latest history row with ``valid_from_col`` on or before ``date_col``.

    ``history`` must have at most one row per key and date. It is split by month, so each fact row is compared
    with at most one month of changes, and each key's window partition is bounded by the number of dates.
    """
    with_month = facts.withColumn("_month", trunc(date_col, "month"))
    in_period = f"_from <= {quoted(date_col)} AND (_until IS NULL OR {quoted(date_col)} < _until)"
    joined = lookup(
        with_month,
        _monthly_periods(with_month, history, key, valid_from_col),
        [key, "_month"],
        where=in_period,
    )
    return joined.select(*facts.columns, "_in_force.*")


def fits_broadcast(
    materialized_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast, based on its size as JSON."""
    (size_bytes,) = materialized_df.selectExpr(
        sum_or_zero("octet_length(to_json(struct(*)))")
    ).first()
    return size_bytes <= max_bytes


def broadcast_if_small(
    materialized_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame fits within ``max_bytes``; otherwise return it unchanged."""
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df, max_bytes)
        else materialized_df
    )
