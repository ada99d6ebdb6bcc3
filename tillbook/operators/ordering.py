"""Rankings and running totals that avoid moving a whole table or group into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, spark_partition_id

from tillbook.operators.joins import lookup
from tillbook.operators.reshape import union_with_label
from tillbook.session import materialize

SortKeys = Sequence[Column | str]

_BAND = "_band"


def top_k(df: DataFrame, k: int, order_by: SortKeys, rank: str = "rang") -> DataFrame:
    """Return the first ``k`` rows in the given order, ranked from 1.

    Each task emits only its local top ``k``, and the ranking window processes at most ``k`` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, k: int, by: Sequence[str], order_by: SortKeys, rank: str = "rang"
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def head_and_tail(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return the first and last ``n`` rows, labelled by ``side`` and ranked in ascending order as ``rang``."""
    sides = {
        "head": top_k(df, n, [order_by]),
        "tail": top_k(df.orderBy(desc(order_by)).limit(n), n, [order_by]),
    }
    return union_with_label(sides, "side").select("side", "rang", *df.columns)


def magnitude_band(value: str) -> str:
    """Return SQL for a logarithmic band number that is non-decreasing in ``value``. Each band is about 1% wide.

    A few thousand bands cover every 64-bit value, so they can partition a table of distinct values
    without sampling the data.
    """
    return f"floor(signum({value}) * ln(1 + abs(double({value}))) * 100)"


def running_totals(
    df: DataFrame,
    order_by: SortKeys,
    sums: Mapping[str, str],
    by: Sequence[str] = (),
    band: str | None = None,
) -> DataFrame:
    """Add an inclusive running total and a group total for each SQL expression in ``sums``.

    The new columns are called ``name`` and ``name_total``. Rows are split into bands along the sort order. Each
    band is summed independently, so the group-wide window processes only one subtotal per band.

    Args:
        by: Grouping columns. Totals restart for each group.
        band: A SQL expression that is non-decreasing in the sort order. If omitted, Spark samples range partition
            bounds, and the banded rows are materialized so that both passes see the same bounds.
    """
    if band is None:
        banded = materialize(
            df.repartitionByRange(*by, *order_by).withColumn(
                _BAND, spark_partition_id()
            )
        )
    else:
        banded = df.withColumn(_BAND, expr(band))
    keys = [*by, _BAND]
    totals = {name: expr(f"sum({value})") for name, value in sums.items()}

    group_window = Window.partitionBy(*by).orderBy(_BAND)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = banded.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    band_offsets = subtotals.select(
        *keys,
        *(F.sum(name).over(preceding_window).alias(f"_before_{name}") for name in sums),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sums),
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = banded.withColumns(
        {name: total.over(running_window) for name, total in totals.items()}
    )
    return (
        lookup(local_totals, band_offsets, keys, "inner", match_null=True)
        .withColumns(
            {
                name: expr(f"coalesce({name}, 0) + coalesce(_before_{name}, 0)")
                for name in sums
            }
        )
        .drop(_BAND, *(f"_before_{name}" for name in sums))
    )


def row_numbers(
    df: DataFrame, order_by: SortKeys, by: Sequence[str] = (), rank: str = "rang"
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each group, even one too large for a single partition."""
    return running_totals(df, order_by, {rank: "1"}, by).drop(f"{rank}_total")


def sorted_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Sort in ascending order, nulls last. End ``columns`` with a tiebreaker to avoid skew from frequent values."""
    return df.orderBy(*(asc_nulls_last(name) for name in columns))
