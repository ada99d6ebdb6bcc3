"""Compute exact quantiles from value counts, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import Constant, literal, quoted
from tillbook.functions.predicates import count_true
from tillbook.operators.duplicates import count_rows_per_key
from tillbook.operators.ordering import magnitude_band, running_totals
from tillbook.operators.reshape import explode_records


def cumulative_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative counts per group and distinct non-null value, for use with ``lower_quantile``.

    ``copies`` is the value's row count, ``reached`` the cumulative count in ascending order,
    and ``reached_total`` the size of the group.
    """
    counts = count_rows_per_key(df.dropna(subset=value_col), [*by, value_col])
    return running_totals(
        counts,
        [value_col],
        {"reached": "copies"},
        by,
        magnitude_band(quoted(value_col)),
    )


def lower_quantile(value: str, k: int, num_buckets: int) -> str:
    """Return a SQL aggregate for the value at 1-based rank ``ceil(n * k / num_buckets)`` among ``n`` rows."""
    return f"min(if(reached * {num_buckets} >= reached_total * {k}, {value}, NULL))"


def cut_points(
    df: DataFrame, measures: Mapping[str, str], num_buckets: int
) -> dict[str, list]:
    """Return the ``num_buckets - 1`` quantile boundaries of each measure, or an empty list if it has no values.

    The measures are SQL expressions with a common type.
    """
    values = df.select(
        explode_records(
            {"measure": literal(name), "value": expr} for name, expr in measures.items()
        )
    )
    quantiles = ", ".join(
        lower_quantile("value", k, num_buckets) for k in range(1, num_buckets)
    )
    boundaries = (
        cumulative_counts(values, "value", ["measure"])
        .groupBy("measure")
        .agg(F.expr(f"array({quantiles})"))
    )
    return {name: [] for name in measures} | dict(boundaries.collect())


def bucketize(value: str, boundaries: Sequence[Constant]) -> str:
    """Return SQL for the bucket index: 1 plus the number of boundaries strictly below the value, or 0 for null.

    Equal values always fall in the same bucket.
    """
    return count_true(
        [
            f"{value} IS NOT NULL",
            *(f"{value} > {literal(boundary)}" for boundary in boundaries),
        ]
    )
