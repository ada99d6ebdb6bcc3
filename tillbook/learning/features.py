"""Prepare features for reproducible MLlib training. Features are SQL expressions."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from tillbook.functions.expressions import literal

_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4


def clipped_log1p(value: str) -> str:
    """Return a SQL expression for ``ln(1 + value)``, treating null and negative values as 0."""
    return f"log1p(greatest({value}, 0))"


def assemble_vector(features: Sequence[str]) -> Column:
    """Assemble the feature expressions into an MLlib vector column."""
    return array_to_vector(array(*(expr(f"double({feature})") for feature in features)))


def standardize_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return expressions that scale the features to zero mean and unit variance, dropping constant features."""
    stats = df.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in features)
    ).first()
    return [
        f"({feature} - {literal(mean)}) / {literal(stddev)}"
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
        if has_variance
    ]


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort by a unique key, so that partitioning and row order are deterministic.

    MLlib seeds its random number generator per partition, so this keeps a model independent of cluster size
    and of the input's storage layout.
    """
    return df.repartition(
        max(_MIN_PARTITIONS, ceil(row_count / _ROWS_PER_PARTITION)), key
    ).sortWithinPartitions(key)
