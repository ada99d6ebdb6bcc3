"""Union DataFrames and unpivot columns into rows."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import literal, named, quoted
from tillbook.functions.predicates import any_of


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. Missing columns are null if ``fill_missing``, otherwise an error."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column with each row's source name."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS {quoted(label_col)}", "*")
        for name, df in dfs.items()
    )


def for_each_table(
    tables: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    label_col: str = "table_name",
) -> DataFrame:
    """Apply ``transform`` to each table and union the results, with the table name as the first column."""
    return union_with_label(
        {name: transform(table) for name, table in tables.items()}, label_col
    )


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Return a generator column that emits one row per record. Each record maps column names to SQL expressions."""
    rows = (
        ", ".join(f"{expr} AS {quoted(name)}" for name, expr in record.items())
        for record in records
    )
    return F.expr(f"inline(array({', '.join(f'struct({row})' for row in rows)}))")


def filter_flagged(df: DataFrame, **flags: str) -> DataFrame:
    """Add a column for each flag and keep the rows where at least one is true."""
    return df.select("*", *named(**flags)).filter(any_of(map(quoted, flags)))
