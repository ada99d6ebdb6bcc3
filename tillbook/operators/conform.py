"""Cast string columns to the types of a declared schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.errors import MissingColumnsError
from tillbook.functions.coercion import coerce
from tillbook.functions.expressions import quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise MissingColumnsError listing every required column that is missing from ``df``, if any."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}.")


def conform(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Select the schema's columns by name and cast them; unparseable values become null.

    The columns in ``keep`` come first, unchanged. All others are dropped.
    """
    require_columns(df, [*keep, *schema.fieldNames()])
    cast_exprs = (
        f"{coerce(quoted(field.name), field.dataType)} AS {quoted(field.name)}"
        for field in schema
    )
    return df.selectExpr(*map(quoted, keep), *cast_exprs)
