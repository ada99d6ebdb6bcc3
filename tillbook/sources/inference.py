"""Infer the schema of CSV and XML files from all of their records.

These functions take the records of a schemaless scan, where each record has a ``cells`` map.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode

from tillbook.errors import TooManyColumnsError
from tillbook.functions.coercion import INTEGER_PATTERN, NUMBER_PATTERN
from tillbook.functions.expressions import literal, named
from tillbook.functions.money import percent, sum_or_zero
from tillbook.functions.predicates import matches
from tillbook.operators.duplicates import count_rows_per_key

MAX_COLUMNS = 10_000

_NUMBER_PATTERN = r"[+-]?0*+(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?"
_PADDED_NUMBER_PATTERN = r"\s*+" + _NUMBER_PATTERN
_NEGATIVE_PATTERN = r"\A\s*+-"
_TRIMMED_TEXT = rf"nullif(regexp_extract(text, {literal(r'(?s)\S(?:.*\S)?')}, 0), '')"


def _narrowest_lossless_type() -> str:
    """Return a SQL aggregate for the narrowest type (bigint, decimal or string) that holds every ``value`` losslessly."""
    int_part, fraction, exponent = (
        f"regexp_extract(value, {literal(_NUMBER_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    shift = f"nvl(try_cast({exponent} AS DOUBLE), 0)"
    scale = f"greatest(max(length({fraction}) - {shift}), 0)"
    int_digits = f"greatest(max(length({int_part}) + {shift}), 1)"
    return f"""CASE
        WHEN count(value) = 0 OR NOT bool_and({matches("value", NUMBER_PATTERN)}) THEN 'string'
        WHEN count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
        WHEN {int_digits} + {scale} <= 38 THEN format_string('decimal(%.0f,%.0f)', {int_digits} + {scale}, {scale})
        ELSE 'string'
    END"""


def _inferred_type(value: str) -> str:
    """Return a SQL aggregate that classifies a column as ``integer``, ``number`` or ``text`` (also used if all null)."""
    return f"""CASE
        WHEN bool_and({matches(value, INTEGER_PATTERN)}) THEN 'integer'
        WHEN bool_and({matches(value, NUMBER_PATTERN)}) THEN 'number'
        ELSE 'text'
    END"""


def _normalize_number(number: str) -> str:
    """Return SQL for the canonical form of a numeric string of any length: sign, significant digits and exponent."""
    int_part, fraction, exponent = (
        f"regexp_extract({number}, {literal(_PADDED_NUMBER_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    right_trimmed = f"trim(TRAILING '0' FROM {int_part} || {fraction})"
    digits = f"trim(LEADING '0' FROM {right_trimmed})"
    shift = f"(length({int_part}) - length({right_trimmed}))"
    power = f"string(try_cast(nvl(nullif({exponent}, ''), '0') AS DECIMAL(37, 0)) + {shift})"
    sign = f"if({number} RLIKE {literal(_NEGATIVE_PATTERN)}, '-', '')"
    return f"if({digits} = '', '0', {sign} || {digits} || 'e' || coalesce({power}, {exponent} || '+' || {shift}))"


def _count_cell_values(records_df: DataFrame, blank_is_null: bool = True) -> DataFrame:
    """Count each (``colonne``, ``text``) pair as ``copies`` and add its trimmed ``value``, by default null if blank."""
    cells_df = records_df.select(explode("cells").alias("colonne", "text"))
    value = _TRIMMED_TEXT if blank_is_null else f"coalesce({_TRIMMED_TEXT}, text)"
    return count_rows_per_key(cells_df, ["colonne", "text"]).select(
        "*", *named(value=value)
    )


def infer_columns(records_df: DataFrame) -> DataFrame:
    """Infer the type of every column that appears in any record.

    Returns:
        ``colonne``; ``inferred_type``, which is ``integer`` or ``number`` if all values match that type and
        ``text`` otherwise; and ``nb_valeurs``, the number of non-blank values.
    """
    non_null_count = sum_or_zero("copies", where="value IS NOT NULL")
    return (
        _count_cell_values(records_df)
        .groupBy("colonne")
        .agg(*named(inferred_type=_inferred_type("value"), nb_valeurs=non_null_count))
    )


def profile_cells(records_df: DataFrame, declared: Sequence[str] = ()) -> DataFrame:
    """Profile each column: its lossless ``type``, record count, missing or blank count, and distinct count.

    Null counts as one distinct value, and ``declaree`` indicates whether the column is in ``declared``. The
    result has one row per column, so any number of columns is supported.
    """
    agg_exprs = named(
        type=_narrowest_lossless_type(),
        filled=sum_or_zero("copies", where="value IS NOT NULL"),
        values="count(DISTINCT value)",
    )
    stats_df = _count_cell_values(records_df).groupBy("colonne").agg(*agg_exprs)
    null_count = "(nb_lignes - filled)"
    return stats_df.withColumn("nb_lignes", records_df.agg(count("*")).scalar()).select(
        "colonne",
        col("colonne").isin(list(declared)).alias("declaree"),
        "type",
        "nb_lignes",
        *named(
            nb_valeurs_nulles=null_count,
            taux_valeurs_nulles_pct=percent(null_count, "nb_lignes"),
        ),
        *named(nb_valeurs_uniques=f"`values` + int({null_count} > 0)"),
    )


def audit_columns(readable_df: DataFrame) -> DataFrame:
    """Return the ``type``, record count, null count and distinct count of each column in any record or header.

    Unlike ``profile_cells``, this does not trim strings or treat blanks as null. Values in an ``integer`` or
    ``number`` column are compared numerically, without rounding. Null counts as one distinct value, and a column
    is null in records that do not contain it.

    Args:
        readable_df: The ``readable`` rows of a scan.
    """
    normalized_number = (
        f"if({matches('text', NUMBER_PATTERN)}, {_normalize_number('text')}, NULL)"
    )
    agg_exprs = named(
        type=_inferred_type("text"),
        filled=sum_or_zero("copies", where="text IS NOT NULL"),
        texts="count(text)",
        numbers=f"count(DISTINCT {normalized_number})",
    )
    stats_df = _count_cell_values(readable_df).groupBy("colonne").agg(*agg_exprs)
    null_count = "(nb_lignes - filled)"
    return stats_df.withColumn(
        "nb_lignes", readable_df.agg(count("record_no")).scalar()
    ).select(
        "colonne",
        "type",
        "nb_lignes",
        *named(
            nb_valeurs_nulles=null_count,
            taux_valeurs_nulles_pct=percent(null_count, "nb_lignes"),
        ),
        *named(
            nb_valeurs_uniques=f"if(type = 'text', texts, numbers) + int({null_count} > 0)"
        ),
    )


def table_shape(records_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return one row with the record count, the column count from ``audit_columns`` and the duplicate record count.

    Values are compared as in ``audit_columns``. Only a hash of each record is shuffled.
    """
    numeric_columns = (
        audit_df.filter("type != 'text'").agg(collect_list("colonne")).scalar()
    )
    value = f"if(array_contains(numeric, name), {_normalize_number('text')}, text)"
    normalized_cells = f"transform_values(map_filter(cells, (name, text) -> text IS NOT NULL), (name, text) -> {value})"
    digest = f"unhex(sha2(to_json(sort_array(map_entries({normalized_cells}))), 256))"
    agg_exprs = named(
        nb_lignes="count(*)", doublons_complets="count(*) - count(DISTINCT digest)"
    )
    shape_df = (
        records_df.withColumn("numeric", numeric_columns)
        .select(*named(digest=digest))
        .agg(*agg_exprs)
    )
    return shape_df.select(
        "nb_lignes",
        audit_df.agg(count("*")).scalar().alias("nb_colonnes"),
        "doublons_complets",
    )


def cast_to_inferred_types(
    records_df: DataFrame, max_columns: int = MAX_COLUMNS, blank_is_null: bool = True
) -> DataFrame:
    """Return ``file``, ``record_no`` and every inferred column, cast to a numeric type only where that is lossless.

    Args:
        blank_is_null: If True, blanks in a numeric column become null. If False, they make it a string column.

    Raises:
        TooManyColumnsError: If the records have more than ``max_columns`` distinct column names.
    """
    types_df = (
        _count_cell_values(records_df, blank_is_null)
        .groupBy("colonne")
        .agg(*named(type=_narrowest_lossless_type()))
    )
    column_types = types_df.orderBy("colonne").take(max_columns + 1)
    if len(column_types) > max_columns:
        raise TooManyColumnsError(
            f"The records have more than {max_columns} different columns; profile them instead."
        )
    columns = (
        col("cells")[name].try_cast(data_type).alias(name)
        for name, data_type in column_types
    )
    return records_df.select("file", "record_no", *columns)


def to_parquet_compatible_records(readable_df: DataFrame) -> DataFrame:
    """Apply ``cast_to_inferred_types`` to a scan's ``readable`` rows, keeping blanks and using Parquet-safe names.

    Spark column names are case-insensitive, so empty or duplicate names are suffixed with underscores until unique.
    """
    typed_df = cast_to_inferred_types(readable_df, blank_is_null=False)
    column_names = []
    seen_names = {""}
    for name in typed_df.columns:
        while name.lower() in seen_names:
            name += "_"
        seen_names.add(name.lower())
        column_names.append(name)
    return typed_df.toDF(*column_names).dropna(subset="record_no")
