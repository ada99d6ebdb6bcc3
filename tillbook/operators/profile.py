"""Data profiling: table dimensions, null counts, key uniqueness, value frequencies and distributions."""

from collections.abc import Iterable, Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc
from pyspark.sql.types import StructType

from tillbook.functions.coercion import coerce
from tillbook.functions.expressions import literal, named, quoted
from tillbook.functions.money import percent, sum_or_zero
from tillbook.functions.predicates import count_row_nulls
from tillbook.functions.sketches import (
    estimate_distinct_count,
    estimate_frequent_values,
)
from tillbook.model import TEXT
from tillbook.operators.duplicates import count_rows_per_key
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import row_numbers
from tillbook.operators.quantiles import bucketize, cut_points
from tillbook.operators.reshape import explode_records, union_by_name, union_with_label
from tillbook.session import materialize, create_literal_df


def _unpivot(df: DataFrame, columns: Iterable[str], *id_cols: str) -> DataFrame:
    """Unpivot to one row per cell, with the column name as ``colonne`` and the string value as ``valeur``."""
    cells = (
        {"colonne": literal(name), "valeur": f"string({quoted(name)})"}
        for name in columns
    )
    return df.select(*id_cols, explode_records(cells))


def _pad_missing_columns(counts: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a row of nulls for each ``colonne``, so that an empty table still produces a profile."""
    names = create_literal_df(
        counts.sparkSession, ([name] for name in columns), "colonne string"
    )
    return union_by_name([counts, names], fill_missing=True)


def dimensions(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.selectExpr(
        "count(*) AS nombre_lignes", f"{len(df.columns)} AS nombre_colonnes"
    )


def count_defects(df: DataFrame) -> DataFrame:
    """Count rows, columns, null cells, redundant exact duplicates and distinct values of the first column.

    Only the first column is shuffled, and full rows are compared only where it has duplicates.
    """
    key = df.columns[0]
    key_counts = count_rows_per_key(
        df, [key], nulls=f"sum({count_row_nulls(df.columns)})"
    )
    # Aggregate all unique keys into one row, so only duplicate keys are materialized individually.
    group_cols = named(
        repeats="copies > 1", repeated_key=f"if(copies > 1, {quoted(key)}, NULL)"
    )
    aggs = named(total="sum(copies)", nulls="sum(nulls)", keys=f"count({quoted(key)})")
    summary = materialize(key_counts.groupBy(*group_cols).agg(*aggs))
    duplicate_key_rows = lookup(
        df,
        summary.filter("repeats").select("repeated_key").toDF(key),
        key,
        "left_semi",
        match_null=True,
    )
    duplicate_counts = count_rows_per_key(duplicate_key_rows, df.columns).selectExpr(
        "copies - 1 AS surplus"
    )
    metrics = named(
        nombre_lignes=sum_or_zero("total"),
        nombre_colonnes=literal(len(df.columns)),
        valeurs_manquantes=sum_or_zero("nulls"),
        doublons_complets=sum_or_zero("surplus"),
        cles_distinctes=sum_or_zero("keys"),
    )
    return union_by_name([summary, duplicate_counts], fill_missing=True).agg(*metrics)


def null_counts(df: DataFrame) -> DataFrame:
    """Return the null count for each column that contains nulls."""
    counts = df.agg(
        *named(**{name: f"count(*) - count({quoted(name)})" for name in df.columns})
    )
    return counts.unpivot([], None, "colonne", "valeurs_manquantes").filter(
        "valeurs_manquantes > 0"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count, null rate and exact distinct count (including null)."""
    value_counts = count_rows_per_key(_unpivot(df, df.columns), ["colonne", "valeur"])
    row_count = sum_or_zero("copies")
    null_count = sum_or_zero("copies", where="valeur IS NULL")
    metrics = named(
        type=f"map({', '.join(literal(part) for name_and_type in df.dtypes for part in name_and_type)})[colonne]",
        nb_lignes=row_count,
        nb_valeurs_nulles=null_count,
        taux_valeurs_nulles_pct=percent(null_count, row_count),
        nb_valeurs_uniques="count(copies)",
    )
    return (
        _pad_missing_columns(value_counts, df.columns).groupBy("colonne").agg(*metrics)
    )


def estimated_column_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact row and null counts and its approximate non-null distinct count.

    The estimate is accurate to about 1%. No column values are shuffled.
    """
    metrics = {
        name: f"struct(count({quoted(name)}) AS filled, {estimate_distinct_count(quoted(name))} AS estimate)"
        for name in df.columns
    }
    column_stats = df.agg(*named(nb_lignes="count(*)", **metrics)).unpivot(
        "nb_lignes", None, "colonne", "figures"
    )
    return column_stats.select(
        "colonne",
        "nb_lignes",
        *named(
            nb_valeurs_nulles="nb_lignes - figures.filled",
            nb_distinctes_estime="figures.estimate",
        ),
    )


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Report whether a column is a valid primary key, with its distinct, null, duplicate and redundant row counts."""
    null_count = sum_or_zero("copies", where=f"{quoted(key)} IS NULL")
    duplicate_count = sum_or_zero("copies", where="copies > 1")
    metrics = named(
        colonne=literal(key),
        nombre_lignes=sum_or_zero("copies"),
        cles_distinctes=f"count({quoted(key)})",
        valeurs_manquantes=null_count,
        doublons=duplicate_count,
        copies_en_trop=sum_or_zero("copies - 1"),
        valide=f"{null_count} = 0 AND {duplicate_count} = 0",
    )
    return count_rows_per_key(df, [key]).agg(*metrics)


def rank_values_by_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's value counts, including null, ranked by descending frequency."""
    counts = count_rows_per_key(_unpivot(df, columns), ["colonne", "valeur"])
    ranked = row_numbers(
        counts, [desc("copies"), asc_nulls_last("valeur")], by=["colonne"]
    )
    return ranked.selectExpr(
        "colonne", "int(rang) AS rang", "valeur", "copies AS nombre"
    )


def dominant_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find non-null values in at least a ``min_support`` fraction of rows, using a frequent-items sketch per column.

    The estimation error is well under 10% of ``min_support``, so a cutoff at 75% of it gives no false negatives
    and excludes every value whose true frequency is below half of it.
    """
    sketches = {
        name: estimate_frequent_values(f"string({quoted(name)})", ceil(2 / min_support))
        for name in columns
    }
    return (
        df.agg(*named(nombre_lignes="count(*)", **sketches))
        .unpivot("nombre_lignes", None, "colonne", "top")
        .selectExpr(
            "colonne", "inline(top) AS (valeur, nombre_estime)", "nombre_lignes"
        )
        .filter(
            f"valeur IS NOT NULL AND nombre_estime >= nombre_lignes * {literal(min_support * 0.75)}"
        )
    )


def profile_cast_failures(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Count missing, unparseable and valid values per numeric or date column, with the most frequent failing value."""
    target_types = {
        field.name: field.dataType for field in schema if field.dataType != TEXT
    }
    cast_results = (
        {
            "colonne": literal(name),
            "absent": f"{quoted(name)} IS NULL",
            "lost": f"if({coerce(quoted(name), data_type)} IS NULL, {quoted(name)}, NULL)",
        }
        for name, data_type in target_types.items()
    )
    counts = count_rows_per_key(
        raw_df.select(explode_records(cast_results)), ["colonne", "absent", "lost"]
    )
    metrics = named(
        nb_lignes=sum_or_zero("copies"),
        nb_absentes=sum_or_zero("copies", where="absent"),
        nb_illisibles=sum_or_zero("copies", where="lost IS NOT NULL"),
        nb_valides=sum_or_zero("copies", where="NOT absent AND lost IS NULL"),
        exemple="min_by(lost, struct(-copies, lost)) FILTER (WHERE lost IS NOT NULL)",
    )
    return _pad_missing_columns(counts, target_types).groupBy("colonne").agg(*metrics)


def distinct_per_group(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Summarise each column's cardinality (distinct non-null values) per non-null key.

    Returns the number of ``groups``, mean, sample standard deviation, min, max, exact quartiles, and the number of
    groups with multiple values (``several``). Quartiles come from a histogram of the cardinalities. These sum to at
    most the row count, so ``n`` rows produce no more than about ``sqrt(2 * n)`` histogram bins.
    """
    cardinalities = (
        _unpivot(df.dropna(subset=key), columns, key)
        .distinct()
        .groupBy("colonne", key)
        .agg(*named(size="count(valeur)"))
    )
    n = sum_or_zero("copies")
    total = "CAST(sum(size * copies) AS DECIMAL(38, 0))"
    variance_numerator = (
        f"{n} * sum(CAST(size AS DECIMAL(38, 0)) * size * copies) - {total} * {total}"
    )
    quartiles = "percentile(size, array(0.25, 0.5, 0.75), copies)"
    metrics = named(
        groups=n,
        moyenne=f"try_divide(double({total}), {n})",
        ecart_type=f"sqrt(try_divide(double({variance_numerator}), double({n}) * ({n} - 1)))",
        minimum="min(size)",
        q1=f"{quartiles}[0]",
        mediane=f"{quartiles}[1]",
        q3=f"{quartiles}[2]",
        maximum="max(size)",
        several=sum_or_zero("copies", where="size > 1"),
    )
    return (
        _pad_missing_columns(
            count_rows_per_key(cardinalities, ["colonne", "size"]), columns
        )
        .groupBy("colonne")
        .agg(*metrics)
    )


def distribution_shift(
    published: DataFrame,
    received: DataFrame,
    measures: Mapping[str, str],
    num_buckets: int = 10,
) -> DataFrame:
    """Compare the distributions of two tables using quantile buckets computed from ``published``.

    Returns each table's row count and proportion per measure and bucket (``tranche``). Nulls go in bucket 0.
    """
    boundaries = cut_points(published, measures, num_buckets)
    sides = {
        "published": published.select(*named(**measures)),
        "received": received.select(*named(**measures)),
    }
    buckets = (
        {"colonne": literal(name), "tranche": bucketize(quoted(name), boundaries[name])}
        for name in measures
    )
    proportions = named(
        part_publiee="try_divide(lignes_publiees, sum(lignes_publiees) OVER (PARTITION BY colonne))",
        part_recue="try_divide(lignes_recues, sum(lignes_recues) OVER (PARTITION BY colonne))",
    )
    return (
        union_with_label(sides, "_side")
        .select("_side", explode_records(buckets))
        .groupBy("colonne", "tranche")
        .agg(
            *named(
                lignes_publiees="count_if(_side = 'published')",
                lignes_recues="count_if(_side = 'received')",
            )
        )
        .select("*", *proportions)
    )
