"""Suggest data quality checks by profiling trusted tables, to extend a hand-written suite.

The first pass profiles every column to generate candidate checks. A second pass evaluates each
candidate, so every suggestion comes with its exact violation count.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, permutations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import NumericType, StructField

from tillbook.functions.expressions import literal, quoted
from tillbook.functions.money import LENIENT_TOLERANCE
from tillbook.functions.predicates import has_multiple_values
from tillbook.functions.sketches import (
    estimate_distinct_count,
    estimate_frequent_values,
)
from tillbook.model import TEXT, Tables
from tillbook.quality.check_files import build_rule
from tillbook.quality.evaluation import count_anomalies
from tillbook.quality.rules import Rule
from tillbook.quality.suite import BLOCKING, WARNING, Check
from tillbook.session import run_concurrently_by_key, create_literal_df

_ID_PATTERN = r"\A([A-Za-z]{1,8})(\d++)\z"
# Minimum fraction of rows for a category to be allowed, and the fraction that a range excludes from each tail.
_RARE_VALUE_THRESHOLD = 0.01
_TAIL_QUANTILE = 0.005
# Upper bound on the number of non-rare values in a column.
_MAX_CATEGORIES = round(1 / _RARE_VALUE_THRESHOLD)

_SUGGESTION_SCHEMA = (
    "table_name string, colonne string, genre string, regle string, "
    "nombre_lignes bigint, violations bigint, criticite string, definition string"
)


@dataclass(frozen=True)
class Suggestion:
    """A candidate check, with the number of rows evaluated and the number of violations.

    Attributes:
        definition: The rule definition in check file format.
    """

    table: str
    column: str
    topic: str
    statement: str
    definition: Mapping[str, object]
    rows: int
    violations: int = 0

    @property
    def rule(self) -> Rule:
        return build_rule(**self.definition)

    @property
    def severity(self) -> str:
        """``WARNING`` for inferred ranges and rules with violations, otherwise ``BLOCKING``."""
        return WARNING if self.violations or self.topic == "range" else BLOCKING

    def _wording(self) -> dict[str, str]:
        label = f"{self.table}.{self.column}: {self.topic}"
        return {
            "label": label,
            "category": "Suggestion",
            "comment": self.statement,
            "severity": self.severity,
        }

    def as_check(self) -> Check:
        """Convert the suggestion to a check for ``run_suite``."""
        return Check(**self._wording(), rule=self.rule)

    def as_json(self) -> str:
        """Serialize the suggestion as a JSON entry for a check file."""
        return json.dumps(
            self._wording() | {"rule": self.definition},
            default=float,
            ensure_ascii=False,
        )


@dataclass(frozen=True)
class _ColumnProfile:
    """Column statistics of bounded size.

    Text columns have frequent values (``codes``) and ID ``prefixes``. Numeric columns have ``bounds``.
    """

    table: str
    name: str
    rows: int
    distinct: int
    codes: Sequence[Row] = ()
    prefixes: Sequence[Row] = ()
    fewest_digits: int | None = None
    bounds: Sequence | None = None

    @property
    def looks_unique(self) -> bool:
        return bool(self.prefixes) and self.distinct >= 0.95 * self.rows

    @property
    def looks_coded(self) -> bool:
        return bool(self.codes) and self.distinct <= min(_MAX_CATEGORIES, self.rows / 5)

    def suggest(
        self, topic: str, statement: str, kind: str, **rule_kwargs
    ) -> Suggestion:
        definition = {"kind": kind, "table": self.table, **rule_kwargs}
        return Suggestion(
            self.table,
            self.name,
            topic,
            f"{self.name} {statement}",
            definition,
            self.rows,
        )


def _build_profile_expr(field: StructField) -> str:
    """Build an aggregate expression that returns the ``_ColumnProfile`` statistics as a struct."""
    column = quoted(field.name)
    aggs = {"rows": "count(*)", "distinct": estimate_distinct_count(column)}
    if field.dataType == TEXT:
        prefix, digits = (
            f"regexp_extract({column}, {literal(_ID_PATTERN)}, {group})"
            for group in (1, 2)
        )
        aggs["codes"] = estimate_frequent_values(column, _MAX_CATEGORIES)
        aggs["prefixes"] = estimate_frequent_values(prefix, 1)
        aggs["fewest_digits"] = f"min(nullif(length({digits}), 0))"
    elif isinstance(field.dataType, NumericType):
        aggs["bounds"] = (
            f"percentile_approx({column}, array({_TAIL_QUANTILE}, {1 - _TAIL_QUANTILE}))"
        )
    return f"struct({', '.join(f'{expr} AS {quoted(name)}' for name, expr in aggs.items())})"


def _profile_table(table_name: str, df: DataFrame) -> list[_ColumnProfile]:
    column_stats = zip(
        df.columns,
        df.selectExpr(*map(_build_profile_expr, df.schema)).first(),
        strict=True,
    )
    return [
        _ColumnProfile(table_name, column, **stats.asDict())
        for column, stats in column_stats
        if stats.rows
    ]


def _suggest_value_checks(profile: _ColumnProfile) -> Iterator[Suggestion]:
    name = profile.name
    yield profile.suggest("not_null", "is never null", "missing_cells", columns=[name])
    if profile.bounds:
        low, high = profile.bounds
        yield profile.suggest(
            "range",
            f"lies between {low} and {high}",
            "within_range",
            column=name,
            low=low,
            high=high,
        )
    if profile.looks_unique:
        yield profile.suggest("key", "is unique", "primary_key", key=name)
    if profile.looks_coded:
        categories = sorted(
            value
            for value, count in profile.codes
            if value is not None and count >= _RARE_VALUE_THRESHOLD * profile.rows
        )
        yield profile.suggest(
            "domain",
            f"is one of {', '.join(categories)}",
            "allowed_values",
            column=name,
            values=categories,
        )
    if profile.prefixes and profile.prefixes[0].item:
        pattern = rf"{profile.prefixes[0].item}\d{{{profile.fewest_digits},}}"
        yield profile.suggest(
            "format",
            f"matches {pattern}",
            "follows_pattern",
            column=name,
            pattern=pattern,
        )


def _suggest_dependency_checks(
    profiles: Sequence[_ColumnProfile],
) -> Iterator[Suggestion]:
    categorical_profiles = [
        profile for profile in profiles if profile.looks_coded and profile.distinct > 1
    ]
    for source, target in permutations(categorical_profiles, 2):
        statement = f"is determined by {source.name}"
        violation_count_expr = (
            f"if({has_multiple_values(quoted(target.name))}, count(*), 0)"
        )
        yield target.suggest(
            "dependency",
            statement,
            "per_key",
            key=source.name,
            anomalies=violation_count_expr,
        )


def _suggest_arithmetic_checks(
    profiles: Sequence[_ColumnProfile],
) -> Iterator[Suggestion]:
    numeric_profiles = [profile for profile in profiles if profile.bounds]
    for target in numeric_profiles:
        for left, right in combinations(
            [profile.name for profile in numeric_profiles if profile is not target], 2
        ):
            is_mismatch = LENIENT_TOLERANCE.rejects(
                quoted(target.name), f"try_multiply({quoted(left)}, {quoted(right)})"
            )
            yield target.suggest(
                "arithmetic",
                f"is {left} times {right}",
                "rows_where",
                condition=is_mismatch,
            )


def _suggest_foreign_key_checks(
    profiles: Sequence[_ColumnProfile],
) -> Iterator[Suggestion]:
    for child, parent in permutations(profiles, 2):
        if child.name == parent.name and parent.looks_unique:
            statement = f"exists in {parent.table}"
            yield child.suggest(
                "foreign_key",
                statement,
                "foreign_key",
                key=child.name,
                parent=parent.table,
            )


def suggest_checks(
    spark: SparkSession, tables: Tables, tolerated_share: float = 0.03
) -> list[Suggestion]:
    """Suggest domain, range, ID format, key and dependency checks with a violation rate up to ``tolerated_share``."""
    candidates, all_profiles = [], []
    for profiles in run_concurrently_by_key(
        spark, lambda name: _profile_table(name, tables[name]), tables
    ).values():
        for profile in profiles:
            candidates += _suggest_value_checks(profile)
        candidates += _suggest_dependency_checks(profiles)
        candidates += _suggest_arithmetic_checks(profiles)
        all_profiles += profiles
    candidates += _suggest_foreign_key_checks(all_profiles)

    violation_counts = count_anomalies(
        tables, (candidate.rule for candidate in candidates)
    )
    evaluated = (
        replace(candidate, violations=violation_counts[candidate.rule])
        for candidate in candidates
    )
    return [
        suggestion
        for suggestion in evaluated
        if suggestion.violations <= tolerated_share * suggestion.rows
    ]


def build_suggestion_table(
    spark: SparkSession, suggestions: Sequence[Suggestion]
) -> DataFrame:
    """Build a DataFrame of suggestions for manual review, each with its check file entry."""
    rows = (
        (
            s.table,
            s.column,
            s.topic,
            s.statement,
            s.rows,
            s.violations,
            s.severity,
            s.as_json(),
        )
        for s in suggestions
    )
    return create_literal_df(spark, rows, _SUGGESTION_SCHEMA)
