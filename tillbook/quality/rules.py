"""Data quality rules over named tables. Each rule defines both an anomaly count and the violating rows.

A rule is plain data: it can be built without a SparkSession, compared and printed. ``tillbook.quality.evaluation``
evaluates multiple rules at once.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from tillbook.functions.expressions import Constant, literal, quoted
from tillbook.functions.money import STRICT_TOLERANCE, Tolerance
from tillbook.functions.predicates import (
    is_not_true,
    matches,
    count_row_nulls,
    is_in,
    has_multiple_values,
)
from tillbook.operators.comparisons import RangeTest
from tillbook.quality.scopes import GroupScope, PairScope, Rows, Scope, UnknownKeyScope

# Aggregate expression: the group's row count if it has duplicates, otherwise 0.
DUPLICATE_ROW_COUNT = "if(count(*) > 1, count(*), 0)"


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``anomalies`` is SQL evaluated per unit of the scope: a count, or a predicate counted as 1 if true."""

    scope: Scope
    anomalies: str


def rows_where(table: str, condition: str) -> Rule:
    """Flag rows where the SQL condition is true. Rows where it evaluates to null pass."""
    return Rule(Rows(table), condition)


def missing_cells(table: str, columns: Sequence[str]) -> Rule:
    """Count null values in the given columns. A row can contribute more than one."""
    return Rule(Rows(table), count_row_nulls(columns))


def allowed_values(table: str, column: str, values: Iterable[Constant]) -> Rule:
    """Flag rows whose value is null or not in ``values``."""
    return rows_where(table, is_not_true(is_in(quoted(column), values)))


def within_range(table: str, column: str, low: Constant, high: Constant) -> Rule:
    """Flag rows whose value is null or outside the inclusive range."""
    return rows_where(
        table,
        is_not_true(f"{quoted(column)} BETWEEN {literal(low)} AND {literal(high)}"),
    )


def follows_pattern(table: str, column: str, pattern: str) -> Rule:
    """Flag rows whose value is null or does not fully match the regular expression."""
    return rows_where(table, is_not_true(matches(quoted(column), pattern)))


def surplus_copies(table: str, columns: Sequence[str]) -> Rule:
    """Count duplicate rows on ``columns``, excluding the first occurrence. Nulls compare equal."""
    return Rule(GroupScope(table, tuple(columns)), "count(*) - 1")


def all_copies(table: str, columns: Sequence[str]) -> Rule:
    """Count duplicate rows on ``columns``, including the first occurrence."""
    return Rule(GroupScope(table, tuple(columns)), DUPLICATE_ROW_COUNT)


def repeated_groups(table: str, columns: Sequence[str]) -> Rule:
    """Count distinct value combinations that occur more than once."""
    return Rule(GroupScope(table, tuple(columns)), "count(*) > 1")


def primary_key(table: str, key: str) -> Rule:
    """Count duplicate keys beyond the first occurrence, plus null keys. Repeated nulls count as both."""
    return Rule(
        GroupScope(table, (key,)), f"count(*) - 1 + count_if({quoted(key)} IS NULL)"
    )


def per_key(table: str, key: str, anomalies: str) -> Rule:
    """Evaluate a SQL aggregate (a count or a predicate) over the rows of each non-null key."""
    return Rule(
        GroupScope(table, (key,)), f"if({quoted(key)} IS NULL, NULL, {anomalies})"
    )


def single_value(table: str, key: str, column: str) -> Rule:
    """Flag non-null keys with more than one distinct non-null value in ``column``."""
    return per_key(table, key, has_multiple_values(quoted(column)))


def foreign_key(
    table: str,
    key: str,
    parent: str,
    parent_key: str | None = None,
    *,
    nullable: bool = False,
) -> Rule:
    """Flag rows whose key is missing from the parent. Null keys fail unless ``nullable`` is set or the parent has one."""
    scope = UnknownKeyScope(table, key, parent, parent_key or key)
    return Rule(
        scope, f"if({quoted(key)} IS NULL, 0, copies)" if nullable else "copies"
    )


def unknown_values(table: str, key: str, parent: str) -> Rule:
    """Count distinct keys missing from the parent, treating null as a regular key value."""
    return Rule(UnknownKeyScope(table, key, parent, key), "1")


def close_to(
    table: str,
    column: str,
    other: str,
    other_column: str,
    key: str,
    tolerance: Tolerance = STRICT_TOLERANCE,
) -> Rule:
    """Flag row pairs joined on ``key`` whose amounts are null or differ beyond the tolerance."""
    range_test = RangeTest.of_amounts(quoted(column), quoted(other_column), tolerance)
    return Rule(PairScope(table, other, key, range_test), "pairs - `within`")


def not_before(
    table: str, column: str, other: str, other_column: str, key: str
) -> Rule:
    """Flag row pairs joined on ``key`` where the date in ``column`` is earlier than ``other_column``."""
    return Rule(
        PairScope(
            table, other, key, RangeTest.of_dates(quoted(column), quoted(other_column))
        ),
        "below",
    )
