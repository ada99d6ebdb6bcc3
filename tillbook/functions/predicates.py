"""Row-level and aggregate predicates with explicit null handling."""

from collections.abc import Iterable

from tillbook.functions.expressions import Constant, literal, quoted


def is_true(condition: str) -> str:
    """Check whether the condition is true, treating null as false."""
    return f"coalesce({condition}, false)"


def is_not_true(condition: str) -> str:
    """Check whether the condition is false or null."""
    return f"(NOT {is_true(condition)})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def is_in(value: str, allowed: Iterable[Constant]) -> str:
    """Check whether the value is in ``allowed``. Evaluates to null for null input."""
    return f"({value} IN ({', '.join(map(literal, allowed)) or 'NULL'}))"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. Unlike ``^...$``, this rejects a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regex. Evaluates to null for null input."""
    return f"({text} RLIKE {literal(anchor_pattern(pattern))})"


def any_null(columns: Iterable[str]) -> str:
    """Check whether any of the given columns is null in a row."""
    return any_of(f"{quoted(name)} IS NULL" for name in columns)


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for a row."""
    return f"({' + '.join(f'if({condition}, 1, 0)' for condition in conditions) or 0})"


def count_row_nulls(columns: Iterable[str]) -> str:
    """Count the nulls across the given columns of a row."""
    return count_true(f"{quoted(name)} IS NULL" for name in columns)


def has_multiple_values(value: str) -> str:
    """Check whether a group has more than one distinct non-null value.

    Comparing min and max needs constant aggregation state, whereas a distinct count would shuffle every value.
    """
    return is_true(f"min({value}) != max({value})")
