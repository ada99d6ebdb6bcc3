"""Escape SQL identifiers and literals, and convert SQL expressions to columns."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Constant = str | int | float | Decimal | date | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case str():
            # Escape ${name}, because Spark applies variable substitution even inside string literals.
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
        case int():
            return str(value)
        case float():
            return f"double('{value}')"
        case Decimal():
            return f"{value:f}"
        case datetime():
            return f"TIMESTAMP '{value}'"
        case date():
            return f"DATE '{value}'"
    raise TypeError(f"A {type(value).__name__} cannot be written as a SQL constant.")


def named(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each SQL expression with its keyword."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
