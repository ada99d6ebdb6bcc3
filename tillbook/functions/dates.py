"""Date formatting expressions."""


def month_of(date_expr: str) -> str:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return f"date_format({date_expr}, 'yyyy-MM')"
