"""Coerce feed strings to numbers and dates. Invalid or out-of-range values become null instead of raising.

Spark's casts accept values that are invalid in a feed (``1d``, ``NaN``, non-ASCII digits, a bare year), so each
cast is guarded by a regex. The most common format is tried first because its pattern is the cheapest.
"""

from pyspark.sql.types import DataType, DecimalType

from tillbook.functions.predicates import matches
from tillbook.model import DATE, INTEGER, MONEY, TEXT

_MANTISSA = r"\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)"
NUMBER_PATTERN = _MANTISSA + r"(?:[eE][+-]?\d++)?\s*+"
INTEGER_PATTERN = r"\s*+[+-]?\d++\s*+"

# Expanding an exponent of six or more digits would stall a task, so such numbers are never cast.
_CASTABLE_PATTERN = _MANTISSA + r"(?:[eE][+-]?0*\d{1,5})?\s*+"
_UNDERFLOW_PATTERN = _MANTISSA + r"[eE]-0*+\d{6,}+\s*+"
_ZERO_PATTERN = r"\s*+[+-]?(?:0++\.?+0*+|\.0++)(?:[eE][+-]?\d++)?\s*+"

# A 64-bit integer has at most 19 significant digits, which always fit this type without rounding.
_EXCESS_PRECISION_PATTERN = r"[^eE1-9]*+[1-9](?:\.?\d){18}[0.]*+[1-9](?s:.*)"
_HIGH_PRECISION_TYPE = "DECIMAL(38, 19)"

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def to_money(text: str, data_type: DecimalType = MONEY) -> str:
    """Parse a string as a decimal, rounding half away from zero to the scale of ``data_type``."""
    is_castable = matches(text, rf"\d++\.\d++|{_CASTABLE_PATTERN}")
    is_zero = matches(text, f"{_ZERO_PATTERN}|{_UNDERFLOW_PATTERN}")
    return f"""CASE
        WHEN {is_castable} THEN try_cast({text} AS {data_type.simpleString()})
        WHEN {is_zero} THEN CAST(0 AS {data_type.simpleString()})
    END"""


def to_integer(text: str) -> str:
    """Parse a string as an integer: ``3.0`` and ``1e2`` are accepted, while ``2.5`` becomes null."""
    number = f"try_cast({text} AS {_HIGH_PRECISION_TYPE})"
    return f"""CASE
        WHEN {matches(text, "[0-9]++")} THEN try_cast({text} AS BIGINT)
        WHEN {matches(text, _ZERO_PATTERN)} THEN 0
        WHEN NOT {matches(text, f"(?!{_EXCESS_PRECISION_PATTERN}){_CASTABLE_PATTERN}")} THEN NULL
        WHEN {number} % 1 = 0 AND {number} != 0 THEN try_cast({number} AS BIGINT)
    END"""


def to_iso_date(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd`` date without trimming whitespace. Invalid dates become null."""
    return f"if({matches(text, _ISO_DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def coerce(value: str, data_type: DataType) -> str:
    """Cast a value to string, then parse it as one of the supported feed data types."""
    text = f"string({value})"
    if isinstance(data_type, DecimalType):
        return to_money(text, data_type)
    if data_type == INTEGER:
        return to_integer(text)
    if data_type == DATE:
        return to_iso_date(text)
    if data_type == TEXT:
        return text
    raise TypeError(f"A feed column cannot have the type {data_type.simpleString()}.")
