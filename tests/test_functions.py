"""Tests for SQL type coercion, literals, tolerances and rounding, checked against exact arithmetic."""

import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import BooleanType, DecimalType

from tillbook.errors import MissingColumnsError
from tillbook.functions.coercion import coerce, to_iso_date, to_integer, to_money
from tillbook.functions.expressions import literal, named, quoted
from tillbook.functions.money import (
    LENIENT_TOLERANCE,
    STRICT_TOLERANCE,
    Tolerance,
    percent,
    rounded_ratio,
)
from tillbook.functions.predicates import any_of, count_true, is_not_true, is_in
from tillbook.model import CLIENT_FEED
from tillbook.preparation.normalize import conform_feed
from tillbook.session import create_literal_df

NUMBER_CASES = {
    "3": (3, "3.00"),
    "3.0": (3, "3.00"),
    " 4\t\n": (4, "4.00"),
    "+5.": (5, "5.00"),
    "1e2": (100, "100.00"),
    "250E-1": (25, "25.00"),
    "2.5": (None, "2.50"),
    ".005": (None, "0.01"),
    "-1.005": (None, "-1.01"),
    "0.00499999999999999999999999999999999999999999": (None, "0.00"),
    "1.000000000000000000000000000000000000000001": (None, "1.00"),
    "7." + "0" * 60: (7, "7.00"),
    "0" * 60 + "7": (7, "7.00"),
    "9223372036854775807": (2**63 - 1, None),
    "-9223372036854775808.0": (-(2**63), None),
    "9223372036854775808": (None, None),
    "9999999999999999.994": (None, "9999999999999999.99"),
    "9999999999999999.995": (None, None),
    "0e99999999999": (0, "0.00"),
    "1e-400": (None, "0.00"),
    "1e-99999999999": (None, "0.00"),
    "1e99999999999": (None, None),
    **dict.fromkeys(
        [
            None,
            "",
            ".",
            "-",
            "1e",
            "1,5",
            "1d",
            "NaN",
            "inf",
            "0x10",
            "1 2",
            "٣",
            "\xa01",
            "\x001",
            "5 €",
        ],
        (None, None),
    ),
}


def _round_half_up(value: Fraction) -> Decimal:
    return Decimal(
        floor(abs(value) * 100 + Fraction(1, 2)) * (-1 if value < 0 else 1)
    ).scaleb(-2)


def _typed(spark, raw_values):
    raw_values = create_literal_df(
        spark, ([text] for text in raw_values), "text string"
    )
    rows = raw_values.selectExpr("text", to_integer("text"), to_money("text")).collect()
    return {text: (integer, money) for text, integer, money in rows}


def _evaluate(spark, *expressions) -> tuple:
    return tuple(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip_through_sql(spark):
    strings = [
        "",
        "it's",
        'a "b"',
        "\\",
        "\\'",
        r"\d\u0041",
        "l1\nl2",
        "${env:HOME}",
        "100%_",
        "é😀",
        "-- /*",
    ]
    values = [
        *strings,
        None,
        True,
        -7,
        2**63 - 1,
        0.1,
        -1e-300,
        float("inf"),
        Decimal("1E-8"),
        date(1500, 2, 28),
    ]
    assert _evaluate(spark, *map(literal, values)) == tuple(values)
    assert _evaluate(spark, f"string({literal(datetime(2026, 1, 2, 3, 4))})") == (
        "2026-01-02 03:04:00",
    )
    with pytest.raises(TypeError):
        literal([1])


def test_special_characters_in_column_names_are_escaped(spark):
    name = "a `b`.c"
    assert spark.range(1).select(*named(**{name: "1 + 1"})).selectExpr(
        quoted(name)
    ).first().asDict() == {name: 2}


def test_predicates_are_false_for_empty_lists(spark):
    assert _evaluate(
        spark, any_of([]), count_true([]), is_not_true(is_in("'a'", []))
    ) == (False, 0, True)


def test_numeric_coercion_edge_cases(spark):
    assert _typed(spark, NUMBER_CASES) == {
        text: (integer, money and Decimal(money))
        for text, (integer, money) in NUMBER_CASES.items()
    }


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("0001599..e+- ", max_size=7) | st.decimals(allow_nan=False).map(str),
        min_size=100,
        max_size=200,
    )
)
def test_numeric_coercion_matches_exact_arithmetic(spark, raw_values):
    for text, (integer, money) in _typed(spark, raw_values).items():
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            assert (integer, money) == (None, None), text
            continue
        value = Fraction(Decimal(text))
        assert integer == (
            value if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        ), text
        assert money == (
            _round_half_up(value) if abs(value) < 10**16 - Fraction(1, 200) else None
        ), text


def test_date_parsing_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        None,
        "",
        "2026-02-30",
        "2026-1-5",
        "2026",
        "05/01/2026",
        "2026-01-05 junk",
        " 2026-01-05",
        "2026-01-05\n",
        "0000-01-01",
    ]
    df = create_literal_df(spark, ([text] for text in valid + invalid), "text string")
    expected = dict.fromkeys(invalid) | {
        text: date.fromisoformat(text) for text in valid
    }
    assert dict(df.selectExpr("text", to_iso_date("text")).collect()) == expected


def test_decimal_coercion_supports_custom_scale(spark):
    assert _evaluate(spark, coerce("'0.12345'", DecimalType(18, 4))) == (
        Decimal("0.1235"),
    )


def test_coerce_rejects_unsupported_type(spark):
    with pytest.raises(TypeError):
        coerce("'true'", BooleanType())


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="age, sexe, opening_date"):
        conform_feed(
            create_literal_df(
                spark, [], "status string, name string, client_id string, extra string"
            ),
            CLIENT_FEED,
        )


@pytest.mark.parametrize(
    ("tolerance", "actual", "expected", "rejected"),
    [
        (STRICT_TOLERANCE, "3000.03", "3000", False),
        (STRICT_TOLERANCE, "3000.04", "3000", True),
        (STRICT_TOLERANCE, "10.01", "10", True),
        (STRICT_TOLERANCE, "999.99", "1000", False),
        (STRICT_TOLERANCE, "1000", "999.99", True),
        (STRICT_TOLERANCE, "-3000.03", "-3000", False),
        (LENIENT_TOLERANCE, "10.01", "10", False),
        (LENIENT_TOLERANCE, "10.02", "10", True),
        (LENIENT_TOLERANCE, "1", "9" * 34, True),
        (LENIENT_TOLERANCE, None, "10", True),
        (LENIENT_TOLERANCE, "10", None, True),
    ],
)
def test_tolerance_is_exact_and_relative_to_expected_amount(
    spark, tolerance, actual, expected, rejected
):
    amounts = (
        f"CAST({literal(actual)} AS DECIMAL(18, 2))",
        f"CAST({literal(expected)} AS DECIMAL(38, 2))",
    )
    assert _evaluate(spark, tolerance.rejects(*amounts)) == (rejected,)


def test_negative_tolerance_raises():
    with pytest.raises(ValueError):
        Tolerance(absolute=-1, relative=0)


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    pairs = [
        ("0.25", 2),
        ("-0.25", 2),
        ("0.25", -2),
        ("164", 3),
        ("0", 5),
        ("5000000000000.00", 10**15 + 1),
    ]
    df = create_literal_df(
        spark,
        ((Decimal(numerator), denominator) for numerator, denominator in pairs),
        "top decimal(28,2), bottom bigint",
    )
    for numerator, denominator, ratio in df.selectExpr(
        "*", rounded_ratio("top", "bottom")
    ).collect():
        assert ratio == _round_half_up(Fraction(numerator) / denominator)


def test_percent_is_null_for_zero_denominator(spark):
    assert _evaluate(spark, percent("1", "0"), percent("1", "8")) == (
        None,
        Decimal("12.50"),
    )
