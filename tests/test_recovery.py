"""Tests for missing-value recovery, using synthetic lines with missing and malformed values."""

from decimal import Decimal

import pytest

from tests.support import to_multiset
from tillbook.model import LINE_FEED
from tillbook.preparation.normalize import conform_feed
from tillbook.preparation.recovery import write_recovered
from tillbook.session import create_literal_df
from tillbook.sources.releases import ReleaseStore

_DAY = "2026-01-10"
_LINES = [
    (1, "T1", _DAY, "C1", "A", "P", "2", "1.25", "oops", "9.00"),
    (2, "T2", "2026-1-10", None, "A", "P", None, "0.50", "1.50", "9"),
    (3, None, _DAY, "C1", "A", None, "-2", "", "1.00", None),
    (4, "T4", _DAY, "C1", "B", "P", "3", None, "1.00", "1"),
    (5, "T5", _DAY, "C2", "B", "P", "2.5", "0", "0", "1"),
    (6, "T6", _DAY, None, "B", "P", None, None, "1.00", "1"),
    (7, "T7", None, "C1", None, "P", "9000000000000000000", "2.00", None, "1"),
    (8, "T8", _DAY, "C1", None, "P", "1", "1", "1", "1"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return create_literal_df(
        spark,
        _LINES,
        ", ".join(
            ["line_no bigint", *(f"{name} string" for name in LINE_FEED.columns)]
        ),
    )


@pytest.fixture(scope="module")
def recovery(spark, raw, tmp_path_factory):
    return write_recovered(
        raw, ReleaseStore(spark, str(tmp_path_factory.mktemp("recovered")))
    )


def test_fills_only_unambiguous_values(recovery):
    assert to_multiset(recovery.log.filter("origine != 'none'")) == to_multiset(
        [
            (1, "products_price", "oops", "2.50", "arithmetic"),
            (2, "date", "2026-1-10", _DAY, "cart"),
            (2, "client_id", None, "C1", "cart"),
            (2, "amount", None, "3", "arithmetic"),
            (3, "price", "", "-0.50", "arithmetic"),
            (3, "cart_price", None, "9.00", "cart"),
        ]
    )


def test_logs_unrecovered_nulls_and_preserves_parsed_values(raw, recovery):
    output_lines = {line.line_no: line for line in recovery.lines.collect()}
    null_cells = [
        (line_no, name)
        for line_no, line in output_lines.items()
        for name in LINE_FEED.columns
        if line[name] is None
    ]
    assert to_multiset(
        recovery.log.filter("origine = 'none'").select("line_no", "colonne")
    ) == to_multiset(null_cells)
    assert output_lines[3].price == Decimal("-0.50")
    for line in conform_feed(raw, LINE_FEED).collect():
        assert all(
            value in (None, output_lines[line.line_no][name])
            for name, value in line.asDict().items()
        )
