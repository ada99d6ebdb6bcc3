"""Data skew tests on synthetic feeds where one cart, product, client and line ID each covers a third of the rows.

The optimizer is configured to plan these small tables as if they were terabyte-scale.
"""

import re
from datetime import datetime
from random import Random

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    executed_plan,
    run_duckdb,
    write_data_folder,
)
from tillbook.cross_check import load_cross_check_sql
from tillbook.registry import discover_queries
from tillbook.session import session_settings

QUERIES = discover_queries()
LINE_COUNT = 24_000


def _skewed_id(rng: Random, prefix: str, number: int) -> str:
    return f"{prefix}{0 if rng.random() < 1 / 3 else number:06}"


def _random_date(rng: Random) -> str:
    return f"2026-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"


def _generate_line(rng: Random, line_no: int) -> list:
    price = f"{rng.randint(1, 99_999) / 100:.2f}"
    return [
        line_no,
        _skewed_id(rng, "TRX", line_no),
        _random_date(rng),
        _skewed_id(rng, "CLI", rng.randint(1, 900)),
        _skewed_id(rng, "CRT", line_no // 4),
        _skewed_id(rng, "PRD", rng.randint(1, 900)),
        "1",
        price,
        price,
        price,
        datetime(2026, 12, 31),
    ]


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    rng = Random(9)
    tables = {
        "raw_transactions": [
            _generate_line(rng, line_no) for line_no in range(LINE_COUNT)
        ],
        "raw_client": [
            [
                _skewed_id(rng, "CLI", n),
                "Ana Test",
                "30",
                "F",
                _random_date(rng),
                "active",
            ]
            for n in range(900)
        ],
        "raw_product_csv": [
            [_skewed_id(rng, "PRD", n), "Item", str(n), _random_date(rng)]
            for n in range(900)
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("hot"), tables)


def _check_and_get_final_plan(spark, data_dir: str, name: str) -> str:
    with session_settings(spark, LARGE_DATA_CONF):
        result = QUERIES[name](spark, data_dir)
        assert to_multiset(result) == to_multiset(
            run_duckdb(data_dir, load_cross_check_sql(QUERIES[name]))[1]
        )
    return executed_plan(result).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name", ["inconsistent_cart_lines", "orphan_lines", "unit_price_outliers"]
)
def test_line_item_joins_use_skew_join_optimization(spark, hot_dir, name):
    joins = re.findall(
        r"SortMergeJoin\S*", _check_and_get_final_plan(spark, hot_dir, name)
    )
    assert set(joins) == {"SortMergeJoin(skew=true)"}


@pytest.mark.parametrize(
    "name", ["extract_carts", "cart_total_gaps", "daily_gate_summary", "unknown_keys"]
)
def test_per_key_metrics_use_partial_aggregation_without_windows_or_joins(
    spark, hot_dir, name
):
    plan = _check_and_get_final_plan(spark, hot_dir, name)
    assert "partial_" in plan and "Window" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "name", ["feed_diagnostics", "price_in_force_at_sale", "linked_client_groups"]
)
def test_results_are_exact_when_both_join_sides_are_skewed(spark, hot_dir, name):
    _check_and_get_final_plan(spark, hot_dir, name)
