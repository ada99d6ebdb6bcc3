"""Compare sketch-based approximate queries against exact results."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from tests.support import read_table
from tillbook.analytics.queries import approx_buyers_rollup, approx_cart_value_quantiles
from tillbook.model import FEEDS
from tillbook.profiling.queries import (
    approx_frequent_keys,
    approx_profile_distinct,
    audit_sample_carts,
)


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _approx(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_profile_is_within_tolerance(spark, data_dir):
    tables = {feed.table: read_table(data_dir, feed.table) for feed in FEEDS}
    profile = approx_profile_distinct(spark, data_dir).collect()
    assert len(profile) == 23
    for table, column, row_count, null_count, distinct_count in profile:
        values = [row[column] for row in tables[table]]
        assert (row_count, null_count, distinct_count) == (
            len(values),
            values.count(None),
            _approx(len(set(values) - {None})),
        )


def test_approx_frequent_keys_finds_heavy_hitters(spark, data_dir):
    lines = read_table(data_dir, "raw_transactions")
    exact_counts = Counter(
        (name, line[name])
        for line in lines
        for name in ("client_id", "product_id", "cart_id")
        if line[name] is not None
    )
    frequent_keys = approx_frequent_keys(spark, data_dir).collect()
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(lines)
    } <= {row[:2] for row in frequent_keys}
    for column, value, estimate, total in frequent_keys:
        assert total == len(lines) and exact_counts[column, value] >= 0.005 * total
        assert estimate == pytest.approx(exact_counts[column, value], abs=0.005 * total)


def test_approx_cart_value_quantiles_are_within_rank_error(spark, data_dir):
    totals = defaultdict(list)
    for cart in sorted(
        read_table(data_dir, "db_panier"), key=lambda cart: cart["cart_price"]
    ):
        for period in (f"{cart['date']:%Y-%m}", "all"):
            totals[period].append(cart["cart_price"])
    estimates = approx_cart_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * len(totals)
    for period, percentile, n, value in estimates:
        min_rank = max(1, floor((percentile / 100 - 0.005) * n))
        max_rank = min(n, ceil((percentile / 100 + 0.005) * n) + 1)
        assert (
            n == len(totals[period])
            and totals[period][min_rank - 1] <= value <= totals[period][max_rank - 1]
        )


def test_approx_buyers_rollup_is_within_tolerance(spark, data_dir):
    carts_by_period = defaultdict(list)
    for cart in read_table(data_dir, "db_panier"):
        for period in (
            ("day", str(cart["date"])),
            ("month", f"{cart['date']:%Y-%m}"),
            ("all", "all"),
        ):
            carts_by_period[period].append(cart)
    assert {
        row[:2]: row[2:] for row in approx_buyers_rollup(spark, data_dir).collect()
    } == {
        period: (
            len(carts),
            sum(cart["cart_price"] for cart in carts),
            _approx(len({cart["client_id"] for cart in carts})),
        )
        for period, carts in carts_by_period.items()
    }


def test_audit_sample_contains_complete_carts(spark, data_dir):
    lines = read_table(data_dir, "raw_transactions")
    sample = audit_sample_carts(spark, data_dir).collect()
    sampled_ids = {line.cart_id for line in sample}
    cart_ids = {line["cart_id"] for line in lines} - {None}
    assert len(sampled_ids) == pytest.approx(
        0.05 * len(cart_ids), abs=len(cart_ids) ** 0.5 + 1
    )
    assert sorted(map(tuple, sample)) == sorted(
        tuple(line.values())[:-1] for line in lines if line["cart_id"] in sampled_ids
    )
    assert None not in sampled_ids
