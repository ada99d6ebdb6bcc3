"""Test queries against hand-calculated results for a small synthetic shop."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, write_data_folder
from tillbook.analytics import queries as analytics
from tillbook.preparation import queries as preparation

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in range(1, 5))


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    lines = [
        ("K1", "A", 5, 50),
        ("K1", "B", 1, 10),
        ("K2", "B", 2, 5),
        ("K2", "C", 1, 5),
        ("K3", "A", 3, 30),
    ]
    tables = {
        "db_client": [
            ("ana", "Ana", 34, "F", date(2021, 3, 1), "active"),
            ("bo", "Bo", -1, "M", date(2021, 12, 31), "Active"),
            ("cy", "Cy", 39, "F", date(2021, 6, 9), "active"),
            ("di", "Di", 40, "F", date(2022, 1, 1), "inactive"),
        ],
        "db_produit": [
            (name, f"Item {name}", Decimal(10), "EUR", JAN, "INTERNE") for name in "ABC"
        ],
        "db_panier": [
            ("K1", JAN, Decimal(60), "ana"),
            ("K2", FEB, Decimal(10), "ana"),
            ("K3", APR, Decimal(30), "bo"),
        ],
        "db_ligne_panier": [
            (
                f"T{index}",
                quantity,
                Decimal(total) / quantity,
                Decimal(total),
                cart_id,
                product_id,
            )
            for index, (cart_id, product_id, quantity, total) in enumerate(lines)
        ],
        "raw_product_csv": [
            ("A", "Renamed", "10", "2025-01-01"),
            ("B", "Item B", "10", "2025-01-01"),
            ("B", "Item B", "10.00", "2025-02-01"),
            ("B", "Item B", "11", "2025-03-01"),
            ("B", "Item B", "12", "2025-03-01"),
            ("C", "Item C", "0", "2025-04-01"),
        ],
        "raw_product_xml": [
            ("B", "Item B", "99", "2025-03-01"),
            ("D", "Item D", "7", "2025-04-01"),
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("worked"), tables)


def test_dashboard_counts_each_cart_once_and_includes_non_buyers(spark, shop):
    ana_and_cy = (2, 2, 9, 70)
    bo = (1, 1, 3, 30)
    di = (1, 0, 0, 0)
    expected = {
        "total": {"all": (4, 3, 12, 100)},
        "status": {"active": ana_and_cy, "Active": bo, "inactive": di},
        "sexe": {"F": (3, 2, 9, 70), "M": bo},
        "age_band": {"30": ana_and_cy, "-10": bo, "40": di},
        "opening_year": {"2021": (3, 3, 12, 100), "2022": di},
    }
    rows = [
        (name, value, *measures)
        for name, groups in expected.items()
        for value, measures in groups.items()
    ]
    assert to_multiset(analytics.dashboard_kpis(spark, shop)) == to_multiset(rows)


def test_previous_rank_uses_previous_calendar_month(spark, shop):
    assert to_multiset(analytics.monthly_top_products(spark, shop)) == to_multiset(
        [
            ("2025-01", "A", "Item A", 5, 50, 1, None),
            ("2025-01", "B", "Item B", 1, 10, 2, None),
            ("2025-02", "B", "Item B", 2, 5, 1, 2),
            ("2025-02", "C", "Item C", 1, 5, 2, None),
            ("2025-04", "A", "Item A", 3, 30, 1, None),
        ]
    )


def test_abc_class_boundaries_are_exactly_80_and_95_percent(spark, shop):
    expected = [("A", 80, 1, 80, "A"), ("B", 15, 2, 95, "B"), ("C", 5, 3, 100, "C")]
    assert to_multiset(analytics.product_abc_classes(spark, shop)) == to_multiset(
        expected
    )


def test_cohort_size_includes_non_buyers(spark, shop):
    revenue_by_month = {"2025-01": 60, "2025-02": 10, "2025-04": 30}
    expected = [
        (2021, month, 3, 1, total, Decimal("33.33"))
        for month, total in revenue_by_month.items()
    ]
    assert to_multiset(analytics.client_cohort_retention(spark, shop)) == to_multiset(
        expected
    )


def test_catalog_diff_ignores_name_changes_and_invalid_prices(spark, shop):
    old_price = (10, "EUR", JAN)
    no_price = (None, None, None)
    changed = ("B", "changed", *old_price, 12, "EUR", MAR)
    added = ("D", "added", *no_price, 7, "USD", APR)
    assert to_multiset(preparation.catalog_refresh_diff(spark, shop)) == to_multiset(
        [changed, ("C", "removed", *old_price, *no_price), added]
    )


def test_unchanged_price_does_not_start_new_interval(spark, shop):
    open_intervals = [
        ("A", JAN, None, 10, "EUR"),
        ("B", MAR, None, 12, "EUR"),
        ("D", APR, None, 7, "USD"),
    ]
    assert to_multiset(preparation.price_history_intervals(spark, shop)) == to_multiset(
        [("B", JAN, MAR, 10, "EUR"), *open_intervals]
    )
