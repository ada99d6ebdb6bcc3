"""Test refreshing the stored monthly product sales summary with corrections to the synthetic shop."""

from decimal import Decimal

import pytest

from tests.shop import as_feed_rows, make_valid_shop
from tests.support import LARGE_DATA_CONF, to_multiset, executed_plan
from tillbook.model import LIGNE_PANIER, LINE_FEED, PANIER, TABLE_SCHEMAS
from tillbook.plans.summary import current_summary, refresh_summary, summarise_sales
from tillbook.plans.upsert import CartChanges, merge_carts
from tillbook.preparation.normalize import conform_feed, split_lines
from tillbook.session import session_settings, create_literal_df
from tillbook.sources.store import TableStore


class _InterruptedStore(TableStore):
    def write_table(self, name, df, folder):
        if name == LIGNE_PANIER:
            raise InterruptedError
        super().write_table(name, df, folder)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path))
    store.replace(
        split_lines(
            conform_feed(as_feed_rows(spark, make_valid_shop())[LINE_FEED], LINE_FEED)
        )
    )
    return store


@pytest.fixture
def corrections(spark):
    """Return a feed that moves the second cart to March and reassigns one of the third's two lines to a new cart."""
    shop = make_valid_shop()
    shop[LINE_FEED] = [
        shop[LINE_FEED][2] | {"date": "2026-03-01"},
        shop[LINE_FEED][3] | {"cart_id": "CRT00004"},
    ]
    return as_feed_rows(spark, shop)[LINE_FEED]


def test_refresh_is_idempotent_across_restarts_and_reruns(spark, store, corrections):
    expected = [
        ("2026-01", "PRD0001", 1, 2, 20, "unchanged"),
        ("2026-01", "PRD0002", 1, 4, 10, "unchanged"),
        ("2026-02", "PRD0001", 2, 4, 39, "updated"),
        ("2026-03", "PRD0003", 1, 1, 95, "inserted"),
    ]
    with pytest.raises(InterruptedError):
        refresh_summary(_InterruptedStore(spark, store.releases.root), corrections)
    assert to_multiset(refresh_summary(store, corrections)) == to_multiset(expected)
    assert to_multiset(refresh_summary(store, corrections)) == to_multiset(
        (*row[:-1], "unchanged") for row in expected
    )


def test_summary_is_recomputed_after_another_job_updates_sales(store, corrections):
    stale_summary = to_multiset(current_summary(store).drop("action"))
    merge_carts(store, corrections)
    assert (
        to_multiset(current_summary(store).drop("action"))
        == to_multiset(summarise_sales(store.read()))
        != stale_summary
    )


def test_refresh_rewrites_published_lines_without_rejoining_feed(
    spark, store, corrections
):
    plans = {}

    class PlanCapturingStore(TableStore):
        def write_table(self, name, df, folder):
            plans[name] = executed_plan(df)
            super().write_table(name, df, folder)

    with session_settings(spark, LARGE_DATA_CONF):
        refresh_summary(PlanCapturingStore(spark, store.releases.root), corrections)
    assert plans[LIGNE_PANIER].count("FileScan") == 3
    assert "Exchange hashpartitioning" not in plans[LIGNE_PANIER]


def test_refresh_matches_merge_for_null_duplicate_and_unknown_ids(
    spark, store, corrections
):
    # Synthetic lines that deliberately violate the published tables' key constraints.
    line_ids = (None, "TRX000004", "TRX000009", "TRX000009")
    cart_ids = (None, "CRT00001", "CRT00002", "CRT00004")
    rows = [
        (line_id, 1, Decimal(5), Decimal(5), cart_id, "PRD0003")
        for line_id in line_ids
        for cart_id in cart_ids
    ]
    invalid_lines = create_literal_df(spark, rows, TABLE_SCHEMAS[LIGNE_PANIER])
    store.replace({LIGNE_PANIER: store.table(LIGNE_PANIER).union(invalid_lines)})
    merged = CartChanges.of(corrections).applied_to(store.read())

    for feed in (corrections, corrections.limit(0)):
        assert to_multiset(refresh_summary(store, feed).drop("action")) == to_multiset(
            summarise_sales(merged)
        )
        for table_name in (PANIER, LIGNE_PANIER):
            assert to_multiset(store.table(table_name)) == to_multiset(
                merged[table_name]
            )
