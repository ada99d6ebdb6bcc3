"""Tests for anomaly scoring of carts that pass validation but are outliers."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import count, count_distinct, count_if, xxhash64

from tillbook.learning.anomalies import score_carts
from tillbook.learning.queries import cart_anomaly_scores
from tillbook.model import LIGNE_PANIER, LINE_FEED, PANIER
from tillbook.preparation.normalize import split_lines
from tillbook.session import create_literal_df

DRILL = ("drill", 1, "500")


def _make_lines(spark, carts: dict[str, list[tuple[str, int, str]]]):
    """Build typed line items with correct totals from each cart's (product, quantity, unit price) tuples."""
    rows = []
    for cart_id, items in carts.items():
        cart_total = sum(quantity * Decimal(price) for _, quantity, price in items)
        for i, (product_id, quantity, price) in enumerate(items):
            ids = (f"{cart_id}/{i}", date(2025, 1, 6), "client", cart_id, product_id)
            rows.append(
                (*ids, quantity, Decimal(price), quantity * Decimal(price), cart_total)
            )
    return create_literal_df(spark, rows, LINE_FEED.schema).withColumn(
        "line_no", xxhash64("trsx_id")
    )


def test_flags_valid_but_anomalous_carts_with_reason(spark):
    baseline_carts = {
        f"old{n}": [DRILL, ("nail", 1 + n % 3, "0.90" if n % 2 else "1.00")]
        for n in range(200)
    }
    incoming_carts = {
        "ordinary": [DRILL, ("nail", 2, "1.00")],
        "unsound": [("nail", 0, "100")],
        "unit_price": [DRILL, ("nail", 1, "0.01")],
        "quantity": [DRILL, ("nail", 60, "1.00")],
        "line_count": [DRILL, *[("nail", 1, "1.00")] * 30],
    }
    published = split_lines(_make_lines(spark, baseline_carts))
    scores = score_carts(
        published[PANIER], published[LIGNE_PANIER], _make_lines(spark, incoming_carts)
    ).collect()
    assert {row.cart_id: row.suspect and row.motif for row in scores} == {
        "ordinary": False,
        "unit_price": "unit_price",
        "quantity": "quantity",
        "line_count": "line_count",
    }


def test_anomaly_rate_is_low_for_incoming_carts(spark, larger_dir):
    scores_df = cart_anomaly_scores(spark, larger_dir)
    scored_count, cart_count, suspect_count = scores_df.agg(
        count("score"), count_distinct("cart_id"), count_if("suspect")
    ).first()
    assert scored_count == cart_count and 0 < suspect_count < 0.03 * scored_count
