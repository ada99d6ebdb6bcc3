"""Tests for conversion to euros against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset
from tillbook.analytics.currency import convert_lines_to_euros, restate_in_euros
from tillbook.errors import InvalidRatesError
from tillbook.model import LIGNE_PANIER, PANIER, PRODUIT
from tillbook.session import create_literal_df
from tillbook.sources.releases import ReleaseStore

_RATES = [
    ("USD", "2025-01-06", "0.5"),
    ("USD", "2025-02-01", "0.25"),
    ("GBP", "2020-01-01", "1.2"),
]
# (line ID, currency, date, line total, expected amount in euros)
_SALES = [
    ("before the first rate", "USD", "2025-01-05", "1.00", None),
    ("on the first day", "USD", "2025-01-06", "0.05", "0.03"),
    ("refund", "USD", "2025-01-31", "-0.05", "-0.03"),
    ("after the change", "USD", "2025-02-01", "8.00", "2.00"),
    ("old rate", "GBP", "2025-02-01", "10.00", "12.00"),
    ("euro", "EUR", "2025-01-05", "7.00", "7.00"),
    ("misspelt", "usd", "2025-02-01", "3.00", None),
]


def _make_rates(spark, rows):
    return create_literal_df(
        spark, rows, "currency string, valid_from string, rate string"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (*[key] * 3, currency, date.fromisoformat(day), Decimal(total))
        for key, currency, day, total, _ in _SALES
    ]
    id_columns = "trsx_id string, cart_id string, product_id string"
    schema = f"{id_columns}, currency_original string, date date, products_price decimal(18,2)"
    return {
        table: create_literal_df(spark, rows, schema)
        for table in (PRODUIT, PANIER, LIGNE_PANIER)
    }


def test_converts_lines_at_rate_effective_on_sale_date(spark, model, tmp_path):
    store = ReleaseStore(spark, str(tmp_path))
    monthly_df = restate_in_euros(
        model, _make_rates(spark, [*_RATES, *_RATES, ("USD", "2030-01-01", "9")]), store
    )
    lines_df, missing_rate_df = (
        spark.read.parquet(f"{store.latest()}/{name}")
        for name in ("lines", "without_rate")
    )
    assert to_multiset(
        lines_df.selectExpr("trsx_id", "string(montant_eur)")
    ) == to_multiset((sale[0], sale[-1]) for sale in _SALES)
    assert to_multiset(missing_rate_df.select("trsx_id")) == to_multiset(
        [("before the first rate",), ("misspelt",)]
    )
    january_usd = monthly_df.filter(
        "mois = '2025-01' AND currency_original = 'USD'"
    ).first()
    assert january_usd[2:] == (3, 1, 1, 1, 0)


@pytest.mark.parametrize(
    "row",
    [("USD", "2025-01-06", "0.6"), ("USD", "soon", "0.6"), ("USD", "2025-03-01", "0")],
)
def test_rejects_conflicting_and_invalid_rates(spark, model, row):
    with pytest.raises(InvalidRatesError, match="USD"):
        convert_lines_to_euros(model, _make_rates(spark, [*_RATES, row]))
