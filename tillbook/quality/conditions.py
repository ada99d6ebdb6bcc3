"""SQL predicates over typed columns that identify invalid clients, products, lines and carts.

Reports, audits, listings and streams all share these predicates, so their counts are consistent. No
predicate ever evaluates to null.
"""

from tillbook.functions.expressions import literal
from tillbook.functions.money import STRICT_TOLERANCE, Tolerance, money_sum
from tillbook.functions.predicates import (
    any_null,
    any_of,
    is_not_true,
    is_in,
    has_multiple_values,
)
from tillbook.model import ACTIVE, CURRENCY_OF_SOURCE, INACTIVE, LINE_FEED, LINE_NO

# Valid age range, allowed client codes, and each id's prefix and original number of digits.
AGE_RANGE = (0, 120)
SEXES = ("F", "M")
STATUSES = (ACTIVE, INACTIVE)
ID_FORMATS = {
    "client_id": ("CLI", 4),
    "product_id": ("PRD", 4),
    "trsx_id": ("TRX", 6),
    "cart_id": ("CRT", 5),
}

FIXED_WIDTH_IDS = {
    column: rf"{prefix}\d{{{digits}}}"
    for column, (prefix, digits) in ID_FORMATS.items()
}
GROWN_IDS = {
    column: rf"{prefix}\d{{{digits},}}"
    for column, (prefix, digits) in ID_FORMATS.items()
}

CLIENT_VIOLATIONS = {
    "age": is_not_true("age BETWEEN {} AND {}".format(*AGE_RANGE)),
    "sexe": is_not_true(is_in("sexe", SEXES)),
    "status": is_not_true(is_in("status", STATUSES)),
    "opening_date": "opening_date IS NULL",
}

BAD_CURRENCY = is_not_true(is_in("currency_original", CURRENCY_OF_SOURCE.values()))
BAD_SOURCE = is_not_true(is_in("product_source", CURRENCY_OF_SOURCE))
BAD_CATALOG_PRICE = is_not_true("product_price_original > 0")
# A known source with a null or unexpected currency.
WRONG_CURRENCY_FOR_SOURCE = any_of(
    f"product_source <=> {literal(source)} AND NOT currency_original <=> {literal(currency)}"
    for source, currency in CURRENCY_OF_SOURCE.items()
)

INCOMPLETE_LINE = any_null(LINE_FEED.columns)
BAD_AMOUNT = is_not_true("amount > 0")
# A zero price is valid (free item).
BAD_PRICE = is_not_true("price >= 0")
COMPUTED_LINE_TOTAL = "amount * price"

# Aggregates over a cart's lines. The published cart total comes from the first line, even if it is null.
COMPUTED_CART_TOTAL = money_sum("products_price")
FIRST_CART_TOTAL = f"min_by(cart_price, {LINE_NO})"
FIRST_STATED_CART_TOTAL = f"min_by(cart_price, if(cart_price IS NULL, NULL, {LINE_NO}))"
CART_INCONSISTENCIES = {
    "several_clients": has_multiple_values("client_id"),
    "several_dates": has_multiple_values("date"),
    "several_totals": has_multiple_values("cart_price"),
}


def bad_line_total(tolerance: Tolerance = STRICT_TOLERANCE) -> str:
    """Build a predicate for a line total that differs from quantity times unit price, or a null in any of the three."""
    return tolerance.rejects("products_price", COMPUTED_LINE_TOTAL)
