"""Fill the missing and unreadable values of cart lines, wherever the feed itself leaves only one possibility.

A cart's date, client and total repeat on each of its lines, and a line's total is its quantity times its unit price.
Values are derived from readable values only, never from other filled ones, so no guess builds on another.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tillbook.functions.expressions import literal, named
from tillbook.functions.money import to_cents
from tillbook.functions.predicates import any_null
from tillbook.model import LINE_FEED, LINE_NO, MONEY, RECEIVED_AT
from tillbook.operators.conform import conform
from tillbook.operators.joins import broadcast_if_small, lookup
from tillbook.operators.reshape import explode_records
from tillbook.session import materialize, scratch_scope
from tillbook.sources.releases import ReleaseStore


def _exact_quotient(dividend: str, divisor: str) -> str:
    return f"if(try_mod({dividend}, {divisor}) = 0, {dividend} DIV {divisor}, NULL)"


_FROM_CART = {
    column: f"agreed_{column}" for column in ("date", "client_id", "cart_price")
}
_FROM_ARITHMETIC = {
    "amount": _exact_quotient(to_cents("products_price"), to_cents("price")),
    "price": f"try_cast({_exact_quotient(to_cents('products_price'), 'amount')} * 0.01 AS {MONEY.simpleString()})",
    "products_price": f"try_cast(amount * price AS {MONEY.simpleString()})",
}
_DERIVED = _FROM_CART | _FROM_ARITHMETIC


class RecoveryResult(NamedTuple):
    """The recovered lines and their recovery log.

    Attributes:
        lines: All typed lines, with recovered values filled in. Successfully parsed values are unchanged.
        log: One row per ``line_no`` and ``colonne`` that was null after casting: the raw text, the filled value,
            and its ``origine``, which is ``cart``, ``arithmetic`` or, for a value that stays null, ``none``.
    """

    lines: DataFrame
    log: DataFrame


def _unambiguous_cart_values(lines: DataFrame) -> DataFrame:
    """Return each cart-level field's non-null value if unique. Only carts with a null in those fields are shuffled."""
    incomplete_carts = materialize(
        lines.filter(any_null(_FROM_CART)).select("cart_id").distinct()
    )
    aggs = {
        alias: f"if(min({column}) = max({column}), min({column}), NULL)"
        for column, alias in _FROM_CART.items()
    }
    cart_lines = lookup(
        lines, broadcast_if_small(incomplete_carts), "cart_id", "left_semi"
    )
    return materialize(cart_lines.groupBy("cart_id").agg(*named(**aggs)))


def _log_entry(name: str) -> dict[str, str]:
    value = _DERIVED.get(name, "NULL")
    origin = "cart" if name in _FROM_CART else "arithmetic"
    return {
        "is_gap": f"{name} IS NULL",
        "colonne": literal(name),
        "valeur_recue": f"string(given.{name})",
        "valeur": f"string({value})",
        "origine": f"if({value} IS NULL, 'none', {literal(origin)})",
    }


def recover_values(raw_lines: DataFrame) -> RecoveryResult:
    """Cast the lines to their schema and fill the nulls that can be derived.

    A value stays null if it is missing or conflicting across its cart, if a division has a remainder or a zero
    divisor, or if the result overflows the type. Line, cart and product ids are never derived.
    """
    meta_cols = [
        column for column in (LINE_NO, RECEIVED_AT) if column in raw_lines.columns
    ]
    has_nulls = any_null(LINE_FEED.columns)
    typed = conform(
        raw_lines.withColumn("given", struct(*LINE_FEED.columns)),
        LINE_FEED.schema,
        [*meta_cols, "given"],
    )
    lines = materialize(
        typed.withColumn("given", expr(f"if({has_nulls}, given, NULL)"))
    )
    enriched = lookup(
        lines, broadcast_if_small(_unambiguous_cart_values(lines)), "cart_id"
    )

    fill_exprs = {
        column: f"coalesce({column}, {_DERIVED.get(column, 'NULL')})"
        for column in LINE_FEED.columns
    }
    log_rows = enriched.filter(has_nulls).select(
        LINE_NO, explode_records(map(_log_entry, LINE_FEED.columns))
    )
    return RecoveryResult(
        enriched.select(*meta_cols, *named(**fill_exprs)),
        log_rows.filter("is_gap").drop("is_gap"),
    )


def write_recovered(raw_lines: DataFrame, store: ReleaseStore) -> RecoveryResult:
    """Publish the recovered ``lines`` and their ``log`` as one release, and return the published tables."""
    with scratch_scope(store.spark):
        return RecoveryResult(**store.publish(recover_values(raw_lines)._asdict()))
