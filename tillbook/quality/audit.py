"""Informational defect counts for the feeds. These do not affect the quality gate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillbook.functions.expressions import named
from tillbook.functions.money import LENIENT_TOLERANCE, Tolerance
from tillbook.functions.predicates import is_not_true, matches
from tillbook.model import (
    CLIENT_FEED,
    EXTERNAL_FEED,
    FEEDS,
    INTERNAL_FEED,
    LINE_FEED,
    TRANSACTIONS,
    FeedRows,
)
from tillbook.operators.duplicates import rows_with_null_or_duplicate_key
from tillbook.operators.reshape import union_with_label
from tillbook.preparation.normalize import conform_feed
from tillbook.profiling.feeds import CATALOG, feed_tables_with_catalog
from tillbook.quality import conditions, rules
from tillbook.quality.evaluation import tally
from tillbook.quality.standard import SUSPECT_LINES

_ONE_CENT = Tolerance(absolute=0.01, relative=0)
_CLIENTS = CLIENT_FEED.table
_LINES = LINE_FEED.table


def audit_structure(raw_feeds: FeedRows) -> DataFrame:
    """Count duplicate rows and keys, orphan ids, inconsistent carts and incorrect totals, by subject and metric.

    Rows are compared as raw text. Carts with no stated total are excluded from the cart total check.
    """
    tables = feed_tables_with_catalog(raw_feeds)
    tables[TRANSACTIONS] = conform_feed(raw_feeds[LINE_FEED], LINE_FEED)
    tables[SUSPECT_LINES] = rows_with_null_or_duplicate_key(
        tables[_LINES], LINE_FEED.key
    )
    duplicate_sources = {feed: feed.table for feed in FEEDS} | {
        LINE_FEED: SUSPECT_LINES
    }
    stated_total = conditions.FIRST_STATED_CART_TOTAL
    total_mismatch = f"{stated_total} IS NOT NULL AND {_ONE_CENT.rejects(stated_total, conditions.COMPUTED_CART_TOTAL)}"
    metrics = [
        *(
            (
                feed.table,
                "surplus_rows",
                rules.surplus_copies(duplicate_sources[feed], feed.columns),
            )
            for feed in FEEDS
        ),
        *(
            (
                feed.table,
                "surplus_keys",
                rules.surplus_copies(duplicate_sources[feed], [feed.key]),
            )
            for feed in FEEDS
        ),
        (CATALOG, "surplus_keys", rules.surplus_copies(CATALOG, ["product_id"])),
        (
            _LINES,
            "unknown_clients",
            rules.unknown_values(_LINES, "client_id", _CLIENTS),
        ),
        (
            _LINES,
            "unknown_products",
            rules.unknown_values(_LINES, "product_id", CATALOG),
        ),
        (
            _LINES,
            "surplus_pairs",
            rules.surplus_copies(_LINES, ["cart_id", "product_id"]),
        ),
        (
            _LINES,
            "multi_product_carts",
            rules.single_value(TRANSACTIONS, "cart_id", "product_id"),
        ),
        (
            _LINES,
            "multi_client_carts",
            rules.single_value(TRANSACTIONS, "cart_id", "client_id"),
        ),
        (
            _LINES,
            "multi_date_carts",
            rules.single_value(TRANSACTIONS, "cart_id", "date"),
        ),
        (
            _LINES,
            "bad_line_totals",
            rules.rows_where(
                TRANSACTIONS, conditions.bad_line_total(LENIENT_TOLERANCE)
            ),
        ),
        (
            _LINES,
            "bad_cart_totals",
            rules.per_key(TRANSACTIONS, "cart_id", total_mismatch),
        ),
    ]
    return tally(tables, metrics, ["subject", "metric"])


def audit_values(raw_feeds: FeedRows) -> DataFrame:
    """Count invalid dates, out-of-range ages, unknown client codes and sign errors, by subject and column.

    Unlike the quality gate, the sign rules allow nulls and reject a zero unit price.
    """
    tables = feed_tables_with_catalog(
        {feed: conform_feed(raw_feeds[feed], feed) for feed in FEEDS}
    )
    violations = [
        *(
            (_CLIENTS, column, condition)
            for column, condition in conditions.CLIENT_VIOLATIONS.items()
        ),
        (INTERNAL_FEED.table, "price_date", "price_date IS NULL"),
        (EXTERNAL_FEED.table, "price_date", "price_date IS NULL"),
        (CATALOG, "product_price", "product_price <= 0"),
        (_LINES, "date", "date IS NULL"),
        (_LINES, "amount", "amount <= 0"),
        (_LINES, "price", "price <= 0"),
        (_LINES, "products_price", "products_price < 0"),
        (_LINES, "cart_price", "cart_price < 0"),
    ]
    metrics = [
        (table, column, rules.rows_where(table, condition))
        for table, column, condition in violations
    ]
    return tally(tables, metrics, ["subject", "colonne"], "nombre_anomalies")


def audit_ids(
    raw_feeds: FeedRows,
    strict_patterns: Mapping[str, str] = conditions.FIXED_WIDTH_IDS,
    relaxed_patterns: Mapping[str, str] = conditions.GROWN_IDS,
) -> DataFrame:
    """Count rows per id column that do not fully match the strict and relaxed patterns. Nulls fail both."""
    tables = feed_tables_with_catalog(raw_feeds)
    table_by_column = {
        "client_id": _CLIENTS,
        "product_id": CATALOG,
        "trsx_id": _LINES,
        "cart_id": _LINES,
    }

    def count_invalid_ids(column: str) -> DataFrame:
        counts = named(
            nombre_lignes="count(*)",
            invalides_stricts=f"count_if({is_not_true(matches(column, strict_patterns[column]))})",
            invalides_larges=f"count_if({is_not_true(matches(column, relaxed_patterns[column]))})",
        )
        return tables[table_by_column[column]].agg(*counts)

    return union_with_label(
        {column: count_invalid_ids(column) for column in strict_patterns}, "colonne"
    )
