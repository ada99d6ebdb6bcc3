"""Sixteen diagnostic metrics on the typed feeds before normalisation, each with its violating rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.expressions import literal, named
from tillbook.functions.money import LENIENT_TOLERANCE
from tillbook.functions.predicates import any_of, count_true, is_not_true, is_true
from tillbook.model import (
    CLIENT,
    CLIENT_FEED,
    INTERNAL_FEED,
    LINE_FEED,
    LINE_NO,
    PRODUIT,
    TRANSACTIONS,
    Feed,
    Tables,
    TypedFeeds,
)
from tillbook.operators.comparisons import RangeTest
from tillbook.operators.duplicates import rows_with_null_or_duplicate_key
from tillbook.operators.joins import broadcast_if_small, count_orphan_keys, lookup
from tillbook.operators.reshape import filter_flagged, union_by_name
from tillbook.preparation.normalize import as_product_feed
from tillbook.quality import conditions, rules
from tillbook.quality.evaluation import count_and_list_violations
from tillbook.quality.rules import Rule
from tillbook.quality.scopes import BROKEN_RULE, CONFLICTS
from tillbook.quality.standard import SUSPECT_LINES
from tillbook.session import (
    materialize,
    materialize_all,
    run_concurrently_by_key,
    run_concurrently,
    create_literal_df,
)

_FEED_BY_TABLE = {CLIENT: CLIENT_FEED, PRODUIT: INTERNAL_FEED, TRANSACTIONS: LINE_FEED}
_NULL_COLUMNS_METRIC = "columns_with_nulls"

# Lines with a null, an invalid value or an orphan id.
INVALID_LINES = "FAULTY_LINES"
# Lines whose price differs from at least one catalogue row for their product.
PRICE_MISMATCH_LINES = "OFF_PRICE_LINES"
# Lines dated before at least one catalogue row for their product.
EARLY_LINES = "EARLY_LINES"

_INVALID_VALUE_CONDITIONS = {
    "bad_amounts": conditions.BAD_AMOUNT,
    "bad_prices": conditions.BAD_PRICE,
    "bad_line_totals": conditions.bad_line_total(LENIENT_TOLERANCE),
}
_PRICE_RANGE_TEST = RangeTest.of_amounts("price", "product_price", LENIENT_TOLERANCE)


def _get_catalog_bounds(products: DataFrame) -> DataFrame:
    """Intersect each product's accepted price ranges and get its latest date. A null price gives an empty range."""
    bounds = named(
        low=f"max(nvl({_PRICE_RANGE_TEST.low}, 1))",
        high=f"min(nvl({_PRICE_RANGE_TEST.high}, 0))",
        since="max(price_date)",
    )
    return products.groupBy("product_id").agg(*bounds)


def _filter_suspect_lines(
    lines: DataFrame, clients: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Select the invalid, price-mismatched and early lines in one pass, so their rules can skip valid lines."""
    bounds, orphan_ids = materialize_all(
        _get_catalog_bounds(products), count_orphan_keys(lines, clients, "client_id")
    )
    enriched = lookup(
        lines, orphan_ids.selectExpr("client_id", "true AS unknown_client"), "client_id"
    )
    enriched = lookup(
        enriched, broadcast_if_small(bounds), "product_id", match_null=True
    )
    violations = [
        "unknown_client",
        "low IS NULL",
        conditions.INCOMPLETE_LINE,
        *_INVALID_VALUE_CONDITIONS.values(),
    ]
    flags = {
        PRICE_MISMATCH_LINES: f"low IS NOT NULL AND {is_not_true(f'{_PRICE_RANGE_TEST.value} BETWEEN low AND high')}",
        EARLY_LINES: is_true("date < since"),
        INVALID_LINES: is_true(any_of(violations)),
    }
    flagged_lines = materialize(
        filter_flagged(enriched, **flags).select(*lines.columns, *flags)
    )
    lines_by_flag = {
        flag: flagged_lines.filter(flag).select(lines.columns) for flag in flags
    }
    # Materialise the invalid lines separately: most rules read them, and discounted lines can far outnumber them.
    return lines_by_flag | {INVALID_LINES: materialize(lines_by_flag[INVALID_LINES])}


def build_diagnostic_tables(feeds: TypedFeeds) -> dict[str, DataFrame]:
    """Build the input tables shared by the metrics and the violation listings from staged feeds."""
    lines = feeds.lines.select(LINE_NO, *LINE_FEED.columns)
    products = as_product_feed(feeds.catalog)
    bad_key_lines, subsets = run_concurrently(
        lines.sparkSession,
        lambda: rows_with_null_or_duplicate_key(lines, LINE_FEED.key),
        lambda: _filter_suspect_lines(lines, feeds.clients, products),
    )
    return {
        CLIENT: feeds.clients,
        PRODUIT: products,
        TRANSACTIONS: lines,
        SUSPECT_LINES: bad_key_lines,
        **subsets,
    }


def _duplicate_metrics(table: str, feed: Feed) -> list[tuple[str, Rule]]:
    return [
        ("duplicate_rows", rules.all_copies(table, feed.columns)),
        (f"{feed.key}_valid", rules.primary_key(table, feed.key)),
    ]


def _sales_metrics() -> list[tuple[str, Rule]]:
    total_mismatch = LENIENT_TOLERANCE.rejects(
        conditions.FIRST_STATED_CART_TOTAL, conditions.COMPUTED_CART_TOTAL
    )
    price_rule = rules.close_to(
        PRICE_MISMATCH_LINES,
        "price",
        PRODUIT,
        "product_price",
        "product_id",
        LENIENT_TOLERANCE,
    )
    return [
        (
            "unknown_clients",
            rules.foreign_key(INVALID_LINES, "client_id", CLIENT, nullable=True),
        ),
        (
            "unknown_products",
            rules.foreign_key(INVALID_LINES, "product_id", PRODUIT, nullable=True),
        ),
        (
            "multi_client_carts",
            rules.single_value(TRANSACTIONS, "cart_id", "client_id"),
        ),
        ("multi_date_carts", rules.single_value(TRANSACTIONS, "cart_id", "date")),
        (
            "multi_total_carts",
            rules.single_value(TRANSACTIONS, "cart_id", "cart_price"),
        ),
        *(
            (name, rules.rows_where(INVALID_LINES, condition))
            for name, condition in _INVALID_VALUE_CONDITIONS.items()
        ),
        ("bad_cart_totals", rules.per_key(TRANSACTIONS, "cart_id", total_mismatch)),
        ("catalog_price_gaps", price_rule),
        ("catalog_price_gaps", rules.foreign_key(INVALID_LINES, "product_id", PRODUIT)),
        (
            "sales_before_price_date",
            rules.not_before(EARLY_LINES, "date", PRODUIT, "price_date", "product_id"),
        ),
    ]


def _metrics_by_table() -> dict[str, list[tuple[str, Rule]]]:
    """Return the ``(metric name, rule)`` pairs for each table."""
    return {
        CLIENT: _duplicate_metrics(CLIENT, CLIENT_FEED),
        PRODUIT: _duplicate_metrics(PRODUIT, INTERNAL_FEED),
        TRANSACTIONS: _duplicate_metrics(SUSPECT_LINES, LINE_FEED) + _sales_metrics(),
    }


class DiagnosticResult(NamedTuple):
    """Results of the diagnostic rules. Each rule is evaluated once for both its count and its violating rows.

    Attributes:
        tallies: One row per ``metric``. A metric ending in ``_valid`` is 1 for a valid primary key and 0 otherwise.
        listings: The violating rows of CLIENT, PRODUIT and TRANSACTIONS, each labelled with its ``metric``.
            A cart is listed with all its lines. A line that conflicts with the catalogue includes its number
            of ``conflicts``, which is its contribution to the metric.
    """

    tallies: DataFrame
    listings: dict[str, DataFrame]


def run_diagnostics(tables: Tables) -> DiagnosticResult:
    """Run the diagnostic rules on the output of ``build_diagnostic_tables``."""
    spark = tables[TRANSACTIONS].sparkSession
    metrics = _metrics_by_table()

    def evaluate_table(table: str) -> tuple[DataFrame, DataFrame]:
        columns = _FEED_BY_TABLE[table].columns
        source = INVALID_LINES if table == TRANSACTIONS else table
        null_rule = rules.missing_cells(source, columns)
        counts, violations = count_and_list_violations(
            tables, [(_NULL_COLUMNS_METRIC, null_rule), *metrics[table]]
        )
        num_null_cols = count_true(f"bool_or({column} IS NULL)" for column in columns)
        null_metric = tables[source].agg(
            *named(
                **{BROKEN_RULE: literal(_NULL_COLUMNS_METRIC), CONFLICTS: num_null_cols}
            )
        )
        counts = union_by_name(
            [counts.filter(col(BROKEN_RULE) != _NULL_COLUMNS_METRIC), null_metric]
        )
        return counts, violations.withColumnRenamed(BROKEN_RULE, "metric")

    results = run_concurrently_by_key(spark, evaluate_table, metrics)
    totals = {name: 0 for named_rules in metrics.values() for name, _ in named_rules}
    totals |= (
        union_by_name(counts for counts, _ in results.values())
        .groupBy(BROKEN_RULE)
        .sum(CONFLICTS)
        .collect()
    )
    metric_rows = (
        (name, int(total == 0) if name.endswith("_valid") else total)
        for name, total in totals.items()
    )
    metrics_df = create_literal_df(spark, metric_rows, "metric string, nombre bigint")
    return DiagnosticResult(
        metrics_df, {table: violations for table, (_, violations) in results.items()}
    )
