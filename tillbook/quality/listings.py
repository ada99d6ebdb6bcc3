"""Row-level listings of data quality violations, with the columns needed to correct the feeds.

All functions take typed feeds unless stated otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tillbook.functions.expressions import literal, named
from tillbook.functions.money import (
    LENIENT_TOLERANCE,
    STRICT_TOLERANCE,
    Tolerance,
    cast_to_money_total,
)
from tillbook.functions.predicates import any_of, has_multiple_values
from tillbook.model import (
    CLIENT,
    CLIENT_FEED,
    LIGNE_PANIER,
    LINE_FEED,
    LINE_NO,
    PANIER,
    PRODUIT,
    Tables,
    TypedFeeds,
)
from tillbook.operators.comparisons import RangeTest, conflicting_pairs, count_per_key
from tillbook.operators.conform import conform
from tillbook.operators.duplicates import (
    count_rows_per_key,
    find_duplicate_rows,
    rows_with_null_or_duplicate_key,
    isolate_rows_by_key,
)
from tillbook.operators.joins import count_orphan_keys, flag_orphans, lookup
from tillbook.operators.ordering import row_numbers, sorted_rows
from tillbook.operators.quantiles import cumulative_counts, lower_quantile
from tillbook.operators.reshape import (
    explode_records,
    explode_records,
    filter_flagged,
    union_with_label,
)
from tillbook.preparation.normalize import COMPARABLE_WITH_SALES, as_product_feed
from tillbook.quality import conditions
from tillbook.session import materialize

_LINE_ID_COLUMNS = (LINE_NO, "trsx_id", "cart_id", "product_id")


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return lines duplicated across all feed columns, with each group's size and first line number."""
    candidates = rows_with_null_or_duplicate_key(
        lines.select(LINE_NO, *LINE_FEED.columns), LINE_FEED.key
    )
    return find_duplicate_rows(
        candidates, LINE_FEED.columns, first_line_no=f"min({LINE_NO})"
    )


def find_duplicate_product_ids(catalog: DataFrame) -> DataFrame:
    """Return catalog rows with a duplicate product id, sorted by id, flagging ids that appear in both feeds."""
    duplicate_ids = count_rows_per_key(
        catalog, ["product_id"], in_both_feeds=has_multiple_values("product_source")
    ).filter("copies > 1")
    products = catalog.selectExpr(
        "product_id",
        "product_name",
        "product_price_original AS product_price",
        "price_date",
        "product_source",
        "monotonically_increasing_id() AS serial",
    )
    duplicates = lookup(products, duplicate_ids, "product_id", "inner", match_null=True)
    return (
        sorted_rows(duplicates, "product_id", "serial")
        .drop("serial")
        .withColumnRenamed("copies", "nombre_lignes")
    )


def find_lines_with_unknown_ids(feeds: TypedFeeds) -> DataFrame:
    """Return lines that reference a client or product missing from the other feeds. Null ids are not flagged."""
    lines = feeds.lines.select(LINE_NO, "trsx_id", "cart_id", "client_id", "product_id")
    lines = flag_orphans(lines, feeds.clients, "client_id", "unknown_client")
    lines = flag_orphans(lines, feeds.catalog, "product_id", "unknown_product")
    return lines.filter("unknown_client OR unknown_product")


def find_foreign_key_violations(model: Tables) -> DataFrame:
    """Return the sorted orphan foreign keys in carts and lines, with the number of rows affected by each."""
    orphan_counts = {
        key: count_orphan_keys(model[child], model[parent], key).toDF(
            "valeur", "nombre_lignes"
        )
        for child, key, parent in (
            (PANIER, "client_id", CLIENT),
            (LIGNE_PANIER, "product_id", PRODUIT),
        )
    }
    return sorted_rows(union_with_label(orphan_counts, "colonne"), "colonne", "valeur")


def find_invalid_client_values(raw_clients: DataFrame) -> DataFrame:
    """Return one row per raw client record and violated rule, with the original string value."""
    raw_columns = {f"given_{name}": name for name in conditions.CLIENT_VIOLATIONS}
    clients = conform(
        raw_clients.select("*", *named(**raw_columns)),
        CLIENT_FEED.schema,
        keep=list(raw_columns),
    )
    column_checks = (
        {"colonne": literal(name), "valeur": f"given_{name}", "faulty": condition}
        for name, condition in conditions.CLIENT_VIOLATIONS.items()
    )
    return (
        clients.select("client_id", explode_records(column_checks))
        .filter("faulty")
        .drop("faulty")
    )


def find_invalid_products(products: DataFrame) -> DataFrame:
    """Return products with an invalid currency, source, source-currency combination or price."""
    return filter_flagged(
        products.select(
            "product_id",
            "product_name",
            "product_source",
            "currency_original",
            "product_price_original",
        ),
        bad_currency=conditions.BAD_CURRENCY,
        bad_source=conditions.BAD_SOURCE,
        bad_pair=conditions.WRONG_CURRENCY_FOR_SOURCE,
        bad_price=conditions.BAD_CATALOG_PRICE,
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose quantity or unit price would block publication."""
    line_details = lines.select(*_LINE_ID_COLUMNS, "amount", "price")
    return filter_flagged(
        line_details, bad_amount=conditions.BAD_AMOUNT, bad_price=conditions.BAD_PRICE
    )


def find_line_total_mismatches(
    lines: DataFrame, tolerance: Tolerance = LENIENT_TOLERANCE
) -> DataFrame:
    """Return lines whose total differs from quantity times unit price, with the computed total."""
    # Spark does not push the filter below a generator, so the predicate reuses the cast values instead of recasting.
    typed_lines = lines.select(
        explode_records(
            [
                {
                    name: name
                    for name in (*_LINE_ID_COLUMNS, "amount", "price", "products_price")
                }
            ]
        )
    )
    mismatches = typed_lines.filter(conditions.bad_line_total(tolerance))
    return mismatches.select(
        "*", *named(products_price_calcule=conditions.COMPUTED_LINE_TOTAL)
    )


def find_inconsistent_cart_lines(lines: DataFrame) -> DataFrame:
    """Return all lines of carts with conflicting clients, dates or totals, sorted by cart."""
    carts = lines.groupBy("cart_id").agg(*named(**conditions.CART_INCONSISTENCIES))
    line_details = lines.select(
        LINE_NO, "cart_id", "trsx_id", "client_id", "date", "cart_price"
    )
    inconsistent_lines = lookup(
        line_details,
        carts.filter(any_of(conditions.CART_INCONSISTENCIES)),
        "cart_id",
        "inner",
    )
    return sorted_rows(inconsistent_lines, "cart_id", LINE_NO)


def _filter_total_mismatches(totals: DataFrame, tolerance: Tolerance) -> DataFrame:
    mismatches = totals.filter(tolerance.rejects("cart_price", "cart_price_calcule"))
    return mismatches.select(
        "*", *named(ecart=cast_to_money_total("cart_price - cart_price_calcule"))
    )


def find_cart_total_mismatches(
    lines: DataFrame, tolerance: Tolerance = LENIENT_TOLERANCE
) -> DataFrame:
    """Return carts whose first declared total is missing or differs from the sum of their lines."""
    totals = named(
        cart_price=conditions.FIRST_STATED_CART_TOTAL,
        cart_price_calcule=conditions.COMPUTED_CART_TOTAL,
    )
    return _filter_total_mismatches(
        lines.dropna(subset="cart_id").groupBy("cart_id").agg(*totals), tolerance
    )


def find_header_total_mismatches(
    carts: DataFrame, cart_lines: DataFrame, tolerance: Tolerance = STRICT_TOLERANCE
) -> DataFrame:
    """Return carts whose totals differ between PANIER and LIGNE_PANIER, including carts found in only one table."""
    computed_totals = (
        cart_lines.dropna(subset="cart_id")
        .groupBy("cart_id")
        .agg(*named(cart_price_calcule=conditions.COMPUTED_CART_TOTAL))
    )
    return _filter_total_mismatches(
        carts.select("cart_id", "cart_price").join(computed_totals, "cart_id", "full"),
        tolerance,
    )


def find_catalog_price_mismatches(
    lines: DataFrame, catalog: DataFrame, tolerance: Tolerance = LENIENT_TOLERANCE
) -> DataFrame:
    """Join each line to its product's differing catalog prices, in any currency. Unknown products count as mismatches."""
    sales = lines.select(LINE_NO, "trsx_id", "date", "product_id", "price")
    prices = as_product_feed(catalog).drop("product_name")
    is_mismatch = tolerance.rejects("price", "product_price")
    mismatches = conflicting_pairs(
        sales, prices, "product_id", "product_price", is_mismatch, "left"
    )
    return mismatches.select(
        "*", *named(ecart_prix_catalogue=cast_to_money_total("price - product_price"))
    )


def find_lines_before_price_date(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each line to every catalog row for its product that is dated after the sale."""
    sales = lines.select(LINE_NO, "trsx_id", "product_id", "date", "price")
    early_sales = conflicting_pairs(
        sales, as_product_feed(catalog), "product_id", "price_date", "date < price_date"
    )
    return early_sales.select(
        LINE_NO, "trsx_id", "product_id", "date", "price_date", "price", "product_price"
    )


def summarize_price_mismatches_by_product(
    lines: DataFrame, catalog: DataFrame, tolerance: Tolerance = STRICT_TOLERANCE
) -> DataFrame:
    """Count comparisons and mismatches below and above the catalog price for each internal product with a mismatch."""
    range_test = RangeTest.of_amounts("price", "product_price_original", tolerance)
    counts = count_per_key(
        lines, catalog.filter(COMPARABLE_WITH_SALES), "product_id", range_test
    )
    metrics = named(
        nombre_comparaisons="pairs",
        nombre_ecarts="pairs - `within`",
        ecarts_dessous="below",
        ecarts_dessus="above",
    )
    return counts.select("product_id", *metrics).filter("nombre_ecarts > 0")


def find_repeated_product_lines(lines: DataFrame) -> DataFrame:
    """Return lines whose product repeats in their cart, with row numbers. Fewer ids than lines indicates resent lines."""
    key_columns = ["cart_id", "product_id"]
    candidates = isolate_rows_by_key(
        lines.select(LINE_NO, *key_columns, "trsx_id"), key_columns
    )
    duplicates = find_duplicate_rows(
        candidates, key_columns, nombre_trsx="count(DISTINCT trsx_id)"
    )
    sort_order = [asc_nulls_last(name) for name in (*key_columns, "trsx_id", LINE_NO)]
    return row_numbers(
        duplicates.withColumnRenamed("copies", "nombre_lignes"), sort_order
    )


def find_price_outliers(
    lines: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's exact lower median.

    A misplaced decimal point passes every arithmetic check, because the totals were computed from the incorrect price.
    """
    sales = lines.selectExpr(
        LINE_NO, "trsx_id", "product_id", "if(price > 0, price, NULL) AS price"
    )
    median_prices = (
        cumulative_counts(sales.dropna(subset="product_id"), "price", ["product_id"])
        .groupBy("product_id")
        .agg(
            *named(
                prix_median=lower_quantile("price", 1, 2), nombre_lignes="sum(copies)"
            )
        )
        .filter(f"nombre_lignes >= {min_lines}")
    )
    is_outlier = f"price > prix_median * {factor} OR price * {factor} < prix_median"
    return lookup(sales, materialize(median_prices), "product_id", "inner").filter(
        is_outlier
    )
