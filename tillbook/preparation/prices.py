"""Build catalog price history and compare sale prices against it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, struct

from tillbook.functions.expressions import literal, named
from tillbook.functions.money import STRICT_TOLERANCE, Tolerance, cast_to_money_total
from tillbook.model import HOME_CURRENCY, LINE_NO
from tillbook.operators.duplicates import last_per_key
from tillbook.operators.joins import lookup_as_of, lookup_unique
from tillbook.preparation.normalize import COMPARABLE_WITH_SALES

# For each product, prefer the latest date, then the home currency, then the highest price.
_PRECEDENCE = f"struct(price_date, currency_original = {literal(HOME_CURRENCY)}, product_price_original)"


def _usable_prices(catalog: DataFrame) -> DataFrame:
    valid_prices = catalog.dropna(subset=["product_id", "price_date"]).filter(
        "product_price_original > 0"
    )
    return valid_prices.select(
        "product_id", "price_date", "product_price_original", "currency_original"
    )


def dated_prices(catalog: DataFrame) -> DataFrame:
    """Return one price per product and date, from catalog rows with an ID, a date and a positive price."""
    return last_per_key(
        _usable_prices(catalog), ["product_id", "price_date"], _PRECEDENCE
    )


def price_periods(catalog: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 price periods, from ``valid_from`` to ``valid_to`` (exclusive, null if open).

    A row with the same price and currency as the product's previous row does not start a new period. The
    window input has one row per product and date, so partition size is bounded by the number of dates.
    """
    product_window = Window.partitionBy("product_id").orderBy("price_date")
    price = struct("product_price_original", "currency_original")
    price_changes = (
        dated_prices(catalog)
        .withColumn("starts", ~price.eqNullSafe(lag(price).over(product_window)))
        .filter("starts")
    )
    return price_changes.select(
        "product_id",
        col("price_date").alias("valid_from"),
        lead("price_date").over(product_window).alias("valid_to"),
        "product_price_original",
        "currency_original",
    )


def compare_with_effective_price(
    lines: DataFrame, catalog: DataFrame, tolerance: Tolerance = STRICT_TOLERANCE
) -> DataFrame:
    """Compare each line with the internal price as of its sale date, to distinguish discounts from outdated prices."""
    internal_prices = dated_prices(catalog.filter(COMPARABLE_WITH_SALES))
    history = internal_prices.selectExpr(
        "product_id", "product_price_original AS product_price", "price_date"
    )
    sales = lines.select(LINE_NO, "product_id", "date", "price")
    comparison = f"""CASE
        WHEN price IS NULL OR product_price IS NULL THEN 'unknown'
        WHEN NOT {tolerance.rejects("price", "product_price")} THEN 'same'
        WHEN price < product_price THEN 'below'
        ELSE 'above'
    END"""
    return lookup_as_of(sales, history, "product_id", "date", "price_date").select(
        "*", *named(verdict=comparison)
    )


def attach_catalog_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join each line to its product's catalog price and compute the difference, without currency conversion.

    Raises:
        RepeatedKeyError: If ``products`` has duplicate IDs, which would fan out the join.
    """
    priced_lines = lookup_unique(
        lines.select(LINE_NO, "trsx_id", "product_id", "price"),
        products.select(
            "product_id", "product_price_original", "currency_original", "price_date"
        ),
        "product_id",
    )
    return priced_lines.select(
        "*",
        *named(
            ecart_prix_catalogue=cast_to_money_total("price - product_price_original")
        ),
    )


def catalog_changes(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Diff ``products`` against the latest valid ``catalog`` prices and return added, removed and changed products."""

    def build_price_snapshot(df: DataFrame, side: str) -> DataFrame:
        price_struct = struct(
            col("product_price_original").alias(f"{side}_price"),
            col("currency_original").alias(f"{side}_currency"),
            col("price_date").alias(f"{side}_price_date"),
        )
        return df.select("product_id", price_struct.alias(side))

    latest_prices = last_per_key(_usable_prices(catalog), ["product_id"], _PRECEDENCE)
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        build_price_snapshot(products, "old")
        .join(build_price_snapshot(latest_prices, "new"), "product_id", "full")
        .filter("old IS DISTINCT FROM new")
        .select("product_id", *named(changement=change_type), "old.*", "new.*")
    )
