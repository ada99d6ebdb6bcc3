"""Sales by product and catalogue statistics.

Lines are aggregated per product before joining the product table, so a best seller cannot skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, asc, col, desc, lag, when

from tillbook.functions.dates import month_of
from tillbook.functions.expressions import named
from tillbook.functions.money import cast_to_money_total, rounded_ratio
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import row_numbers, running_totals, top_k

_LINE_MEASURES = {
    "quantite_vendue": "sum(amount)",
    "chiffre_affaires": "sum(products_price)",
}


def _revenue_sort_order() -> list[Column]:
    return [desc("chiffre_affaires"), asc("product_id")]


def aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Return units sold, revenue and distinct cart count for each sold product."""
    return lines.groupBy("product_id").agg(
        *named(**_LINE_MEASURES, nombre_paniers="count(DISTINCT cart_id)")
    )


def get_top_products_by_quantity(
    products: DataFrame, sales: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` known products by units sold, given ``sales`` from ``aggregate_product_sales``."""
    product_details = products.select(
        "product_id", "product_name", "product_source", "currency_original"
    )
    product_totals = sales.select(
        "product_id", "quantite_vendue", "nombre_paniers", "chiffre_affaires"
    )
    return top_k(
        product_details.join(product_totals, "product_id"),
        k,
        [desc("quantite_vendue"), "product_id"],
    )


def get_top_products_by_revenue(
    products: DataFrame, sales: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` known products by revenue, given ``sales`` from ``aggregate_product_sales``."""
    sold_products = products.join(sales, "product_id").select(
        "product_id", "product_name", *_LINE_MEASURES
    )
    return top_k(sold_products, k, _revenue_sort_order())


def get_top_products_per_month(
    products: DataFrame, carts: DataFrame, lines: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue for each month.

    Each row includes the product's rank in the previous calendar month, even if it was outside the top ``k``.
    """
    monthly_sales = (
        lookup(
            lines,
            carts.selectExpr("cart_id", "trunc(date, 'month') AS month"),
            "cart_id",
            "inner",
        )
        .groupBy("month", "product_id")
        .agg(*named(**_LINE_MEASURES))
        .join(products.select("product_id"), "product_id")
    )
    window = Window.partitionBy("product_id").orderBy("month")
    previous_rank = when(
        lag("month").over(window) == add_months("month", -1), lag("rang").over(window)
    )
    return (
        row_numbers(monthly_sales, _revenue_sort_order(), by=["month"])
        .withColumn("rang_precedent", previous_rank)
        .filter(col("rang") <= k)
        .join(products, "product_id")
        .select(
            *named(mois=month_of("month")),
            "product_id",
            "product_name",
            *_LINE_MEASURES,
            "rang",
            "rang_precedent",
        )
    )


def assign_abc_classes(
    lines: DataFrame, a_threshold_pct: int = 80, b_threshold_pct: int = 95
) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    sales = lines.groupBy("product_id").agg(
        *named(chiffre_affaires="sum(products_price)")
    )
    ranked = running_totals(
        sales, _revenue_sort_order(), {"rang": "1", "reached": "chiffre_affaires"}
    )
    preceding_revenue = cast_to_money_total("reached - chiffre_affaires")
    total_revenue = cast_to_money_total("reached_total")
    class_expr = f"""CASE
        WHEN {preceding_revenue} * 100 < {total_revenue} * {a_threshold_pct} THEN 'A'
        WHEN {preceding_revenue} * 100 < {total_revenue} * {b_threshold_pct} THEN 'B'
        ELSE 'C'
    END"""
    abc_columns = named(
        chiffre_affaires_cumule=cast_to_money_total("reached"), classe=class_expr
    )
    return ranked.select("product_id", "chiffre_affaires", "rang", *abc_columns)


def summarize_catalog(products: DataFrame) -> DataFrame:
    """Count products by source, by currency and by (source, currency) pair.

    Price statistics are reported only per pair, so that currencies are never mixed.
    """
    source_col = "product_source"
    currency_col = "currency_original"
    price_col = "product_price_original"
    grouping_level = f"if(grouping({currency_col}) = 1, 'source', if(grouping({source_col}) = 1, 'currency', 'both'))"
    price_stats = {
        "prix_moyen": rounded_ratio(f"sum({price_col})", f"count({price_col})"),
        "prix_minimum": f"min({price_col})",
        "prix_maximum": f"max({price_col})",
    }
    pair_stats = {
        name: f"if(grouping_id() = 0, {expr}, NULL)"
        for name, expr in price_stats.items()
    }
    return (
        products.groupingSets(
            [[source_col], [currency_col], [source_col, currency_col]],
            source_col,
            currency_col,
        )
        .agg(*named(niveau=grouping_level, nombre_produits="count(*)", **pair_stats))
        .select("niveau", source_col, currency_col, "nombre_produits", *price_stats)
    )
