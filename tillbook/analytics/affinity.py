"""Market basket analysis. Each cart is treated as a set of products, ignoring quantities and duplicates."""

from pyspark.sql import DataFrame

from tillbook.functions.expressions import named
from tillbook.operators.baskets import (
    Baskets,
    frequent_pairs,
    frequent_sets,
    neighbour_counts,
)
from tillbook.operators.pagerank import basket_pagerank
from tillbook.session import materialize, run_concurrently


def find_product_pairs(lines: DataFrame, min_carts: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_carts`` carts, with lift and confidence in both directions."""
    baskets = Baskets.of(lines, "cart_id", "product_id")
    pair_columns = named(
        product_a="item_a",
        product_b="item_b",
        nombre_paniers="together",
        paniers_a="support_a",
        paniers_b="support_b",
        confiance_ab="together / support_a",
        confiance_ba="together / support_b",
        lift=f"double(together) * {baskets.count()} / (double(support_a) * support_b)",
    )
    return frequent_pairs(baskets, min_carts).select(*pair_columns)


def find_frequent_itemsets(
    lines: DataFrame, min_carts: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Return itemsets of any size found in at least ``min_carts`` carts, with support >= ``1 / support_denominator``."""
    baskets = Baskets.of(lines, "cart_id", "product_id")
    basket_count = baskets.count()
    itemsets = frequent_sets(
        baskets,
        max(min_carts, (basket_count + support_denominator - 1) // support_denominator),
    )
    support = f"try_divide(together, {basket_count})"
    return itemsets.select(
        *named(
            produits="items",
            taille="size(items)",
            nombre_paniers="together",
            support=support,
        )
    )


def compute_product_pagerank(lines: DataFrame) -> DataFrame:
    """Return each sold product's neighbour count and PageRank in the co-purchase graph."""
    baskets = Baskets.of(lines, "cart_id", "product_id")
    scores, degrees = run_concurrently(
        lines.sparkSession,
        lambda: basket_pagerank(baskets),
        lambda: materialize(neighbour_counts(baskets)),
    )
    joined = scores.join(degrees, "item", "left")
    return joined.select(
        *named(product_id="item", nombre_voisins="coalesce(neighbours, 0)"), "score"
    )
