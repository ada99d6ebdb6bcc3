"""Revenue over time. ``aggregate_daily_sales`` scans the carts once, and the rollups derive from its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from tillbook.functions.dates import month_of
from tillbook.functions.expressions import literal, named
from tillbook.functions.money import cast_to_money_total, rounded_ratio, sum_or_zero
from tillbook.functions.sketches import distinct_sketch
from tillbook.operators.reshape import explode_records

# Cart aggregates and their rollup expressions. Revenue is null for a group without carts.
CART_MEASURES = {"nombre_paniers": "count(*)", "chiffre_affaires": "sum(cart_price)"}
CART_EXTREMES = {
    "panier_minimum": "min(cart_price)",
    "panier_maximum": "max(cart_price)",
}
CART_ROLLUP_MEASURES = {
    "nombre_paniers": sum_or_zero("nombre_paniers"),
    "chiffre_affaires": cast_to_money_total("sum(chiffre_affaires)"),
}


def with_mean_cart_value(sales_df: DataFrame) -> DataFrame:
    """Add the mean cart value to a DataFrame with the ``CART_MEASURES`` columns."""
    return sales_df.withColumn(
        "panier_moyen", expr(rounded_ratio("chiffre_affaires", "nombre_paniers"))
    )


def aggregate_daily_sales(carts_df: DataFrame) -> DataFrame:
    """Return the cart count, revenue, and minimum and maximum cart value for each day with sales."""
    return carts_df.groupBy("date").agg(*named(**CART_MEASURES, **CART_EXTREMES))


def compute_cumulative_revenue(daily_df: DataFrame) -> DataFrame:
    """Return daily revenue with its running total. The unpartitioned window holds only one row per day."""
    revenue_columns = named(
        chiffre_affaires_journalier="chiffre_affaires",
        chiffre_affaires_cumule=cast_to_money_total(
            "sum(chiffre_affaires) OVER (ORDER BY date)"
        ),
    )
    return daily_df.select("date", "nombre_paniers", *revenue_columns)


def aggregate_monthly_sales(daily_df: DataFrame) -> DataFrame:
    """Return the cart count, revenue and mean cart value for each month with sales."""
    return with_mean_cart_value(
        daily_df.groupBy(*named(mois=month_of("date"))).agg(
            *named(**CART_ROLLUP_MEASURES)
        )
    )


def aggregate_overall_sales(daily_df: DataFrame) -> DataFrame:
    """Return one row with the sales date range, total revenue, and mean, minimum and maximum cart value."""
    cart_count, revenue = CART_ROLLUP_MEASURES.values()
    aggregates = named(
        premiere_date="min(date)",
        derniere_date="max(date)",
        nombre_jours_avec_ventes="count(date)",
        nombre_paniers=cart_count,
        chiffre_affaires_total=revenue,
        panier_moyen=rounded_ratio(revenue, cart_count),
        panier_minimum="min(panier_minimum)",
        panier_maximum="max(panier_maximum)",
    )
    return daily_df.agg(*aggregates)


def estimate_cart_value_percentiles(
    carts_df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate cart value percentiles per month and overall (``all``), with relative rank error ``1 / accuracy``."""
    estimates = percentile_approx(
        "cart_price", [pct / 100 for pct in percentiles], accuracy
    )
    records = (
        {"centile": literal(pct), "valeur": f"estimates[{index}]"}
        for index, pct in enumerate(percentiles)
    )
    return (
        carts_df.selectExpr(
            f"explode(array({month_of('date')}, 'all')) AS mois", "cart_price"
        )
        .groupBy("mois")
        .agg(count("*").alias("nombre_paniers"), estimates.alias("estimates"))
        .select("*", explode_records(records))
        .select("mois", "centile", "nombre_paniers", "valeur")
    )


def build_daily_buyer_summaries(carts_df: DataFrame) -> DataFrame:
    """Return the cart count, revenue and a HyperLogLog sketch of buyers (at most 16 KB) per day."""
    return carts_df.groupBy("date").agg(
        *named(**CART_MEASURES, acheteurs=distinct_sketch("client_id"))
    )


def estimate_buyers_per_period(summaries_df: DataFrame) -> DataFrame:
    """Roll up cart counts, revenue and approximate distinct buyers per day, per month and overall.

    Filter the summaries by date first to get any other period.
    """
    periods = {"day": "string(date)", "month": month_of("date"), "all": "'all'"}
    levels = explode_records(
        {"niveau": literal(level), "periode": period}
        for level, period in periods.items()
    )
    return (
        summaries_df.select("*", levels)
        .groupBy("niveau", "periode")
        .agg(
            *named(
                **CART_ROLLUP_MEASURES,
                acheteurs_estimes="hll_sketch_estimate(hll_union_agg(acheteurs))",
            )
        )
    )
