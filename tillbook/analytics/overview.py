"""Combine all sales and catalogue measures into one long-format table for filtering in a spreadsheet."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.analytics.clients import get_top_clients
from tillbook.analytics.products import (
    get_top_products_by_quantity,
    aggregate_product_sales,
)
from tillbook.analytics.revenue import (
    CART_EXTREMES,
    CART_MEASURES,
    CART_ROLLUP_MEASURES,
    aggregate_daily_sales,
)
from tillbook.functions.dates import month_of
from tillbook.functions.expressions import named
from tillbook.functions.money import cast_to_money_total, rounded_ratio
from tillbook.model import CLIENT, LIGNE_PANIER, PANIER, PRODUIT, Tables
from tillbook.operators.reshape import for_each_table, union_by_name
from tillbook.session import materialize_all

_MEASURE_COLUMNS = (
    "nombre",
    "quantite_vendue",
    "chiffre_affaires",
    "ca_cumule",
    "moyenne",
    "minimum",
    "maximum",
)


class SalesSums(NamedTuple):
    """Sales aggregates by day, client and product, shared by all sections of an analysis."""

    daily: DataFrame
    per_client: DataFrame
    per_product: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "SalesSums":
        """Aggregate carts and lines once and materialize the results."""
        per_client = (
            tables[PANIER]
            .groupBy("client_id")
            .agg(*named(**CART_MEASURES, **CART_EXTREMES))
        )
        return cls(
            *materialize_all(
                aggregate_daily_sales(tables[PANIER]),
                per_client,
                aggregate_product_sales(tables[LIGNE_PANIER]),
            )
        )


def _aggregate_carts_by(sales: DataFrame, key_expr: str) -> DataFrame:
    cart_count, revenue = CART_ROLLUP_MEASURES.values()
    measures = named(
        nombre=cart_count,
        moyenne=rounded_ratio(revenue, cart_count),
        chiffre_affaires=revenue,
        minimum="min(panier_minimum)",
        maximum="max(panier_maximum)",
    )
    return sales.groupBy(*named(cle=key_expr)).agg(*measures).dropna(subset="cle")


def _aggregate_catalog_prices(products: DataFrame) -> DataFrame:
    price_col = "product_price_original"
    measures = named(
        nombre="count(*)",
        moyenne=rounded_ratio(f"sum({price_col})", f"count({price_col})"),
        minimum=f"min({price_col})",
        maximum=f"max({price_col})",
    )
    return (
        products.groupBy(*named(cle="product_source || '/' || currency_original"))
        .agg(*measures)
        .dropna(subset="cle")
    )


def build_sales_overview(tables: Tables, aggregates: SalesSums) -> DataFrame:
    """Return one row per ``section`` and key (``cle``). Null keys are dropped, and inapplicable measures are null.

    ``total``, ``jour``, ``mois``, ``statut`` and ``top_client`` aggregate carts, the last two for known clients only.
    ``top_produit`` lists the top known products by units sold, with their cart counts. ``catalogue`` holds price
    statistics by source and currency, and ``dimensions`` holds each table's row count.
    """
    running_total = named(
        ca_cumule=cast_to_money_total("sum(chiffre_affaires) OVER (ORDER BY cle)")
    )
    top_products = get_top_products_by_quantity(tables[PRODUIT], aggregates.per_product)
    sections = {
        "total": _aggregate_carts_by(aggregates.daily, "'all'"),
        "jour": _aggregate_carts_by(aggregates.daily, "string(date)").select(
            "*", *running_total
        ),
        "mois": _aggregate_carts_by(aggregates.daily, month_of("date")),
        "statut": _aggregate_carts_by(
            tables[CLIENT].join(aggregates.per_client, "client_id"), "status"
        ),
        "top_client": _aggregate_carts_by(
            get_top_clients(tables[CLIENT], aggregates.per_client), "client_id"
        ),
        "top_produit": top_products.withColumnsRenamed(
            {"product_id": "cle", "nombre_paniers": "nombre"}
        ),
        "catalogue": _aggregate_catalog_prices(tables[PRODUIT]),
        "dimensions": for_each_table(
            tables, lambda df: df.agg(*named(nombre="count(*)")), "cle"
        ),
    }
    section_dfs = (
        df.selectExpr(f"'{name}' AS section", "*") for name, df in sections.items()
    )
    return union_by_name(section_dfs, fill_missing=True).select(
        "section", "cle", *_MEASURE_COLUMNS
    )
