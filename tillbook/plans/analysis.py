"""Run the full sales analysis on the published tables and write one CSV export per section."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, max_by

from tillbook.analytics import clients, products, revenue
from tillbook.analytics.overview import SalesSums, build_sales_overview
from tillbook.errors import ReconciliationError
from tillbook.model import CLIENT, LIGNE_PANIER, PANIER, PRODUIT, Tables
from tillbook.quality.conditions import WRONG_CURRENCY_FOR_SOURCE
from tillbook.session import materialize_all, run_concurrently, scratch_scope
from tillbook.sources.exports import ExportFolder

# Exclude catalog groups with a null source or currency, which can occur in reloaded exports.
_NAMED_GROUP = "(product_source IS NOT NULL OR niveau = 'currency') AND (currency_original IS NOT NULL OR niveau = 'source')"


def _top_key_by_revenue(sales: DataFrame, key: str) -> Column:
    return sales.orderBy(desc("chiffre_affaires"), key).limit(1).select(key).scalar()


def materialize_exports(exports: ExportFolder) -> Tables:
    """Read and materialize the four CSV exports so that an analysis parses them only once."""
    model = exports.read_model()
    return dict(zip(model, materialize_all(*model.values()), strict=True))


def sales_sections(model: Tables, aggregates: SalesSums) -> dict[str, DataFrame]:
    """Build the analysis sections, keyed by name in report order, plus the single-row ``headline``."""
    daily = aggregates.daily
    per_client = aggregates.per_client.drop(*revenue.CART_EXTREMES)
    per_product = aggregates.per_product
    catalog = products.summarize_catalog(model[PRODUIT]).filter(_NAMED_GROUP)
    sections = {
        "daily_revenue": revenue.compute_cumulative_revenue(daily).orderBy("date"),
        "monthly_revenue": revenue.aggregate_monthly_sales(daily).orderBy("mois"),
        "top_products_by_quantity": products.get_top_products_by_quantity(
            model[PRODUIT], per_product
        ),
        "top_products_by_revenue": products.get_top_products_by_revenue(
            model[PRODUIT], per_product
        ),
        "top_clients": clients.get_top_clients(model[CLIENT], per_client),
        "sales_by_status": clients.aggregate_by_status(
            model[CLIENT], per_client
        ).orderBy("status"),
        "catalog": catalog.orderBy("niveau", desc("nombre_produits")),
    }
    row_count_tables = {
        "nombre_clients": CLIENT,
        "nombre_produits": PRODUIT,
        "nombre_lignes": LIGNE_PANIER,
    }
    headline = revenue.aggregate_overall_sales(daily).withColumns(
        {
            **{
                column: model[table].agg(count("*")).scalar()
                for column, table in row_count_tables.items()
            },
            "top_mois": _top_key_by_revenue(sections["monthly_revenue"], "mois"),
            "top_client_id": _top_key_by_revenue(sections["top_clients"], "client_id"),
            "top_product_id": _top_key_by_revenue(
                sections["top_products_by_revenue"], "product_id"
            ),
        }
    )
    return sections | {"headline": headline}


def _write_reconciled(
    model: Tables, sections: Tables, output: ExportFolder, result_section: str
) -> DataFrame:
    (cumulative_total,), (cart_total,) = run_concurrently(
        output.spark,
        sections["daily_revenue"].agg(max_by("chiffre_affaires_cumule", "date")).first,
        model[PANIER].agg(F.sum("cart_price")).first,
    )
    if cumulative_total != cart_total:
        raise ReconciliationError(
            f"The running total ends at {cumulative_total}, but the carts add up to {cart_total}."
        )
    output.write(sections)
    return output.read(
        result_section, sections[result_section].schema, missing_words=False
    )


def analyse_sales(model: Tables, output: ExportFolder) -> DataFrame:
    """Write every section and return the headline metrics read back from the export.

    Raises:
        ReconciliationError: If the final cumulative revenue differs from the total cart revenue.
    """
    return _write_reconciled(
        model, sales_sections(model, SalesSums.of(model)), output, "headline"
    )


def analyse_exports(exports: ExportFolder, output: ExportFolder) -> DataFrame:
    """Write the ``analyse_sales`` sections using only the four CSV exports, and return the written ``overview``.

    Because exports can be edited, this also writes ``currency_conflicts``: products whose currency does not match
    their source. ``buyers_by_status`` reports the shares among clients who made a purchase.
    """
    with scratch_scope(output.spark):
        model = materialize_exports(exports)
        aggregates = SalesSums.of(model)
        buyers = clients.aggregate_by_status(
            model[CLIENT], aggregates.per_client, buyers_only=True
        )
        sections = sales_sections(model, aggregates) | {
            "buyers_by_status": buyers.orderBy("status"),
            "currency_conflicts": model[PRODUIT].filter(WRONG_CURRENCY_FOR_SOURCE),
            "overview": build_sales_overview(model, aggregates),
        }
        return _write_reconciled(model, sections, output, "overview")
