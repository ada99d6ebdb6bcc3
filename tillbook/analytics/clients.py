"""Sales by client and client segment.

Carts are aggregated per client before joining the client table, so a catch-all client cannot skew the join.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, desc, struct

from tillbook.analytics.revenue import (
    CART_MEASURES,
    CART_ROLLUP_MEASURES,
    with_mean_cart_value,
)
from tillbook.functions.dates import month_of
from tillbook.functions.expressions import literal, named
from tillbook.functions.money import (
    cast_to_money_total,
    money_sum,
    percent,
    sum_or_zero,
)
from tillbook.operators.ordering import top_k
from tillbook.operators.quantiles import bucketize, cut_points
from tillbook.operators.reshape import explode_records
from tillbook.session import materialize

# Client attributes used as grouping dimensions in the dashboard.
DASHBOARD_ATTRIBUTES = {
    "total": "'all'",
    "status": "status",
    "sexe": "sexe",
    "age_band": "floor(age, -1)",
    "opening_year": "date_format(opening_date, 'yyyy')",
}


def aggregate_client_sales(carts: DataFrame) -> DataFrame:
    """Return the cart count and revenue for each buyer."""
    return carts.groupBy("client_id").agg(*named(**CART_MEASURES))


def compute_rfm_metrics(carts: DataFrame) -> DataFrame:
    """Return each buyer's recency, cart count and revenue.

    Recency is the number of days from the buyer's last cart to the latest sale date in the dataset.
    """
    last_sale_date = carts.agg(F.max("date")).scalar()
    buyers = carts.groupBy("client_id").agg(
        *named(last_cart="max(date)", **CART_MEASURES)
    )
    return buyers.select(
        "client_id",
        datediff(last_sale_date, "last_cart").alias("recence_jours"),
        *CART_MEASURES,
    )


def get_top_clients(clients: DataFrame, sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` known clients by revenue, given ``sales`` from ``aggregate_client_sales``."""
    buyers = clients.select("client_id", "name", "status").join(sales, "client_id")
    top_buyers = with_mean_cart_value(
        top_k(buyers, k, [desc("chiffre_affaires"), "client_id"])
    )
    return top_buyers.select(*buyers.columns, "panier_moyen", "rang")


def aggregate_by_status(
    clients: DataFrame, sales: DataFrame, buyers_only: bool = False
) -> DataFrame:
    """Return client count, cart count and revenue per status, with percentage shares of clients and revenue.

    ``sales`` is the output of ``aggregate_client_sales``.
    """
    by_status = (
        clients.dropna(subset="status")
        .join(sales, "client_id", "inner" if buyers_only else "left")
        .groupBy("status")
        .agg(*named(nombre_clients="count(*)", **CART_ROLLUP_MEASURES))
    )
    # Sum every measure, even unused ones, so Spark can reuse the per-status shuffles for the grand totals.
    grand_totals = by_status.agg(
        struct(*(F.sum(name).alias(name) for name in by_status.columns[1:]))
    ).scalar()
    shares = named(
        part_clients_pct=percent("nombre_clients", "whole.nombre_clients"),
        part_ca_pct=percent("chiffre_affaires", "whole.chiffre_affaires"),
    )
    return (
        with_mean_cart_value(by_status)
        .withColumn("whole", grand_totals)
        .select("*", *shares)
        .drop("whole")
    )


def compute_dashboard_measures(
    clients: DataFrame,
    carts: DataFrame,
    lines: DataFrame,
    attributes: Mapping[str, str] = DASHBOARD_ATTRIBUTES,
) -> DataFrame:
    """Aggregate clients, carts, units and revenue by each client attribute, including non-buyers.

    Units are pre-aggregated per cart so that join fan-out does not double-count cart totals.
    """
    cart_units = lines.groupBy("cart_id").agg(*named(units="sum(amount)"))
    sales = (
        carts.join(cart_units, "cart_id", "left")
        .groupBy("client_id")
        .agg(*named(**CART_MEASURES, units="sum(units)"))
    )
    segments = explode_records(
        {"attribut": literal(name), "valeur": f"string({expr})"}
        for name, expr in attributes.items()
    )
    measures = named(
        nombre_clients="count(*)",
        nombre_paniers=sum_or_zero("nombre_paniers"),
        quantite_vendue=sum_or_zero("units"),
        chiffre_affaires=money_sum("chiffre_affaires"),
    )
    return (
        clients.join(sales, "client_id", "left")
        .select("*", segments)
        .groupBy("attribut", "valeur")
        .agg(*measures)
    )


def compute_rfm_scores(
    clients: DataFrame, carts: DataFrame, num_buckets: int = 5
) -> DataFrame:
    """Assign known buyers RFM scores from 1 to ``num_buckets``, based on the share of buyers ranked strictly lower.

    Score boundaries fall exactly on quantiles, so bucketing by a few exact cut points
    avoids ranking all buyers three times.
    """
    buyers = materialize(
        clients.select("client_id", "status").join(
            compute_rfm_metrics(carts), "client_id"
        )
    )
    metric_exprs = {
        "score_r": cast_to_money_total("-recence_jours"),
        "score_f": cast_to_money_total("nombre_paniers"),
        "score_m": cast_to_money_total("chiffre_affaires"),
    }
    boundaries = cut_points(buyers, metric_exprs, num_buckets)
    return buyers.withColumns(
        {
            name: F.expr(bucketize(expr, boundaries[name]))
            for name, expr in metric_exprs.items()
        }
    )


def compute_cohort_activity(clients: DataFrame, carts: DataFrame) -> DataFrame:
    """Return cohort size, buyer count, revenue and buyer share by account opening year and sale month."""
    cohorts = clients.selectExpr("client_id", "year(opening_date) AS cohorte")
    cohort_sizes = cohorts.groupBy("cohorte").agg(*named(nombre_clients="count(*)"))
    activity = (
        carts.groupBy("client_id", *named(mois=month_of("date")))
        .agg(*named(**CART_MEASURES))
        .join(cohorts, "client_id")
        .groupBy("cohorte", "mois")
        .agg(
            *named(
                nombre_acheteurs="count(*)",
                chiffre_affaires=money_sum("chiffre_affaires"),
            )
        )
    )
    buyer_share = named(
        part_acheteurs_pct=percent("nombre_acheteurs", "nombre_clients")
    )
    return activity.join(cohort_sizes, "cohorte").select(
        "cohorte",
        "mois",
        "nombre_clients",
        "nombre_acheteurs",
        "chiffre_affaires",
        *buyer_share,
    )
