"""Predefined sales queries over the published tables. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import affinity, clients, currency, facts, products, revenue
from tillbook.model import CLIENT, LIGNE_PANIER, PANIER, PRODUIT
from tillbook.session import create_scratch_folder, create_literal_df
from tillbook.sources.data_folder import DataFolder
from tillbook.sources.releases import ReleaseStore


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return list(DataFolder(spark, data_dir).published_model(*names).values())


def _read_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).published(PANIER)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).published(LIGNE_PANIER)


def revenue_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales date range, total revenue, and mean, minimum and maximum cart value."""
    return revenue.aggregate_overall_sales(
        revenue.aggregate_daily_sales(_read_carts(spark, data_dir))
    )


def revenue_daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart count, revenue and cumulative revenue per day."""
    return revenue.compute_cumulative_revenue(
        revenue.aggregate_daily_sales(_read_carts(spark, data_dir))
    )


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart count, revenue and mean cart value per month."""
    return revenue.aggregate_monthly_sales(
        revenue.aggregate_daily_sales(_read_carts(spark, data_dir))
    )


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of cart value, per month and overall."""
    return revenue.estimate_cart_value_percentiles(_read_carts(spark, data_dir))


def approx_buyers_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily buyer sketches, then estimate distinct buyers per period from the stored sketches alone."""
    with ReleaseStore(
        spark, target or create_scratch_folder(spark, "buyers")
    ).draft() as release_dir:
        revenue.build_daily_buyer_summaries(_read_carts(spark, data_dir)).write.parquet(
            release_dir
        )
    return revenue.estimate_buyers_per_period(spark.read.parquet(release_dir))


def sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clients, carts and revenue by client status, including clients with no purchases."""
    clients_df, carts_df = _read_tables(spark, data_dir, CLIENT, PANIER)
    return clients.aggregate_by_status(
        clients_df, clients.aggregate_client_sales(carts_df)
    )


def buyers_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clients, carts and revenue by client status, excluding clients with no purchases."""
    clients_df, carts_df = _read_tables(spark, data_dir, CLIENT, PANIER)
    return clients.aggregate_by_status(
        clients_df, clients.aggregate_client_sales(carts_df), buyers_only=True
    )


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by revenue."""
    clients_df, carts_df = _read_tables(spark, data_dir, CLIENT, PANIER)
    return clients.get_top_clients(clients_df, clients.aggregate_client_sales(carts_df))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, clients, carts and units, overall and by status, sex, age band and account opening year."""
    return clients.compute_dashboard_measures(
        *_read_tables(spark, data_dir, CLIENT, PANIER, LIGNE_PANIER)
    )


def client_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return clients.compute_rfm_scores(*_read_tables(spark, data_dir, CLIENT, PANIER))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer counts and revenue per cohort, defined by account opening year."""
    return clients.compute_cohort_activity(
        *_read_tables(spark, data_dir, CLIENT, PANIER)
    )


def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    products_df, lines_df = _read_tables(spark, data_dir, PRODUIT, LIGNE_PANIER)
    return products.get_top_products_by_quantity(
        products_df, products.aggregate_product_sales(lines_df)
    )


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    products_df, lines_df = _read_tables(spark, data_dir, PRODUIT, LIGNE_PANIER)
    return products.get_top_products_by_revenue(
        products_df, products.aggregate_product_sales(lines_df)
    )


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per month, with their rank in the previous month."""
    return products.get_top_products_per_month(
        *_read_tables(spark, data_dir, PRODUIT, PANIER, LIGNE_PANIER)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue and assign ABC classes by cumulative revenue share."""
    return products.assign_abc_classes(_read_lines(spark, data_dir))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published products per source and per currency, with price statistics for each combination."""
    return products.summarize_catalog(DataFolder(spark, data_dir).published(PRODUIT))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three carts, with their association metrics."""
    return affinity.find_product_pairs(_read_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of any size among products bought in the same cart."""
    return affinity.find_frequent_itemsets(_read_lines(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return affinity.compute_product_pagerank(_read_lines(spark, data_dir))


def sales_fact_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the dashboard's denormalized sales fact table, partitioned by month, and read it back."""
    path = f"{target or create_scratch_folder(spark, 'facts')}/sales_facts"
    facts.write_sales_facts(DataFolder(spark, data_dir).published_model(), path)
    return facts.read_sales_facts(spark, path)


def unreferenced_clients_and_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients with no purchases and products with no sales."""
    return facts.find_unreferenced_rows(DataFolder(spark, data_dir).published_model())


def revenue_in_euros(
    spark: SparkSession,
    data_dir: str,
    rates: DataFrame | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write each line in euros at its sale date's exchange rate, and sum revenue by month and original currency."""
    rates = (
        create_literal_df(spark, currency.DOLLAR_RATES, currency.RATE_SCHEMA)
        if rates is None
        else rates
    )
    release_store = ReleaseStore(spark, target or create_scratch_folder(spark, "euros"))
    return currency.restate_in_euros(
        DataFolder(spark, data_dir).published_model(), rates, release_store
    )
