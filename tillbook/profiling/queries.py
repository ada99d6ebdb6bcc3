"""Predefined profiling queries for the feeds. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import (
    CLIENT,
    CLIENT_FEED,
    FEEDS,
    LIGNE_PANIER,
    LINE_FEED,
    LINE_NO,
    PRODUIT,
    TRANSACTIONS,
)
from tillbook.operators import profile
from tillbook.operators.ordering import head_and_tail
from tillbook.operators.reshape import for_each_table, union_with_label
from tillbook.operators.sampling import sample_groups
from tillbook.preparation.normalize import as_product_feed
from tillbook.profiling import feeds
from tillbook.sources.data_folder import DataFolder


def _raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        DataFolder(spark, data_dir).raw(LINE_FEED).select(LINE_NO, *LINE_FEED.columns)
    )


def feed_head_and_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` lines of the raw transactions feed, in source order."""
    return head_and_tail(_raw_lines(spark, data_dir), n, LINE_NO)


def audit_sample_carts(
    spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of raw lines, keeping carts complete so that cart-level checks still apply."""
    return sample_groups(_raw_lines(spark, data_dir), "cart_id", rate, seed)


def table_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each feed and each published table."""
    data = DataFolder(spark, data_dir)
    return for_each_table(
        feeds.feed_tables(data.raw_feeds()) | data.published_model(), profile.dimensions
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, row count, null count, null rate and exact distinct count of every raw feed column."""
    return feeds.profile_feed_columns(DataFolder(spark, data_dir).raw_feeds())


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile very large feeds with exact row and null counts and approximate distinct counts."""
    tables = feeds.feed_tables(DataFolder(spark, data_dir).raw_feeds())
    return for_each_table(tables, profile.estimated_column_profile, "dataset")


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys among the client, product and cart ids of the transactions feed, such as a catch-all client."""
    return profile.dominant_values(
        _raw_lines(spark, data_dir), ["client_id", "product_id", "cart_id"], share
    )


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per typed feed column, including those after a cart's first line that the quality gate misses."""
    typed_feeds = DataFolder(spark, data_dir).typed_feeds()
    tables = {
        CLIENT: typed_feeds.clients,
        PRODUIT: as_product_feed(typed_feeds.catalog),
        TRANSACTIONS: typed_feeds.lines.select(LINE_FEED.columns),
    }
    return for_each_table(tables, profile.null_counts)


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing source values and cast failures for each date and numeric column."""
    raw = DataFolder(spark, data_dir).raw_feeds()
    return union_with_label(
        {
            feed.table: profile.profile_cast_failures(raw[feed], feed.schema)
            for feed in FEEDS
        },
        "feed",
    )


def key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed's id is a valid primary key, before and after merging the product feeds."""
    return feeds.profile_feed_keys(DataFolder(spark, data_dir).raw_feeds())


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value frequencies for the categorical client columns, to expose misspelt and missing codes."""
    return profile.rank_values_by_frequency(
        DataFolder(spark, data_dir).raw(CLIENT_FEED), ["sexe", "status"]
    )


def cart_cardinality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of distinct product and client counts per cart."""
    return feeds.cart_cardinalities(_raw_lines(spark, data_dir))


def top_carts_by_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carts with the most distinct products."""
    return feeds.widest_carts(_raw_lines(spark, data_dir))


def price_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct prices and distinct price dates per product. See ``price_history_summary`` for totals."""
    return feeds.profile_price_histories(DataFolder(spark, data_dir).catalog())


def price_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products with multiple catalogue rows, multiple prices and multiple price dates."""
    return feeds.summarise_price_histories(DataFolder(spark, data_dir).catalog())


def top_price_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty products with the longest price history in the feeds."""
    return feeds.longest_price_histories(DataFolder(spark, data_dir).catalog())


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in incoming quantities, prices and line totals against the published lines."""
    data = DataFolder(spark, data_dir)
    return feeds.line_drift(data.published(LIGNE_PANIER), data.typed(LINE_FEED))
