"""Profiles of the retail feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillbook.functions.expressions import named
from tillbook.functions.money import to_cents
from tillbook.model import EXTERNAL_FEED, FEEDS, INTERNAL_FEED, FeedRows
from tillbook.operators import profile
from tillbook.operators.ordering import top_k
from tillbook.operators.reshape import for_each_table

# Table name used in profiles and audits for the union of both product feeds.
CATALOG = "catalog"


def feed_tables(feeds: FeedRows) -> dict[str, DataFrame]:
    """Return the feeds keyed by table name, with only their declared columns."""
    return {feed.table: feeds[feed].select(feed.columns) for feed in FEEDS}


def feed_tables_with_catalog(feeds: FeedRows) -> dict[str, DataFrame]:
    """Return ``feed_tables`` plus the union of the two product feeds."""
    tables = feed_tables(feeds)
    return tables | {
        CATALOG: tables[INTERNAL_FEED.table].unionByName(tables[EXTERNAL_FEED.table])
    }


def feed_dimensions(raw_feeds: FeedRows) -> DataFrame:
    """Return the row and column counts of each feed."""
    return for_each_table(feed_tables(raw_feeds), profile.dimensions)


def profile_feed_columns(raw_feeds: FeedRows) -> DataFrame:
    """Compute an exact profile of every feed column from its raw text."""
    return for_each_table(feed_tables(raw_feeds), profile.column_profile, "dataset")


def profile_feed_keys(raw_feeds: FeedRows) -> DataFrame:
    """Report whether the id column of each feed, and of the merged catalogue, is a valid primary key."""
    return for_each_table(
        feed_tables_with_catalog(raw_feeds),
        lambda df: profile.key_profile(df, df.columns[0]),
    )


def cart_cardinalities(lines: DataFrame) -> DataFrame:
    """Summarise the distinct product and client counts per cart."""
    stats = profile.distinct_per_group(lines, "cart_id", ["product_id", "client_id"])
    return stats.withColumnsRenamed(
        {"groups": "nombre_paniers", "several": "paniers_multiples"}
    )


def widest_carts(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` carts by distinct product count."""
    counts = (
        lines.dropna(subset="cart_id")
        .groupBy("cart_id")
        .agg(*named(nombre_produits="count(DISTINCT product_id)"))
    )
    return top_k(counts, k, [desc("nombre_produits"), "cart_id"])


def profile_price_histories(catalog: DataFrame) -> DataFrame:
    """Count catalogue rows, distinct prices and distinct price dates per product."""
    counts = named(
        nombre_lignes="count(*)",
        nombre_prix="count(DISTINCT product_price_original)",
        nombre_dates="count(DISTINCT price_date)",
    )
    return catalog.dropna(subset="product_id").groupBy("product_id").agg(*counts)


def summarise_price_histories(catalog: DataFrame) -> DataFrame:
    """Return one row counting all products and those with multiple rows, multiple prices and multiple dates."""
    counts = named(
        nombre_produits="count(*)",
        plusieurs_lignes="count_if(nombre_lignes > 1)",
        plusieurs_prix="count_if(nombre_prix > 1)",
        plusieurs_dates="count_if(nombre_dates > 1)",
    )
    return profile_price_histories(catalog).agg(*counts)


def longest_price_histories(catalog: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by catalogue row count, then distinct prices, then distinct price dates."""
    order_by = [
        desc("nombre_lignes"),
        desc("nombre_prix"),
        desc("nombre_dates"),
        "product_id",
    ]
    return top_k(profile_price_histories(catalog), k, order_by)


def line_drift(published_lines: DataFrame, incoming_lines: DataFrame) -> DataFrame:
    """Measure drift in incoming quantities, prices and line totals against the deciles of the published lines."""
    measures = {
        "amount": "amount",
        "price": to_cents("price"),
        "products_price": to_cents("products_price"),
    }
    return profile.distribution_shift(published_lines, incoming_lines, measures)
