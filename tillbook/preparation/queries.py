"""Predefined queries that cast, merge and normalise the feeds. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import (
    CLIENT_FEED,
    INTERNAL,
    INTERNAL_FEED,
    LINE_FEED,
    LINE_NO,
    PANIER,
    PRODUIT,
)
from tillbook.operators.profile import count_defects
from tillbook.operators.reshape import union_with_label
from tillbook.preparation import prices
from tillbook.preparation.normalize import (
    COMPARABLE_WITH_SALES,
    cart_headers,
    normalize,
    tag_source,
)
from tillbook.preparation.recovery import write_recovered
from tillbook.session import materialize, run_concurrently_by_key, create_scratch_folder
from tillbook.sources.data_folder import DataFolder
from tillbook.sources.releases import ReleaseStore


def conform_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the client feed to its schema. Unparseable values become null so that the quality checks catch them."""
    return DataFolder(spark, data_dir).typed(CLIENT_FEED)


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all cart lines to their schema. Unparseable dates, quantities and prices become null."""
    return (
        DataFolder(spark, data_dir).typed(LINE_FEED).select(LINE_NO, *LINE_FEED.columns)
    )


def merge_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both product feeds into one typed catalogue, tagging each row with its source and currency."""
    return DataFolder(spark, data_dir).catalog()


def comparable_catalog_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue prices that are comparable with sale prices: internal products, priced in euros."""
    catalog = DataFolder(spark, data_dir).catalog()
    return catalog.filter(COMPARABLE_WITH_SALES).select(
        "product_id", "product_price_original"
    )


def extract_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header per cart, with all fields taken from the cart's first line."""
    return cart_headers(DataFolder(spark, data_dir).typed(LINE_FEED))


def normalize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the feeds into four tables and return each table's shape and basic defect counts."""
    model = normalize(DataFolder(spark, data_dir).typed_feeds())
    model[PANIER] = materialize(model[PANIER])
    return union_with_label(
        run_concurrently_by_key(
            spark, lambda table: count_defects(model[table]), model
        ),
        "table_name",
    )


def catalog_lookup_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming line to its published catalogue price. Fails if the catalogue has duplicate ids."""
    data = DataFolder(spark, data_dir)
    return prices.attach_catalog_price(data.typed(LINE_FEED), data.published(PRODUIT))


def catalog_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that the new feeds would add to, remove from or reprice in the published catalogue."""
    data = DataFolder(spark, data_dir)
    return prices.catalog_changes(data.published(PRODUIT), data.catalog())


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price history with validity periods from the dated prices in the product feeds."""
    return prices.price_periods(DataFolder(spark, data_dir).catalog())


def price_in_force_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line with the internal price effective on its sale date."""
    data = DataFolder(spark, data_dir)
    return prices.compare_with_effective_price(
        data.typed(LINE_FEED), tag_source(data.typed(INTERNAL_FEED), INTERNAL)
    )


def recover_missing_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fill nulls from cart values or line arithmetic, write the typed lines, and return a log of every null found."""
    store = ReleaseStore(spark, target or create_scratch_folder(spark, "recovered"))
    return write_recovered(DataFolder(spark, data_dir).raw(LINE_FEED), store).log
