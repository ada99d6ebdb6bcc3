"""Cast the feeds to their schemas and normalize them into the four tables, without fixing or dropping invalid data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.functions.expressions import literal
from tillbook.model import (
    CLIENT,
    CLIENT_FEED,
    CURRENCY_OF_SOURCE,
    EXTERNAL,
    EXTERNAL_FEED,
    HOME_CURRENCY,
    INTERNAL,
    INTERNAL_FEED,
    LIGNE_PANIER,
    LINE_FEED,
    LINE_NO,
    PANIER,
    PRODUIT,
    RECEIVED_AT,
    TABLE_COLUMNS,
    Feed,
    FeedRows,
    TypedFeeds,
)
from tillbook.operators.conform import conform
from tillbook.operators.duplicates import first_per_key
from tillbook.operators.reshape import union_by_name

# Only internal catalog prices in the point-of-sale currency are comparable with sale prices.
COMPARABLE_WITH_SALES = f"product_source = {literal(INTERNAL)} AND currency_original = {literal(HOME_CURRENCY)}"


def conform_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast a feed to its declared schema, keeping the line number and arrival time columns if present."""
    return conform(
        raw_df,
        feed.schema,
        keep=[name for name in (LINE_NO, RECEIVED_AT) if name in raw_df.columns],
    )


def tag_source(products: DataFrame, source: str) -> DataFrame:
    """Map a typed product feed to the PRODUIT schema, adding its source and that source's currency."""
    return (
        products.withColumnRenamed("product_price", "product_price_original")
        .withColumns(
            {
                "product_source": lit(source),
                "currency_original": lit(CURRENCY_OF_SOURCE[source]),
            }
        )
        .select(TABLE_COLUMNS[PRODUIT])
    )


def merge_catalog(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Union the typed product feeds, keeping duplicates so that the checks can detect ID collisions."""
    return union_by_name(
        [tag_source(internal, INTERNAL), tag_source(external, EXTERNAL)]
    )


def as_product_feed(catalog: DataFrame) -> DataFrame:
    """Map the catalog to the product feed schema, regardless of each row's source."""
    return catalog.withColumnRenamed("product_price_original", "product_price").select(
        INTERNAL_FEED.columns
    )


def combine_feeds(typed_feeds: FeedRows) -> TypedFeeds:
    """Combine the four already typed feeds into ``TypedFeeds``."""
    return TypedFeeds(
        typed_feeds[CLIENT_FEED],
        merge_catalog(typed_feeds[INTERNAL_FEED], typed_feeds[EXTERNAL_FEED]),
        typed_feeds[LINE_FEED],
    )


def conform_feeds(raw_feeds: FeedRows) -> TypedFeeds:
    """Cast all four feeds to their schemas and merge the two product feeds."""
    return combine_feeds(
        {feed: conform_feed(df, feed) for feed, df in raw_feeds.items()}
    )


def cart_headers(lines: DataFrame, **extra_aggs: str) -> DataFrame:
    """Build PANIER from the first line of each cart, treating null cart IDs as a single group.

    ``extra_aggs`` maps column names to SQL aggregates over a cart's lines, computed in the same pass.
    """
    return first_per_key(
        lines, ["cart_id"], LINE_NO, TABLE_COLUMNS[PANIER], **extra_aggs
    )


def split_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Split typed lines, which repeat their cart's date, client and total, into PANIER and LIGNE_PANIER."""
    return {
        PANIER: cart_headers(lines),
        LIGNE_PANIER: lines.select(TABLE_COLUMNS[LIGNE_PANIER]),
    }


def normalize(feeds: TypedFeeds) -> dict[str, DataFrame]:
    """Build the four model tables. Only PANIER is deduplicated."""
    return {
        CLIENT: feeds.clients.select(TABLE_COLUMNS[CLIENT]),
        PRODUIT: feeds.catalog.select(TABLE_COLUMNS[PRODUIT]),
        **split_lines(feeds.lines),
    }
