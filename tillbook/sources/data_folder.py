"""A folder of Parquet tables holding the raw feeds, the archived feed files and the last published model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillbook.model import (
    CLIENT,
    EXTERNAL_FEED,
    FEEDS,
    INTERNAL_FEED,
    LIGNE_PANIER,
    PANIER,
    PRODUIT,
    TABLE_SCHEMAS,
    Feed,
    FeedRows,
    Tables,
    TypedFeeds,
)
from tillbook.preparation.normalize import conform_feed, conform_feeds, merge_catalog
from tillbook.session import run_concurrently_by_key

PUBLISHED_TABLES = {
    CLIENT: "db_client",
    PRODUIT: "db_produit",
    PANIER: "db_panier",
    LIGNE_PANIER: "db_ligne_panier",
}
FILES_SCHEMA = "file_no bigint, feed string, content string"


class DataFolder:
    """Provides access to the feed and model tables stored at ``<path>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def location(self, name: str) -> str:
        """Return a table's path, whether or not it exists."""
        return f"{self.path}/{name}.parquet"

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Passing a schema avoids the schema inference job."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.location(name))

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed with its original columns, all as strings."""
        return self.table(feed.table)

    def raw_feeds(self) -> FeedRows:
        """Read all four feeds with string columns."""
        return run_concurrently_by_key(self.spark, self.raw, FEEDS)

    def typed(self, feed: Feed) -> DataFrame:
        """Read a feed and cast it to its declared types. Raises MissingColumnsError if a column is missing."""
        return conform_feed(self.raw(feed), feed)

    def typed_feeds(self) -> TypedFeeds:
        """Return the clients, the merged catalog and the cart lines, cast to their declared types."""
        return conform_feeds(self.raw_feeds())

    def catalog(self) -> DataFrame:
        """Read both product feeds with their declared types and merge them."""
        return merge_catalog(
            *run_concurrently_by_key(
                self.spark, self.typed, (INTERNAL_FEED, EXTERNAL_FEED)
            ).values()
        )

    def published(self, name: str) -> DataFrame:
        """Read the last published version of a model table, such as PANIER."""
        return self.table(PUBLISHED_TABLES[name], TABLE_SCHEMAS[name])

    def published_model(self, *names: str) -> dict[str, DataFrame]:
        """Read the given published tables, or all four by default."""
        return {name: self.published(name) for name in names or PUBLISHED_TABLES}

    def edited_products(self) -> DataFrame:
        """Read the manually edited copy of PRODUIT that was submitted for loading."""
        return self.table("edited_produit")

    def archived_files(self, feed: Feed | None = None) -> DataFrame:
        """Read archived source files as rows of ``file``, ``feed`` and ``content``, optionally filtered by feed."""
        files_df = self.table("archive_files", FILES_SCHEMA).withColumnRenamed(
            "file_no", "file"
        )
        return files_df.filter(col("feed") == feed.name) if feed else files_df

    def create(self, raw_feeds: FeedRows, published_tables: Tables) -> None:
        """Write feeds and published tables to a new data folder. Fails if a table already exists."""
        tables = {feed.table: df for feed, df in raw_feeds.items()}
        tables |= {PUBLISHED_TABLES[name]: df for name, df in published_tables.items()}
        run_concurrently_by_key(
            self.spark,
            lambda name: tables[name].write.parquet(self.location(name)),
            tables,
        )
