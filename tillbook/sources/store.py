"""Store the published tables as Parquet folders that are replaced in one atomic commit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.filesystem import list_names
from tillbook.model import LIGNE_PANIER, PANIER, TABLE_COLUMNS, TABLE_SCHEMAS, Tables
from tillbook.session import run_concurrently_by_key, create_literal_df
from tillbook.sources.releases import ReleaseStore


class TableStore:
    """Stores the model's four tables under one root folder.

    A release may contain only some of the tables; each is read from the latest release that has it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.releases = ReleaseStore(spark, root)

    def locations(self) -> dict[str, str]:
        """Return each table's current folder. Superseded releases are retained only for readers still using them."""
        table_paths: dict[str, str] = {}
        for folder in reversed(self.releases.published().values()):
            table_paths = {
                name: f"{folder}/{name}" for name in list_names(self.spark, folder)
            } | table_paths
            if table_paths.keys() >= TABLE_SCHEMAS.keys():
                break
        return {
            name: table_paths[name] for name in TABLE_SCHEMAS if name in table_paths
        }

    def derived_location(self, name: str, source_tables: Sequence[str]) -> str | None:
        """Return a derived dataset's folder, or None if it is missing or older than any of its source tables."""
        for folder in reversed(self.releases.published().values()):
            dataset_names = list_names(self.spark, folder)
            if name in dataset_names:
                return f"{folder}/{name}"
            if any(source in dataset_names for source in source_tables):
                break
        return None

    def read(self, *names: str) -> dict[str, DataFrame]:
        """Read a consistent snapshot of the named tables, or all four by default. Unpublished tables are empty."""
        locations = self.locations()
        return {
            name: self._open(name, locations.get(name))
            for name in names or TABLE_SCHEMAS
        }

    def table(self, name: str) -> DataFrame:
        """Read the current version of one table. Use a single ``read`` call for consistency across tables."""
        return self.read(name)[name]

    def _open(self, name: str, location: str | None) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        return (
            self.spark.read.schema(schema).parquet(location)
            if location
            else create_literal_df(self.spark, [], schema)
        )

    def replace(self, tables: Tables) -> str:
        """Write the tables, parent tables first, then publish them all atomically.

        DataFrames that are not part of the model, such as rejected rows, are stored in the same release.
        Returns the release's folder.
        """
        child_tables = [name for name in (PANIER, LIGNE_PANIER) if name in tables]
        with self.releases.draft() as folder:
            run_concurrently_by_key(
                self.spark,
                lambda name: self.write_table(name, tables[name], folder),
                tables.keys() - child_tables,
            )
            for name in child_tables:
                self.write_table(name, tables[name], folder)
        return folder

    def write_table(self, name: str, table: DataFrame, folder: str) -> None:
        """Write one table of a release, in the model's column order if it is part of the model."""
        table.select(TABLE_COLUMNS.get(name, "*")).write.parquet(f"{folder}/{name}")


def run_sql(
    spark: SparkSession, tables: Tables, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Register the tables as temporary views under their names and run an ad hoc Spark SQL statement."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(statement, args=parameters)
