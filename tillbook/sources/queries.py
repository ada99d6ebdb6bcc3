"""Predefined queries on source files and exports. Each takes a Spark session and a data folder.

The scans skip an invalid file entirely, or raise in ``strict`` mode. ``triage_source_files`` lists the skipped files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.model import (
    CLIENT_FEED,
    EXTERNAL_FEED,
    FEEDS,
    INTERNAL_FEED,
    LINE_FEED,
    PRODUIT,
    Feed,
)
from tillbook.operators.reshape import union_by_name, union_with_label
from tillbook.session import materialize, run_concurrently_by_key, create_scratch_folder
from tillbook.sources.data_folder import DataFolder
from tillbook.sources.delivery import parse_feed, parse_files, triage_files
from tillbook.sources.exports import ExportFolder
from tillbook.sources.inference import (
    infer_columns,
    profile_cells,
    cast_to_inferred_types,
)
from tillbook.sources.store import run_sql

SALES_BY_MONTH_STATUS_AND_SOURCE = """
    SELECT date_format(cart.date, 'yyyy-MM') AS mois, client.status, product.product_source,
           count(*) AS nombre_lignes,
           count(DISTINCT line.cart_id) AS nombre_paniers,
           sum(line.amount) AS quantite_vendue,
           sum(line.products_price) AS chiffre_affaires
    FROM LIGNE_PANIER line
    JOIN PANIER cart ON cart.cart_id = line.cart_id
    JOIN CLIENT client ON client.client_id = cart.client_id
    JOIN PRODUIT product ON product.product_id = line.product_id
    GROUP BY ALL
"""


def _read_archived_records(
    spark: SparkSession, data_dir: str, feed: Feed, strict: bool
) -> DataFrame:
    scan = parse_feed(DataFolder(spark, data_dir).archived_files(feed), feed)
    return scan.records(strict).withColumnRenamed("file", "file_no")


def _read_schemaless_records(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    return parse_files(
        DataFolder(spark, data_dir).archived_files(feed), feed.record_tag
    ).records()


def scan_client_xml(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read raw client records from the archived XML files, with each record's position in its file."""
    return _read_archived_records(spark, data_dir, CLIENT_FEED, strict)


def scan_transactions_csv(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read cart lines from the archived CSV files by column name, with each line's position in its file."""
    return _read_archived_records(spark, data_dir, LINE_FEED, strict)


def scan_product_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read product records from the archived files in both formats, labeled with their feed name."""
    return union_by_name(
        _read_archived_records(spark, data_dir, feed, strict).withColumn(
            "feed", lit(feed.name)
        )
        for feed in (INTERNAL_FEED, EXTERNAL_FEED)
    )


def infer_xml_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns in each XML feed's archived files, and which of them are numeric."""
    columns_by_feed = {
        feed.name: infer_columns(_read_schemaless_records(spark, data_dir, feed))
        for feed in (CLIENT_FEED, EXTERNAL_FEED)
    }
    return union_with_label(columns_by_feed, "feed")


def scan_product_xml_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived external products with an inferred schema, keeping all columns and casting numeric ones."""
    return cast_to_inferred_types(
        _read_schemaless_records(spark, data_dir, EXTERNAL_FEED)
    ).withColumnRenamed("file", "file_no")


def profile_undeclared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls and distinct values of every column present in each feed's archived files."""
    records_by_feed = run_concurrently_by_key(
        spark,
        lambda feed: materialize(_read_schemaless_records(spark, data_dir, feed)),
        FEEDS,
    )
    return union_with_label(
        {
            feed.name: profile_cells(records_by_feed[feed], feed.columns)
            for feed in FEEDS
        },
        "feed",
    )


def triage_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archived file with the reason, if any, why it would abort a load."""
    return triage_files(DataFolder(spark, data_dir).archived_files()).withColumnRenamed(
        "file", "file_no"
    )


def export_and_verify_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the published tables as CSV and verify that each export reads back with the table's shape."""
    tables = DataFolder(spark, data_dir).published_model()
    exports = ExportFolder(spark, target or create_scratch_folder(spark, "exports"))
    exports.write(tables)
    return exports.verify(tables)


def reload_catalog_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the published products as CSV and read them back as an analyst would."""
    exports = ExportFolder(spark, target or create_scratch_folder(spark, "exports"))
    exports.write({PRODUIT: DataFolder(spark, data_dir).published(PRODUIT)})
    return exports.read(PRODUIT)


def sql_over_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str = SALES_BY_MONTH_STATUS_AND_SOURCE,
) -> DataFrame:
    """Run an ad hoc SQL statement over CLIENT, PRODUIT, PANIER and LIGNE_PANIER."""
    return run_sql(spark, DataFolder(spark, data_dir).published_model(), statement)
