"""End-to-end jobs that run on the tables in a data folder.

The input folder is never modified. Each job writes under ``target``, or to scratch space for a dry run,
and returns its results or the output it wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit

from tillbook.analytics.clients import aggregate_client_sales, aggregate_by_status
from tillbook.model import CLIENT, CLIENT_FEED, LIGNE_PANIER, LINE_FEED, PANIER, PRODUIT
from tillbook.operators.profile import dimensions
from tillbook.operators.reshape import for_each_table
from tillbook.plans.analysis import analyse_exports, analyse_sales, materialize_exports
from tillbook.plans.inspection import audit_feed_structure, diagnose_feeds
from tillbook.plans.publish import (
    Destinations,
    control_totals,
    load_tables,
    publish_feeds,
    report_on_feeds,
    stage_feeds,
)
from tillbook.plans.quarantine import quarantine_carts
from tillbook.plans.summary import refresh_summary
from tillbook.plans.upsert import merge_carts, merge_clients
from tillbook.quality.arrivals import month_end_reports
from tillbook.quality.standard import build_check_tables, standard_checks
from tillbook.quality.suite import run_suite
from tillbook.session import run_concurrently, create_scratch_folder, scratch_scope
from tillbook.sources.data_folder import DataFolder
from tillbook.sources.exports import ExportFolder


def _destinations(spark: SparkSession, target: str | None) -> Destinations:
    return Destinations.under(spark, target or create_scratch_folder(spark, "dry-run"))


def quality_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the 29 standard checks on the feeds, archive the report, and return the archived copy."""
    reports = _destinations(spark, target).reports
    with scratch_scope(spark):
        report = report_on_feeds(
            stage_feeds(DataFolder(spark, data_dir).raw_feeds()), reports
        )
    return reports.read(report.run_at)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard check counts by status and the quality gate result, without archiving a report."""
    with scratch_scope(spark):
        feeds = stage_feeds(DataFolder(spark, data_dir).raw_feeds())
        return run_suite(build_check_tables(feeds), standard_checks()).summary(spark)


def report_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive a month-end report for each arrival month and return the anomaly counts over time."""
    reports = _destinations(spark, target).reports
    reports.save(month_end_reports(DataFolder(spark, data_dir).typed(LINE_FEED)))
    run_timestamp = date_format("date_execution", "yyyy-MM-dd HH:mm:ss").alias(
        "date_execution"
    )
    return reports.history().select(
        run_timestamp, "check_no", "nombre_anomalies", "statut", "variation"
    )


def refresh_or_keep_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh a copy of the published tables from the feeds, and return the run status and resulting control totals."""
    data = DataFolder(spark, data_dir)
    destinations = _destinations(spark, target)
    feeds, _ = run_concurrently(
        spark,
        lambda: stage_feeds(data.raw_feeds()),
        lambda: destinations.store.replace(data.published_model()),
    )
    result = publish_feeds(feeds, destinations)
    candidate_counts = for_each_table(result.candidates, dimensions).select(
        "table_name",
        lit(result.report.status).alias("statut"),
        col("nombre_lignes").alias("candidate_rows"),
    )
    return candidate_counts.join(
        control_totals(destinations.store.read()), "table_name"
    )


def load_constrained_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Try to load the manually edited products with the other published tables, and return each constraint's result."""
    data = DataFolder(spark, data_dir)
    candidates = data.published_model(CLIENT, PANIER, LIGNE_PANIER) | {
        PRODUIT: data.edited_products()
    }
    report = load_tables(candidates, _destinations(spark, target).store)
    results = report.to_frame(spark).select(
        "categorie", "controle", "nombre_anomalies", lit(report.passed)
    )
    return results.toDF("table_name", "contrainte", "violations", "loaded")


def upsert_clients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the client feed into a copy of the published clients, and return each client's merge action."""
    data = DataFolder(spark, data_dir)
    store = _destinations(spark, target).store
    store.replace(data.published_model(CLIENT))
    return merge_clients(store, data.raw(CLIENT_FEED)).merged


def upsert_carts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the line feed into a copy of the published carts and lines, and return each cart's merge action."""
    data = DataFolder(spark, data_dir)
    store = _destinations(spark, target).store
    store.replace(data.published_model(PANIER, LIGNE_PANIER))
    return merge_carts(store, data.raw(LINE_FEED)).merged


def refresh_dashboard_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the published sales by month and product, then incrementally apply the feed's new and corrected carts."""
    data = DataFolder(spark, data_dir)
    store = _destinations(spark, target).store
    store.replace(data.published_model(PANIER, LIGNE_PANIER))
    return refresh_summary(store, data.raw(LINE_FEED))


def quarantine_bad_carts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the line feed into valid carts and quarantined lines, and return each line's validation result."""
    return quarantine_carts(
        DataFolder(spark, data_dir).raw_feeds(), _destinations(spark, target).store
    )


def feed_audit_structure(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the raw feeds' structural audit, dimensions and column profile without publishing any tables."""
    return audit_feed_structure(
        DataFolder(spark, data_dir).raw_feeds(), _destinations(spark, target).exports
    )


def feed_diagnostics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the 16 diagnostic counts on the typed feeds and write them with their offending rows."""
    exports = _destinations(spark, target).exports
    with scratch_scope(spark):
        return diagnose_feeds(
            stage_feeds(DataFolder(spark, data_dir).raw_feeds()), exports
        )


def sales_analysis_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the full sales analysis of the published tables, and return its headline metrics."""
    return analyse_sales(
        DataFolder(spark, data_dir).published_model(),
        _destinations(spark, target).exports,
    )


def sales_analysis_from_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute buyer counts, revenue and shares by client status from the CSV exports instead of the tables."""
    exports = _destinations(spark, target).exports
    reloaded = exports.read_model(
        exports.write(DataFolder(spark, data_dir).published_model(CLIENT, PANIER))
    )
    return aggregate_by_status(
        reloaded[CLIENT],
        aggregate_client_sales(reloaded[PANIER].dropna(subset="cart_id")),
        buyers_only=True,
    )


def sales_report_from_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the full sales analysis from the CSV exports of the published tables, and return its headline metrics."""
    exports = _destinations(spark, target).exports
    exports.write(DataFolder(spark, data_dir).published_model())
    with scratch_scope(spark):
        return analyse_sales(
            materialize_exports(exports), ExportFolder(spark, exports.path("analysis"))
        )


def full_analysis_from_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the sales and catalog analysis using only the CSV exports, and return all metrics by section."""
    exports = _destinations(spark, target).exports
    exports.write(DataFolder(spark, data_dir).published_model())
    return analyse_exports(exports, ExportFolder(spark, exports.path("analysis")))
