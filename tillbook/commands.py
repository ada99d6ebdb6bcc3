"""CLI command handlers. Each parameter after the Spark session maps to a command-line argument."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.currency import restate_in_euros
from tillbook.analytics.facts import write_sales_facts
from tillbook.model import CLIENT, CLIENT_FEED, LINE_FEED, PRODUIT
from tillbook.plans.analysis import analyse_exports, analyse_sales
from tillbook.plans.discovery import FeedLocation, audit_files
from tillbook.plans.inspection import audit_delivery, diagnose_feeds
from tillbook.plans.publish import (
    Destinations,
    check_exports,
    load_tables,
    publish_files,
    report_on_feeds,
)
from tillbook.plans.quarantine import quarantine_carts
from tillbook.plans.summary import refresh_summary
from tillbook.plans.upsert import merge_carts, merge_clients
from tillbook.preparation.normalize import combine_feeds
from tillbook.preparation.recovery import write_recovered
from tillbook.quality.check_files import parse_checks
from tillbook.quality.suite import Check, QualityReport
from tillbook.registry import discover_queries
from tillbook.session import materialize, scratch_scope
from tillbook.sources.data_folder import DataFolder
from tillbook.sources.delivery import (
    load_delivery,
    load_lines,
    read_schemaless,
    triage_delivery,
)
from tillbook.sources.exports import ExportFolder, require_matching_shapes
from tillbook.sources.file_sets import FileSet
from tillbook.sources.inference import to_parquet_compatible_records
from tillbook.sources.releases import ReleaseStore
from tillbook.sources.reports import ReportArchive
from tillbook.sources.scan import require_valid_files
from tillbook.sources.store import TableStore, run_sql
from tillbook.streaming.carts import CartReconciliation, DailyRevenue
from tillbook.streaming.ingest import FileIngest, LineDeduplication, watch_files
from tillbook.streaming.job import StreamJob, read_line_stream
from tillbook.streaming.monitors import LatenessMonitor, QualityMonitor

LINE_STREAMS = {
    "deduplicate": LineDeduplication,
    "revenue": DailyRevenue,
    "carts": CartReconciliation,
    "lateness": LatenessMonitor,
}
_PREVIEW_ROWS = 40


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_PREVIEW_ROWS, truncate=100)


def _show_release(df: DataFrame, release_store: ReleaseStore) -> None:
    _write_or_show(df)
    print(f"Written to {release_store.latest()}")


def _print_report(report: QualityReport) -> None:
    print(report.status)
    for result in report.blocking:
        print(f"{result.categorie}: {result.controle}: {result.nombre_anomalies}")


def _load_custom_checks(path: Path | None) -> list[Check]:
    return parse_checks(path.read_text("utf-8")) if path else []


def _run_stream(job: StreamJob, stream_df: DataFrame, every: str | None) -> None:
    if every:
        job.start(stream_df, processingTime=every).awaitTermination()
    else:
        job.catch_up(stream_df)
        _write_or_show(job.result())


def publish(
    spark: SparkSession,
    source: str,
    tables: str,
    exports: str,
    reports: str,
    checks: Path | None,
) -> None:
    """Validate a delivery, archive the quality report, and atomically publish all four tables if it passes."""
    destinations = Destinations.at(spark, tables, exports, reports)
    with scratch_scope(spark):
        _print_report(
            publish_files(
                spark, source, destinations, own_checks=_load_custom_checks(checks)
            ).report
        )


def check(spark: SparkSession, source: str, reports: str, checks: Path | None) -> None:
    """Validate a delivery and archive the quality report without publishing."""
    custom_checks = _load_custom_checks(checks)
    feeds = combine_feeds(load_delivery(spark, source))
    _print_report(
        report_on_feeds(feeds, ReportArchive(spark, reports), own_checks=custom_checks)
    )


def verify(spark: SparkSession, tables: str, exports: str) -> None:
    """Compare the CSV exports with the published tables (read-only) and fail on a shape mismatch."""
    comparison_df = check_exports(
        TableStore(spark, tables), ExportFolder(spark, exports)
    )
    _write_or_show(comparison_df)
    require_matching_shapes(comparison_df)


def triage(spark: SparkSession, source: str, output: str | None) -> None:
    """Report the status of each file in a delivery, listing invalid files first."""
    _write_or_show(triage_delivery(spark, source), output)


def audit(spark: SparkSession, source: str, exports: str) -> None:
    """Profile every column of a delivery, including undeclared ones, and count structural, value and ID issues."""
    _write_or_show(audit_delivery(source, ExportFolder(spark, exports)))


def scan(spark: SparkSession, source: str, tag: str | None, output: str | None) -> None:
    """Read a CSV or XML file or folder without a declared schema, inferring columns and numeric types."""
    scan_result = read_schemaless(
        FileSet.at(spark, source, r".*\.xml" if tag else r".*\.csv"), tag
    )
    require_valid_files(scan_result.files())
    _write_or_show(to_parquet_compatible_records(scan_result.readable()), output)


def discover(
    spark: SparkSession, feed: list[tuple[str, FeedLocation]], target: str
) -> None:
    """Audit schemaless CSV and XML feeds, reporting their columns, dimensions, typed records and rejected files."""
    release_store = ReleaseStore(spark, target)
    _show_release(
        audit_files(dict(feed), release_store).orderBy("feed", "colonne"), release_store
    )


def recover(spark: SparkSession, source: str, target: str) -> None:
    """Write a delivery's typed lines with derivable missing values filled in, and log every missing value."""
    store = ReleaseStore(spark, target)
    _show_release(
        write_recovered(load_lines(spark, source), store)
        .log.groupBy("colonne", "origine")
        .count(),
        store,
    )


def diagnose(spark: SparkSession, source: str, exports: str) -> None:
    """Count a delivery's data quality issues and list the affected rows."""
    _write_or_show(
        diagnose_feeds(
            combine_feeds(load_delivery(spark, source)), ExportFolder(spark, exports)
        )
    )


def quarantine(spark: SparkSession, source: str, tables: str) -> None:
    """Publish a delivery's valid carts and quarantine the remaining lines with a rejection reason."""
    validation_df = quarantine_carts(
        load_delivery(spark, source, typed=False), TableStore(spark, tables)
    )
    _write_or_show(validation_df.groupBy("motif").count())


def merge(spark: SparkSession, source: str, tables: str) -> None:
    """Upsert a delivery's clients and carts into the published tables."""
    feeds = load_delivery(spark, source, typed=False)
    store = TableStore(spark, tables)
    for result in (
        merge_clients(store, feeds[CLIENT_FEED]),
        merge_carts(store, feeds[LINE_FEED]),
    ):
        _write_or_show(result.merged.groupBy("action").count())


def load(spark: SparkSession, exports: str, tables: str) -> None:
    """Replace the published tables with the four CSV exports, unless they violate a constraint."""
    candidates = ExportFolder(spark, exports).read_model(missing_words=False)
    _print_report(load_tables(candidates, TableStore(spark, tables)))


def analyse(spark: SparkSession, tables: str, from_csv: bool, exports: str) -> None:
    """Write the full sales analysis of the published tables or their CSV exports."""
    export_folder = ExportFolder(spark, exports)
    if from_csv:
        _write_or_show(analyse_exports(ExportFolder(spark, tables), export_folder))
    else:
        _write_or_show(analyse_sales(TableStore(spark, tables).read(), export_folder))


def refresh(spark: SparkSession, source: str, tables: str) -> None:
    """Upsert a delivery's carts into the published tables and refresh the sales summary by month and product."""
    store = TableStore(spark, tables)
    _show_release(
        refresh_summary(store, load_lines(spark, source)).groupBy("action").count(),
        store.releases,
    )


def convert(spark: SparkSession, tables: str, rates: str, target: str) -> None:
    """Write each published line in euros at its sale date's exchange rate, and list lines with no matching rate."""
    store = ReleaseStore(spark, target)
    monthly_df = restate_in_euros(
        TableStore(spark, tables).read(), spark.read.csv(rates, header=True), store
    )
    _show_release(monthly_df.orderBy("mois", "currency_original"), store)


def facts(spark: SparkSession, tables: str, target: str, month: list[str]) -> None:
    """Write the dashboard's denormalized sales fact table, or only the selected month partitions."""
    write_sales_facts(TableStore(spark, tables).read(), target, month)


def history(spark: SparkSession, reports: str, output: str | None) -> None:
    """Show anomaly counts per check across the archived reports, most recent first."""
    history_df = ReportArchive(spark, reports).history()
    _write_or_show(
        history_df.orderBy("date_execution", "check_no", ascending=[False, True]),
        output,
    )


def sql(spark: SparkSession, statement: str, tables: str, output: str | None) -> None:
    """Run SQL over CLIENT, PRODUIT, PANIER and LIGNE_PANIER."""
    _write_or_show(run_sql(spark, TableStore(spark, tables).read(), statement), output)


def stage(spark: SparkSession, source: str, tables: str, data: str) -> None:
    """Create a data folder for the predefined queries from a delivery and the published tables."""
    DataFolder(spark, data).create(
        load_delivery(spark, source, typed=False), TableStore(spark, tables).read()
    )


def query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    """Run a predefined query on a data folder."""
    _write_or_show(discover_queries()[name](spark, data), output)


def ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    every: str | None,
    output: str | None,
) -> None:
    """Append typed lines from CSV files to a table as the files arrive, and list the rejected files."""
    job = FileIngest(spark, target)
    _run_stream(job, watch_files(spark, landing), every)
    _write_or_show(job.rejected(landing), output)


def stream(
    spark: SparkSession, job: str, landing: str, target: str, every: str | None
) -> None:
    """Incrementally update a table from raw lines that arrive as Parquet files."""
    _run_stream(
        LINE_STREAMS[job](spark, target), read_line_stream(spark, landing), every
    )


def monitor(
    spark: SparkSession, landing: str, tables: str, target: str, every: str | None
) -> None:
    """Count rule violations per arrival hour, using the published clients and products as reference data."""
    model = TableStore(spark, tables).read()
    _run_stream(
        QualityMonitor(spark, target, model[CLIENT], model[PRODUIT]),
        read_line_stream(spark, landing),
        every,
    )
