"""Run the initial audit and diagnostics on the feeds without publishing them."""

from pyspark.sql import DataFrame

from tillbook.model import FeedRows, TypedFeeds
from tillbook.operators.reshape import union_with_label
from tillbook.profiling.feeds import profile_feed_columns, feed_dimensions
from tillbook.quality.audit import audit_ids, audit_structure, audit_values
from tillbook.quality.diagnostics import run_diagnostics, build_diagnostic_tables
from tillbook.session import materialize, run_concurrently_by_key, run_concurrently
from tillbook.sources.delivery import list_delivery, read_files, materialize_delivery
from tillbook.sources.exports import ExportFolder
from tillbook.sources.inference import profile_cells


def audit_feed_structure(raw_feeds: FeedRows, output: ExportFolder) -> DataFrame:
    """Write the feeds' dimensions, column profile and structural defects, and return the defects."""
    structure, _ = run_concurrently(
        output.spark,
        lambda: audit_structure(raw_feeds),
        lambda: output.write(
            {
                "dimensions": feed_dimensions(raw_feeds),
                "columns": profile_feed_columns(raw_feeds),
            }
        ),
    )
    output.write({"structure": structure})
    return structure


def audit_feeds(raw_feeds: FeedRows, output: ExportFolder) -> DataFrame:
    """Run the full audit: value rules, ID formats and ``audit_feed_structure``."""
    output.write({"values": audit_values(raw_feeds), "ids": audit_ids(raw_feeds)})
    return audit_feed_structure(raw_feeds, output)


def audit_delivery(source: str, output: ExportFolder) -> DataFrame:
    """Audit a delivery as received. Missing columns are null, and invalid files are listed but yield no records.

    In addition to the ``audit_feeds`` output, this writes each file's status and the profile and inferred type
    of every column present in the files, whether or not the schema declares it.
    """
    spark = output.spark
    files = list_delivery(spark, source)
    scans = materialize_delivery(spark, files, typed=False)
    cells = run_concurrently_by_key(
        spark,
        lambda feed: materialize(read_files(files[feed], feed.record_tag).records()),
        files,
    )
    file_statuses = union_with_label(
        {feed.name: scans[feed].files() for feed in files}, "feed"
    )
    column_profile = union_with_label(
        {feed.name: profile_cells(cells[feed], feed.columns) for feed in files}, "feed"
    )
    output.write({"files": file_statuses, "found_columns": column_profile})
    return audit_feeds(
        {
            feed: scan.records().drop("file", "record_no")
            for feed, scan in scans.items()
        },
        output,
    )


def diagnose_feeds(feeds: TypedFeeds, output: ExportFolder) -> DataFrame:
    """Write the diagnostic counts and offending rows for staged feeds, and return the counts."""
    counts, offending_rows = run_diagnostics(build_diagnostic_tables(feeds))
    output.write(
        {"tallies": counts}
        | {f"offending_{table}": df for table, df in offending_rows.items()}
    )
    return counts
