"""Audit CSV and XML files that have no declared schema, so no column is ever reported as missing."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.errors import TooManyColumnsError
from tillbook.operators.reshape import union_with_label
from tillbook.session import materialize, run_concurrently_by_key, scratch_scope
from tillbook.sources.delivery import read_schemaless
from tillbook.sources.file_sets import FileSet
from tillbook.sources.inference import (
    audit_columns,
    to_parquet_compatible_records,
    table_shape,
)
from tillbook.sources.releases import ReleaseStore
from tillbook.sources.scan import FileScan


class FeedLocation(NamedTuple):
    """A feed's file or folder path and its XML row tag (None for CSV)."""

    path: str
    tag: str | None = None


def _read_records(scan: FileScan) -> DataFrame:
    try:
        return to_parquet_compatible_records(scan.readable())
    except TooManyColumnsError:
        return scan.records()


def audit_files(feeds: Mapping[str, FeedLocation], store: ReleaseStore) -> DataFrame:
    """Audit each feed's files, write the results as one release, and return its ``columns`` table.

    The release contains ``columns`` (the ``audit_columns`` output plus each feed's duplicate record count), the
    ``dimensions`` of each feed, the ``rejected`` files with their reasons, and ``records/<feed>`` (the records with
    all discovered columns, cast where lossless). If there are more distinct field names than the column limit
    allows, the fields stay in the ``cells`` map column.
    """
    spark = store.spark

    def audit_feed(feed: str) -> dict[str, DataFrame]:
        scan = read_schemaless(FileSet.at(spark, feeds[feed].path), feeds[feed].tag)
        column_profile = materialize(audit_columns(scan.readable()))
        shape = materialize(table_shape(scan.records(), column_profile))
        store.write(_read_records(scan), f"{draft_dir}/records/{feed}")
        column_profile = column_profile.withColumn(
            "doublons_complets", shape.select("doublons_complets").scalar()
        )
        return {
            "columns": column_profile,
            "dimensions": shape,
            "rejected": scan.rejected(),
        }

    def write_section(section: str) -> DataFrame:
        return store.write(
            union_with_label({feed: results[feed][section] for feed in feeds}, "feed"),
            f"{draft_dir}/{section}",
        )

    with scratch_scope(spark), store.draft() as draft_dir:
        results = run_concurrently_by_key(spark, audit_feed, feeds)
        return run_concurrently_by_key(
            spark, write_section, ("columns", "dimensions", "rejected")
        )["columns"]
