"""The scheduled pipeline: cast, normalize, validate and report, then publish all four tables atomically."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import named
from tillbook.functions.money import cast_to_money_total, money_sum
from tillbook.model import (
    CLIENT,
    LIGNE_PANIER,
    PANIER,
    PRODUIT,
    RECEIVED_AT,
    TABLE_COLUMNS,
    FeedRows,
    Tables,
    TypedFeeds,
)
from tillbook.operators.reshape import union_with_label
from tillbook.preparation.normalize import combine_feeds, conform_feeds
from tillbook.quality import rules
from tillbook.quality.constraints import build_constraint_checks, enforce_constraints
from tillbook.quality.standard import (
    SUSPECT_ROW_TABLES,
    build_check_tables,
    standard_checks,
)
from tillbook.quality.suite import INFORMATIVE, Check, QualityReport, run_suite
from tillbook.session import materialize_all, scratch_scope
from tillbook.sources.delivery import load_delivery
from tillbook.sources.exports import ExportFolder
from tillbook.sources.reports import ReportArchive
from tillbook.sources.store import TableStore

logger = logging.getLogger(__name__)

_CONTROL_TOTAL_COLUMNS = {
    CLIENT: "age",
    PRODUIT: "product_price_original",
    PANIER: "cart_price",
    LIGNE_PANIER: "products_price",
}
# Count rows in the same passes as the checks to avoid rescanning the tables when verifying the exports.
_ROW_COUNT_CHECKS = [
    Check("rows", table, "", rules.rows_where(table, "true"), INFORMATIVE)
    for table in TABLE_COLUMNS
]


@dataclass(frozen=True)
class Destinations:
    """Output locations for a run's tables, CSV exports and report."""

    store: TableStore
    exports: ExportFolder
    reports: ReportArchive

    @classmethod
    def at(
        cls, spark: SparkSession, tables: str, exports: str, reports: str
    ) -> "Destinations":
        """Create destinations from three separate folder paths."""
        return cls(
            TableStore(spark, tables),
            ExportFolder(spark, exports),
            ReportArchive(spark, reports),
        )

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Destinations":
        """Create destinations for the ``tables``, ``exports`` and ``reports`` subfolders of ``root``."""
        return cls.at(spark, f"{root}/tables", f"{root}/exports", f"{root}/reports")


@dataclass(frozen=True)
class RunResult:
    """The result of a pipeline run.

    Attributes:
        report: The check results, including the run's ``status`` and its ``blocking`` checks.
        candidates: The four tables that were checked, whether or not they were published.
        release: The folder of the published tables; None if the quality gate failed.
        exports: The folder of each table's CSV export; empty if the quality gate failed.
    """

    report: QualityReport
    report_path: str
    candidates: Tables
    release: str | None = None
    exports: dict[str, str] = field(default_factory=dict)


def stage_feeds(raw_feeds: FeedRows) -> TypedFeeds:
    """Cast and materialize the feeds so that later passes see the same rows without reparsing."""
    clients, catalog, lines = conform_feeds(raw_feeds)
    return TypedFeeds(*materialize_all(clients, catalog, lines.drop(RECEIVED_AT)))


def _archive_report(report: QualityReport, archive: ReportArchive) -> str:
    archive.save(report.to_frame(archive.spark))
    logger.info("%s: %s", report.status, dict(report.status_counts))
    for check in report.blocking:
        logger.info("Blocking: %s (%d)", check.controle, check.nombre_anomalies)
    return archive.path(report.run_at)


def report_on_feeds(
    feeds: TypedFeeds,
    archive: ReportArchive,
    run_at: datetime | None = None,
    own_checks: Sequence[Check] = (),
) -> QualityReport:
    """Run the standard checks, then any custom ones, on staged feeds and archive the report without publishing."""
    with scratch_scope(archive.spark):
        report = run_suite(
            build_check_tables(feeds), [*standard_checks(), *own_checks], run_at
        )
    _archive_report(report, archive)
    return report


def publish_feeds(
    feeds: TypedFeeds,
    to: Destinations,
    run_at: datetime | None = None,
    own_checks: Sequence[Check] = (),
) -> RunResult:
    """Validate staged feeds, always archive the report, and replace tables and exports if the quality gate passes.

    A failed gate does not raise. Table constraints are evaluated in the same passes as the checks and
    enforced before the first write. An interrupted run is safe to retry: readers see the previous tables
    until all of them are swapped atomically, and exports are written after the swap.

    Args:
        own_checks: Custom checks on the four tables or on TRANSACTIONS, reported after the standard checks.

    Raises:
        ForeignFilesError: If an export folder contains unrelated files. Raised before any table or export changes.
        ExportMismatchError: If an export does not match its table's shape when read back.
    """
    tables = build_check_tables(feeds)
    checks = [*standard_checks(), *own_checks]
    report, internal_report = run_suite(
        tables,
        checks + _ROW_COUNT_CHECKS + build_constraint_checks(SUSPECT_ROW_TABLES),
        run_at,
    ).split(len(checks))
    row_counts, constraint_report = internal_report.split(len(_ROW_COUNT_CHECKS))
    report_path = _archive_report(report, to.reports)
    candidates = {
        name: tables[name].select(columns) for name, columns in TABLE_COLUMNS.items()
    }
    if not report.passed:
        return RunResult(report, report_path, candidates)
    enforce_constraints(constraint_report)
    to.exports.require_replaceable(candidates)
    release = to.store.replace(candidates)
    logger.info("Published %s", release)
    exports = to.exports.write(candidates)
    to.exports.verify(
        candidates,
        {check.categorie: check.nombre_anomalies for check in row_counts.checks},
    )
    return RunResult(report, report_path, candidates, release, exports)


def publish_files(
    spark: SparkSession,
    source: str,
    to: Destinations,
    run_at: datetime | None = None,
    own_checks: Sequence[Check] = (),
) -> RunResult:
    """Run ``publish_feeds`` on a folder of source files. Raises if a feed is missing or a file is unreadable."""
    return publish_feeds(
        combine_feeds(load_delivery(spark, source)), to, run_at, own_checks
    )


def load_tables(candidates: Tables, store: TableStore) -> QualityReport:
    """Replace the four stored tables with prebuilt ones, unless they violate a constraint.

    Returns the constraint report. On a violation, nothing is written and ``blocking`` lists the failed constraints.
    """
    report = run_suite(candidates, build_constraint_checks())
    if report.passed:
        store.replace(candidates)
    for check in report.blocking:
        logger.info(
            "Load refused: %s.%s (%d)",
            check.categorie,
            check.controle,
            check.nombre_anomalies,
        )
    return report


def check_exports(store: TableStore, exports: ExportFolder) -> DataFrame:
    """Compare each published table with its export, including a control total, to detect stale exports. Read-only."""
    return exports.compare(store.read(), _CONTROL_TOTAL_COLUMNS)


def control_totals(model: Tables) -> DataFrame:
    """Compute each table's row count and the sum of one numeric column, for comparing releases."""
    totals = {
        table: model[table].agg(
            *named(
                nombre_lignes="count(*)", total=money_sum(cast_to_money_total(column))
            )
        )
        for table, column in _CONTROL_TOTAL_COLUMNS.items()
    }
    return union_with_label(totals, "table_name")
