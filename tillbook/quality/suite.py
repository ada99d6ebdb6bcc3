"""Data quality checks with severity levels, the resulting report, and the pass/fail quality gate."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import literal, named
from tillbook.model import Tables
from tillbook.quality.evaluation import count_anomalies
from tillbook.quality.rules import Rule
from tillbook.session import create_literal_df

# Severity levels, check statuses and run statuses, as they appear in reports.
BLOCKING = "Bloquante"
WARNING = "Avertissement"
INFORMATIVE = "Information"
CONFORMING = "CONFORME"
ANOMALOUS = "ANOMALIE"
WARNED = "AVERTISSEMENT"
NOTED = "INFORMATION"
SUCCESS, FAILURE = "SUCCÈS", "ÉCHEC"

_RESULT_SCHEMA = (
    "check_no int, controle string, categorie string, nombre_anomalies bigint, "
    "statut string, criticite string, commentaire string"
)


class CheckResult(NamedTuple):
    """The result of a single check. Field names match the report's columns."""

    check_no: int
    controle: str
    categorie: str
    nombre_anomalies: int
    statut: str
    criticite: str
    commentaire: str


@dataclass(frozen=True)
class Check:
    """A data quality check that produces one row of the report.

    Attributes:
        rule: Defines what counts as an anomaly. A check without a rule is informational and always passes.
        severity: Only ``BLOCKING`` fails the gate. Values other than ``BLOCKING`` and ``WARNING`` are informational.
        figures: Rules whose counts fill the ``%d`` placeholders in the comment.
    """

    label: str
    category: str
    comment: str
    rule: Rule | None
    severity: str = BLOCKING
    figures: tuple[Rule, ...] = ()

    @property
    def status_if_broken(self) -> str:
        """The status reported when the check finds anomalies."""
        return {BLOCKING: ANOMALOUS, WARNING: WARNED}.get(self.severity, NOTED)

    def grade(self, check_no: int, counts: Mapping[Rule, int]) -> CheckResult:
        """Build the check's result from the anomaly counts of its rules."""
        anomaly_count = counts[self.rule] if self.rule else 0
        status = self.status_if_broken if anomaly_count else CONFORMING
        comment = (
            self.comment % tuple(counts[rule] for rule in self.figures)
            if self.figures
            else self.comment
        )
        return CheckResult(
            check_no,
            self.label,
            self.category,
            anomaly_count,
            status,
            self.severity,
            comment,
        )


@dataclass(frozen=True)
class QualityReport:
    """The results of a suite run, one per check. Reading the report does not rerun any checks."""

    run_at: datetime
    checks: Sequence[CheckResult]

    @property
    def blocking(self) -> list[CheckResult]:
        """The blocking checks that found anomalies."""
        return [check for check in self.checks if check.statut == ANOMALOUS]

    @property
    def passed(self) -> bool:
        return not self.blocking

    @property
    def status(self) -> str:
        """The quality gate status: ``SUCCESS`` or ``FAILURE``."""
        return SUCCESS if self.passed else FAILURE

    @property
    def status_counts(self) -> Counter[str]:
        """The number of checks with each status."""
        return Counter(check.statut for check in self.checks)

    def split(self, count: int) -> tuple["QualityReport", "QualityReport"]:
        """Split the report after the first ``count`` checks, to separate two suites that were run together."""
        return QualityReport(self.run_at, self.checks[:count]), QualityReport(
            self.run_at, self.checks[count:]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame in its output schema, with the run timestamp as ``date_execution``."""
        check_no_column, *other_columns = CheckResult._fields
        results = create_literal_df(spark, self.checks, _RESULT_SCHEMA)
        return results.selectExpr(
            check_no_column, f"{literal(self.run_at)} AS date_execution", *other_columns
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return check and anomaly counts per status, with the overall run status."""
        totals = named(
            nombre_controles="count(*)",
            nombre_anomalies="sum(nombre_anomalies)",
            statut_global=literal(self.status),
        )
        return self.to_frame(spark).groupBy("statut").agg(*totals)


def run_suite(
    tables: Tables, checks: Sequence[Check], run_at: datetime | None = None
) -> QualityReport:
    """Run the checks eagerly, number the results from 1, and record ``run_at`` in UTC (default: the current time)."""
    run_at = run_at or datetime.now(UTC)
    run_at = (run_at.astimezone(UTC) if run_at.tzinfo else run_at).replace(
        microsecond=0, tzinfo=None
    )
    counts = count_anomalies(
        tables,
        (rule for check in checks for rule in (check.rule, *check.figures) if rule),
    )
    return QualityReport(
        run_at,
        [check.grade(check_no, counts) for check_no, check in enumerate(checks, 1)],
    )
