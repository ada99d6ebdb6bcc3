"""Archive each run's data quality report as CSV, and read the report history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, date_format, lag

from tillbook.filesystem import list_names
from tillbook.session import create_literal_df
from tillbook.sources.exports import csv_reader, csv_writer, overwrite_csv

REPORT_SCHEMA = (
    "check_no int, date_execution timestamp, controle string, categorie string, "
    "nombre_anomalies bigint, statut string, criticite string, commentaire string"
)


class ReportArchive:
    """Stores reports under ``history/run=<timestamp>``, with a copy of the most recent under ``latest``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.history_path = f"{root}/history"
        self.latest_path = f"{root}/latest"

    def path(self, run_at: datetime) -> str:
        """Return the partition path of a run's report."""
        return f"{self.history_path}/run={run_at:%Y-%m-%d_%H-%M-%S}"

    def _runs(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.history_path)
            if name.startswith("run=")
        ]

    def _read(self, path: str) -> DataFrame:
        return csv_reader(self.spark).schema(REPORT_SCHEMA).load(path).drop("run")

    def save(self, reports: DataFrame) -> None:
        """Write the reports of one or more runs, one file per run.

        Saving a run again overwrites only that run's partition.
        """
        reports_with_run = reports.withColumn(
            "run", date_format("date_execution", "yyyy-MM-dd_HH-mm-ss")
        )
        partitioned_reports = reports_with_run.repartition("run").sortWithinPartitions(
            "run", "check_no"
        )
        writer = (
            csv_writer(partitioned_reports)
            .partitionBy("run")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.mode("overwrite").save(self.history_path)
        if runs := self._runs():
            overwrite_csv(
                self._read(f"{self.history_path}/{runs[-1]}"), self.latest_path
            )

    def read(self, run_at: datetime) -> DataFrame:
        """Read the stored report of one run."""
        return self._read(self.path(run_at))

    def latest(self) -> DataFrame:
        """Read the report with the latest run timestamp."""
        return self._read(self.latest_path)

    def history(self) -> DataFrame:
        """Read all reports, adding each check's change in anomaly count since the previous run as ``variation``."""
        reports = (
            self._read(self.history_path)
            if self._runs()
            else create_literal_df(self.spark, [], REPORT_SCHEMA)
        )
        previous_count = lag("nombre_anomalies").over(
            Window.partitionBy("check_no").orderBy("date_execution")
        )
        return reports.withColumn("variation", col("nombre_anomalies") - previous_count)
