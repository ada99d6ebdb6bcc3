"""Write, reload and verify CSV exports for spreadsheets and dashboards."""

import re
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillbook.errors import ExportMismatchError
from tillbook.filesystem import list_names, require_only_expected_files
from tillbook.functions.expressions import quoted
from tillbook.functions.money import money_sum
from tillbook.model import MONEY_TOTAL, TABLE_COLUMNS, TABLE_SCHEMAS, TEXT, Tables
from tillbook.session import run_concurrently_by_key, create_literal_df
from tillbook.sources.csv_feed import BYTE_ORDER_MARK, null_if_missing

# A multiline CSV file is not splittable, and a spreadsheet holds about a million rows.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}
_PART_FILE_PATTERN = re.compile(r"part-\d+-.*\.csv")
_VERIFICATION_SCHEMA = (
    "table_name string, nombre_lignes bigint, nombre_colonnes int, "
    "lignes_relues bigint, colonnes_relues int, total_relu decimal(28,2), valide boolean"
)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV with a header. Each file starts with the byte order mark that spreadsheets need."""
    first_column = df.columns[0]
    bom_df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    return bom_df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for ``csv_writer`` output that fails if a header or value does not match the schema."""
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def overwrite_csv(df: DataFrame, path: str) -> None:
    """Write a frame as CSV in place of an earlier export.

    Raises:
        ForeignFilesError: Before anything is touched, if the folder holds anything but an export.
    """
    require_only_expected_files(df.sparkSession, path, _PART_FILE_PATTERN)
    csv_writer(df).mode("overwrite").save(path)


class ExportFolder:
    """A folder with one subfolder of CSV files per exported table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        """Return the path of a table's export folder."""
        return f"{self.root}/{name.lower()}"

    def require_replaceable(self, names: Iterable[str]) -> None:
        """Raise ForeignFilesError if any of these tables' folders contains anything other than an export."""
        for name in names:
            require_only_expected_files(self.spark, self.path(name), _PART_FILE_PATTERN)

    def write(self, tables: Tables) -> dict[str, str]:
        """Export the tables in place of their earlier exports, and return where each one is.

        Tables of the model get the model's column order. All folders are checked before the first is touched.
        """
        self.require_replaceable(tables)

        def export_table(name: str) -> str:
            csv_writer(tables[name].select(TABLE_COLUMNS.get(name, "*"))).mode(
                "overwrite"
            ).save(self.path(name))
            return self.path(name)

        return run_concurrently_by_key(self.spark, export_table, tables)

    def header(self, name: str) -> list[str]:
        """Return the column names in an export's header."""
        return csv_reader(self.spark).load(self.path(name)).columns

    def read(
        self, name: str, schema: StructType | None = None, missing_words: bool = True
    ) -> DataFrame:
        """Reload an export with the given schema, which defaults to that of the model table with the same name.

        Strings are preserved exactly, except that empty strings become null. Null tokens such as
        ``N/A`` also become null unless ``missing_words`` is False.

        Raises:
            ExportMismatchError: If the header does not match the schema's column names and order.
        """
        schema = schema or TABLE_SCHEMAS[name]
        header = self.header(name)
        if header != schema.fieldNames():
            raise ExportMismatchError(
                f"The export of {name} has the columns {header}, not {schema.fieldNames()}."
            )
        df = csv_reader(self.spark).schema(schema).load(self.path(name))
        string_columns = [
            field.name for field in schema if missing_words and field.dataType == TEXT
        ]
        return df.withColumns(
            {column: expr(null_if_missing(quoted(column))) for column in string_columns}
        )

    def read_model(
        self, names: Iterable[str] = TABLE_SCHEMAS, missing_words: bool = True
    ) -> dict[str, DataFrame]:
        """Reload the given model tables, or all four by default."""
        return run_concurrently_by_key(
            self.spark, lambda name: self.read(name, missing_words=missing_words), names
        )

    def _measure(self, name: str, sum_column: str | None) -> tuple[int, int, Decimal]:
        if not any(
            map(_PART_FILE_PATTERN.fullmatch, list_names(self.spark, self.path(name)))
        ):
            return 0, 0, Decimal(0)
        export_df = csv_reader(self.spark).load(self.path(name))
        amount = (
            f"try_cast({quoted(sum_column)} AS {MONEY_TOTAL.simpleString()})"
            if sum_column in export_df.columns
            else "0"
        )
        row_count, total = export_df.selectExpr("count(*)", money_sum(amount)).first()
        return row_count, len(export_df.columns), total

    def compare(
        self,
        tables: Tables,
        sum_columns: Mapping[str, str] | None = None,
        row_counts: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Eagerly reload the exports and compare their row and column counts with those of the source tables.

        ``valide`` is true if both counts match. A missing export is reported with zero rows and columns.

        Args:
            sum_columns: For each table, the export column to sum as ``total_relu``.
            row_counts: Precomputed row counts by table. If given, the source tables are not read.
        """

        def compare_table(name: str) -> tuple:
            expected = [
                row_counts[name] if row_counts else tables[name].count(),
                len(tables[name].columns),
            ]
            *actual, total = self._measure(name, (sum_columns or {}).get(name))
            return name, *expected, *actual, total, expected == actual

        return create_literal_df(
            self.spark,
            run_concurrently_by_key(self.spark, compare_table, tables).values(),
            _VERIFICATION_SCHEMA,
        )

    def verify(
        self, tables: Tables, row_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Return the shape comparison of tables and exports, raising ExportMismatchError on any mismatch."""
        comparison_df = self.compare(tables, row_counts=row_counts).drop("total_relu")
        require_matching_shapes(comparison_df)
        return comparison_df


def require_matching_shapes(comparison_df: DataFrame) -> None:
    """Raise ExportMismatchError listing every table whose export has a different row or column count."""
    mismatched_tables = [
        row.table_name for row in comparison_df.filter("NOT valide").collect()
    ]
    if mismatched_tables:
        raise ExportMismatchError(
            f"Exports that differ in shape from their table: {', '.join(mismatched_tables)}."
        )
