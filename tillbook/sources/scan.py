"""The result of reading feed files: parsed records and a validation state for each file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when
from pyspark.sql.types import StructType

from tillbook.errors import UnreadableFilesError
from tillbook.functions.expressions import literal
from tillbook.operators.conform import conform

OK = "ok"
MISSING_COLUMN = "missing_column"
MALFORMED = "malformed"
EMPTY = "empty"
ABSENT = "absent"
UNKNOWN_FEED = "unknown_feed"

# Records are read from files in these states. A file in any other state is rejected entirely.
READABLE_STATES = (OK, MISSING_COLUMN)

# SQL expression for the state of an absent or empty file; null for any other file.
CONTENT_ERROR_STATE = f"if(content IS NULL, {literal(ABSENT)}, if(octet_length(content) = 0, {literal(EMPTY)}, NULL))"

_MAX_FILES_IN_ERROR = 20


def file_state(is_malformed: str, is_missing_column: str) -> str:
    """Return a SQL expression for the validation state of a parsed file."""
    return f"if({is_malformed}, {literal(MALFORMED)}, if({is_missing_column}, {literal(MISSING_COLUMN)}, {literal(OK)}))"


@dataclass(frozen=True)
class FileScan:
    """The lazy result of reading the files of one feed.

    Attributes:
        rows: ``file``, its state ``etat``, a 1-based ``record_no`` and the feed's columns. A file without
            records has one row with a null ``record_no``, so a single pass yields records and file states.
    """

    rows: DataFrame

    def records(self, strict: bool = False) -> DataFrame:
        """Return the records of the readable files, with nulls for missing columns.

        Raises:
            UnreadableFilesError: In strict mode, if any file is rejected or is missing a column.
        """
        if strict:
            require_valid_files(self.files())
        return self.rows.filter(isnotnull("record_no")).drop("etat")

    def readable(self) -> DataFrame:
        """Return ``records``, plus a row with a null ``record_no`` for each readable file without data rows."""
        return self.rows.filter(col("etat").isin(*READABLE_STATES)).drop("etat")

    def files(self) -> DataFrame:
        """Return one row per file with its state and record count. The count is null for rejected files."""
        record_count = when(col("etat").isin(*READABLE_STATES), count("record_no"))
        return self.rows.groupBy("file", "etat").agg(
            record_count.alias("nombre_lignes")
        )

    def rejected(self) -> DataFrame:
        """Return the files rejected as absent, empty or malformed."""
        return self.rows.filter(~col("etat").isin(*READABLE_STATES)).select(
            "file", "etat"
        )

    def typed(self, schema: StructType) -> "FileScan":
        """Return this scan with the feed's string columns cast to their declared types."""
        return FileScan(conform(self.rows, schema, keep=["file", "etat", "record_no"]))


def require_valid_files(files: DataFrame) -> None:
    """Raise UnreadableFilesError, listing invalid files and their states, unless every file's state is ok."""
    invalid_files = files.filter(col("etat") != OK).select("file", "etat")
    reported_files = invalid_files.orderBy("file").take(_MAX_FILES_IN_ERROR)
    if reported_files:
        details = ", ".join(f"{file} ({state})" for file, state in reported_files)
        suffix = (
            " and possibly more" if len(reported_files) == _MAX_FILES_IN_ERROR else ""
        )
        raise UnreadableFilesError(f"Unreadable source files: {details}{suffix}.")
