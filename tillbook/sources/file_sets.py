"""File sets that delegate listing and pruning to Spark, so the application never iterates over individual files."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, url_decode

from tillbook.filesystem import list_input_files, escape_glob, qualify_path
from tillbook.operators.reshape import union_by_name


def _decode_file_url(url: Column) -> Column:
    return url_decode(
        F.replace(regexp_replace(url, r"\A(\w+):///", "$1:/"), lit("+"), lit("%2B"))
    )


def source_path() -> Column:
    """Return the path of each row's source file."""
    return _decode_file_url(col("_metadata.file_path"))


@dataclass(frozen=True)
class FileSet:
    """The files at or under ``roots`` whose full path matches ``pattern`` and whose size is in the ``sizes`` range.

    As in Spark's readers, names that start with a dot or an underscore are ignored.
    """

    spark: SparkSession
    roots: tuple[str, ...]
    pattern: str = ".*"
    sizes: range = range(2**62)

    @classmethod
    def under(cls, spark: SparkSession, folder: str, pattern: str = ".*") -> "FileSet":
        """Select the files whose path relative to ``folder`` matches a regular expression."""
        return cls(
            spark,
            (folder,),
            f"{re.escape(qualify_path(spark, folder).rstrip('/'))}/(?:{pattern})",
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str, pattern: str = ".*") -> "FileSet":
        """Select the file at ``path``, or the matching files under it if it is a folder."""
        return cls(
            spark,
            (path,),
            f"{re.escape(qualify_path(spark, path).rstrip('/'))}(?:/(?:{pattern}))?",
        )

    @classmethod
    def named(cls, spark: SparkSession, paths: Iterable[str]) -> "FileSet":
        """Create a file set from a bounded list of explicit paths."""
        return cls(spark, tuple(paths))

    def split_at(self, threshold_bytes: int) -> tuple["FileSet", "FileSet"]:
        """Split the set into files of at most ``threshold_bytes`` and larger files."""
        small_sizes = range(self.sizes.start, threshold_bytes + 1)
        large_sizes = range(threshold_bytes + 1, self.sizes.stop)
        return replace(self, sizes=small_sizes), replace(self, sizes=large_sizes)

    def matches(self, path: Column) -> Column:
        """Return a predicate that checks whether the full path matches the pattern."""
        return path.rlike(rf"(?s)\A{self.pattern}\z")

    def _load(self, reader: DataFrameReader) -> DataFrame:
        df = reader.load(
            [escape_glob(root) for root in self.roots], recursiveFileLookup=True
        )
        in_size_range = col("_metadata.file_size").between(
            max(self.sizes.start, 1), self.sizes.stop - 1
        )
        return df.filter(self.matches(source_path()) & in_size_range)

    def text(self, **options) -> DataFrame:
        """Read the files with Spark's text source, skipping empty ones. Files outside the set are not opened."""
        return self._load(self.spark.read.format("text").options(**options))

    def listing(self) -> DataFrame:
        """Return ``file`` and ``size`` for every file, including empty ones, without opening any.

        Scans skip empty files, so those come from the file index that Spark already builds for the scan.
        """
        scan_df = self._load(self.spark.read.format("binaryFile"))
        index_df = list_input_files(scan_df).select(
            _decode_file_url(col("url")).alias("file"), lit(0).alias("size")
        )
        non_empty_df = scan_df.select(
            source_path().alias("file"), col("length").alias("size")
        )
        files_df = union_by_name(
            [non_empty_df, index_df.filter(self.matches(col("file")))]
        )
        return files_df.groupBy("file").agg(F.max("size").alias("size"))
