"""Versioned release folders that become visible to readers only once committed."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.filesystem import list_names, escape_glob, touch
from tillbook.session import run_concurrently_by_key


class ReleaseStore:
    """Publishes several Spark writes atomically.

    Each attempt writes to a new folder and commits by creating an empty marker file. Nothing is renamed,
    overwritten or deleted, so this is safe on object stores, an interrupted attempt needs no cleanup, and
    readers of an earlier release are unaffected. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def published(self) -> dict[int, str]:
        """Return the folder of each published release, keyed by version, oldest first."""
        markers = list_names(self.spark, f"{self.root}/_published")
        return {int(name.partition("-")[0]): f"{self.root}/{name}" for name in markers}

    @contextmanager
    def draft(self, version: int | None = None) -> Iterator[str]:
        """Yield a folder to write to, and publish it unless the block raises.

        ``version`` defaults to the latest published version plus one.
        """
        if version is None:
            version = max(self.published(), default=0) + 1
        release_name = f"{version:012d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.root}/{release_name}"
        touch(self.spark, f"{self.root}/_published/{release_name}")

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write a DataFrame as Parquet to a path within a draft, and read it back."""
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def publish(self, dataframes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish the DataFrames as the next release, one subfolder per name, and read them back."""
        with self.draft() as folder:
            return run_concurrently_by_key(
                self.spark,
                lambda name: self.write(dataframes[name], f"{folder}/{name}"),
                dataframes,
            )

    def latest(self) -> str | None:
        """Return the folder of the latest published release, if there is one."""
        return next(reversed(self.published().values()), None)
