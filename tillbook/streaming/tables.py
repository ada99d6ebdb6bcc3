"""Parquet-backed tables with exactly-once micro-batch writes."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from tillbook.filesystem import list_names
from tillbook.operators.duplicates import last_per_key
from tillbook.session import create_literal_df
from tillbook.sources.releases import ReleaseStore

_BATCH_COLUMN = "batch_id"
_BUCKET_COLUMN = "bucket"

MergeStrategy = Callable[[DataFrame], DataFrame]


def latest_by(*keys: str) -> MergeStrategy:
    """Return a merge strategy that keeps the latest row per key, by batch ID."""
    return lambda df: last_per_key(df, keys, _BATCH_COLUMN)


def sum_by(*keys: str) -> MergeStrategy:
    """Return a merge strategy that sums the non-key columns per key across batches."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


class BucketSpec(NamedTuple):
    """Hash partitioning by key into a fixed number of bucket directories."""

    key: str
    count: int = 1024

    def of_row(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return pmod(xxhash64(self.key), self.count).alias(_BUCKET_COLUMN)


class BatchTable:
    """A Parquet-backed table that supports micro-batch appends and upserts.

    Each batch writes only its own rows, as a release numbered by batch ID. Writes are idempotent: a batch
    replayed after a failure replaces its first attempt. Batches are merged on read using ``merge_strategy``.

    Every ``fan_in`` batches are also compacted into one directory, every ``fan_in`` of those again, and so on.
    The number of directories read and of rewrites per row both grow logarithmically with the batch count.
    With ``buckets``, compacted data is partitioned so that ``find`` reads only the requested keys' buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        merge_strategy: MergeStrategy | None = None,
        fan_in: int = 20,
        buckets: BucketSpec | None = None,
    ) -> None:
        self.spark = spark
        self.releases = ReleaseStore(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.merge = merge_strategy
        self.fan_in = fan_in
        self.buckets = buckets

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its rows as stored. The batch must have at most one row per key."""
        with self.releases.draft(batch_id) as release_dir:
            self._stamped(batch_df, batch_id).write.parquet(f"{release_dir}/rows")
            first_batch_id = self._first_packed(batch_id)
            if first_batch_id < batch_id:
                previous_paths = [
                    path
                    for last_batch_id, path in self._parts(batch_id).items()
                    if last_batch_id >= first_batch_id
                ]
                self._write_pack(
                    self._stamped(
                        self._combine([*previous_paths, f"{release_dir}/rows"]),
                        batch_id,
                    ),
                    f"{release_dir}/pack",
                )
        return self._combine([f"{release_dir}/rows"])

    def read(self, before: float = float("inf")) -> DataFrame:
        """Return the current table, or its snapshot before the given batch ID."""
        return self._combine(list(self._parts(before).values()))

    def find(self, keys_df: DataFrame, before: float = float("inf")) -> DataFrame:
        """Return the rows of ``read`` that match ``keys_df``, using bucket pruning. Requires a bucketed table."""
        bucket_dirs = {
            f"{_BUCKET_COLUMN}={bucket}"
            for (bucket,) in keys_df.select(self.buckets.of_row()).distinct().collect()
        }
        paths = []
        for last_batch_id, path in self._parts(before).items():
            if self._first_packed(last_batch_id) < last_batch_id:
                paths += [
                    f"{path}/{name}"
                    for name in list_names(self.spark, path)
                    if name in bucket_dirs
                ]
            else:
                paths.append(path)
        return self._combine(paths).join(keys_df, self.buckets.key, "left_semi")

    def _first_packed(self, batch_id: int) -> int:
        """Return the first batch ID of the compaction ending at ``batch_id``, or ``batch_id`` if there is none."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return batch_id + 1 - span

    def _parts(self, before: float) -> dict[int, str]:
        """Return the fewest directories covering all batch IDs below ``before``, keyed by their last batch ID."""
        path_by_batch_id = {}
        for batch_id, release_dir in reversed(self.releases.published().items()):
            if batch_id < before:
                before = self._first_packed(batch_id)
                path_by_batch_id[batch_id] = (
                    f"{release_dir}/pack"
                    if before < batch_id
                    else f"{release_dir}/rows"
                )
        return path_by_batch_id

    def _typed(self) -> list[str]:
        return [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        ]

    def _combine(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            StructType([*self.schema]).add(_BATCH_COLUMN, "long")
        )
        df = reader.parquet(*paths, recursiveFileLookup=True)
        return (self.merge(df) if self.merge and len(paths) > 1 else df).selectExpr(
            *self._typed()
        )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.selectExpr(*self._typed(), f"{batch_id}L AS {_BATCH_COLUMN}")

    def _write_pack(self, df: DataFrame, path: str) -> None:
        if self.buckets:
            df.select("*", self.buckets.of_row()).hint(
                "rebalance", _BUCKET_COLUMN
            ).write.partitionBy(_BUCKET_COLUMN).parquet(path)
        else:
            df.write.parquet(path)
