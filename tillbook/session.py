"""Spark session setup, shared scratch storage, and helpers for materialization and concurrent actions."""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.errors import TillbookError
from tillbook.filesystem import TemporaryFolder, write_new_file

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single data quality suite generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_CONCURRENT_ACTIONS = 32
_MIN_ROWS_PER_TASK = 100_000

_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)
_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with skew join optimization and the RocksDB state store enabled.

    Cluster size and partition counts are left to the deployment.
    """
    builder = SparkSession.builder.appName("tillbook").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for work that adaptive query execution cannot size.

    Uses ``spark.sql.shuffle.partitions``, capped at the larger of the default parallelism and the number
    of tasks that the row count justifies.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max_partitions)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise TillbookError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application, or the ``scratch_scope``."""
    return TemporaryFolder(
        spark,
        _current_scratch_scope.get() or _get_checkpoint_dir(spark),
        f"tillbook-{purpose}",
    ).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in a block when it exits, rather than when the application ends."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), "tillbook-scope")
    token = _current_scratch_scope.set(folder.path)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        folder.remove()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark SQL settings within a block and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files after each action in a block instead of waiting for garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it even if it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{TemporaryFolder(spark, _get_checkpoint_dir(spark), 'tillbook-code').path}/tillbook-modules.zip"
        write_new_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to the given scratch folder, or to a new one, and read it back.

    The result survives executor loss and no longer depends on its sources. Unlike a checkpoint
    it is columnar, so downstream reads benefit from column pruning.
    """
    path = f"{folder or create_scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs use the cores that a large one leaves idle. All actions finish before the first
    failure is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_concurrently_by_key(
    spark: SparkSession, action: Callable, keys: Iterable
) -> dict:
    """Run ``action(key)`` concurrently for all keys and return the results by key."""
    keys = list(keys)
    return dict(
        zip(
            keys,
            run_concurrently(spark, *(partial(action, key) for key in keys)),
            strict=True,
        )
    )
