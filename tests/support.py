"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.model import FEEDS, LINE_FEED, PRODUIT, TABLE_SCHEMAS
from tillbook.sources.data_folder import PUBLISHED_TABLES

# Make the optimiser plan a few megabytes of test data as it would plan terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.openCostInBytes": "20k",
    "spark.sql.files.minPartitionNum": "8",
}

_FILES_SCHEMA = pa.schema(
    {"file_no": pa.int64(), "feed": pa.string(), "content": pa.string()}
)
ARROW_SCHEMAS = {
    **{
        feed.table: pa.schema(dict.fromkeys(feed.columns, pa.string()))
        for feed in FEEDS
    },
    LINE_FEED.table: pa.schema(
        {
            "line_no": pa.int64(),
            **dict.fromkeys(LINE_FEED.columns, pa.string()),
            "received_at": pa.timestamp("us"),
        }
    ),
    **{
        table: to_arrow_schema(TABLE_SCHEMAS[name])
        for name, table in PUBLISHED_TABLES.items()
    },
    "edited_produit": to_arrow_schema(TABLE_SCHEMAS[PRODUIT]),
    "archive_files": _FILES_SCHEMA,
    "delivery_files": _FILES_SCHEMA,
}


def write_table(path: Path, table: str, records: Iterable[Sequence]) -> None:
    schema = ARROW_SCHEMAS[table]
    record_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    pq.write_table(
        pa.Table.from_pylist(record_dicts, schema), path, row_group_size=1000
    )


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the given tables to a data folder as Parquet. All other tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in ARROW_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_table(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_duckdb(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on the DataFrame, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle output and evict all cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
