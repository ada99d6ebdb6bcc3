"""Ingest transaction files as they arrive, and deduplicate redelivered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from tillbook.functions.expressions import named
from tillbook.functions.predicates import has_multiple_values
from tillbook.model import INTEGER, LINE_FEED, TEXT, schema_of
from tillbook.operators.reshape import union_by_name
from tillbook.session import scratch_scope, create_literal_df
from tillbook.sources.delivery import ListedFiles, read_feed
from tillbook.sources.file_sets import FileSet
from tillbook.sources.scan import EMPTY, FileScan
from tillbook.streaming.job import UNLIMITED_FILE_AGE, StreamJob

FILES_PER_BATCH = 10_000


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` and ``length`` of each file arriving in a folder. Files must be placed atomically."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).load(folder).select("path", "length")


class FileIngest(StreamJob):
    """Appends the typed lines of each CSV file from ``watch_files`` to a table, exactly once.

    The stream carries only file metadata, for a bounded number of files per batch. Files are read the same way as
    a delivery, so large ones are split across tasks. A malformed file yields no lines and does not fail the stream.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        metadata_schema = schema_of(file=TEXT, etat=TEXT, record_no=INTEGER)
        super().__init__(spark, root, StructType([*metadata_schema, *LINE_FEED.schema]))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        file_sizes = dict(batch.collect())
        if not file_sizes:
            self.table.add(
                create_literal_df(self.spark, [], self.table.schema), batch_id
            )
            return
        listing = create_literal_df(
            self.spark, file_sizes.items(), "file string, size bigint"
        )
        files = ListedFiles(
            FileSet.named(self.spark, file_sizes), listing, max(file_sizes.values())
        )
        with scratch_scope(self.spark):
            self.table.add(
                read_feed(files, LINE_FEED).typed(LINE_FEED.schema).rows, batch_id
            )

    def result(self) -> DataFrame:
        """Return every ingested line, with its ``file`` and ``record_no``."""
        return FileScan(self.table.read()).records()

    def rejected(self, folder: str) -> DataFrame:
        """Return the watched folder's rejected files, including empty ones, which never appear in a batch."""
        empty_files = (
            FileSet.under(self.spark, folder)
            .listing()
            .filter("size = 0")
            .select("file", lit(EMPTY).alias("etat"))
        )
        return union_by_name([FileScan(self.table.read()).rejected(), empty_files])


class LineDeduplication(StreamJob):
    """Stores each distinct typed line once, no matter how late a duplicate arrives.

    Uses ``groupBy`` rather than ``dropDuplicates``, because partial aggregation combines large numbers
    of identical lines before the shuffle instead of sending them all to one task.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, LINE_FEED.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across replays.
        grouped_lines = stream.withColumn("batch_time", current_timestamp()).groupBy(
            LINE_FEED.columns
        )
        return grouped_lines.agg(
            *named(seen_before=has_multiple_values("batch_time"))
        ).filter("NOT seen_before")
