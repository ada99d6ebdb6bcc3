"""Base class for streaming jobs and the streaming source for raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampNTZType

from tillbook.model import INTEGER, LINE_FEED, LINE_NO, RECEIVED_AT, TEXT, schema_of
from tillbook.preparation.normalize import conform_feed
from tillbook.streaming.tables import BatchTable, MergeStrategy

BYTES_PER_BATCH = 64 * 2**30
# By default, Spark ignores new files modified more than a week before the latest file.
UNLIMITED_FILE_AGE = "36500d"

RAW_LINE_SCHEMA = schema_of(
    **{LINE_NO: INTEGER, RECEIVED_AT: TimestampNTZType()},
    **dict.fromkeys(LINE_FEED.columns, TEXT),
)


class StreamJob:
    """A streaming query that stores its checkpoint and output table under ``root``.

    Restarting a job with the same root resumes from its checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        merge_strategy: MergeStrategy | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.table = BatchTable(spark, f"{root}/table", schema, merge_strategy)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated rows are passed to ``store``."""
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure it is called again with the same rows."""
        self.table.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the job with a Spark trigger, such as ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        return (
            writer.option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data since the last checkpoint, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


def read_line_stream(
    spark: SparkSession, input_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream raw lines from a Parquet directory and conform them to the line feed schema."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return conform_feed(
        reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(input_dir), LINE_FEED
    )
