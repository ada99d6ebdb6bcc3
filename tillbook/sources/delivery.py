"""Read a delivery: a folder containing any number of files, of any size, for the four feeds.

A delivery must be complete before it is read. Its file listing is processed as a DataFrame.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillbook.errors import MissingFeedsError
from tillbook.filesystem import exists
from tillbook.functions.expressions import named
from tillbook.functions.money import sum_or_zero
from tillbook.functions.predicates import is_not_true, count_row_nulls, is_in
from tillbook.model import FEEDS, LINE_FEED, LINE_NO, Feed, FeedRows
from tillbook.operators.ordering import row_numbers
from tillbook.operators.reshape import union_by_name, union_with_label
from tillbook.session import materialize, run_concurrently_by_key
from tillbook.sources.csv_feed import parse_csv
from tillbook.sources.file_sets import FileSet, source_path
from tillbook.sources.large_csv import read_large_csv
from tillbook.sources.large_xml import read_large_xml
from tillbook.sources.scan import OK, UNKNOWN_FEED, FileScan, require_valid_files
from tillbook.sources.text_files import join_summaries
from tillbook.sources.xml_feed import parse_xml

# Files up to this size are parsed by a single task; larger ones are split across tasks, with the same result.
MAX_WHOLE_FILE_BYTES = 32 * 2**20
# Size of the line number range reserved for each file in a delivery.
LINES_PER_FILE = 10**12


@dataclass(frozen=True)
class ListedFiles:
    """A file set with its materialized ``listing`` and its ``largest`` file size (None if there are no files)."""

    files: FileSet
    listing: DataFrame
    largest: int | None

    @classmethod
    def of(cls, file_set: FileSet) -> "ListedFiles":
        """List the files eagerly and materialize the listing."""
        listing_df = materialize(file_set.listing())
        return cls(file_set, listing_df, listing_df.agg(F.max("size")).first()[0])


def parse_files(
    files_df: DataFrame, tag: str | None, columns: Sequence[str] | None = None
) -> FileScan:
    """Parse whole files from rows of ``file`` and ``content``: as XML if a record ``tag`` is given, otherwise as CSV."""
    return parse_xml(files_df, tag, columns) if tag else parse_csv(files_df, columns)


def parse_feed(files_df: DataFrame, feed: Feed) -> FileScan:
    """Parse whole files using the feed's declared format and columns."""
    return parse_files(files_df, feed.record_tag, feed.columns)


def read_files(
    listed_files: ListedFiles,
    tag: str | None,
    columns: Sequence[str] | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> FileScan:
    """Read files of any size with the same semantics as ``parse_files``. The ``file`` column holds the path."""
    small_files, large_files = listed_files.files.split_at(whole_file_bytes)
    small_df = small_files.text(wholetext=True).select(
        source_path().alias("file"), "value"
    )
    empty_df = listed_files.listing.filter("size = 0").select(
        "file", lit("").alias("value")
    )
    files_df = union_by_name([small_df, empty_df]).select(
        "file", col("value").cast("binary" if tag else "string").alias("content")
    )
    scans = [parse_files(files_df, tag, columns)]
    if (listed_files.largest or 0) > whole_file_bytes:
        scans.append(
            read_large_xml(large_files, tag, columns)
            if tag
            else read_large_csv(large_files, columns)
        )
    return FileScan(union_by_name(scan.rows for scan in scans))


def read_feed(
    listed_files: ListedFiles, feed: Feed, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> FileScan:
    """Read files using the feed's declared format and columns, keeping all values as strings."""
    return read_files(listed_files, feed.record_tag, feed.columns, whole_file_bytes)


def read_schemaless(
    file_set: FileSet, tag: str | None, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> FileScan:
    """Read files of any size once, without a schema, and materialize their states and each record's ``cells`` map."""
    return FileScan(
        materialize(
            read_files(ListedFiles.of(file_set), tag, None, whole_file_bytes).rows
        )
    )


def _find_feeds(spark: SparkSession, folder: str) -> dict[Feed, ListedFiles]:
    if not exists(spark, folder):
        return {}
    listing_df = materialize(FileSet.under(spark, folder).listing())
    patterns = {
        feed: re.escape(feed.file_pattern).replace(r"\*", "[^/]*") for feed in FEEDS
    }
    file_sets = {
        feed: FileSet.under(spark, folder, f"(?:{patterns[feed]}|{feed.name})(?:/.*)?")
        for feed in FEEDS
    }
    feed_filters = {
        feed: file_set.matches(col("file")) for feed, file_set in file_sets.items()
    }
    max_sizes = listing_df.agg(
        *(F.max(when(feed_filters[feed], col("size"))) for feed in FEEDS)
    ).first()
    return {
        feed: ListedFiles(
            file_sets[feed], listing_df.filter(feed_filters[feed]), max_size
        )
        for feed, max_size in zip(FEEDS, max_sizes, strict=True)
        if max_size is not None
    }


def list_delivery(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, ListedFiles]:
    """List each feed's files: those that match its pattern, and all files in a subfolder named after it.

    Raises:
        MissingFeedsError: If any feed has no files. The message lists all such feeds.
    """
    files_by_feed = _find_feeds(spark, folder)
    missing_feeds = [
        f"{feed.name} ({feed.file_pattern})"
        for feed in feeds
        if feed not in files_by_feed
    ]
    if missing_feeds:
        raise MissingFeedsError(
            f"Feeds without a file in {folder}: {', '.join(missing_feeds)}."
        )
    return {feed: files_by_feed[feed] for feed in feeds}


def _with_line_no(df: DataFrame, listing_df: DataFrame) -> DataFrame:
    file_ranks_df = row_numbers(listing_df.select("file"), ["file"], rank="place")
    line_no = (col("place") - 1) * LINES_PER_FILE + col("record_no")
    return (
        join_summaries(df, file_ranks_df, "file")
        .withColumn(LINE_NO, line_no)
        .drop("place")
    )


def materialize_delivery(
    spark: SparkSession, files_by_feed: Mapping[Feed, ListedFiles], typed: bool
) -> dict[Feed, FileScan]:
    """Read each feed's files once, including invalid ones, and materialize their records and states."""

    def materialize_feed(feed: Feed) -> FileScan:
        scan = read_feed(files_by_feed[feed], feed)
        df = (scan.typed(feed.schema) if typed else scan).rows
        return FileScan(
            materialize(
                _with_line_no(df, files_by_feed[feed].listing)
                if feed is LINE_FEED
                else df
            )
        )

    return run_concurrently_by_key(spark, materialize_feed, files_by_feed)


def load_delivery(
    spark: SparkSession, folder: str, typed: bool = True, feeds: Sequence[Feed] = FEEDS
) -> FeedRows:
    """Read a delivery in one pass and materialize its records, with their declared types or as strings.

    The result no longer depends on the source files, so the data that is published is the data that was validated.
    Cart lines get a ``line_no`` ordered by file path and then by position within the file.

    Raises:
        MissingFeedsError: If a feed has no files. Raised before any file is read.
        UnreadableFilesError: If a file is empty, malformed or missing a column.
    """
    scans = materialize_delivery(spark, list_delivery(spark, folder, feeds), typed)
    require_valid_files(union_by_name(scan.files() for scan in scans.values()))
    return {
        feed: scan.records().drop("file", "record_no") for feed, scan in scans.items()
    }


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load a delivery's cart lines as strings, without requiring the other feeds."""
    return load_delivery(spark, folder, typed=False, feeds=[LINE_FEED])[LINE_FEED]


def count_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Count files, records and null cells per feed, before casting. Raises the same errors as ``load_delivery``."""
    files_by_feed = list_delivery(spark, folder)

    def count_per_file(feed: Feed) -> DataFrame:
        null_count = sum_or_zero(
            count_row_nulls(feed.columns), where="record_no IS NOT NULL"
        )
        scan = read_feed(files_by_feed[feed], feed)
        return scan.rows.groupBy("file", "etat").agg(
            *named(records="count(record_no)", nulls=null_count)
        )

    counts_by_feed = {
        feed.name: df
        for feed, df in run_concurrently_by_key(spark, count_per_file, FEEDS).items()
    }
    file_counts_df = materialize(union_with_label(counts_by_feed, "feed"))
    require_valid_files(file_counts_df)
    agg_exprs = named(
        nombre_fichiers="count(*)",
        nombre_lignes="sum(records)",
        valeurs_manquantes="sum(nulls)",
    )
    return file_counts_df.groupBy("feed").agg(*agg_exprs)


def triage_files(files_df: DataFrame) -> DataFrame:
    """Return the state and record count of every file, given as rows of ``file``, ``feed`` and ``content``.

    Unlike a load, this does not fail on invalid files, so they can all be reported to the sender at once.
    """
    states_by_feed = {
        feed.name: parse_feed(files_df.filter(col("feed") == feed.name), feed).files()
        for feed in FEEDS
    }
    unknown_df = files_df.filter(is_not_true(is_in("feed", states_by_feed))).select(
        "file", "feed", lit(UNKNOWN_FEED).alias("etat")
    )
    return union_by_name(
        [unknown_df, union_with_label(states_by_feed, "feed")], fill_missing=True
    )


def triage_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the same report as ``triage_files`` for a delivery folder, with invalid files first."""
    files_by_feed = list_delivery(spark, folder)
    states_df = union_with_label(
        {feed.name: read_feed(files_by_feed[feed], feed).files() for feed in FEEDS},
        "feed",
    )
    return states_df.orderBy(col("etat") == OK, "file")
