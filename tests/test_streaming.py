"""Compare streaming jobs with brute-force results under out-of-order input, restarts and replayed batches."""

import os
from collections import Counter, defaultdict
from datetime import UTC
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.shop import make_valid_shop, write_feed_file
from tests.support import to_multiset, read_table, write_table
from tillbook.model import CLIENT_FEED, LINE_FEED
from tillbook.session import create_literal_df
from tillbook.sources.data_folder import DataFolder
from tillbook.streaming.carts import CartReconciliation, DailyRevenue
from tillbook.streaming.ingest import FileIngest, LineDeduplication, watch_files
from tillbook.streaming.job import StreamJob, read_line_stream
from tillbook.streaming.monitors import LatenessMonitor, QualityMonitor
from tillbook.streaming.tables import BatchTable, BucketSpec, latest_by, sum_by


@pytest.fixture(scope="module")
def lines(spark, odd_dir) -> list:
    return DataFolder(spark, odd_dir).typed(LINE_FEED).orderBy("line_no").collect()


def _crash_before_commit(job: StreamJob, stream) -> None:
    """Fail after writing a batch but before committing it to the checkpoint, forcing a replay on restart."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream)


@pytest.fixture
def replay(spark, odd_dir, tmp_path):
    """Return a runner that streams the edge-case lines to a job in three files, crashing on the second.

    Lines arrive out of ``line_no`` order. Each file's modification time is a year earlier than the previous
    one's, to simulate files restored from an archive.
    """

    def run(job_factory):
        raw_rows = [
            list(line.values()) for line in read_table(odd_dir, LINE_FEED.table)
        ]
        landing_dir = tmp_path / "landing"
        job_dir = str(tmp_path / "job")
        landing_dir.mkdir()
        for file_index in range(3):
            write_table(
                landing_dir / f"{file_index}.parquet",
                LINE_FEED.table,
                raw_rows[file_index::3],
            )
            os.utime(
                landing_dir / f"{file_index}.parquet",
                (0, (50 - file_index) * 365 * 86_400),
            )
            job = job_factory(spark, job_dir)
            stream = read_line_stream(spark, str(landing_dir))
            if file_index == 1:
                _crash_before_commit(job, stream)
            else:
                job.catch_up(stream)
        return job_factory(spark, job_dir).result()

    return run


def _group_by(rows, key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    groups.pop(None, None)
    return groups


def _is_close(actual, expected) -> bool:
    return abs(actual - expected) <= Decimal("1e-8") + Decimal("1e-5") * abs(expected)


def test_deduplication_stores_each_distinct_line_once(replay, lines):
    distinct_lines = {tuple(line[name] for name in LINE_FEED.columns) for line in lines}
    assert len(distinct_lines) < len(lines)
    assert to_multiset(replay(LineDeduplication)) == to_multiset(distinct_lines)


def test_daily_revenue_handles_late_arriving_cart_headers(replay, lines):
    headers = [
        cart_lines[0]
        for cart_lines in _group_by(lines, lambda line: line.cart_id).values()
    ]
    by_date = _group_by(
        [header for header in headers if header.cart_price is not None],
        lambda header: header.date,
    )
    expected = [
        (day, len(carts), sum(cart.cart_price for cart in carts))
        for day, carts in by_date.items()
    ]
    assert to_multiset(replay(DailyRevenue)) == to_multiset(expected)


def test_carts_are_reconciled_incrementally(replay, lines):
    expected = []
    for cart_id, cart_lines in _group_by(lines, lambda line: line.cart_id).items():
        declared = cart_lines[0].cart_price
        computed = sum(line.products_price or 0 for line in cart_lines)
        if any(
            len({line[name] for line in cart_lines} - {None}) > 1
            for name in ("client_id", "date", "cart_price")
        ):
            state = "conflict"
        elif declared is None:
            state = "no_total"
        else:
            state = (
                "balanced"
                if _is_close(declared, computed)
                else "short" if computed < declared else "excess"
            )
        expected.append((cart_id, len(cart_lines), declared, computed, state))
    assert to_multiset(replay(CartReconciliation)) == to_multiset(expected)


def test_lateness_monitor_aggregates_by_arrival_date(replay, lines):
    def get_delay_days(line):
        return line.date and (line.received_at.date() - line.date).days

    def classify_lateness(line):
        days = get_delay_days(line)
        if days is None:
            return "unknown"
        if days <= 0:
            return "future" if days else "same_day"
        return "within_week" if days <= 7 else "older"

    expected = [
        (
            *key,
            len(group),
            sum(line.products_price or 0 for line in group),
            group[0].date and max(map(get_delay_days, group)),
        )
        for key, group in _group_by(
            lines, lambda line: (line.received_at.date(), classify_lateness(line))
        ).items()
    ]
    assert to_multiset(replay(LatenessMonitor)) == to_multiset(expected)


def test_quality_monitor_counts_violations_by_arrival_hour(
    spark, odd_dir, replay, lines
):
    data = DataFolder(spark, odd_dir)
    clients = data.raw(CLIENT_FEED)
    catalog = data.catalog()
    client_ids, product_ids = (
        {row[0] for row in dim_df.collect()} | {None} for dim_df in (clients, catalog)
    )
    expected = defaultdict(Counter)
    for line in lines:
        expected[line.received_at.replace(minute=0, tzinfo=UTC)].update(
            nombre_lignes=1,
            incomplete=None in tuple(line),
            bad_amounts=line.amount is None or line.amount <= 0,
            bad_prices=line.price is None or line.price < 0,
            bad_line_totals=None in (line.amount, line.price, line.products_price)
            or not _is_close(line.products_price, line.amount * line.price),
            unknown_clients=line.client_id not in client_ids,
            unknown_products=line.product_id not in product_ids,
        )
    hourly_df = replay(
        lambda session, job_dir: QualityMonitor(session, job_dir, clients, catalog)
    )
    actual = {
        row.heure.astimezone(UTC): {name: row[name] for name in hourly_df.columns[1:]}
        for row in hourly_df.collect()
    }
    assert actual == expected


def test_ingest_processes_each_file_once_and_reports_rejected_files(spark, tmp_path):
    lines = make_valid_shop()[LINE_FEED]
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    write_feed_file(landing_dir / "first file.csv", LINE_FEED, lines[:2])
    # Synthetic invalid files: one with an unclosed quote, one empty.
    (landing_dir / "broken.csv").write_text('trsx_id\nTRX1\n"TRX2')
    (landing_dir / "empty.csv").touch()
    _crash_before_commit(
        FileIngest(spark, job_dir), watch_files(spark, str(landing_dir))
    )

    write_feed_file(landing_dir / "second.csv", LINE_FEED, lines[1:3])
    (landing_dir / "third.csv").write_text("amount,trsx_id\n3.0,TRX9\n")
    job = FileIngest(spark, job_dir)
    for _ in range(2):
        job.catch_up(watch_files(spark, str(landing_dir), files_per_batch=1))
    expected = [
        ("TRX000001", 2),
        ("TRX000002", 4),
        ("TRX000002", 4),
        ("TRX000003", 1),
        ("TRX9", 3),
    ]
    assert to_multiset(job.result().select("trsx_id", "amount")) == to_multiset(
        expected
    )
    rejected = sorted(
        (file.rpartition("/")[2], state)
        for file, state in job.rejected(str(landing_dir)).collect()
    )
    assert rejected == [("broken.csv", "malformed"), ("empty.csv", "empty")]


@pytest.mark.parametrize(
    ("merge", "expected"),
    [(latest_by("key"), {0: 4, 1: 3}), (sum_by("key"), {0: 6, 1: 4})],
)
def test_compaction_reduces_scanned_directories_and_preserves_results(
    spark, tmp_path, merge, expected
):
    schema = "key int, value bigint"
    table = BatchTable(spark, str(tmp_path), schema, merge, fan_in=2)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.add(
            create_literal_df(spark, [(batch_id % 2, batch_id)], schema), batch_id
        )
    assert dict(table.read().collect()) == expected
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2
    assert dict(table.read(before=2).collect()) == {0: 0, 1: 1}


def test_append_only_table_scans_few_directories(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", fan_in=3)
    for batch_id in (*range(9), 8, *range(9, 13)):
        table.add(spark.range(batch_id, batch_id + 2, numPartitions=1), batch_id)
    assert to_multiset(table.read()) == to_multiset(
        (start + offset,) for start in range(13) for offset in (0, 1)
    )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3


def test_single_cart_update_reads_one_header_bucket(spark, tmp_path):
    job = DailyRevenue(spark, str(tmp_path))
    job.headers.fan_in, job.headers.buckets = 2, BucketSpec("cart_id", 32)

    def make_carts(start: int, end: int, day: str, revised: bool):
        header_exprs = (
            "string(id) AS cart_id",
            f"DATE '{day}' AS date",
            "1.00 AS cart_price",
            f"{revised} AS revised",
        )
        return spark.range(start, end).selectExpr(*header_exprs)

    job.store(make_carts(0, 500, "2026-01-01", False), 0)
    job.store(make_carts(500, 1000, "2026-01-01", False), 1)
    job.store(update_df := make_carts(7, 8, "2026-01-02", True), 2)
    assert to_multiset(
        job.result().selectExpr("day(date)", "nombre_paniers")
    ) == to_multiset([(1, 999), (2, 1)])
    assert 32 * len(job.headers.find(update_df, before=2).inputFiles()) == len(
        job.headers.read(before=2).inputFiles()
    )
