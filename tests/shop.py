"""A small, valid synthetic delivery for tests: four clients, three products and five lines in three carts."""

import csv
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

from pyspark.sql import SparkSession

from tillbook.model import (
    CLIENT_FEED,
    EXTERNAL_FEED,
    FEEDS,
    INTERNAL_FEED,
    LINE_FEED,
    Feed,
    FeedRows,
)
from tillbook.session import create_literal_df

RUN_AT = datetime(2026, 3, 1, 6, 30)

_RECORDS = {
    CLIENT_FEED: """
        CLI0001,Ana Test,34,F,2021-03-01,active
        CLI0002,Bo Test,58,M,2022-11-12,active
        CLI0003,Ana Test,41,F,2020-01-15,inactive
        CLI0004,Cy Test,27,M,2024-06-09,inactive""",
    INTERNAL_FEED: """
        PRD0001,Item A,10.00,2026-01-01
        PRD0002,Item B,2.50,2026-02-01""",
    EXTERNAL_FEED: """
        PRD0003,Item A,100.00,2026-01-01""",
    LINE_FEED: """
        TRX000001,2026-01-10,CLI0001,CRT00001,PRD0001,2,10.00,20.00,30.00
        TRX000002,2026-01-10,CLI0001,CRT00001,PRD0002,4,2.50,10.00,30.00
        TRX000003,2026-01-10,CLI0002,CRT00002,PRD0003,1,95.00,95.00,95.00
        TRX000004,2026-02-05,CLI0003,CRT00003,PRD0001,1,9.00,9.00,39.00
        TRX000005,2026-02-05,CLI0003,CRT00003,PRD0001,3,10.00,30.00,39.00""",
}

Shop = dict[Feed, list[dict]]


def make_valid_shop() -> Shop:
    return {
        feed: [
            dict(zip(feed.columns, line.strip().split(","), strict=True))
            for line in text.strip().splitlines()
        ]
        for feed, text in _RECORDS.items()
    }


def as_feed_rows(spark: SparkSession, shop: Shop) -> FeedRows:
    """Convert each feed to a DataFrame of string columns, adding a 1-based `line_no` to the line feed."""
    feed_dfs = {}
    for feed in FEEDS:
        schema = ", ".join(
            ["line_no bigint", *(f"{name} string" for name in feed.columns)]
        )
        df = create_literal_df(
            spark,
            ((n, *record.values()) for n, record in enumerate(shop[feed], 1)),
            schema,
        )
        feed_dfs[feed] = df if feed is LINE_FEED else df.drop("line_no")
    return feed_dfs


def write_feed_file(path: Path, feed: Feed, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as out:
        if feed.record_tag:
            bodies = (
                "".join(
                    f"<{name}>{escape(value or '')}</{name}>"
                    for name, value in r.items()
                )
                for r in records
            )
            out.write(
                f"<Root>{''.join(f'<{feed.record_tag}>{body}</{feed.record_tag}>' for body in bodies)}</Root>"
            )
        else:
            writer = csv.DictWriter(out, feed.columns)
            writer.writeheader()
            writer.writerows(records)


def write_delivery(folder: Path, shop: Shop) -> str:
    """Write one file per feed and return the folder path."""
    for feed, records in shop.items():
        write_feed_file(folder / feed.file_pattern.replace("*", ""), feed, records)
    return str(folder)
