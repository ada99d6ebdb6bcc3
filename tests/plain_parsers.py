"""Reference parsers for feed files, built on the Python standard library and used to verify the Spark readers."""

import csv
import io
import re
from collections.abc import Iterable, Sequence
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tillbook.model import Feed
from tillbook.sources.csv_feed import NULL_TOKENS

ParseResult = tuple[str, list[tuple]]

_SENTINEL_LINE = "end of the file"
_NUMERIC_PATTERNS = {
    "integer": r"\s*[+-]?\d+\s*",
    "number": r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*",
}


def parse_csv_reference(content: str, columns: Sequence[str]) -> ParseResult:
    """Return a CSV file's status and records. An unclosed quote is detected when it consumes the appended sentinel."""
    text = content.removeprefix("\N{BOM}") + f"\n{_SENTINEL_LINE}"
    *rows, last_row = (row for row in csv.reader(io.StringIO(text, newline="")) if row)
    header, *records = rows or [[]]
    if last_row != [_SENTINEL_LINE] or any(
        len(record) > len(header) for record in records
    ):
        return "malformed", []
    record_dicts = [
        dict(reversed(list(zip(header, record, strict=False)))) for record in records
    ]
    values = [
        tuple(None if r.get(name, "") in NULL_TOKENS else r[name] for name in columns)
        for r in record_dicts
    ]
    return "ok" if set(columns) <= set(header) else "missing_column", values


def parse_xml_records(content: str, record_tag: str) -> list[dict] | None:
    def get_children(node):
        return [
            child for child in node.childNodes if child.nodeType == node.ELEMENT_NODE
        ]

    def get_text(node):
        return (
            "".join(
                child.data
                for child in node.childNodes
                if isinstance(child, minidom.Text)
            )
            or None
        )

    try:
        root = minidom.parseString(content).documentElement
    except ExpatError:
        return None
    return [
        {field.tagName: get_text(field) for field in get_children(record)}
        for record in get_children(root)
        if record.tagName == record_tag
    ]


def parse_feed_reference(content: str | None, feed: Feed) -> ParseResult:
    if not content:
        return "absent" if content is None else "empty", []
    if not feed.record_tag:
        return parse_csv_reference(content, feed.columns)
    records = parse_xml_records(content, feed.record_tag)
    if records is None:
        return "malformed", []
    has_all_columns = not records or set(feed.columns) <= set().union(*records)
    return "ok" if has_all_columns else "missing_column", [
        tuple(map(record.get, feed.columns)) for record in records
    ]


def expected_rows(contents: dict, feed: Feed) -> list[tuple]:
    """Return the expected scan output as (file, status, record number, *values) rows."""
    rows = []
    for file, content in contents.items():
        status, records = parse_feed_reference(content, feed)
        file_rows = [
            (file, status, record_no, *record)
            for record_no, record in enumerate(records, 1)
        ]
        rows += file_rows or [(file, status, None, *[None] * len(feed.columns))]
    return rows


def _parse_columns_and_records(
    content: str, record_tag: str | None
) -> tuple[list[str], list[dict]]:
    if record_tag:
        records = parse_xml_records(content, record_tag) or []
        return [name for record in records for name in record], records
    header = next(
        filter(
            None, csv.reader(io.StringIO(content.removeprefix("\N{BOM}"), newline=""))
        ),
        [],
    )
    status, rows = parse_csv_reference(content, header)
    return header if status == "ok" else [], [
        dict(zip(header, row, strict=True)) for row in rows
    ]


def audit_feed_reference(
    contents: Iterable[str | None], record_tag: str | None
) -> list[tuple]:
    """Profile each feed column: name, type, row count, null count, null percentage, distinct count and duplicate rows."""
    parsed_files = [
        _parse_columns_and_records(content, record_tag)
        for content in contents
        if content
    ]
    records = [record for _, file_records in parsed_files for record in file_records]
    column_types, values = {}, {}
    for name in {name for names, _ in parsed_files for name in names}:
        raw_values = [record.get(name) for record in records]
        non_empty = list(filter(None, raw_values))
        matching_types = (
            dtype
            for dtype, pattern in _NUMERIC_PATTERNS.items()
            if all(re.fullmatch(pattern, t, re.ASCII) for t in non_empty)
        )
        column_types[name] = next(matching_types, "text") if non_empty else "text"
        values[name] = (
            raw_values
            if column_types[name] == "text"
            else [text and Decimal(text) for text in raw_values]
        )
    duplicate_count = len(records) - len(set(zip(*values.values(), strict=True)))

    def profile_column(name: str) -> tuple:
        null_count = values[name].count(None)
        null_pct = (
            (Decimal(100 * null_count) / len(records)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            if records
            else None
        )
        return (
            name,
            column_types[name],
            len(records),
            null_count,
            null_pct,
            len(set(values[name])),
            duplicate_count,
        )

    return list(map(profile_column, values))
