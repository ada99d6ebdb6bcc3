"""Read CSV feeds in which every file has its own header.

Spark's CSV reader matches columns by position, and cannot distinguish an unclosed quote or an extra empty field
from valid data. Feeds are matched by column name and a malformed file is rejected entirely, so they are parsed with
Spark's string functions instead. ``large_csv`` does the same for files that are too large for one task.

Files have a header, comma delimiters, LF or CRLF line endings and an optional byte order mark. Quoted fields may
contain commas, doubled quotes and line breaks; a quote elsewhere is a literal character. Blank lines are
skipped, and short records are padded with nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.expressions import literal, named
from tillbook.functions.predicates import matches, is_in
from tillbook.sources.scan import (
    CONTENT_ERROR_STATE,
    READABLE_STATES,
    FileScan,
    file_state,
)

BYTE_ORDER_MARK = "\N{BOM}"

# Tokens that are read as null when they make up the entire field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching time linear and stack usage constant.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,\r\n]*+(?:\r(?!\n|\z)[^,\r\n]*+)*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE_END = r"\r?(?:\n|\z)"
_BLANK_LINES = rf"(?:\r?\n)*+(?!{_LINE_END})"

_HEADER = rf"\A{_BLANK_LINES}({_RECORD})"
_NEXT_FIELD = rf"\G({_FIELD}),"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'
# Matches a record with at most %1$d delimiters. The common unquoted case is tried first.
_RECORD_WITHIN_FIELD_LIMIT = (
    rf'[^",\r\n]*+(?:,[^",\r\n]*+){{0,%1$d}}+|{_FIELD}(?:,{_FIELD}){{0,%1$d}}+'
)
# A malformed record consumes the rest of the file and leaves the capture group empty. Valid records are never empty.
_NEXT_RECORD = (
    rf"\G{_BLANK_LINES}(?:({_RECORD_WITHIN_FIELD_LIMIT}){_LINE_END}|(?s:.++))"
)


def null_if_missing(field: str) -> str:
    """Return SQL that replaces a field with null if it is one of the ``NULL_TOKENS``."""
    return f"if({is_in(field, NULL_TOKENS)}, NULL, {field})"


def has_unclosed_quote(line: str) -> str:
    """Return SQL that checks whether a line ends inside a quoted field."""
    return f"""(contains({line}, '"') AND NOT {matches(line, _RECORD + _LINE_END)})"""


def _fields(record: str) -> str:
    """Return SQL that parses a record into an array of fields. Records without quotes only need a plain split."""
    raw_fields = f"regexp_extract_all({record} || ',', {literal(_NEXT_FIELD)})"
    quoted_text, suffix = (
        f"regexp_extract(field, {literal(_QUOTED_FIELD)}, {group})" for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), replace({quoted_text}, '""', '"') || {suffix}, field)"""
    return f"""if(contains({record}, '"'), transform({raw_fields}, field -> {unquoted}), split({record}, ','))"""


def field_count(record: str) -> str:
    """Return SQL that counts the fields in a record."""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ','))"
    return f"""if(contains({record}, '"'), array_size({_fields(record)}), {comma_count} + 1)"""


def column_positions(header: str, columns: Sequence[str] | None) -> str:
    """Return SQL for the 1-based position of each requested column in a header, or 0 if it is missing.

    If ``columns`` is None, the expression maps each name in the header to its first position.
    """
    if columns is None:
        first_positions = "map_from_entries(transform(array_distinct(names), name -> (name, array_position(names, name))))"
        return f"transform(array(if({header} = '', array(), {_fields(header)})), names -> {first_positions})[0]"
    requested_columns = f"array({', '.join(map(literal, columns))})"
    return f"transform({requested_columns}, name -> int(nvl(array_position({_fields(header)}, name), 0)))"


def has_missing_column(positions: str, columns: Sequence[str] | None) -> str:
    """Return SQL that checks the result of ``column_positions`` for a missing column."""
    return "false" if columns is None else f"array_contains({positions}, 0)"


def extract_columns(records_df: DataFrame, columns: Sequence[str] | None) -> FileScan:
    """Split ``text`` into fields and select the requested columns by their positions in ``places``, or all as ``cells``."""
    if columns is None:
        cell = null_if_missing("get(fields, int(place) - 1)")
        column_exprs = {"cells": f"transform_values(places, (name, place) -> {cell})"}
    else:
        column_exprs = {
            name: null_if_missing(f"get(fields, places[{index}] - 1)")
            for index, name in enumerate(columns)
        }
    split_df = records_df.select("*", *named(fields=_fields("text")))
    return FileScan(
        split_df.select("file", "etat", "record_no", *named(**column_exprs))
    )


def parse_csv(files_df: DataFrame, columns: Sequence[str] | None) -> FileScan:
    """Parse whole files, given as rows of ``file`` and ``content``. Supports streaming and requires no shuffle."""
    text = f"if(startswith(content, {literal(BYTE_ORDER_MARK)}), substr(content, 2), content)"
    record_pattern = (
        f"format_string({literal(_NEXT_RECORD)}, nvl({field_count('header')} - 1, 0))"
    )
    lines = f"regexp_extract_all({text}, {record_pattern})"
    state = file_state(
        "NOT is_valid_utf8(content) OR try_element_at(lines, -1) = ''",
        has_missing_column("places", columns),
    )
    body = f"if({is_in('etat', READABLE_STATES)}, slice(lines, 2, array_size(lines)), NULL)"
    records_df = (
        files_df.select(
            "file",
            "content",
            *named(header=f"regexp_extract({text}, {literal(_HEADER)})"),
        )
        .select("*", *named(lines=lines, places=column_positions("header", columns)))
        .select("*", *named(etat=f"coalesce({CONTENT_ERROR_STATE}, {state})"))
        .selectExpr(
            "file", "etat", "places", f"posexplode_outer({body}) AS (index, text)"
        )
        .selectExpr("*", "index + 1L AS record_no")
    )
    return extract_columns(records_df, columns)
