"""Read XML feeds: one element per record under the root, one child element per column.

Spark's XML reader keeps the records preceding a parse error and accepts a file that is truncated between two
records. A feed file must be accepted or rejected as a whole, so each document goes through a strict parser
within its task, and everything else is left to Spark. ``large_xml`` splits larger files into documents.

Text and names are preserved verbatim: ``x:name`` is distinct from ``name``. An empty or missing child is null;
attributes and comments are ignored.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tillbook.functions.expressions import literal, named
from tillbook.functions.predicates import any_of
from tillbook.model import TEXT
from tillbook.session import ship_library
from tillbook.sources.scan import CONTENT_ERROR_STATE, FileScan, file_state


@lru_cache(1024)
def _to_qualified_name(name: str) -> str:
    """Convert Expat's ``local``, ``namespace}local`` or ``namespace}local}prefix`` form to a qualified name."""
    return ":".join(name.split("}")[:0:-1]) or name


def _reject_entity(*_) -> None:
    raise expat.ExpatError(
        "The document uses an entity that it does not define itself."
    )


def _parse_records(content: str | bytes | None, record_tag: str) -> list[dict] | None:
    parser = expat.ParserCreate(namespace_separator="}")
    builder = TreeBuilder()
    parser.namespace_prefixes = parser.buffer_text = True
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (builder.start, builder.end, builder.data)
    parser.SkippedEntityHandler = parser.ExternalEntityRefHandler = _reject_entity
    try:
        parser.Parse(content or "", True)
    except (expat.ExpatError, LookupError, ValueError):
        return None
    records = (
        element
        for element in builder.close()
        if _to_qualified_name(element.tag) == record_tag
    )
    return [
        {_to_qualified_name(child.tag): child.text or None for child in record}
        for record in records
    ]


def parse_documents(documents: DataFrame, record_tag: str) -> DataFrame:
    """Replace ``content`` with ``records``: an array of maps from child name to text, or null if malformed."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = (
                _parse_records(content.as_py(), record_tag)
                for content in batch["content"]
            )
            records = pa.array(
                parsed, pa.list_(pa.map_(pa.string(), pa.string())), size=len(batch)
            )
            yield batch.drop_columns("content").append_column("records", records)

    ship_library(documents.sparkSession)
    passthrough_fields = [
        field for field in documents.schema if field.name != "content"
    ]
    return documents.mapInArrow(
        parse_batches,
        StructType(
            [
                *passthrough_fields,
                StructField("records", ArrayType(MapType(TEXT, TEXT))),
            ]
        ),
    )


def any_record_has(child_name: str) -> str:
    """Return a SQL predicate for whether any of a document's ``records`` has the given child element."""
    return f"exists(records, record -> map_contains_key(record, {literal(child_name)}))"


def explode_records(
    documents: DataFrame, columns: Sequence[str] | None, record_offset: str
) -> FileScan:
    """Explode records into rows with the given columns, or a ``cells`` map of all children if ``columns`` is None."""
    records = documents.selectExpr(
        "file",
        "etat",
        f"{record_offset} AS before",
        "posexplode_outer(records) AS (index, record)",
    )
    column_exprs = (
        {"cells": "record"}
        if columns is None
        else {name: f"record[{literal(name)}]" for name in columns}
    )
    return FileScan(
        records.select(
            "file", "etat", *named(record_no="before + index + 1L", **column_exprs)
        )
    )


def parse_xml(
    files: DataFrame, record_tag: str, columns: Sequence[str] | None
) -> FileScan:
    """Parse whole files, given as rows of ``file`` and ``content``.

    Binary content is decoded using the document's declared encoding.
    """
    documents = parse_documents(
        files.select("file", "content", *named(fault=CONTENT_ERROR_STATE)), record_tag
    )
    is_missing_column = any_of(f"NOT {any_record_has(name)}" for name in columns or ())
    state = file_state(
        "records IS NULL", f"array_size(records) > 0 AND {is_missing_column}"
    )
    return explode_records(
        documents.select("*", *named(etat=f"coalesce(fault, {state})")), columns, "0"
    )
