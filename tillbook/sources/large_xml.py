"""Read XML feed files that are too large for one task, with the same result as ``parse_xml``.

Spark splits a file into chunks, each starting at a ``<``. A chunk's start state (inside a comment, a CDATA section,
etc.) and nesting depth are not known up front, so it is summarized for every possible state. One pass over a file's
summaries resolves the actual states. The chunks are then split again between children of the root, and each part is
wrapped in the file's own opening and closing tags. The file is well-formed if and only if all those documents are.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.functions.expressions import named
from tillbook.functions.predicates import any_of
from tillbook.operators.ordering import running_totals
from tillbook.session import materialize, ship_library
from tillbook.sources.file_sets import FileSet, source_path
from tillbook.sources.scan import FileScan, file_state
from tillbook.sources.text_files import join_summaries, with_file_states
from tillbook.sources.xml_feed import explode_records, parse_documents, any_record_has

# The lexer states a chunk can start in, mapped to the markup that opens them: plain text, a comment, a CDATA
# section, a processing instruction, or a quoted string in a declaration.
_OPENERS = {
    "text": b"",
    "comment": b"<!--",
    "cdata": b"<![CDATA[",
    "code": b"<?",
    "double": b'<!D"',
    "single": b"<!D'",
}
_MARKUP = re.compile(
    rb"""<(?: / [^>]*+ > (?P<end>)
            | !-- .*? (?: --> | \Z (?P<comment>) )
            | !\[CDATA\[ .*? (?: \]\]> | \Z (?P<cdata>) )
            | \? .*? (?: \?> | \Z (?P<code>) )
            | ! (?: [^"'>\[]++ | "[^"]*+" | '[^']*+' )*+ (?: ".*+ (?P<double>) | '.*+ (?P<single>) )?
            | (?: [^"'<>]++ | "[^"<]*+" | '[^'<]*+' )*+ (?: (?<!/) > (?P<start>) )?
          )""",
    re.DOTALL | re.VERBOSE,
)
_CHUNK_BYTES = 2**20
_DEPTH_DELTAS = {"start": 1, "end": -1}
_POSITION_FIELDS = {"file": pa.string(), "block": pa.int64(), "serial": pa.int64()}
_SUMMARY_TYPE = pa.struct(
    {
        "opener": pa.string(),
        "change": pa.int64(),
        "lowest": pa.int64(),
        "highest": pa.int64(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    _POSITION_FIELDS
    | {"size": pa.int64(), "data": pa.binary(), "cases": pa.list_(_SUMMARY_TYPE)}
)
_PART_FIELDS = _POSITION_FIELDS | {"part": pa.int64(), "last": pa.int64()}
_START_STATE_SCHEMA = pa.schema(
    _PART_FIELDS | {"opener": pa.string(), "depth": pa.int64(), "cut": pa.bool_()}
)
_FRAGMENT_SCHEMA = pa.schema(_PART_FIELDS | {"data": pa.binary(), "root": pa.binary()})
# Spark's text source drops a byte order mark, and also a separator at the very end of a file.
_TRAILING_SEPARATOR_LOST_BYTES = (1, 4)
# A UTF-16 file starts with a byte order mark, or has a zero byte in its first character.
_IS_WIDE_ENCODING = "hex(substring(data, 1, 2)) IN ('FFFE', 'FEFF') OR contains(substring(data, 1, 2), X'00')"


def _summarize_markup(data: bytes) -> dict:
    """Return the lexer state at the end of the markup, and its net, minimum and maximum depth change."""
    token_types = [token.lastgroup for token in _MARKUP.finditer(data)]
    depths = list(
        accumulate(filter(None, map(_DEPTH_DELTAS.get, token_types)), initial=0)
    )
    end_state = (
        token_types[-1] if token_types and token_types[-1] in _OPENERS else "text"
    )
    # Use an empty depth range when a single unterminated token spans the whole input.
    min_depth, max_depth = (
        (1, 0) if token_types == [end_state] else (min(depths), max(depths))
    )
    return {
        "opener": end_state,
        "change": depths[-1],
        "lowest": min_depth,
        "highest": max_depth,
    }


def _iter_block_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one segment per block in each batch, with its pieces rejoined on ``<`` as ``data``."""
    for batch in batches:
        by_block = pa.Table.from_batches([batch]).group_by(
            ["file", "size", "block"], use_threads=False
        )
        segments = by_block.aggregate([("serial", "min"), ("piece", "list")]).sort_by(
            "serial_min"
        )
        data = pc.binary_join(segments["piece_list"], b"<")
        yield from segments.drop_columns("piece_list").append_column(
            "data", data
        ).to_pylist()


def _assemble_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine each block's segments into chunks of bounded size, with one summary per possible start state."""
    for (file, size, block), segments in groupby(
        _iter_block_segments(batches), itemgetter("file", "size", "block")
    ):
        for chunk_no, first_segment in enumerate(segments):
            data = (
                b"<" + first_segment["data"]
                if block or chunk_no
                else first_segment["data"]
            )
            while len(data) < _CHUNK_BYTES and (next_segment := next(segments, None)):
                data += b"<" + next_segment["data"]
            summaries = [
                _summarize_markup(opener + data) for opener in _OPENERS.values()
            ]
            chunk = {
                "file": file,
                "block": block,
                "serial": chunk_no,
                "size": size,
                "data": data,
                "cases": summaries,
            }
            yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)


def _read_chunks(files: FileSet) -> DataFrame:
    raw_segments = files.text(lineSep="<").select(
        source_path().alias("file"),
        *named(size="_metadata.file_size", block="_metadata.file_block_start"),
        *named(serial="monotonically_increasing_id()", piece="binary(value)"),
    )
    # Split boundaries depend on the current cluster size, so a second scan could split the files differently.
    return materialize(
        raw_segments.mapInArrow(_assemble_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    )


def _resolve_start_states(summaries: pa.Table) -> pa.Table:
    """For each chunk of one file, resolve its start state, its starting ``part`` and whether it has a split point.

    A file that ends with unclosed markup gets a ``last`` part of -1, which marks it malformed without parsing.
    """
    chunks = summaries.sort_by([("block", "ascending"), ("serial", "ascending")])
    start_states = []
    # Markup is matched on ASCII bytes, so a UTF-16 file stays in one part.
    state = "text"
    depth = 0
    part = 0
    is_utf16 = chunks["looks_wide"][0].as_py()
    for candidates in chunks["cases"]:
        summary = candidates[list(_OPENERS).index(state)].as_py()
        has_split_point = (
            not is_utf16 and summary["lowest"] <= 1 - depth <= summary["highest"]
        )
        start_states.append((part, state, depth, has_split_point))
        state = summary["opener"]
        depth = depth + summary["change"]
        part = part + has_split_point
    lost_bytes = chunks["size"][0].as_py() - pc.sum(chunks["bytes"]).as_py()
    is_complete = (
        is_utf16 or (state, depth) == ("text", 0)
    ) and lost_bytes not in _TRAILING_SEPARATOR_LOST_BYTES
    parts, *state_columns = zip(*start_states, strict=True)
    last_parts = [part if is_complete else -1] * len(parts)
    resolved_states = pa.table(
        [
            *chunks.select(list(_POSITION_FIELDS)).columns,
            parts,
            last_parts,
            *state_columns,
        ],
        schema=_START_STATE_SCHEMA,
    )
    return resolved_states if is_complete else resolved_states.slice(0, 1)


def _find_first_split_point(
    data: bytes, opener: bytes, depth: int
) -> tuple[int, bytes]:
    """Return the chunk's first offset directly inside the root element, and the tag that ends at that offset."""
    if depth == 1 and not opener:
        return 0, b""
    for token in _MARKUP.finditer(opener + data):
        depth += _DEPTH_DELTAS.get(token.lastgroup, 0)
        if depth == 1:
            return token.end() - len(opener), token[0]
    raise ValueError(
        "The chunk does not reach the root's children, although its summary says so."
    )


def _split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each chunk's data to one or two parts. Part 0 ends with the root's start tag and records its name."""
    for batch in batches:
        for chunk in batch.to_pylist():
            data = chunk["data"]
            fragments = [chunk | {"root": b""}]
            if chunk["cut"]:
                split_offset, tag = _find_first_split_point(
                    data, _OPENERS[chunk["opener"]], chunk["depth"]
                )
                head = {
                    "data": data[:split_offset],
                    "root": re.split(rb"[\s>]", tag[1:], maxsplit=1)[0],
                }
                fragments = [
                    chunk | head,
                    chunk | {"data": data[split_offset:], "part": chunk["part"] + 1},
                ]
            yield pa.RecordBatch.from_pylist(fragments, _FRAGMENT_SCHEMA)


def split_into_documents(files: FileSet) -> DataFrame:
    """Split each file into documents holding the root's children in order, as ``file``, ``part`` and ``content``."""
    ship_library(files.spark)
    chunks = _read_chunks(files)
    metadata_columns = named(bytes="octet_length(data)", looks_wide=_IS_WIDE_ENCODING)
    start_states = (
        chunks.select("*", *metadata_columns)
        .drop("data")
        .groupBy("file")
        .applyInArrow(_resolve_start_states, from_arrow_schema(_START_STATE_SCHEMA))
    )
    resolved_chunks = join_summaries(
        chunks.drop("cases"), start_states, ["file", "block", "serial"]
    )
    fragments = resolved_chunks.mapInArrow(
        _split_chunks, from_arrow_schema(_FRAGMENT_SCHEMA)
    )
    part_text = "array_join(sort_array(collect_list(struct(block, serial, string(data) AS text))).text, '')"
    parts = materialize(
        fragments.groupBy("file", "last", "part").agg(
            *named(text=part_text, root="string(max(root))")
        )
    )

    root_wrappers = parts.where("part = 0").select(
        "file", *named(opening="text", closing="'</' || root || '>'")
    )
    content = "if(last < 0, NULL, binary(if(part > 0, opening, '') || text || if(part < last, closing, '')))"
    content_parts = parts.where("if(last > 0, part > 0, part = 0)").drop("root")
    return join_summaries(content_parts, root_wrappers, "file").select(
        "file", "part", *named(content=content)
    )


def read_large_xml(
    files: FileSet, record_tag: str, columns: Sequence[str] | None
) -> FileScan:
    """Read XML files of any size, splitting each file across tasks. A single child of the root is never split."""
    documents = materialize(parse_documents(split_into_documents(files), record_tag))
    record_count = "array_size(records)"
    is_malformed = "bool_or(records IS NULL)"
    has_records = f"sum({record_count}) > 0"
    is_missing_column = any_of(
        f"NOT bool_or({any_record_has(name)})" for name in columns or ()
    )
    state_columns = named(
        etat=file_state(is_malformed, f"{has_records} AND {is_missing_column}"),
        gives_records=f"NOT {is_malformed} AND {has_records}",
    )
    documents_with_totals = running_totals(
        documents.where(f"{record_count} > 0"),
        ["part"],
        {"reached": record_count},
        ["file"],
        band="part DIV 64",
    )
    rows = with_file_states(
        documents_with_totals, documents.groupBy("file").agg(*state_columns)
    )
    return explode_records(rows, columns, f"reached - {record_count}")
