"""Read CSV feed files that are too large for one task, with the same result as ``parse_csv``.

Spark splits a file into blocks of lines. In most files each line is one record, so the text is never shuffled.
Lines are reassembled into records only for files with quoted line breaks or blank lines between records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
)

from tillbook.functions.expressions import named
from tillbook.functions.predicates import is_true
from tillbook.operators.joins import broadcast_if_small, lookup
from tillbook.operators.reshape import union_by_name
from tillbook.session import materialize
from tillbook.sources.csv_feed import (
    column_positions,
    field_count,
    has_missing_column,
    has_unclosed_quote,
    extract_columns,
)
from tillbook.sources.file_sets import FileSet
from tillbook.sources.scan import FileScan, file_state
from tillbook.sources.text_files import join_summaries, read_segments, with_file_states

# Materialized with each line or record, so files can be validated without rescanning their text.
_LINE_CHECKS = {
    "blank": r"text IN ('', '\r')",
    "open_quote": has_unclosed_quote("text"),
    "valid": "is_valid_utf8(text)",
    "width": field_count("text"),
}


def _accumulate_quote_states(
    transitions: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over a window.

    ``from_outside`` and ``from_inside`` indicate whether a row ends inside quotes, given its start
    state. Each transition therefore preserves, toggles or sets the state, and the cumulative state is the
    last value set, with all later toggles applied.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flips = col("flips")
    last_set = last(
        when(from_outside == from_inside, from_outside.cast("int") + flips),
        ignorenulls=True,
    )
    return (
        transitions.withColumn(
            "flips", count_if(from_outside & ~from_inside).over(running_window)
        )
        .withColumn("last_set", last_set.over(running_window))
        .withColumn("from_outside", (coalesce("last_set", lit(0)) + flips) % 2 == 1)
        .withColumn("from_inside", (coalesce("last_set", lit(1)) + flips) % 2 == 1)
        .drop("flips", "last_set")
    )


def _compute_speculative_quote_states(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state and running record count within its block, for both block start states."""
    block_window = (
        Window.partitionBy("file", "block")
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    transitions = lines.select(
        "*",
        *named(
            from_outside="open_quote",
            from_inside=has_unclosed_quote("""concat('"', text)"""),
        ),
    )
    record_counts = {
        f"ends_{state}": expr(f"count_if(NOT {state} AND NOT blank)")
        for state in ("from_outside", "from_inside")
    }
    return _accumulate_quote_states(transitions, block_window).withColumns(
        {name: count.over(block_window) for name, count in record_counts.items()}
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble records split by quoted line breaks and number them, skipping blank lines.

    Whether a block starts inside quotes is not known up front, so both cases are computed. Per-block
    summaries then resolve the actual start state and the number of preceding records.
    """
    speculative_states = materialize(_compute_speculative_quote_states(lines))
    record_count = expr("if(starts_inside, ends_from_inside, ends_from_outside)")
    end_state = struct(
        "from_outside", "from_inside", "ends_from_outside", "ends_from_inside"
    )
    block_summaries = speculative_states.groupBy("file", "block").agg(
        max_by(end_state, "piece_no").alias("outcome")
    )
    file_window = Window.partitionBy("file").orderBy("block")
    resolved_blocks = (
        _accumulate_quote_states(
            block_summaries.select("file", "block", "outcome.*"), file_window
        )
        .withColumn(
            "starts_inside", lag("from_outside", default=False).over(file_window)
        )
        .withColumn(
            "ended_before", F.sum(record_count).over(file_window) - record_count
        )
        .withColumn(
            "unclosed", max_by("from_outside", "block").over(Window.partitionBy("file"))
        )
        .select("file", "block", "starts_inside", "ended_before", "unclosed")
    )

    ends_in_quotes = expr("if(starts_inside, from_inside, from_outside)")
    record_index = col("ended_before") + record_count - (~ends_in_quotes).cast("int")
    # If a file's last quote is unclosed, keep its lines separate so the rest of the file does not become one record.
    record_no = when(col("unclosed"), col("piece_no")).otherwise(record_index)
    record_text = (
        r"array_join(array_sort(collect_list(struct(piece_no, text))).text, '\n')"
    )
    return (
        join_summaries(speculative_states, resolved_blocks, ["file", "block"])
        .filter(ends_in_quotes | ~col("blank"))
        .groupBy("file", record_no.alias("record_no"))
        .agg(*named(text=record_text, block="0L"))
        .select("*", *named(**_LINE_CHECKS))
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Return ``file``, ``record_no``, ``text`` and the line check columns. The header is record 0, in ``block`` 0."""
    has_interior_blank_line = is_true(
        "min(if(blank, piece_no, NULL)) < max(if(blank, NULL, piece_no))"
    )
    file_layouts = lines.groupBy("file").agg(
        *named(irregular=f"bool_or(open_quote) OR {has_interior_blank_line}")
    )
    irregular_files = materialize(file_layouts.filter("irregular").select("file"))
    records = lines.filter("NOT blank").selectExpr(
        "file", "piece_no AS record_no", "text", "block", *_LINE_CHECKS
    )
    if not irregular_files.isEmpty():
        irregular_files = broadcast_if_small(irregular_files)
        assembled_records = materialize(
            _assemble_records(lookup(lines, irregular_files, "file", "left_semi"))
        )
        records = union_by_name(
            [lookup(records, irregular_files, "file", "left_anti"), assembled_records]
        )
    return records.withColumn(
        "text", expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    )


def read_large_csv(files: FileSet, columns: Sequence[str] | None) -> FileScan:
    """Read CSV files of any size, splitting each file across tasks. Quoted line breaks are supported."""
    lines = read_segments(files, "\n", **_LINE_CHECKS)
    records = _number_records(lines)

    all_files = lines.filter("block = 0 AND piece_no = 0").select("file")
    aggregations = named(
        widest="max(width)",
        damaged="bool_or(open_quote OR NOT valid)",
        last_record="max(record_no)",
    )
    file_stats = (
        union_by_name([records, all_files], fill_missing=True)
        .groupBy("file")
        .agg(*aggregations)
    )
    headers = records.filter("block = 0 AND record_no = 0").select(
        "file", "text", "width"
    )

    is_malformed = is_true("damaged OR widest > width")
    positions = column_positions("text", columns)
    state_columns = named(
        places=positions,
        etat=file_state(is_malformed, has_missing_column(positions, columns)),
        gives_records=f"{is_true('last_record > 0')} AND NOT {is_malformed}",
    )
    file_states = file_stats.join(headers, "file", "left").select(
        "file", *state_columns
    )
    return extract_columns(
        with_file_states(records.filter("record_no > 0"), file_states), columns
    )
