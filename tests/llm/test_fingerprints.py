"""Test bottom-k sketches against exact set statistics."""

from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_passthrough_and_collect,
)
from tillbook.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_distinct_shingles,
    add_fingerprints,
    merge,
    merge_sketches,
    estimate_jaccard,
)
from tillbook.session import create_literal_df


def _number_range_text(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


def _collect_estimates(spark, pairs: list[tuple], k: int) -> list[tuple]:
    pairs_df = create_literal_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "place int, a string, b string",
    )
    pairs_df = add_fingerprints(pairs_df, k, width=1, columns={"a": "a", "b": "b"})
    a, b = col("a"), col("b")
    estimates = (
        estimate_jaccard(a, b, k),
        estimate_containment(a, b, k),
        estimate_distinct_shingles(merge(a, b, k), k),
    )
    return [
        tuple(row[1:]) for row in sorted(pairs_df.select("place", *estimates).collect())
    ]


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [("a b c d", "C d e"), ("a a a", "a"), (None, ""), ("", "a"), ("a", " ")]
    assert _collect_estimates(spark, pairs, 64) == [
        (0.4, 0.5, 5),
        (1, 1, 1),
        (1, 1, 0),
        (0, 1, 1),
        (0, 0, 1),
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    offsets = (0, 1000, 2500, 4000, 5000)
    estimates = _collect_estimates(
        spark,
        [
            (_number_range_text(0, 5000), _number_range_text(offset, 10_000))
            for offset in offsets
        ],
        512,
    )
    for offset, (jaccard, containment, cardinality) in zip(
        offsets, estimates, strict=True
    ):
        assert (jaccard, containment) == pytest.approx(
            ((5000 - offset) / 10_000, (5000 - offset) / 5000), abs=0.08
        )
        assert cardinality == pytest.approx(10_000, rel=0.15)


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    starts = Random(1).sample(range(0, 3000, 100), 30)
    # Chunks overlap by (shingle width - 1) words so that no shingle is lost at a boundary.
    chunks = [
        *((1, _number_range_text(start, start + 104)) for start in starts),
        (2, None),
        (None, "a b"),
    ]
    merged_df = merge_sketches(add_fingerprints(documents(spark, chunks)), ["doc_id"])
    expected_df = add_fingerprints(
        documents(spark, [(1, _number_range_text(0, 3004)), (2, ""), (None, "a b")])
    )
    assert dict(merged_df.collect()) == dict(
        expected_df.select("doc_id", "sketch").collect()
    )


def test_sketches_are_sorted_and_bounded_for_edge_case_rows(spark):
    result_df = add_fingerprints(documents(spark, make_edge_case_rows())).withColumn(
        "hex", sketch_to_hex(col("sketch"))
    )
    rows = check_passthrough_and_collect(result_df, "sketch", "hex")
    assert len(rows) == len(make_edge_case_rows())
    for _, text, sketch, sketch_hex in rows:
        n_words = len((text or "").encode().split())
        assert sketch == sorted(set(sketch)) and len(sketch) == min(
            max(n_words - 4, bool(n_words)), 64
        )
        assert sketch_hex == "".join(f"{value:016x}" for value in sketch)
