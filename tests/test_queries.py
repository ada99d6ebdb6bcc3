"""Tests for the built-in queries: parity with reference SQL on typical and edge-case data, and empty input."""

from pathlib import Path

import pytest

from tests.support import to_multiset, executed_plan, run_duckdb
from tillbook.cross_check import load_cross_check_sql
from tillbook.registry import discover_queries

QUERIES = discover_queries()
RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)

# Expected row counts for queries that return summary rows even when their input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_profile_distinct": 23,
    "cart_cardinality_stats": 2,
    "client_inactivity_quality": 1,
    "coercion_losses": 11,
    "custom_rule_suite": 7,
    "export_and_verify_tables": 4,
    "feed_audit_structure": 17,
    "feed_audit_values": 12,
    "feed_diagnostics": 16,
    "full_analysis_from_exports": 4,
    "key_summary": 5,
    "load_constrained_tables": 15,
    "malformed_ids": 4,
    "normalize_model": 4,
    "price_history_summary": 1,
    "profile_columns": 23,
    "quality_report": 29,
    "refresh_or_keep_tables": 4,
    "repeated_cart_product_counts": 1,
    "report_summary": 1,
    "revenue_overall": 1,
    "sales_analysis_report": 1,
    "sales_report_from_exports": 1,
    "table_dimensions": 8,
}


@pytest.mark.parametrize("folder", ["usual_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_cross_check_sql(query)]
)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = QUERIES[name](spark, data_dir)
    expected_columns, expected_rows = run_duckdb(
        data_dir, load_cross_check_sql(QUERIES[name])
    )
    assert result.columns == expected_columns
    assert to_multiset(result) == to_multiset(expected_rows)
    assert expected_rows or folder == "usual_dir"
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in executed_plan(result)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input_and_preserves_schema(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == RESULT_COLUMNS[name]
    rows = result.collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    count_columns = (
        "nombre",
        "nombre_lignes",
        "nb_lignes",
        "nombre_anomalies",
        "nombre_paniers",
        "violations",
    )
    for row in rows:
        if not row.asDict().get("metric", "").endswith("_valid"):
            assert all(row[column] == 0 for column in count_columns if column in row)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
