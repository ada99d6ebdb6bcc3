"""Tests for checks suggested from the published tables: inferred constraints and detected violations."""

import pytest

from tillbook.learning.rule_suggestions import suggest_checks
from tillbook.model import CLIENT, LIGNE_PANIER, PANIER, PRODUIT
from tillbook.quality.check_files import parse_checks
from tillbook.quality.suite import run_suite
from tillbook.sources.data_folder import DataFolder


@pytest.fixture(scope="module")
def suggestions(spark, larger_model) -> list:
    return suggest_checks(spark, larger_model)


def test_suggestions_infer_model_constraints(suggestions):
    statements = {
        (suggestion.table, suggestion.statement) for suggestion in suggestions
    }
    assert statements >= {
        (CLIENT, "client_id is unique"),
        (CLIENT, "sexe is one of F, M"),
        (PANIER, r"cart_id matches CRT\d{5,}"),
        (PANIER, "client_id exists in CLIENT"),
        (PRODUIT, "currency_original is determined by product_source"),
        (LIGNE_PANIER, "products_price is amount times price"),
    }
    assert not statements & {
        (CLIENT, "sexe is determined by status"),
        (LIGNE_PANIER, "cart_id is unique"),
    }


def test_suggestions_detect_violations_in_edited_table(
    spark, larger_dir, larger_model, suggestions
):
    edited_model = larger_model | {
        PRODUIT: DataFolder(spark, larger_dir).edited_products()
    }
    report = run_suite(
        edited_model, [suggestion.as_check() for suggestion in suggestions]
    )
    blocking_labels = {check.controle for check in report.blocking}
    assert blocking_labels >= {
        "PRODUIT.product_id: key",
        "PRODUIT.currency_original: domain",
        "LIGNE_PANIER.product_id: foreign_key",
    }
    assert not any(label.startswith((CLIENT, PANIER)) for label in blocking_labels)


def test_violation_counts_match_after_json_round_trip(spark, odd_dir):
    tables = DataFolder(spark, odd_dir).published_model()
    candidates = suggest_checks(spark, tables, tolerated_share=1)
    report = run_suite(
        tables,
        parse_checks(f"[{', '.join(candidate.as_json() for candidate in candidates)}]"),
    )
    assert any(candidate.violations for candidate in candidates)
    assert [check.nombre_anomalies for check in report.checks] == [
        candidate.violations for candidate in candidates
    ]


@pytest.mark.parametrize("codes", [12, 40, 90])
def test_suggested_domain_includes_all_frequent_codes(spark, codes):
    df = spark.range(50 * codes).selectExpr(
        f"format_string('code-%02d', id % {codes}) AS code"
    )
    (domain,) = (
        suggestion
        for suggestion in suggest_checks(spark, {"table": df})
        if suggestion.topic == "domain"
    )
    assert (domain.definition["values"], domain.violations) == (
        [f"code-{n:02}" for n in range(codes)],
        0,
    )
