"""Tests for the standard data quality checks, user-defined suites and diagnostics."""

import json
from collections import Counter
from datetime import timedelta, timezone
from itertools import chain, cycle

import pytest
from pyspark.sql.functions import col, when

from tests.shop import RUN_AT, as_feed_rows, make_valid_shop
from tests.support import to_multiset, run_duckdb
from tillbook.cross_check import load_cross_check_sql
from tillbook.errors import InvalidCheckError
from tillbook.functions.money import Tolerance
from tillbook.model import (
    CLIENT_FEED,
    EXTERNAL_FEED,
    INTERNAL_FEED,
    LIGNE_PANIER,
    LINE_FEED,
    PANIER,
    PRODUIT,
    TRANSACTIONS,
)
from tillbook.plans.publish import stage_feeds
from tillbook.plans.queries import quality_report, report_summary
from tillbook.preparation.normalize import conform_feeds
from tillbook.quality import queries, rules
from tillbook.quality.check_files import parse_checks
from tillbook.quality.diagnostics import (
    EARLY_LINES,
    INVALID_LINES,
    PRICE_MISMATCH_LINES,
    run_diagnostics,
    build_diagnostic_tables,
)
from tillbook.quality.evaluation import count_anomalies, list_violations
from tillbook.quality.standard import build_check_tables, standard_checks
from tillbook.quality.suite import WARNING, Check, run_suite
from tillbook.session import create_literal_df
from tillbook.sources.data_folder import DataFolder


def _set_values(feed, row_index, **values):
    return lambda shop: shop[feed][row_index].update(values)


def _copy_row(source_feed, row_index, target_feed):
    return lambda shop: shop[target_feed].append(dict(shop[source_feed][row_index]))


# Each case lists mutations to the valid shop data and the expected anomaly counts by blocking check number.
INVALID_DATA_CASES = {
    "repeats and unreadable values": (
        [
            _set_values(CLIENT_FEED, 1, age="abc"),
            _copy_row(CLIENT_FEED, 0, CLIENT_FEED),
            _copy_row(INTERNAL_FEED, 0, EXTERNAL_FEED),
            _set_values(INTERNAL_FEED, 1, product_price="0"),
            _set_values(LINE_FEED, 0, trsx_id=None),
            _set_values(LINE_FEED, 1, trsx_id=None),
        ],
        {1: 1, 5: 1, 9: 1, 10: 1, 26: 1, 4: 2, 12: 3},
    ),
    "unknown ids and a later line that disagrees": (
        [
            _set_values(
                LINE_FEED, 2, client_id="CLI9999", product_id="PRD9999", amount="0"
            ),
            _set_values(
                LINE_FEED, 1, client_id="CLI0002", date="2026-01-11", cart_price="31.00"
            ),
        ],
        {13: 1, 15: 1, 18: 1, 20: 1, 16: 1, 17: 1, 21: 1},
    ),
    "a first line that is wrong": (
        [
            _set_values(LINE_FEED, 0, cart_price="31.00", date=None),
            _set_values(LINE_FEED, 2, price=None),
        ],
        {21: 1, 22: 1, 3: 1, 4: 1, 19: 1, 20: 1},
    ),
    "a line without a cart": (
        [_set_values(LINE_FEED, 2, cart_id=None)],
        {3: 1, 4: 1, 11: 1, 22: 1},
    ),
    "a resent line": ([_copy_row(LINE_FEED, 2, LINE_FEED)], {8: 1, 12: 1, 22: 1}),
    "blanks on a later line": (
        [_set_values(LINE_FEED, 1, date=None, client_id=None, cart_price=None)],
        {},
    ),
}


def _run_checks(spark, shop, transform_model=lambda model: model):
    feeds = conform_feeds(as_feed_rows(spark, shop))
    return run_suite(
        transform_model(build_check_tables(feeds)), standard_checks(), RUN_AT
    )


def _blocking_counts(report) -> dict[int, int]:
    return {check.check_no: check.nombre_anomalies for check in report.blocking}


def test_valid_shop_passes_with_two_warnings(spark):
    report = _run_checks(spark, make_valid_shop())
    assert report.status == "SUCCÈS"
    assert report.status_counts == {"CONFORME": 27, "AVERTISSEMENT": 2}
    assert [check.nombre_anomalies for check in report.checks[26:]] == [1, 1, 0]
    assert [check.criticite for check in report.checks] == ["Bloquante"] * 26 + [
        "Avertissement"
    ] * 2 + ["Information"]
    assert report.checks[28].commentaire.startswith(
        "1 couples répétés et 2 lignes concernées."
    )


@pytest.mark.parametrize("case", INVALID_DATA_CASES)
def test_blocking_checks_report_expected_anomaly_counts(spark, case):
    shop, (mutations, expected) = make_valid_shop(), INVALID_DATA_CASES[case]
    for mutate in mutations:
        mutate(shop)
    report = _run_checks(spark, shop)
    assert _blocking_counts(report) == expected
    assert report.status == ("ÉCHEC" if expected else "SUCCÈS")


def test_checks_detect_anomalies_introduced_after_normalization(spark):
    def corrupt_model(model):
        is_first_product, is_second_product = (
            col("product_id") == product for product in ("PRD0001", "PRD0002")
        )
        overrides = {
            "currency_original": when(~is_first_product, col("currency_original")),
            "product_source": when(is_second_product, "AUTRE").otherwise("INTERNE"),
        }
        return model | {
            PRODUIT: model[PRODUIT].withColumns(overrides),
            PANIER: model[PANIER].filter("cart_id != 'CRT00001'"),
        }

    assert _blocking_counts(_run_checks(spark, make_valid_shop(), corrupt_model)) == {
        2: 1,
        14: 2,
        23: 1,
        24: 1,
        25: 2,
    }


@pytest.mark.parametrize("folder", ["usual_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = quality_report(spark, data_dir)
    _, counts = run_duckdb(
        data_dir, load_cross_check_sql(standard_checks, "standard_check_counts")
    )
    assert to_multiset(report.select("check_no", "nombre_anomalies")) == to_multiset(
        counts
    )
    assert report.select("date_execution").dropna().distinct().count() == 1
    blocking_counts = [count for check_no, count in counts if count and check_no <= 26]
    assert (
        "ANOMALIE",
        len(blocking_counts),
        sum(blocking_counts),
        "ÉCHEC",
    ) in to_multiset(report_summary(spark, data_dir))


def test_custom_suite_runs_on_arbitrary_table(spark):
    people = create_literal_df(
        spark,
        [("a1", 30, "x"), ("a2\n", 130, "y"), (None, None, None)],
        "id string, age int, code string",
    )
    checks = [
        Check(
            "format",
            "c",
            "100% sure",
            rules.follows_pattern("people", "id", r"a\d"),
            WARNING,
        ),
        Check(
            "range", "c", "", rules.within_range("people", "age", 0, 130), "Curiosity"
        ),
        Check(
            "codes",
            "c",
            "%d null cells",
            rules.rows_where("people", "code = 'z'"),
            figures=(rules.missing_cells("people", people.columns),),
        ),
        Check("note", "c", "Nothing is counted.", None),
    ]
    report = run_suite({"people": people}, checks)
    assert [
        (check.nombre_anomalies, check.statut, check.commentaire)
        for check in report.checks
    ] == [
        (2, "AVERTISSEMENT", "100% sure"),
        (1, "INFORMATION", ""),
        (0, "CONFORME", "3 null cells"),
        (0, "CONFORME", "Nothing is counted."),
    ]
    assert report.passed
    assert to_multiset(
        list_violations(
            {"people": people}, [(check.label, check.rule) for check in checks[:2]]
        )
    ) == to_multiset(
        [
            ("a2\n", 130, "y", "format"),
            (None, None, None, "format"),
            (None, None, None, "range"),
        ]
    )


def test_run_timestamp_is_converted_to_utc(spark):
    local_run_at = RUN_AT.replace(tzinfo=timezone(timedelta(hours=2)))
    assert run_suite(
        {"any": spark.range(1)}, [], local_run_at
    ).run_at == RUN_AT - timedelta(hours=2)


def test_checks_can_be_loaded_from_json(spark):
    price_args = {
        "table": TRANSACTIONS,
        "column": "price",
        "other": PRODUIT,
        "other_column": "product_price_original",
    }
    definitions = [
        {
            "kind": "within_range",
            "table": LIGNE_PANIER,
            "column": "price",
            "low": 2.51,
            "high": 95,
        },
        {
            "kind": "allowed_values",
            "table": PRODUIT,
            "column": "currency_original",
            "values": ["EUR"],
        },
        {
            "kind": "per_key",
            "table": LIGNE_PANIER,
            "key": "cart_id",
            "anomalies": "sum(amount) > 3",
        },
        {
            "kind": "close_to",
            **price_args,
            "key": "product_id",
            "tolerance": {"absolute": 1, "relative": 0.001},
        },
    ]
    checks = parse_checks(
        json.dumps(
            [
                {"label": rule["kind"], "severity": WARNING, "rule": rule}
                for rule in definitions
            ]
        )
    )
    report = run_suite(
        build_check_tables(conform_feeds(as_feed_rows(spark, make_valid_shop()))),
        checks,
    )
    counts = {check.controle: check.nombre_anomalies for check in report.checks}
    assert report.passed and counts == {
        "within_range": 1,
        "allowed_values": 1,
        "per_key": 2,
        "close_to": 1,
    }


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        ({"severity": "bloquante"}, "severity 'bloquante'"),
        ({"rule": {"kind": "unique"}}, "kind 'unique'"),
        ({"rule": {"kind": "primary_key", "table": PANIER}}, "'key'"),
        ({"labell": "x"}, "'labell'"),
    ],
)
def test_parse_error_identifies_invalid_check(fault, complaint):
    valid_check = {
        "label": "key",
        "rule": {"kind": "primary_key", "table": PANIER, "key": "cart_id"},
    }
    with pytest.raises(InvalidCheckError, match=f"Check 2 .*{complaint}"):
        parse_checks(json.dumps([valid_check, valid_check | fault]))


def test_rules_with_same_scope_share_one_scan(spark, usual_dir):
    lines = DataFolder(spark, usual_dir).published(LIGNE_PANIER)
    accessed_tables = []

    class AccessTrackingDict(dict):
        def __getitem__(self, name):
            accessed_tables.append(name)
            return super().__getitem__(name)

    cart_rules = [
        rules.single_value("lines", "cart_id", name)
        for name in ("amount", "price", "product_id")
    ]
    row_rules = [
        rules.within_range("lines", name, 0, 9) for name in ("amount", "price")
    ]
    counts = count_anomalies(AccessTrackingDict(lines=lines), cart_rules + row_rules)
    assert len(counts) == 5 and all(counts.values())
    assert accessed_tables == ["lines", "lines"]


@pytest.mark.parametrize(
    ("parent_ids", "unknown"),
    [(["a", "a", "b"], [4, 2]), (["a", None], [3, 3]), ([], [7, 5])],
)
def test_foreign_key_rules_share_scan_with_parent_comparison(
    spark, parent_ids, unknown
):
    days, accessed_tables = [RUN_AT.date(), None], []

    class AccessTrackingDict(dict):
        def __getitem__(self, name):
            accessed_tables.append(name)
            return super().__getitem__(name)

    ids = {"sales": ["a", "a", "b", "c", "c", None, None], "parent": parent_ids}
    tables = {
        name: create_literal_df(spark, zip(keys, cycle(days)), "id string, day date")
        for name, keys in ids.items()
    }
    foreign_key_rules = [
        rules.foreign_key("sales", "id", "parent", nullable=nullable)
        for nullable in (False, True)
    ]
    date_rule = rules.not_before("sales", "day", "parent", "day", "id")
    counts = count_anomalies(
        AccessTrackingDict(tables), [*foreign_key_rules, date_rule]
    )
    assert [counts[rule] for rule in foreign_key_rules] == unknown and counts[
        date_rule
    ] == 0
    assert accessed_tables == ["parent", "sales"]


def test_duplicate_checks_compare_only_rows_with_null_or_duplicate_key(spark):
    shop = make_valid_shop()
    shop[CLIENT_FEED] += [
        shop[CLIENT_FEED][0],
        *[shop[CLIENT_FEED][1] | {"client_id": None}] * 2,
    ]
    tables = build_check_tables(conform_feeds(as_feed_rows(spark, shop)))
    checks = standard_checks()[4:12]
    assert [tables[check.rule.scope.table].count() for check in checks] == [
        4,
        0,
        0,
        0,
    ] * 2
    assert [check.nombre_anomalies for check in run_suite(tables, checks).checks] == [
        2,
        0,
        0,
        0,
        4,
        0,
        0,
        0,
    ]


def test_diagnostic_listings_match_metric_counts(spark, odd_dir):
    diagnostics = run_diagnostics(
        build_diagnostic_tables(DataFolder(spark, odd_dir).typed_feeds())
    )
    metric_counts = dict(diagnostics.tallies.collect())
    listings = {table: df.collect() for table, df in diagnostics.listings.items()}
    listing_counts = Counter()
    for row in chain(*listings.values()):
        listing_counts[row.metric] += row.asDict().get("conflicts") or 1
    assert listing_counts.keys() == metric_counts.keys()
    for metric, count in metric_counts.items():
        if metric.endswith("_valid"):
            assert count == 0
        elif "cart" in metric:
            assert count == len(
                {row.cart_id for row in listings[TRANSACTIONS] if row.metric == metric}
            )
        elif metric == "columns_with_nulls":
            tables = zip(
                listings.values(), (CLIENT_FEED, INTERNAL_FEED, LINE_FEED), strict=True
            )
            assert count == sum(
                any(r.metric == metric and r[name] is None for r in rows)
                for rows, feed in tables
                for name in feed.columns
            )
        else:
            assert count == listing_counts[metric]


def test_prefiltering_lines_does_not_change_diagnostics(spark, odd_dir):
    tables = build_diagnostic_tables(
        stage_feeds(DataFolder(spark, odd_dir).raw_feeds())
    )
    unfiltered = dict.fromkeys(
        (INVALID_LINES, PRICE_MISMATCH_LINES, EARLY_LINES), tables[TRANSACTIONS]
    )
    actual = run_diagnostics(tables)
    expected = run_diagnostics(tables | unfiltered)
    assert to_multiset(actual.tallies) == to_multiset(expected.tallies)
    for table, expected_df in expected.listings.items():
        assert to_multiset(actual.listings[table]) == to_multiset(expected_df)


def test_only_cart_diagnostics_read_valid_lines(spark):
    shop = make_valid_shop()
    # The third line's product has two catalogue rows: one with a matching price and one with a null price.
    shop[EXTERNAL_FEED] = [
        shop[EXTERNAL_FEED][0] | {"product_price": price} for price in ("95.00", None)
    ]
    shop[LINE_FEED][0] |= {"client_id": "CLI9999", "product_id": None, "amount": "0"}
    tables = build_diagnostic_tables(conform_feeds(as_feed_rows(spark, shop)))
    flagged_lines = [
        sorted(to_multiset(tables[name].select("line_no")))
        for name in (INVALID_LINES, EARLY_LINES, PRICE_MISMATCH_LINES)
    ]
    assert flagged_lines == [[(1,)], [(2,)], [(3,), (4,)]]

    metric_counts = run_diagnostics(
        tables | {TRANSACTIONS: tables[TRANSACTIONS].limit(0)}
    ).tallies
    assert dict(
        metric_counts.filter("nombre > 0 AND NOT endswith(metric, '_valid')").collect()
    ) == {
        "columns_with_nulls": 2,
        "unknown_clients": 1,
        "bad_amounts": 1,
        "bad_line_totals": 1,
        "catalog_price_gaps": 3,
        "sales_before_price_date": 1,
    }


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.shared_product_key_rows, ["product_id"]),
        (queries.unknown_keys, ["colonne", "valeur"]),
        (queries.inconsistent_cart_lines, ["cart_id"]),
    ],
)
def test_listings_are_sorted_with_nulls_last(spark, odd_dir, query, columns):
    keys = [
        [(row[name] is None, row[name]) for name in columns]
        for row in query(spark, odd_dir).collect()
    ]
    assert keys and keys == sorted(keys)


def test_tolerances_and_patterns_are_configurable(spark, odd_dir):
    strict_count, lenient_count = (
        queries.line_total_gaps(spark, odd_dir, Tolerance(absolute, 0)).count()
        for absolute in (0, 1)
    )
    assert (
        strict_count > queries.line_total_gaps(spark, odd_dir).count() > lenient_count
    )
    null_count = (
        DataFolder(spark, odd_dir).raw(LINE_FEED).filter("cart_id IS NULL").count()
    )
    (row,) = queries.malformed_ids(
        spark, odd_dir, {"cart_id": "never"}, {"cart_id": "(?s).*"}
    ).collect()
    assert (row.invalides_stricts, row.invalides_larges) == (
        row.nombre_lignes,
        null_count,
    )
