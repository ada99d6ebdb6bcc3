"""End-to-end job tests, including the state left by an interrupted run."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.shop import RUN_AT, as_feed_rows, make_valid_shop, write_delivery
from tests.support import to_multiset, read_table, write_data_folder
from tillbook.errors import (
    ConstraintError,
    ExportMismatchError,
    UnexpectedFilesError,
    UnreadableFilesError,
)
from tillbook.model import CLIENT, CLIENT_FEED, LIGNE_PANIER, LINE_FEED, PANIER, PRODUIT
from tillbook.plans import publish, queries
from tillbook.plans.publish import (
    Destinations,
    control_totals,
    load_tables,
    publish_feeds,
    publish_files,
    stage_feeds,
)
from tillbook.plans.quarantine import quarantine_carts
from tillbook.plans.upsert import merge_carts, merge_clients
from tillbook.preparation.normalize import conform_feeds, normalize
from tillbook.quality.listings import find_header_total_mismatches
from tillbook.quality.standard import standard_checks
from tillbook.sources.data_folder import DataFolder
from tillbook.sources.store import TableStore

SHOP_TOTALS = to_multiset(
    [
        (CLIENT, 4, 160),
        (PRODUIT, 3, Decimal("112.50")),
        (PANIER, 3, 164),
        (LIGNE_PANIER, 5, 164),
    ]
)


class InterruptedStore(TableStore):
    def write_table(self, name, table, folder):
        if name == LIGNE_PANIER:
            raise InterruptedError
        super().write_table(name, table, folder)


def _read_store_contents(store):
    return {name: to_multiset(df) for name, df in store.read().items()}


def test_interrupted_run_is_retryable_and_failed_quality_gate_blocks_publish(
    spark, tmp_path
):
    shop = make_valid_shop()
    destinations = Destinations.under(spark, str(tmp_path))
    source = write_delivery(tmp_path / "in", shop)
    failing_destinations = Destinations(
        InterruptedStore(spark, f"{tmp_path}/tables"),
        destinations.exports,
        destinations.reports,
    )
    with pytest.raises(InterruptedError):
        publish_files(spark, source, failing_destinations, RUN_AT)
    assert destinations.store.locations() == {} and not (tmp_path / "exports").exists()

    run = publish_files(spark, source, destinations, RUN_AT)
    assert run.report.status == "SUCCÈS" and run.report_path.endswith(
        "2026-03-01_06-30-00"
    )
    assert (
        to_multiset(control_totals(destinations.store.read()))
        == to_multiset(control_totals(destinations.exports.read_model()))
        == SHOP_TOTALS
    )

    published_paths = sorted(
        [*tmp_path.glob("tables/**/*"), *tmp_path.glob("exports/**/*")]
    )
    shop[LINE_FEED][2]["product_id"] = "PRD9999"
    failed_run = publish_files(
        spark,
        write_delivery(tmp_path / "in", shop),
        destinations,
        RUN_AT + timedelta(days=1),
    )
    assert (failed_run.report.status, failed_run.release, failed_run.exports) == (
        "ÉCHEC",
        None,
        {},
    )
    assert [check.controle for check in failed_run.report.blocking] == [
        "LIGNE_PANIER vers PRODUIT"
    ]
    assert (
        sorted([*tmp_path.glob("tables/**/*"), *tmp_path.glob("exports/**/*")])
        == published_paths
    )
    assert destinations.reports.history().count() == 2 * 29
    assert run.candidates[LIGNE_PANIER].filter("product_id = 'PRD9999'").isEmpty()


def test_unreadable_input_raises_and_writes_nothing(spark, tmp_path):
    source = write_delivery(tmp_path / "in", make_valid_shop())
    # Synthetic file, intentionally truncated.
    (tmp_path / "in" / "client_2.xml").write_text("<Clients><Client></Client>")
    with pytest.raises(UnreadableFilesError):
        publish_files(spark, source, Destinations.under(spark, str(tmp_path / "out")))
    assert not (tmp_path / "out").exists()


def test_unexpected_file_aborts_run_before_writing_tables_or_exports(spark, tmp_path):
    destinations = Destinations.under(spark, str(tmp_path))
    notes_path = tmp_path / "exports" / "panier" / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.touch()
    with pytest.raises(UnexpectedFilesError):
        publish_feeds(stage_feeds(as_feed_rows(spark, make_valid_shop())), destinations)
    assert destinations.store.locations() == {} and sorted(
        tmp_path.glob("exports/**/*")
    ) == [notes_path.parent, notes_path]


def test_publish_detects_export_mismatch(spark, tmp_path, monkeypatch):
    destinations = Destinations.under(spark, str(tmp_path))
    original_write = destinations.exports.write
    monkeypatch.setattr(
        destinations.exports,
        "write",
        lambda tables: original_write(tables | {PANIER: tables[PANIER].limit(2)}),
    )
    with pytest.raises(ExportMismatchError, match="PANIER"):
        publish_feeds(stage_feeds(as_feed_rows(spark, make_valid_shop())), destinations)


def test_export_verification_does_not_rescan_tables(spark, tmp_path, monkeypatch):
    destinations = Destinations.under(spark, str(tmp_path))
    original_verify = destinations.exports.verify
    results = []

    def verify_with_empty_tables(tables, *args):
        results.extend(
            original_verify(
                {name: df.limit(0) for name, df in tables.items()}, *args
            ).collect()
        )

    monkeypatch.setattr(destinations.exports, "verify", verify_with_empty_tables)
    publish_feeds(stage_feeds(as_feed_rows(spark, make_valid_shop())), destinations)
    assert [(row.nombre_lignes, row.lignes_relues) for row in results] == [
        (4, 4),
        (3, 3),
        (3, 3),
        (5, 5),
    ]


def test_constraints_catch_violations_missed_by_quality_gate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publish, "standard_checks", lambda: standard_checks()[:1])
    shop = make_valid_shop()
    destinations = Destinations.under(spark, str(tmp_path))
    shop[LINE_FEED][2]["client_id"] = "CLI9999"
    with pytest.raises(ConstraintError, match=r"PANIER.client_exists \(1\)"):
        publish_feeds(stage_feeds(as_feed_rows(spark, shop)), destinations)
    assert destinations.store.locations() == {}


def test_load_writes_all_tables_or_reports_constraint_violations(spark, tmp_path):
    model = normalize(conform_feeds(as_feed_rows(spark, make_valid_shop())))
    store = TableStore(spark, str(tmp_path))
    failed_report = load_tables(
        model | {PRODUIT: model[PRODUIT].filter("product_id != 'PRD0001'")}, store
    )
    assert [
        (check.controle, check.nombre_anomalies) for check in failed_report.blocking
    ] == [("product_exists", 3)]
    assert not list(tmp_path.iterdir())
    assert load_tables(model, store).passed
    assert to_multiset(control_totals(store.read())) == SHOP_TOTALS


def test_refresh_keeps_existing_tables_when_feeds_are_invalid(spark, odd_dir):
    result = queries.refresh_or_keep_tables(spark, odd_dir)
    previous_totals = control_totals(DataFolder(spark, odd_dir).published_model())
    assert to_multiset(
        result.filter("statut = 'ÉCHEC'").select(previous_totals.columns)
    ) == to_multiset(previous_totals)
    cart_ids = {line["cart_id"] for line in read_table(odd_dir, "raw_transactions")}
    assert result.filter("table_name = 'PANIER'").first().candidate_rows == len(
        cart_ids
    )


def test_refresh_replaces_existing_tables_when_feeds_are_valid(
    spark, tmp_path, odd_dir
):
    tables = {
        feed.table: [list(record.values()) for record in records]
        for feed, records in make_valid_shop().items()
    }
    tables[LINE_FEED.table] = [
        [line_no, *line, RUN_AT] for line_no, line in enumerate(tables[LINE_FEED.table])
    ]
    tables["db_client"] = [
        list(client.values()) for client in read_table(odd_dir, "db_client")
    ]
    result = queries.refresh_or_keep_tables(spark, write_data_folder(tmp_path, tables))
    replaced_df = result.filter("statut = 'SUCCÈS' AND candidate_rows = nombre_lignes")
    assert to_multiset(replaced_df.drop("statut", "candidate_rows")) == SHOP_TOTALS


def test_client_merge_is_idempotent(spark, tmp_path):
    shop = make_valid_shop()
    store = TableStore(spark, str(tmp_path))
    client_a, client_b, *_ = shop[CLIENT_FEED]
    shop[CLIENT_FEED] += [
        client_a | {"age": "34.0"},
        client_a | {"age": "old"},
        client_b | {"status": "inactive"},
    ]
    feed = as_feed_rows(spark, shop)[CLIENT_FEED]
    first_run = merge_clients(store, feed)
    second_run = merge_clients(store, feed)
    assert to_multiset(first_run.merged.select("client_id", "action")) == to_multiset(
        (f"CLI000{n}", "inserted") for n in (1, 3, 4)
    )
    assert to_multiset(second_run.merged) == to_multiset(
        (*row[:-1], "unchanged") for row in first_run.merged.collect()
    )
    rejected_df = spark.read.parquet(first_run.set_aside_path).select("age", "motif")
    assert to_multiset(rejected_df) == to_multiset(
        [("old", "unusable"), ("58", "ambiguous"), ("58", "ambiguous")]
    )


def test_cart_merge_is_atomic_and_idempotent(spark, tmp_path, odd_dir):
    data = DataFolder(spark, odd_dir)
    store = TableStore(spark, str(tmp_path))
    store.replace(data.published_model(PANIER, LIGNE_PANIER))
    before = _read_store_contents(store)
    with pytest.raises(InterruptedError):
        merge_carts(InterruptedStore(spark, str(tmp_path)), data.raw(LINE_FEED))
    assert _read_store_contents(store) == before

    rejected_df = spark.read.parquet(
        merge_carts(store, data.raw(LINE_FEED)).set_aside_path
    )
    merged = _read_store_contents(store)
    assert merged != before
    assert all(
        len({row[0] for row in rows}) == rows.total() for rows in merged.values()
    )
    assert {row.motif for row in rejected_df.collect()} == {"missing", "no_cart"}
    assert to_multiset(rejected_df.drop("motif")) < to_multiset(data.raw(LINE_FEED))
    merge_carts(store, data.raw(LINE_FEED))
    assert _read_store_contents(store) == merged


def test_quarantine_stores_valid_carts_and_preserves_raw_rejected_rows(
    spark, tmp_path, odd_dir
):
    raw = DataFolder(spark, odd_dir).raw_feeds()
    store = TableStore(spark, str(tmp_path))
    validation_df = quarantine_carts(raw, store)
    tables = store.read()
    quarantined_df = spark.read.parquet(str(*tmp_path.glob("*/quarantine")))
    assert len({row.motif for row in validation_df.collect()}) == 9
    assert (
        tables[LIGNE_PANIER].count() + quarantined_df.count() == raw[LINE_FEED].count()
    )
    assert to_multiset(quarantined_df.drop("motif")) == to_multiset(
        raw[LINE_FEED].join(
            validation_df.filter("NOT accepted"), "line_no", "left_semi"
        )
    )
    assert find_header_total_mismatches(tables[PANIER], tables[LIGNE_PANIER]).isEmpty()


def test_sales_reports_from_exports_and_tables_match(spark, usual_dir):
    expected_df = queries.sales_analysis_report(spark, usual_dir)
    assert to_multiset(
        queries.sales_report_from_exports(spark, usual_dir)
    ) == to_multiset(expected_df)
