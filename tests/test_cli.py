"""End-to-end tests for every CLI command, using the synthetic shop dataset."""

import csv
import json
import shutil
from pathlib import Path

import pytest

from tests.shop import RUN_AT, make_valid_shop, write_delivery, write_feed_file
from tests.support import write_table
from tillbook.cli import main
from tillbook.errors import ExportMismatchError, MissingFeedsError
from tillbook.model import LINE_FEED


def _run_cli(command: str, *args: str, **options) -> None:
    main(
        [
            command,
            *args,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name}", str(value))
            ),
        ]
    )


def _read_csv_records(folder: Path) -> list[dict]:
    return [
        row
        for file in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(file.read_text("utf-8-sig").splitlines())
    ]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Path:
    """Publish the valid shop dataset to a temporary folder and return its path."""
    root = tmp_path_factory.mktemp("site")
    source = write_delivery(root / "in", make_valid_shop())
    _run_cli(
        "publish",
        source=source,
        tables=root / "tables",
        exports=root / "exports",
        reports=root / "reports",
    )
    return root


@pytest.fixture(scope="module")
def faulty_source(tmp_path_factory) -> str:
    shop = make_valid_shop()
    shop[LINE_FEED][2]["amount"] = "0"
    return write_delivery(tmp_path_factory.mktemp("faulty"), shop)


def test_publish_writes_exports_and_report(site):
    assert sorted(
        row["cart_price"] for row in _read_csv_records(site / "exports" / "panier")
    ) == ["30.00", "39.00", "95.00"]
    assert [
        row["check_no"] for row in _read_csv_records(site / "reports" / "latest")
    ] == [str(n) for n in range(1, 30)]


def test_failed_quality_gate_exits_normally_and_missing_feeds_raise(
    spark, tmp_path, faulty_source, capsys
):
    _run_cli("check", source=faulty_source, reports=tmp_path / "reports")
    assert (
        "ÉCHEC\nValidité métier: Quantités strictement positives: 1"
        in capsys.readouterr().out
    )
    with pytest.raises(MissingFeedsError):
        _run_cli("check", source=tmp_path / "nowhere", reports=tmp_path / "reports")


def test_custom_checks_can_block_valid_delivery(site, tmp_path, capsys):
    rule = {"kind": "rows_where", "table": "PANIER", "condition": "cart_price > 90"}
    (tmp_path / "own.json").write_text(
        json.dumps([{"label": "Large carts", "category": "Own", "rule": rule}])
    )
    output_dirs = {name: tmp_path / name for name in ("tables", "exports", "reports")}
    _run_cli("publish", source=site / "in", checks=tmp_path / "own.json", **output_dirs)
    assert "ÉCHEC\nOwn: Large carts: 1" in capsys.readouterr().out
    assert _read_csv_records(tmp_path / "reports" / "latest")[-1]["check_no"] == "30"
    assert not output_dirs["tables"].exists()


def test_triage_lists_invalid_files_first(spark, tmp_path):
    source = write_delivery(tmp_path / "in", make_valid_shop())
    # A deliberately truncated test file.
    (tmp_path / "in" / "product_2.xml").write_text("<Products><Product>")
    _run_cli("triage", source=source, output=tmp_path / "states")
    file_statuses = spark.read.parquet(str(tmp_path / "states")).collect()
    assert [(row.feed, row.etat, row.nombre_lignes) for row in file_statuses] == [
        ("product_xml", "malformed", None),
        ("client_xml", "ok", 4),
        ("product_csv", "ok", 2),
        ("product_xml", "ok", 1),
        ("transactions_csv", "ok", 5),
    ]


def test_builtin_queries_run_on_staged_delivery(site, tmp_path, faulty_source, capsys):
    _run_cli("stage", source=faulty_source, tables=site / "tables", data=tmp_path)
    _run_cli("query", "line_total_gaps", data=tmp_path)
    _run_cli("query", "unreferenced_clients_and_products", data=tmp_path)
    stdout = capsys.readouterr().out
    assert "TRX000003" in stdout and "TRX000001" not in stdout and "Cy Test" in stdout


@pytest.mark.parametrize(
    ("origin", "flags"), [("tables", []), ("exports", ["--from-csv"])]
)
def test_analyse_writes_every_section(site, tmp_path, origin, flags):
    _run_cli("analyse", *flags, tables=site / origin, exports=tmp_path)
    (headline,) = _read_csv_records(tmp_path / "headline")
    assert (headline["chiffre_affaires_total"], headline["panier_moyen"]) == (
        "164.00",
        "54.67",
    )
    assert headline["top_product_id"] == "PRD0003"
    assert [
        row["chiffre_affaires_cumule"]
        for row in _read_csv_records(tmp_path / "daily_revenue")
    ] == ["125.00", "164.00"]
    assert [row["mois"] for row in _read_csv_records(tmp_path / "monthly_revenue")] == [
        "2026-01",
        "2026-02",
    ]
    assert [
        row["part_ca_pct"] for row in _read_csv_records(tmp_path / "sales_by_status")
    ] == ["76.22", "23.78"]
    assert (
        _read_csv_records(tmp_path / "top_products_by_quantity")[0]["quantite_vendue"]
        == "6"
    )
    assert all(
        _read_csv_records(tmp_path / section)
        for section in ("top_products_by_revenue", "top_clients", "catalog")
    )


def test_audit_and_diagnose(spark, tmp_path, faulty_source):
    _run_cli("audit", source=faulty_source, exports=tmp_path)
    row_counts = {
        name: len(_read_csv_records(tmp_path / name))
        for name in ("dimensions", "columns", "structure", "values", "ids")
    }
    assert row_counts == {
        "dimensions": 4,
        "columns": 23,
        "structure": 17,
        "values": 12,
        "ids": 4,
    }
    _run_cli("diagnose", source=faulty_source, exports=tmp_path)
    violations = _read_csv_records(tmp_path / "offending_transactions")
    assert ("bad_amounts", "TRX000003") in {
        (row["metric"], row["trsx_id"]) for row in violations
    }


def test_audit_handles_renamed_column_and_empty_file(spark, tmp_path):
    source = Path(write_delivery(tmp_path / "in", make_valid_shop()))
    (source / "product.csv").write_text(
        (source / "product.csv").read_text().replace("product_price", "prix")
    )
    (source / "client_2.xml").touch()
    _run_cli("audit", source=source, exports=tmp_path)
    columns = {
        row["colonne"]: row
        for row in _read_csv_records(tmp_path / "found_columns")
        if row["feed"] == "product_csv"
    }
    assert (columns["prix"]["type"], columns["prix"]["declaree"]) == (
        "decimal(4,2)",
        "false",
    ) and len(columns) == 4
    assert sorted(row["etat"] for row in _read_csv_records(tmp_path / "files")) == [
        "empty",
        "missing_column",
        "ok",
        "ok",
        "ok",
    ]


def test_scan_infers_schema(spark, site, tmp_path):
    _run_cli("scan", source=site / "in", tag="Client", output=tmp_path / "clients")
    assert sorted(
        row.age for row in spark.read.parquet(str(tmp_path / "clients")).collect()
    ) == [27, 34, 41, 58]


def test_ingest_reports_every_rejected_file(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    for file_no in range(50):
        # Deliberately invalid test files: either empty or with an unclosed quote.
        (tmp_path / "csv" / f"{file_no}.csv").write_text('"' * (file_no % 2))
    _run_cli(
        "ingest",
        landing=tmp_path / "csv",
        target=tmp_path / "ingest",
        output=tmp_path / "rejected",
    )
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 50


@pytest.mark.parametrize(
    ("command", "carts"), [("quarantine", 2), ("merge", 3), ("load", 3)]
)
def test_quarantine_merge_and_load_publish_tables(
    spark, site, tmp_path, faulty_source, command, carts
):
    input_options = (
        {"exports": site / "exports"}
        if command == "load"
        else {"source": faulty_source}
    )
    _run_cli(command, tables=tmp_path / "tables", **input_options)
    _run_cli(
        "sql",
        "SELECT cart_id FROM PANIER",
        tables=tmp_path / "tables",
        output=tmp_path / "carts",
    )
    assert spark.read.parquet(str(tmp_path / "carts")).count() == carts


def test_facts_history_and_query(site, tmp_path, usual_dir, capsys):
    _run_cli("facts", tables=site / "tables", target=tmp_path, month="2026-02")
    assert [partition_dir.name for partition_dir in tmp_path.glob("mois=*")] == [
        "mois=2026-02"
    ]
    _run_cli("history", reports=site / "reports")
    _run_cli("query", "sales_monthly", data=usual_dir)
    stdout = capsys.readouterr().out
    assert "PANIER vers CLIENT" in stdout and "panier_moyen" in stdout


def test_streaming_commands_process_available_files(site, tmp_path, capsys):
    lines = make_valid_shop()[LINE_FEED]
    write_feed_file(tmp_path / "csv" / "a.csv", LINE_FEED, lines)
    (tmp_path / "parquet").mkdir()
    write_table(
        tmp_path / "parquet" / "a.parquet",
        LINE_FEED.table,
        [[n, *line.values(), RUN_AT] for n, line in enumerate(lines)],
    )
    _run_cli("ingest", landing=tmp_path / "csv", target=tmp_path / "ingest")
    _run_cli(
        "stream", "revenue", landing=tmp_path / "parquet", target=tmp_path / "revenue"
    )
    _run_cli(
        "monitor",
        landing=tmp_path / "parquet",
        tables=site / "tables",
        target=tmp_path / "monitor",
    )
    stdout = capsys.readouterr().out
    assert (
        "TRX000005" in stdout and "125.00" in stdout and "2026-03-01 06:00:00" in stdout
    )


def test_verify_reports_stale_and_missing_exports(site, tmp_path):
    _run_cli("verify", tables=site / "tables", exports=site / "exports")
    for table in ("client", "produit", "panier"):
        shutil.copytree(site / "exports" / table, tmp_path / table)
    (tmp_path / "panier" / "part-99999-old.csv").write_text(
        "cart_id,date,cart_price,client_id\nC,2025-01-01,1,C\n"
    )
    with pytest.raises(ExportMismatchError, match="table: PANIER, LIGNE_PANIER"):
        _run_cli("verify", tables=site / "tables", exports=tmp_path)


def test_discover_recover_refresh_and_convert_print_output_path(
    spark, site, tmp_path, capsys
):
    def read_output(name: str):
        return spark.read.parquet(
            f"{capsys.readouterr().out.split('Written to ')[1].strip()}/{name}"
        )

    _run_cli(
        "discover",
        feed=f"people:Client={site}/in/client.xml",
        target=tmp_path / "audit",
    )
    assert read_output("dimensions").first() == ("people", 4, 6, 0)
    lines_dir = write_delivery(
        tmp_path / "in", {LINE_FEED: make_valid_shop()[LINE_FEED]}
    )
    _run_cli("recover", source=lines_dir, target=tmp_path / "recovered")
    assert read_output("lines").count() == 5
    _run_cli("refresh", source=lines_dir, tables=tmp_path / "tables")
    assert read_output("sales_summary").count() == 4
    (tmp_path / "rates.csv").write_text(
        "currency,valid_from,rate\nUSD,2026-01-01,0.8\n"
    )
    _run_cli(
        "convert",
        tables=site / "tables",
        rates=tmp_path / "rates.csv",
        target=tmp_path / "euros",
    )
    assert (
        read_output("lines").filter("currency_original = 'USD'").first().montant_eur
        == 76
    )
