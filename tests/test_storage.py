"""Tests for exports, the table store, the report archive and scratch space."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, raise_error

from tests.support import to_multiset
from tillbook.analytics.facts import read_sales_facts, write_sales_facts
from tillbook.errors import ExportMismatchError, UnexpectedFilesError, TillbookError
from tillbook.filesystem import list_names
from tillbook.model import CLIENT, LIGNE_PANIER, PANIER, PRODUIT, TABLE_SCHEMAS
from tillbook.session import (
    materialize,
    materialize_all,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
    create_literal_df,
)
from tillbook.sources.data_folder import DataFolder
from tillbook.sources.exports import ExportFolder
from tillbook.sources.reports import REPORT_SCHEMA, ReportArchive
from tillbook.sources.store import TableStore, run_sql

# Synthetic product names that cover CSV edge cases.
NAMES = [
    "a,b",
    '"',
    '""x""',
    "l1\nl2",
    "l1\r\nl2",
    "\r",
    "\n\n",
    " pad ",
    " ",
    "\\",
    'a\\"b',
    "#x",
    "\N{BOM}é😀",
    "x" * 70_000,
    " NA",
]


def _make_products(spark, names):
    rows = [
        (
            name or "id",
            name,
            Decimal("-1234567890123456.70"),
            "EUR",
            date(1500, 2, 28),
            "INTERNE",
        )
        for name in names
    ]
    return create_literal_df(spark, rows, TABLE_SCHEMAS[PRODUIT])


def test_export_round_trip_is_lossless(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path))
    products = _make_products(spark, NAMES)
    exports.write({PRODUIT: _make_products(spark, ["earlier export"])})
    exports.write({PRODUIT: products.select(products.columns[::-1])})
    assert to_multiset(exports.read(PRODUIT)) == to_multiset(products)
    assert to_multiset(exports.verify({PRODUIT: products})) == to_multiset(
        [(PRODUIT, len(NAMES), 6, len(NAMES), 6, True)]
    )
    assert all(
        file.read_bytes().startswith(b"\xef\xbb\xbfproduct_id,")
        for file in tmp_path.glob("produit/*.csv")
    )


def test_null_markers_are_read_back_as_null(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path))
    exports.write({PRODUIT: _make_products(spark, ["", "NA", "None"])})
    assert [row.product_name for row in exports.read(PRODUIT).collect()] == [None] * 3


def test_export_schema_or_row_count_mismatch_raises(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path))
    exports.write({PRODUIT: _make_products(spark, ["a"])})
    with pytest.raises(ExportMismatchError, match="client_id"):
        exports.read(PRODUIT, TABLE_SCHEMAS[CLIENT])
    with pytest.raises(ExportMismatchError, match=PRODUIT):
        exports.verify({PRODUIT: _make_products(spark, ["a", "b"])})


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "produit").mkdir()
    (tmp_path / "produit" / "notes é.csv").write_text("Someone's own file.")
    with pytest.raises(UnexpectedFilesError, match="notes é.csv"):
        ExportFolder(spark, str(tmp_path)).write(
            {PRODUIT: _make_products(spark, ["a"])}
        )
    assert [file.name for file in (tmp_path / "produit").iterdir()] == ["notes é.csv"]


def test_tables_are_replaced_atomically(spark, tmp_path, odd_dir):
    store = TableStore(spark, str(tmp_path))
    model = DataFolder(spark, odd_dir).published_model()
    assert all(table.isEmpty() for table in store.read().values())
    store.replace(model)
    locations = store.locations()
    snapshot = store.read()
    failing_df = model[PANIER].withColumn(
        "client_id", raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        store.replace({CLIENT: model[CLIENT].limit(1), PANIER: failing_df})
    assert store.locations() == locations

    store.replace({CLIENT: model[CLIENT].limit(1)})
    assert store.read()[CLIENT].count() == 1
    assert store.locations()[PANIER] == locations[PANIER]
    assert to_multiset(snapshot[CLIENT]) == to_multiset(model[CLIENT])


def test_run_sql_binds_named_parameters(spark):
    tables = {PRODUIT: _make_products(spark, ["a", "b"])}
    statement = "SELECT count(*) FROM produit WHERE product_name = :name"
    assert run_sql(spark, tables, statement, {"name": "b"}).first()[0] == 1


def test_report_archive_keeps_one_report_per_run(spark, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    for month, anomalies in [(1, 5), (3, 9), (2, 0), (2, 4)]:
        run_at = datetime(2026, month, 1)
        archive.save(
            create_literal_df(
                spark,
                [(1, run_at, "c", "é", anomalies, "s", "b", 'a, "b"')],
                REPORT_SCHEMA,
            )
        )
    history = archive.history().orderBy("date_execution").collect()
    assert [(row.nombre_anomalies, row.variation) for row in history] == [
        (5, None),
        (4, -1),
        (9, 5),
    ]
    assert [
        (row.nombre_anomalies, row.commentaire) for row in archive.latest().collect()
    ] == [(9, 'a, "b"')]
    assert len(list(tmp_path.glob("history/run=2026-02-01_00-00-00/*.csv"))) == 1


def test_month_overwrite_preserves_other_partitions(spark, tmp_path, odd_dir):
    model = DataFolder(spark, odd_dir).published_model()
    path = str(tmp_path / "facts")

    def read_units_by_month() -> dict:
        return dict(
            read_sales_facts(spark, path).groupBy("mois").sum("amount").collect()
        )

    write_sales_facts(model, path)
    original_units = read_units_by_month()
    february_files = sorted(tmp_path.glob("facts/mois=2025-02/*"))
    updated_model = model | {
        LIGNE_PANIER: model[LIGNE_PANIER].withColumn("amount", col("amount") * 2)
    }
    write_sales_facts(updated_model, path, months=["2025-01"])
    assert read_units_by_month() == original_units | {
        "2025-01": 2 * original_units["2025-01"]
    }
    assert (
        february_files
        and sorted(tmp_path.glob("facts/mois=2025-02/*")) == february_files
    )


@pytest.mark.parametrize("months", [[], ["2025-01", "2025-02"]])
def test_overwrite_clears_partition_with_no_remaining_sales(
    spark, tmp_path, odd_dir, months
):
    model = DataFolder(spark, odd_dir).published_model()
    path = str(tmp_path)
    write_sales_facts(model, path)
    expected = dict(read_sales_facts(spark, path).groupBy("mois").count().collect())
    expected["2025-02"] += expected.pop("2025-01")
    shifted_date = expr(
        "if(trunc(date, 'month') = DATE '2025-01-01', DATE '2025-02-01', date)"
    )
    write_sales_facts(
        model | {PANIER: model[PANIER].withColumn("date", shifted_date)}, path, months
    )
    assert (
        dict(read_sales_facts(spark, path).groupBy("mois").count().collect())
        == expected
    )


def test_write_sales_facts_does_not_overwrite_unrelated_files(spark, tmp_path, odd_dir):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(UnexpectedFilesError):
        write_sales_facts(DataFolder(spark, odd_dir).published_model(), str(tmp_path))
    assert list_names(spark, str(tmp_path)) == ["notes.txt"]


def test_materialize_writes_to_session_scratch_folder(spark):
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or create_scratch_folder(spark, "test").rpartition("/")[0]
    )
    assert all(
        scratch_root.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = materialize_all(spark.range(1), spark.range(2))
        folders = [df.inputFiles()[0].rpartition("/")[0] for df in scoped_dfs]
        assert all(list_names(spark, folder) for folder in folders)
    assert not any(list_names(spark, folder) for folder in folders)
    assert outer_df.count() + materialize(spark.range(4)).count() == 7


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TillbookError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
