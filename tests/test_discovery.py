"""Tests for the schemaless audit against a reference implementation, using synthetic and deliberately corrupted files."""

import pytest

from tests.plain_parsers import audit_feed_reference
from tests.support import to_multiset
from tillbook.plans.discovery import FeedLocation, audit_files
from tillbook.sources.delivery import read_schemaless
from tillbook.sources.file_sets import FileSet
from tillbook.sources.inference import audit_columns
from tillbook.sources.releases import ReleaseStore

_LONG_DIGITS = "1234567890" * 5
_FILES = {
    "sales": {
        "a.csv": f"n,x,Name,name,n,file\n3,3.0,A,a,9,f\n +03 ,30e-1,A,a,8,f\n-0,{_LONG_DIGITS}1,N/A\n0,{_LONG_DIGITS}2\n",
        "b.csv": '\N{BOM}x,n,blank,\r\n.5,1, ,u\r\n\r\n0.50,,1\r\n-5E-1\r\n"0e9"\r\n0.\r\n1e400\r\n',
        "header.csv": "n,never filled\n",
        "blank.csv": "\n\n",
        "empty.csv": "",
        "wide.csv": "lost\n1,2\n",
    },
    "people": {
        "a.xml": "<R><P><id>1</id><id>2</id><note/></P><P><id>02</id></P><P/><P><born>2020-01-01</born></P></R>",
        "cut.xml": "<R><P><lost>1</lost></P>",
    },
    "unfilled": {"header.csv": "a,b\n"},
}
_RECORD_TAGS = {"people": "P"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("files")
    for feed, files in _FILES.items():
        (root / feed).mkdir()
        for name, content in files.items():
            (root / feed / name).write_bytes(content.encode())
    return root


@pytest.fixture(scope="module")
def section(spark, folder):
    feeds = {
        feed: FeedLocation(str(folder / feed), _RECORD_TAGS.get(feed))
        for feed in _FILES
    }
    store = ReleaseStore(spark, str(folder / "audit"))
    audit_files(
        feeds | {"unfilled": FeedLocation(str(folder / "unfilled" / "header.csv"))},
        store,
    )
    return lambda name: spark.read.parquet(f"{store.latest()}/{name}")


def test_column_profiles_match_reference(section):
    expected = [
        (feed, *row)
        for feed in _FILES
        for row in audit_feed_reference(_FILES[feed].values(), _RECORD_TAGS.get(feed))
    ]
    assert to_multiset(section("columns")) == to_multiset(expected)


def test_writes_dimensions_and_rejected_files(section):
    assert to_multiset(section("dimensions")) == to_multiset(
        [("sales", 10, 8, 2), ("people", 4, 3, 1), ("unfilled", 0, 2, 0)]
    )
    rejected_df = section("rejected").selectExpr(
        "substring_index(file, '/', -1)", "etat"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("empty.csv", "empty"), ("wide.csv", "malformed"), ("cut.xml", "malformed")]
    )


def test_typed_records_preserve_all_values_and_columns(section):
    records_df = section("records/sales")
    assert records_df.columns[2:] == [
        "_",
        "Name",
        "blank",
        "file_",
        "n",
        "name_",
        "never filled",
        "x",
    ]
    assert [name for name, dtype in records_df.dtypes if dtype != "string"] == [
        "record_no",
        "n",
    ]
    assert to_multiset(records_df.select("blank").dropna()) == to_multiset(
        [(" ",), ("1",)]
    )
    assert records_df.count() == 10


def test_column_profiles_match_reference_when_files_are_split_across_tasks(
    spark, folder
):
    scan = read_schemaless(
        FileSet.at(spark, str(folder / "sales")), None, whole_file_bytes=1
    )
    assert to_multiset(audit_columns(scan.readable())) == to_multiset(
        row[:-1] for row in audit_feed_reference(_FILES["sales"].values(), None)
    )
