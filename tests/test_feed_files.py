"""Tests for the CSV and XML readers. All test files are synthetic, and many are intentionally malformed."""

from collections import Counter
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.types import StructType

from tests.plain_parsers import expected_rows, parse_feed_reference, parse_xml_records
from tests.shop import make_valid_shop, write_delivery, write_feed_file
from tests.support import to_multiset, executed_plan, read_table
from tillbook.errors import MissingFeedsError, TooManyColumnsError, UnreadableFilesError
from tillbook.model import (
    CLIENT_FEED,
    EXTERNAL_FEED,
    FEEDS,
    INTERNAL_FEED,
    LINE_FEED,
    TEXT,
    Feed,
)
from tillbook.session import session_settings, create_literal_df
from tillbook.sources import queries
from tillbook.sources.delivery import (
    ListedFiles,
    count_delivery,
    load_delivery,
    parse_feed,
    parse_files,
    read_feed,
    read_files,
    triage_files,
)
from tillbook.sources.file_sets import FileSet
from tillbook.sources.inference import (
    infer_columns,
    profile_cells,
    cast_to_inferred_types,
)
from tillbook.sources.large_xml import split_into_documents

CSV_FEED = Feed("csv", "csv", "*.csv", StructType().add("a", TEXT).add("b", TEXT))
XML_FEED = Feed("xml", "xml", "*.xml", CSV_FEED.schema, "Row")
TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "48",
    "spark.sql.files.openCostInBytes": "0",
}

CSV_FILES = [
    "",
    "\n\r\n",
    "a,b",
    "a,b\n1,2",
    "\N{BOM}b,x,a\r\n1,2,3\r\n\r\n4\r\n",
    '\N{BOM}"a","b"\n"x,""y""\r\nz"," NA"\n"NA",n/a\n',
    "\n\na,b\n\n 1 ,\n,\na,b\n\n",
    "a,c\n1,2\n",
    "A,b\n1,2\n",
    "a,b,a\n1,2,3\n",
    'a,b\n5" pipe,"x"y\n""\n',
    "a,b\n1,2,\n",
    'a,b\n1,2\n3,"never closed\n4,5\n',
    'a,b\n1,"doubled at the end""',
    '"a,b\n1,2\n',
    'a,b\n"' + 'long, ""quoted""\n\n' * 40 + '",😀\n3,4\n',
]
XML_FILES = [
    "",
    "not markup",
    "<R/>",
    "<R>\n</R>",
    '\N{BOM}<?xml version="1.0"?>\n<!-- <x> -->\n<R id="a>b">\n <Row n="1"><b> 1 </b><a>N/A</a><c/></Row>\n</R>\n',
    "<R><Row><a>x<!-- c -->y<![CDATA[<&>]]>&amp;&#233;</a><b/></Row><Row/><Other/><Row><b>2</b></Row></R>",
    "<R><Row><a>1</a></Row></R>",
    "<R><Row><a><![CDATA[</Row>]]></a><b>1</b></Row></R>",
    "<R><Group><Row><a>deeper</a></Row></Group><Row><a>1</a><b>2</b></Row ></R>",
    '<!DOCTYPE R [<!ENTITY e "text">]><R><Row><a>1</a><b/></Row><Row><a>&e;</a></Row></R>',
    "<R><Row><a>1</a><b>2</b></Row>",
    "<R><Row><a>1</a><b>2</b></Row><Row><a>3",
    "<R><Row><a>1</a><b>2</b></Row></R>junk",
    "<R><Row><a>1</a><b>2</b></Row><Row><a>A & B</a></Row></R>",
    "<R>" + "".join(f"<Row><a>{n}</a><b>é{n}</b></Row>\n" for n in range(40)) + "</R>",
    "<R><Row><a>1</a><b>2</b></Row></R></Row>",
    "<R><Row><a>1</a><b>2</b></Row></R><",
    "\N{BOM}<R><Row><a>1</a><b>2</b></Row></R><",
    "<R><Row><a>1</a><b>2</b></Row></R><R></R>",
    "<",
    "<R><!-- <Row><a>old</a></Row> --><Row><a>1</a><b>2</b><c><Row><a>deeper</a></Row></c></Row></R>",
    '<R xmlns:x="urn:x"><Row><a>real</a><x:a>other</x:a><b/></Row><x:Row><a>no record</a></x:Row></R>',
    "<R><Row><a>1</a><b/><x:a>unbound prefix</x:a></Row></R>",
    f"""<!DOCTYPE R [<!ENTITY e "{"<i>'</i>" * 20}"><!ENTITY f '{'<j>"' * 30}'>]><R><Row><a>&e;</a><b/></Row></R>""",
]


def _random_csv_files(count: int) -> list[str]:
    rng = Random(3)
    fields = [
        "1",
        "",
        " x ",
        "NA",
        '"p,q"',
        '"l1\nl2"',
        '"\n"',
        '"""\n\n"""',
        'in"ch',
        '"a"b',
        '",\r\n,"',
        '""',
    ]
    files = []
    for _ in range(count):
        records = [
            ",".join(rng.choices(fields, k=rng.randint(0, 3)))
            for _ in range(rng.randint(0, 25))
        ]
        malformed_records = rng.choice([[], [], [], ['"'], ["1,2,3,4"]])
        body = rng.sample(records + malformed_records, len(records + malformed_records))
        files.append(rng.choice(["\n", "\r\n"]).join(["b,x,a", *body]))
    return files


def _random_xml_files(count: int) -> list[str]:
    """Generate XML mixing records with record-like markup, deleting one character from every third file."""
    rng = Random(4)
    record_like_markup = "</Row><Row a='/>'><a>x</a></Row></R>" * 3
    children = [
        "<Row><a>1</a><b>é</b></Row >",
        "<Row x='>' y=\"/>\"><b/><a>'</a></Row\n>",
        f"<!--{record_like_markup} ]]> ?> -->",
        f"<?note {record_like_markup} --> ]]> ?>",
        f"<Row><a><![CDATA[{record_like_markup} --> <!-- ?>]]></a></Row>",
        f"<Group>{'<Row><a>deeper</a></Row>' * 5}</Group>",
        "<Row/>",
        ' "loose text> ',
    ]
    files = [
        f"<!--<R>--><R>{''.join(rng.choices(children, k=rng.randint(0, 9)))}</R>\n"
        for _ in range(count)
    ]
    for i in range(0, count, 3):
        delete_pos = rng.choice(
            [pos for pos, character in enumerate(files[i]) if character in "<>/-]?'"]
        )
        files[i] = files[i][:delete_pos] + files[i][delete_pos + 1 :]
    return files


def _make_files_df(spark, contents):
    return create_literal_df(spark, enumerate(contents), "file bigint, content string")


def _list_files(spark, directory, pattern=".*"):
    return ListedFiles.of(FileSet.under(spark, str(directory), pattern))


def _write_files(spark, directory, contents):
    for i, content in enumerate(contents):
        (directory / f"{i:03}").write_bytes(content.encode())
    return _list_files(spark, directory), {
        f"file:{directory}/{i:03}": content for i, content in enumerate(contents)
    }


@pytest.mark.parametrize(
    ("feed", "contents"),
    [(CSV_FEED, CSV_FILES + _random_csv_files(300)), (XML_FEED, XML_FILES)],
)
def test_whole_file_parsing_matches_reference_parsers(spark, feed, contents):
    contents = [*contents, None]
    assert to_multiset(
        parse_feed(_make_files_df(spark, contents), feed).rows
    ) == to_multiset(expected_rows(dict(enumerate(contents)), feed))


@pytest.mark.parametrize("whole_file_bytes", [0, 2**20])
@pytest.mark.parametrize(
    ("feed", "contents"),
    [
        (CSV_FEED, CSV_FILES + _random_csv_files(12)),
        (XML_FEED, XML_FILES + _random_xml_files(45)),
    ],
)
def test_whole_file_and_split_reads_return_same_rows(
    spark, tmp_path, feed, contents, whole_file_bytes
):
    files, contents_by_path = _write_files(spark, tmp_path, contents)
    with session_settings(
        spark, TINY_SPLITS_CONF | {"spark.sql.files.maxPartitionNum": "6"}
    ):
        scan = read_feed(files, feed, whole_file_bytes)
    assert to_multiset(scan.rows) == to_multiset(expected_rows(contents_by_path, feed))


@pytest.mark.parametrize(
    ("feed", "contents"), [(CSV_FEED, CSV_FILES), (XML_FEED, XML_FILES)]
)
def test_mixed_size_files_are_each_loaded_once(spark, tmp_path, feed, contents):
    files, contents_by_path = _write_files(spark, tmp_path, contents)
    assert to_multiset(read_feed(files, feed, whole_file_bytes=20).rows) == to_multiset(
        expected_rows(contents_by_path, feed)
    )


def test_wholetext_read_skips_large_files(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "small").write_text("text")
    (tmp_path / "feed" / "large.gz").write_text(
        "This is not compressed, so opening it would fail."
    )
    (tmp_path / "other.gz").write_text("Nor this.")
    small_files, _ = FileSet.under(spark, str(tmp_path), "feed/.*").split_at(10)
    assert [file.value for file in small_files.text(wholetext=True).collect()] == [
        "text"
    ]


def test_large_xml_is_split_regardless_of_end_tag_format(spark, tmp_path):
    listing, _ = _write_files(
        spark, tmp_path, ["<R>" + "<Row><a>1</a></Row ><!--</Row>-->" * 300 + "</R>"]
    )
    with session_settings(
        spark, TINY_SPLITS_CONF | {"spark.sql.files.maxPartitionBytes": "1000"}
    ):
        sizes = [
            len(document.content)
            for document in split_into_documents(listing.files).collect()
        ]
    assert len(sizes) >= 10 and max(sizes) < 1100


def test_large_regular_csv_content_is_not_shuffled(spark, tmp_path):
    files, _ = _write_files(spark, tmp_path, ["a,b\n" + '1,"x,y"\n' * 50 + "\n"])
    records = read_feed(files, CSV_FEED, whole_file_bytes=0).records()
    assert len(records.collect()) == 50
    assert "Exchange hashpartitioning" not in executed_plan(records)


def test_long_fields_and_files_do_not_cause_stack_overflow(spark):
    field = 'x""\n' * 200_000
    records = parse_feed(
        _make_files_df(spark, [f'a,b\n"{field}",1\n' + "2,3\n" * 200_000]), CSV_FEED
    ).records()
    assert to_multiset(records.groupBy("a").count()) == to_multiset(
        [(field.replace('""', '"'), 1), ("2", 200_000)]
    )


def test_non_utf8_input_is_rejected_for_csv_and_decoded_for_xml(spark, tmp_path):
    (tmp_path / "f.csv").write_bytes("a,b\né,1\n".encode("latin-1"))
    latin1_xml = '<?xml version="1.0" encoding="ISO-8859-1"?><R xmlns="urn:x"><Row><a>é</a><b/></Row></R>'
    (tmp_path / "f.xml").write_bytes(latin1_xml.encode("latin-1"))
    assert (
        read_feed(_list_files(spark, tmp_path, "f.csv"), CSV_FEED)
        .rejected()
        .first()
        .etat
        == "malformed"
    )
    for encoding in ("utf-16-le", "utf-16-be"):
        (tmp_path / f"{encoding}.xml").write_bytes(
            "\N{BOM}<R><Row><a>é</a><b/></Row></R>".encode(encoding)
        )
    for whole_file_bytes in (0, 2**20):
        records = read_feed(
            _list_files(spark, tmp_path, ".*xml"), XML_FEED, whole_file_bytes
        ).records(strict=True)
        assert [record.a for record in records.collect()] == ["é"] * 3


def test_external_entity_references_are_rejected(spark):
    prologs = [
        '<!DOCTYPE R SYSTEM "absent.dtd">',
        '<!DOCTYPE R [<!ENTITY e SYSTEM "absent.txt">]>',
    ]
    scan = parse_feed(
        _make_files_df(
            spark, [f"{prolog}<R><Row><a>&e;</a><b/></Row></R>" for prolog in prologs]
        ),
        XML_FEED,
    )
    assert to_multiset(scan.rejected()) == to_multiset(
        [(0, "malformed"), (1, "malformed")]
    )


def test_strict_mode_error_lists_invalid_files(spark):
    scan = parse_feed(
        _make_files_df(spark, ["a,b\n1,2", "a\n1", "a,b\n1,2,3"]), CSV_FEED
    )
    assert to_multiset(scan.rejected()) == to_multiset([(2, "malformed")])
    with pytest.raises(
        UnreadableFilesError, match=r"1 \(missing_column\), 2 \(malformed\)"
    ):
        scan.records(strict=True)


def test_infers_xml_columns_and_types(spark):
    template = "<R><Row n='1'><whole>{}</whole><real>{}</real><Real>2026-01-05</Real><a.b> </a.b></Row></R>"
    files = _make_files_df(
        spark,
        [
            template.format(" -4 ", "3"),
            template.format("+5", "45.0"),
            "<R><Row><lost>1</lost>",
            None,
        ],
    )
    cells = parse_files(files, "Row").records()
    assert to_multiset(infer_columns(cells)) == to_multiset(
        [
            ("whole", "integer", 2),
            ("real", "number", 2),
            ("Real", "text", 2),
            ("a.b", "text", 0),
        ]
    )
    records = cast_to_inferred_types(cells)
    assert records.columns == ["file", "record_no", "Real", "a.b", "real", "whole"]
    assert to_multiset(records) == to_multiset(
        [(0, 1, "2026-01-05", " ", 3.0, -4), (1, 1, "2026-01-05", " ", 45.0, 5)]
    )


def test_schema_inference_preserves_precision_and_column_names(spark):
    values = {
        "cents": "1234567890123456.78",
        "huge": "9" * 39,
        "long": "1" * 23,
        "tiny": "1.5e-3",
        "x:long": "7",
    }
    record = "".join(f"<{name}>{value}</{name}>" for name, value in values.items())
    cells = parse_files(
        _make_files_df(spark, [f'<R xmlns:x="urn:x"><Row>{record}</Row><x:Row/></R>']),
        "Row",
    ).records()
    records = cast_to_inferred_types(cells).drop("file", "record_no")
    assert records.dtypes == list(
        zip(
            values,
            ["decimal(18,2)", "string", "decimal(23,0)", "decimal(5,4)", "bigint"],
        )
    )
    assert to_multiset(records) == to_multiset(
        [(Decimal(values["cents"]), "9" * 39, int("1" * 23), Decimal("0.0015"), 7)]
    )
    with pytest.raises(TooManyColumnsError):
        cast_to_inferred_types(cells, max_columns=4)


@pytest.mark.parametrize("whole_file_bytes", [0, 2**20])
def test_undeclared_csv_columns_are_profiled(spark, tmp_path, whole_file_bytes):
    files, _ = _write_files(
        spark,
        tmp_path,
        ["a,extra,a\n1,x,9\n2,N/A\n", "renamed,a\n2.50, 2\n", 'a,lost\n1,"2', ""],
    )
    profile = profile_cells(
        read_files(files, None, None, whole_file_bytes).records(), declared=["a", "b"]
    )
    sparse_stats = (3, 2, Decimal("66.67"), 2)
    undeclared = [
        ("extra", False, "string", *sparse_stats),
        ("renamed", False, "decimal(3,2)", *sparse_stats),
    ]
    assert to_multiset(profile) == to_multiset(
        [("a", True, "bigint", 3, 0, 0, 2), *undeclared]
    )


def test_unknown_feed_status_takes_precedence(spark):
    files = create_literal_df(
        spark,
        [(1, "Client_xml", None), (2, "client_xml", None)],
        "file bigint, feed string, content string",
    )
    assert to_multiset(triage_files(files)) == to_multiset(
        [(1, "Client_xml", "unknown_feed", None), (2, "client_xml", "absent", None)]
    )


@pytest.fixture(scope="module")
def archive(larger_dir) -> list[tuple[int, Feed, str | None]]:
    feeds = {feed.name: feed for feed in FEEDS}
    return [
        (file["file_no"], feeds[file["feed"]], file["content"])
        for file in read_table(larger_dir, "archive_files")
    ]


def _expected_records(archive, target_feed: Feed, *extra_values) -> list[tuple]:
    parsed = {
        file_no: parse_feed_reference(content, feed)[1]
        for file_no, feed, content in archive
        if feed is target_feed
    }
    return [
        (file_no, record_no, *record, *extra_values)
        for file_no in parsed
        for record_no, record in enumerate(parsed[file_no], 1)
    ]


def test_archive_scans_match_reference_parsers(spark, larger_dir, archive):
    assert to_multiset(queries.scan_client_xml(spark, larger_dir)) == to_multiset(
        _expected_records(archive, CLIENT_FEED)
    )
    assert to_multiset(queries.scan_transactions_csv(spark, larger_dir)) == to_multiset(
        _expected_records(archive, LINE_FEED)
    )
    products = _expected_records(
        archive, INTERNAL_FEED, "product_csv"
    ) + _expected_records(archive, EXTERNAL_FEED, "product_xml")
    assert to_multiset(queries.scan_product_files(spark, larger_dir)) == to_multiset(
        products
    )


def test_archive_triage_matches_reference_parsers(spark, larger_dir, archive):
    expected = []
    for file_no, feed, content in archive:
        status, records = parse_feed_reference(content, feed)
        expected.append(
            (
                file_no,
                feed.name,
                status,
                len(records) if status in ("ok", "missing_column") else None,
            )
        )
    assert to_multiset(queries.triage_source_files(spark, larger_dir)) == to_multiset(
        expected
    )


def test_archive_inferred_columns_match_reference_parser(spark, larger_dir, archive):
    non_blank_counts = Counter()
    for _, feed, content in archive:
        if feed.record_tag and content:
            for record in parse_xml_records(content, feed.record_tag) or []:
                non_blank_counts.update(
                    {
                        (feed.name, name): bool(text and text.strip())
                        for name, text in record.items()
                    }
                )
    actual = queries.infer_xml_schema(spark, larger_dir).collect()
    assert {
        (row.feed, row.colonne): row.nb_valeurs for row in actual
    } == non_blank_counts


def test_archive_profile_matches_reference_parsers(spark, larger_dir, archive):
    expected = []
    for feed in FEEDS:
        for name, *raw_values in zip(
            feed.columns,
            *(record[2:] for record in _expected_records(archive, feed)),
            strict=True,
        ):
            values = [(text or "").strip(" \t\n\r\v\f") for text in raw_values]
            expected.append(
                (feed.name, name, len(values), values.count(""), len(set(values)))
            )
    profile_df = queries.profile_undeclared_columns(spark, larger_dir)
    stats_df = profile_df.filter("declaree").select(
        "feed", "colonne", "nb_lignes", "nb_valeurs_nulles", "nb_valeurs_uniques"
    )
    assert (
        to_multiset(stats_df) == to_multiset(expected)
        and not profile_df.filter("NOT declaree").isEmpty()
    )


def test_inferred_and_declared_schemas_return_same_products(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    common_columns = ["file_no", "record_no", "product_id", "product_name"]
    declared_df = queries.scan_product_files(spark, data_dir).filter(
        "feed = 'product_xml'"
    )
    actual = to_multiset(
        queries.scan_product_xml_inferred(spark, data_dir).select(common_columns)
    )
    assert actual and actual == to_multiset(declared_df.select(common_columns))


def test_error_lists_all_missing_feeds(spark, tmp_path):
    shop = make_valid_shop()
    del shop[CLIENT_FEED], shop[LINE_FEED]
    with pytest.raises(MissingFeedsError, match="client_xml.*transactions_csv"):
        load_delivery(spark, write_delivery(tmp_path, shop))


@pytest.mark.parametrize("read", [load_delivery, count_delivery])
def test_delivery_with_unreadable_file_raises(spark, tmp_path, read):
    source = write_delivery(tmp_path, make_valid_shop())
    (tmp_path / "transactions_2.csv").touch()
    with pytest.raises(UnreadableFilesError, match=r"transactions_2.csv \(empty\)"):
        read(spark, source)


def test_delivery_supports_nested_paths_with_special_characters(spark, tmp_path):
    shop = make_valid_shop()
    input_dir = tmp_path / "in [é] 100% a+b"
    lines = shop.pop(LINE_FEED)
    lines[1]["date"] = "N/A"
    write_feed_file(
        input_dir / "transactions_csv" / "day=2" / "{a}.txt", LINE_FEED, lines[2:]
    )
    write_feed_file(
        input_dir / "transactions_csv" / "day=1" / "z.txt", LINE_FEED, lines[:2]
    )
    (input_dir / "transactions_csv" / "_SUCCESS").touch()
    source = write_delivery(input_dir, shop)
    loaded = load_delivery(spark, source)[LINE_FEED].orderBy("line_no").collect()
    assert [line.trsx_id for line in loaded] == [line["trsx_id"] for line in lines]
    assert to_multiset(count_delivery(spark, source)) == to_multiset(
        [
            ("client_xml", 1, 4, 0),
            ("product_csv", 1, 2, 0),
            ("product_xml", 1, 1, 0),
            ("transactions_csv", 2, 5, 1),
        ]
    )


def test_order_is_preserved_across_many_small_files(spark, tmp_path):
    shop = make_valid_shop()
    line = shop.pop(LINE_FEED)[0]
    ids = [f"TRX{i:06}" for i in range(3000)]
    for trsx_id in ids:
        write_feed_file(
            tmp_path / f"transactions_{trsx_id}.csv",
            LINE_FEED,
            [line | {"trsx_id": trsx_id}],
        )
    loaded = load_delivery(spark, write_delivery(tmp_path, shop))[LINE_FEED]
    assert [line.trsx_id for line in loaded.orderBy("line_no").collect()] == ids


def test_multi_chunk_xml_matches_reference_parser(spark, tmp_path):
    records = "".join(
        f"<Row><a>{n}</a><!--</Row>--><b><![CDATA[</Row>é]]></b></Row >"
        for n in range(50_000)
    )
    files, contents_by_path = _write_files(
        spark, tmp_path, [f"<R>{records}</R>", f"<R>{records}</R></Row>"]
    )
    assert to_multiset(
        read_feed(files, XML_FEED, whole_file_bytes=2**20).rows
    ) == to_multiset(expected_rows(contents_by_path, XML_FEED))
