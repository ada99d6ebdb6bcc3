"""Test the corpus queries on standard, edge-case and empty inputs."""

import hashlib
import struct
import zlib

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import make_edge_case_rows, write_corpus
from tests.llm.test_repeated_passages import remove_passages_reference
from tests.llm.test_secret_scan import find_standalone_spans
from tests.support import to_multiset, read_table
from tillbook.cross_check import load_cross_check_sql
from tillbook.llm import queries
from tillbook.llm.corpus_folder import (
    BYTE_TOKENIZER_FILE,
    PIECE_MODEL_FILE,
    resolve_tokenizer_path,
)

EXPECTED_COLUMNS = {
    queries.near_duplicate_groups: "n_shingles:bigint,component_id:bigint",
    queries.toxicity_scores: "held_out:boolean,score:double,predicted:int",
    queries.quality_scores: "held_out:boolean,score:double,predicted:int",
    queries.document_languages: "held_out:boolean,lang_pred:string,score:double,n_switches:int",
    queries.benchmark_leaks: "contaminated:boolean,n_items:bigint,item_ids:array<bigint>,overlap:double",
    queries.secret_spans: (
        "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string,n_linked:bigint"
    ),
    queries.repeated_passage_removal: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.piece_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.token_totals: "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
}


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(usual_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_table(usual_dir, "documents")
    }


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_returns_one_non_null_result_per_input_row(spark, tmp_path, query, rows):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (*row, [None, "en", "fr"][i % 3], None, None) for i, row in enumerate(rows)
        ],
        labels=[
            (doc_id, [None, 0, 1][i % 3], [1, 0, None][i % 3])
            for i, (doc_id, _) in enumerate(rows)
        ],
        benchmark=[row for row in rows if len(row[1] or "") < 1000],
    )
    result_df = query(spark, corpus_dir)
    assert (
        result_df.schema.simpleString()
        == f"struct<doc_id:bigint,{EXPECTED_COLUMNS[query]}>"
    )
    actual = result_df.drop("component_id").collect()
    assert to_multiset(row[:1] for row in actual) == to_multiset(
        row[:1] for row in rows
    )
    assert all(None not in row[1:] for row in actual)


def test_near_duplicate_groups_match_reference_sql(spark, data_root):
    corpus_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.execute(
            load_cross_check_sql(queries.near_duplicate_groups)
        ).fetchall()
    assert to_multiset(
        queries.near_duplicate_groups(spark, str(corpus_dir))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_classifier_per_class_recall_on_held_out_documents(
    spark, larger_dir, query, label, folds, fold
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table(larger_dir, "labels")
    }
    rows = query(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    for class_label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert predictions.count(class_label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path, usual_dir):
    def flip_if_held_out(
        doc_id: int, label: int, n_folds: int, held_out_fold: int
    ) -> int:
        return (
            1 - label
            if zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold
            else label
        )

    labels = [row.values() for row in read_table(usual_dir, "labels")]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[list(row.values()) for row in read_table(usual_dir, "documents")],
        labels=[
            (
                doc_id,
                flip_if_held_out(doc_id, quality, 4, 2),
                flip_if_held_out(doc_id, toxic, 5, 0),
            )
            for doc_id, quality, toxic in labels
        ],
    )
    for query in (queries.toxicity_scores, queries.quality_scores):
        assert to_multiset(query(spark, corpus_dir)) == to_multiset(
            query(spark, usual_dir)
        )


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(corpus_dir, "documents")
    }
    held_out_rows = (
        queries.document_languages(spark, corpus_dir).filter("held_out").collect()
    )
    is_correct = [row.lang_pred == true_labels[row.doc_id] for row in held_out_rows]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_benchmark_leaks_match_substring_search(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    items = {
        row["item_id"]: row["text"].casefold()
        for row in read_table(corpus_dir, "benchmark")
    }
    expected = [
        (
            row["doc_id"],
            [
                item_id
                for item_id, text in items.items()
                if text in row["text"].casefold()
            ],
        )
        for row in read_table(corpus_dir, "documents")
    ]
    assert any(item_ids for _, item_ids in expected)
    assert to_multiset(
        queries.benchmark_leaks(spark, corpus_dir).select("doc_id", "item_ids")
    ) == to_multiset(expected)


def test_secret_counts_and_digests(spark, usual_dir, texts):
    def summarize_secrets(text: str) -> tuple:
        spans = find_standalone_spans(text)
        counts = (
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        return *counts, _sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        )

    result_df = queries.secret_spans(spark, usual_dir).drop("spans", "n_linked")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *summarize_secrets(text)) for doc_id, text in texts.items()
    )


def test_removed_bytes_and_digests(spark, usual_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            _sha256(kept_bytes),
        )
        for (doc_id, text), (removed_spans, kept_bytes) in zip(
            texts.items(),
            remove_passages_reference(list(texts.values()), 200),
            strict=True,
        )
    ]
    assert to_multiset(
        queries.repeated_passage_removal(spark, usual_dir)
    ) == to_multiset(expected)


def test_sentencepiece_round_trip_digests(spark, usual_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_bos=True, add_eos=True)
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            _sha256(struct.pack(f"<{len(ids)}I", *ids)),
            _sha256(tokenizer.decode(ids).encode()),
        )
        for doc_id, ids in encoded.items()
    ]
    assert to_multiset(queries.piece_round_trip(spark, usual_dir)) == to_multiset(
        expected
    )


def test_token_totals(spark, usual_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    token_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in token_counts.items()
    ]
    assert to_multiset(queries.token_totals(spark, usual_dir)) == to_multiset(expected)
