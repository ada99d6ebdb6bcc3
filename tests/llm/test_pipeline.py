"""Test the corpus pipeline end to end. The low-quality text and the password are synthetic test data."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    write_corpus,
)
from tests.support import to_multiset
from tillbook.llm.corpus_folder import PIECE_MODEL_FILE, resolve_tokenizer_path


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean_texts = [random_text(rng, 200) for _ in range(60)]
    benchmark_text = random_text(rng, 30)
    prefix = random_text(rng, 150)
    junk_texts = [random_text(rng, 100).upper().replace(" ", "!! ") for _ in range(20)]
    rejected_texts = [
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 2),
        f"{random_text(rng, 100)} {benchmark_text}",
        *junk_texts,
    ]
    texts = [*clean_texts, f"{prefix} password=made-up-value", *rejected_texts]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "xx", "web", len(text)) for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, int(text not in junk_texts), 0)
            for doc_id, text in enumerate(texts)
            if doc_id % 3
        ],
        benchmark=[(1, benchmark_text)],
    )
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    expected_texts = [*clean_texts, f"{prefix} [REDACTED]"]
    expected = [
        (doc_id, text, "xx", "web", len(text), ids, len(ids))
        for (doc_id, text), ids in zip(
            enumerate(expected_texts),
            tokenizer.encode(expected_texts, add_bos=True, add_eos=True),
            strict=True,
        )
    ]
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stages_pass_through_edge_case_rows(spark, tmp_path, name, stage, rows):
    result_df = stage(spark, documents(spark, rows), write_corpus(tmp_path))
    assert result_df.drop("ids", "n_tokens").columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        set(rows) if name == "ngram_jaccard_join" else rows
    )
