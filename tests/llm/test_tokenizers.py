"""Tests for SentencePiece encoding and token counts against the reference tokenizer libraries."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_passthrough_and_collect,
)
from tests.support import to_multiset
from tillbook.llm.corpus_folder import (
    BYTE_TOKENIZER_FILE,
    PIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from tillbook.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tillbook.llm.token_counts import TokenCounter, count_tokens

FRAGMENTS = [
    *"aaeet  \n\t\r.,'=-_01é漢😀▁\0\x1c\x85\u00a0\u2003\u3000\ufffd\u0301",
    *(
        "the",
        "ing",
        "ation",
        " " * 7,
        "'s",
        "'ll",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
        "====",
        "привет",
    ),
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
    min_size=1,
    max_size=8,
)


def _make_edge_case_texts() -> list[str]:
    """Build texts mixing every Unicode plane with letters, digits and spaces, plus runs that cause merge-rank ties."""
    rng = Random(2)
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    samples = [
        f"{rng.choice(' a1.')}{chr(code)}{rng.choice(['', ' ', 's', '.', "'s"])}"
        for code in code_points
    ]
    runs = [
        affix + unit * size + affix
        for unit in (*" a-\n", "ab")
        for size in range(70)
        for affix in ("", "x")
    ]
    return [
        *runs,
        *("".join(samples[start : start + 50]) for start in range(0, len(samples), 50)),
    ]


@pytest.fixture(scope="module")
def pieces() -> tuple[SentencePieceProcessor, PieceEncoder, PieceDecoder]:
    path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    return (
        SentencePieceProcessor(model_file=path),
        PieceEncoder(path),
        PieceDecoder(path),
    )


@pytest.fixture(scope="module")
def counters():
    reference = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))

    def count_reference_tokens(texts: list[str]) -> list[int]:
        return [len(reference.encode(text, add_special_tokens=False)) for text in texts]

    return count_reference_tokens, TokenCounter(
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_token_ids_and_counts_match_reference_for_arbitrary_text(
    pieces, counters, texts
):
    (reference, encoder, _), (count_reference_tokens, counter) = pieces, counters
    assert encoder.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, add_bos=True, add_eos=True
    )
    assert counter.count(pa.array(texts)).to_pylist() == count_reference_tokens(texts)


def test_encoding_matches_reference_for_rare_characters_and_merge_ties(pieces):
    (reference, encoder, decoder), texts = pieces, _make_edge_case_texts()
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, add_bos=True, add_eos=True)
    assert decoder.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_token_counts_match_reference_for_rare_characters_and_merge_ties(counters):
    (count_reference_tokens, counter), texts = counters, _make_edge_case_texts()
    assert counter.count(pa.array(texts)).to_pylist() == count_reference_tokens(texts)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 262)
        | st.sampled_from([0, 1, 2, 28_705, 198, 172])
    )
)
def test_decoding_matches_reference_for_arbitrary_ids(pieces, ids):
    reference, _, decoder = pieces
    assert decoder.decode(pa.array([ids, None], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids),
        "",
    ]


def test_encodes_decodes_and_counts_edge_case_rows(spark, pieces, counters):
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    rows = make_edge_case_rows()
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, rows), model_path), model_path
    )
    result_df = count_tokens(decoded_df, resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    texts = [text or "" for _, text in rows]
    expected = zip(
        *zip(*rows),
        pieces[0].encode(texts, add_bos=True, add_eos=True),
        texts,
        counters[0](texts),
    )
    assert to_multiset(
        check_passthrough_and_collect(result_df, "ids", "decoded", "n_tokens")
    ) == to_multiset(expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(resolve_tokenizer_path("word_bpe_49k.json"))
