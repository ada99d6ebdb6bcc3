"""Encode and decode text with a SentencePiece BPE model, using dynamic programming instead of iterative merging.

Two tokens are compatible if BPE-encoding their concatenated text yields the same two tokens. A token sequence is a
valid encoding if and only if every adjacent pair is compatible. Each prefix of a word therefore has exactly one
possible last token: of the pieces an Aho-Corasick automaton matches ending there, the one compatible with the last
token of the preceding prefix. The token ids are then recovered by backtracking through this table.
"""

import math
import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from tillbook.llm.arrays import (
    list_array,
    unpack_list_array,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from tillbook.llm.frames import map_texts_streamed, unique_column_name
from tillbook.llm.words import binary_array, byte_pairs, split_segments, utf8_bytes
from tillbook.session import ship_library

_SPACE_MARK = "▁"
# Input that normalisers alter: leading, trailing and double spaces, uppercase, a ligature, a combining accent, a tab.
_NORMALIZATION_PROBE = " A  \ufb01e\u0301\t "
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_WORD_CACHE_SIZE = 2**18
_PAIR_CACHE_SIZE = 2**17

# A token's (first symbol, last symbol, next merge rank), recorded before each merge and after the final one.
MergeHistory = list[tuple[str, str, float]]


def _load_model(path: str) -> SentencePieceProcessor:
    """Load and validate a model. The library only supplies vocabulary and metadata; it never processes documents."""
    model = SentencePieceProcessor(model_file=path)
    preserves_text = model.normalize(
        _NORMALIZATION_PROBE
    ) == f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK)
    if (
        not preserves_text
        or not model.is_byte(model.piece_to_id("<0x00>"))
        or min(model.bos_id(), model.eos_id()) < 0
    ):
        raise ValueError(
            f"{path} must have byte fallback, begin and end ids, a leading space and no normalisation."
        )
    return model


def _merge_history(piece: str, ranks: dict[str, float]) -> MergeHistory | None:
    """Return the BPE merge steps that build a piece from its characters, or None if merging cannot produce it."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        rank, pos = min(
            (ranks.get(a + b, math.inf), pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == math.inf:
            return None
        history.append((symbols[0], symbols[-1], rank))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*history, (piece, piece, math.inf)]


def _is_compatible_pair(
    left: MergeHistory, right: MergeHistory, ranks: dict[str, float]
) -> bool:
    """Replay two tokens' merges and check that none crosses their boundary. Ties resolve to the leftmost merge."""
    i = j = 0
    while True:
        (_, last, left_rank), (first, _, right_rank) = left[i], right[j]
        boundary_rank = ranks.get(last + first, math.inf)
        if boundary_rank < left_rank and boundary_rank <= right_rank:
            return False
        if left_rank == right_rank == math.inf:
            return True
        i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)


class PieceEncoder:
    """SentencePiece BPE encoder. Pieces are stored with plain spaces in place of the space marker.

    Raises:
        ValueError: If the model normalises text, or lacks byte fallback or BOS and EOS ids.
    """

    def __init__(self, path: str) -> None:
        model = _load_model(path)
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        tokens = [
            token
            for token in range(len(model))
            if not any(check(token) for check in reserved_checks)
        ]
        self._ids = {
            model.id_to_piece(token).replace(_SPACE_MARK, " "): token
            for token in tokens
        }
        self._ranks = {
            piece: -model.get_score(token) for piece, token in self._ids.items()
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._begin = model.bos_id()
        self._end = model.eos_id()
        if not {*"".join(self._ids)} <= self._ids.keys():
            raise ValueError(
                f"{path} has pieces with characters that are no pieces themselves."
            )

    @cached_property
    def _parts_tokens(self) -> np.ndarray:
        """Lookup table of safe split points: byte pairs that span a character boundary and occur in no piece."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        is_boundary[
            *zip(
                *{pair for piece in self._ids for pair in pairwise(piece.encode())},
                strict=True,
            )
        ] = False
        return is_boundary.ravel()

    @cached_property
    def _encode_word(self) -> Callable[[str], bytes]:
        # The caches must not reference the encoder, or the reference cycle would keep them alive in the worker.
        ranks = self._ranks
        byte_ids = self._byte_ids
        histories = {}
        automaton = ahocorasick.Automaton()
        for piece, token in self._ids.items():
            if history := _merge_history(piece, ranks):
                histories[token] = history
                automaton.add_word(piece, (token, len(piece)))
        automaton.make_automaton()

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_compatible(packed_pair: int) -> bool:
            return _is_compatible_pair(
                histories[packed_pair >> 24], histories[packed_pair & 0xFFFFFF], ranks
            )

        @lru_cache(_WORD_CACHE_SIZE)
        def encode_word(word: str) -> bytes:
            # (id, length) of each prefix's last token; None for the empty prefix or after an unknown character.
            last_tokens = [None] * (len(word) + 1)
            for pos, match in automaton.iter(word):
                if last_tokens[pos] is None:
                    previous = last_tokens[pos - match[1]]
                    if previous is None or is_compatible(previous[0] << 24 | match[0]):
                        last_tokens[pos] = match
            ids, pos = array("i"), len(word) - 1
            while pos >= 0:
                if match := last_tokens[pos]:
                    ids.append(match[0])
                    pos -= match[1]
                else:
                    ids.extend(byte_ids[byte] for byte in reversed(word[pos].encode()))
                    pos -= 1
            return ids[::-1].tobytes()

        return encode_word

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, wrapped in the BOS and EOS ids."""
        prefixed = [
            text and " " + text.replace(_SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        data, offsets = utf8_bytes(pa.array(prefixed, pa.large_string()))
        segments = split_segments(data, offsets, self._parts_tokens[byte_pairs(data)])
        encoded = pa.array(
            list(map(self._encode_word, segments.distinct)), pa.large_binary()
        )
        packed, packed_offsets = utf8_bytes(encoded.take(segments.which))
        token_counts = np.diff(packed_offsets[segments.offsets]) // 4
        id_offsets = sizes_to_offsets(token_counts + 2)
        ids = np.empty(id_offsets[-1], np.int32)
        ids[concat_ranges(id_offsets[:-1] + 1, token_counts)] = packed.view(np.int32)
        ids[id_offsets[:-1]], ids[id_offsets[1:] - 1] = self._begin, self._end
        return list_array(id_offsets, ids)


class PieceDecoder:
    """SentencePiece decoder backed by a lookup table from token id to bytes."""

    def __init__(self, path: str) -> None:
        model = _load_model(path)
        tokens = range(len(model))
        self._surfaces = pa.array(
            [self._surface(model, token) for token in tokens], pa.large_binary()
        )
        self._opens_word = np.array(
            [model.id_to_piece(token).startswith(_SPACE_MARK) for token in tokens]
        )
        self._is_control = np.array([model.is_control(token) for token in tokens])

    @staticmethod
    def _surface(model: SentencePieceProcessor, token: int) -> bytes:
        piece = model.id_to_piece(token)
        if model.is_byte(token):
            return bytes.fromhex(piece[3:5])
        if model.is_control(token) or model.is_unknown(token):
            return model.decode([token]).encode()
        return piece.replace(_SPACE_MARK, " ").encode()

    def _decode_one(self, ids: np.ndarray) -> str:
        data, offsets = utf8_bytes(self._surfaces.take(ids))
        is_control = self._is_control[ids]
        # Split at control ids so that byte pieces on either side are not decoded as one character.
        segments = binary_array(
            data, np.concatenate(([0], offsets[:-1][is_control], offsets[-1:]))
        ).to_pylist()
        text = "".join(segment.decode(errors="surrogateescape") for segment in segments)
        has_dummy_prefix = bool(text) and bool(
            self._opens_word[ids[is_control.argmin()]]
        )
        return _ESCAPED_BYTE.sub("\ufffd", text[has_dummy_prefix:])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = unpack_list_array(id_lists)
        texts = (
            self._decode_one(ids[start:end])
            for start, end in pairwise(offsets.tolist())
        )
        return pa.array(texts, pa.string(), size=len(id_lists))


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, wrapped in the BOS and EOS ids. Requires no shuffle.

    Null or empty text yields only BOS and EOS, and out-of-vocabulary characters fall back to byte ids. Runtime is
    linear in text length, regardless of word length.
    """
    return docs.withColumn(
        "ids", map_texts_streamed(docs, PieceEncoder(model_path).encode, "array<int>")
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column.

    Null or empty ids yield an empty string, and each byte piece that is invalid UTF-8 yields U+FFFD. Out-of-range
    ids raise an error. Decoding inverts encoding, except that the space marker U+2581 decodes to a space.
    """
    ship_library(df.sparkSession)
    decoder = df.sparkSession.sparkContext.broadcast(PieceDecoder(model_path))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decoder.value.decode(ids)

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")("ids"))


def _round_trip_batch(
    encoder: PieceEncoder, decoder: PieceDecoder, texts: pa.Array
) -> pa.Array:
    id_lists = encoder.encode(texts)
    ids, offsets = unpack_list_array(id_lists)
    packed = binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)
    return struct_array(
        packed_ids=packed.cast(pa.binary()), decoded=decoder.decode(id_lists)
    )


def round_trip_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode each text in a single worker pass to show what a model sees after tokenisation.

    Adds ``packed_ids``, the ids as little-endian 32-bit integers for training data loaders, and ``decoded``.
    """
    round_trip = partial(
        _round_trip_batch, PieceEncoder(model_path), PieceDecoder(model_path)
    )
    temp_col = unique_column_name(docs, "round_trip")
    result = docs.withColumn(
        temp_col,
        map_texts_streamed(
            docs, round_trip, "struct<packed_ids: binary, decoded: string>"
        ),
    )
    return result.withColumns(
        {field: col(temp_col)[field] for field in ("packed_ids", "decoded")}
    ).drop(temp_col)
