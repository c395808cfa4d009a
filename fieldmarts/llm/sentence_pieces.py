"""Lossless SentencePiece encoding and decoding."""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldmarts.llm.batches import (
    Tokens,
    map_text_batches,
    vocabulary_indices,
    text_bytes,
)
from fieldmarts.llm.frames import expand_struct
from fieldmarts.llm.shipping import ship_package
from fieldmarts.llm.viterbi import merge_step, stream_pieces, unigram_step

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"

# Limits for the per-worker token id cache: number of segments, and characters per segment.
CACHED_SEGMENTS = 1 << 19
MAX_CACHED_CHARS = 32


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by token id. Pieces use plain spaces; control and byte ids have empty pieces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    # Prepended to every text so that its first word is encoded like any other.
    prefix: str = " "
    scores_are_ranks: bool = False

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

        The vocabulary is serialised with each task, so executors don't need the file. The model must be
        lossless: it must have byte fallback and must not normalise text.
        """
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        probe = "A  \ufb01\t\u00a0\n "
        normalised = model.normalize(probe).replace(SPACE_MARK, " ")
        if not all(map(model.is_byte, byte_ids)) or normalised not in (
            probe,
            " " + probe,
        ):
            raise ValueError(
                "The model lacks byte fallback or normalises text, so decoding can't restore a text"
            )
        ids = range(model.get_piece_size())
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = (
            (
                ""
                if any(check(i) for check in special_token_checks)
                else model.id_to_piece(i)
            )
            for i in ids
        )
        scores = tuple(map(model.get_score, ids))
        return cls(
            pieces=tuple(piece.replace(SPACE_MARK, " ") for piece in pieces),
            scores=scores,
            byte_ids=byte_ids,
            prefix=normalised.removesuffix(probe),
            scores_are_ranks=all(score.is_integer() for score in scores),
        )


class PieceCodec:
    """Encodes and decodes Arrow batches.

    If no piece contains a given pair of adjacent bytes, every tokenisation has a boundary between them. Texts
    are split at these boundaries first, so the search runs once per distinct segment instead of per occurrence.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._ids = {
            piece: token_id for token_id, piece in enumerate(model.pieces) if piece
        }
        self._beginnings = {
            piece[:end] for piece in self._ids for end in range(1, len(piece))
        }
        scores = {
            piece: model.scores[token_id] for piece, token_id in self._ids.items()
        }
        self._step = (
            merge_step(scores) if model.scores_are_ranks else unigram_step(scores)
        )
        self._cached_segments = pa.array([], pa.string())
        self._cached_ids = pa.array([], pa.binary())

        surfaces = [piece.encode() for piece in model.pieces]
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for left, right in {
            pair for surface in surfaces for pair in zip(surface, surface[1:])
        }:
            self._is_cut[left, right] = False
        for byte, token_id in enumerate(model.byte_ids):
            surfaces[token_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string())
        prefixed = pc.binary_join_element_wise(self._model.prefix, texts, "")
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._is_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[offsets] = True
        segments = Tokens.cut(
            data, is_start[:-1], np.searchsorted(np.flatnonzero(is_start), offsets)
        )

        id_bytes, id_offsets = text_bytes(self._packed_ids(segments.distinct))
        ids_by_segment = pa.ListArray.from_arrays(
            id_offsets // 4, id_bytes.view(np.int32)
        ).take(segments.codes)
        return pa.ListArray.from_arrays(
            ids_by_segment.offsets.take(segments.bounds), ids_by_segment.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._surfaces))
        data, offsets = text_bytes(
            self._surfaces.take(pa.array(flat_ids, mask=is_unknown))
        )
        bounds = offsets[
            np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        ]
        decoded = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        )
        texts = [text.removeprefix(self._model.prefix) for text in decoded]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct segment, tokenising only cache misses.

        Short segments move to the front of the LRU cache. The cache is stored as two Arrow arrays because
        Python objects would use several times the memory.
        """
        segment_indices = vocabulary_indices(self._cached_segments, segments)
        is_hit = segment_indices >= 0
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[is_hit]] = np.flatnonzero(is_hit)
        is_miss = cache_indices < 0
        new_ids = pa.array(
            [self._search(segment) for segment in segments.filter(is_miss).to_pylist()],
            pa.binary(),
        )
        packed = pc.replace_with_mask(
            self._cached_ids.take(pa.array(cache_indices, mask=is_miss)),
            pa.array(is_miss),
            new_ids,
        )

        is_cacheable = pc.less_equal(pc.utf8_length(segments), MAX_CACHED_CHARS)
        self._cached_segments, self._cached_ids = (
            pa.concat_arrays([current.filter(is_cacheable), cached.filter(~is_hit)])[
                :CACHED_SEGMENTS
            ]
            for current, cached in (
                (segments, self._cached_segments),
                (packed, self._cached_ids),
            )
        )
        return packed

    def _search(self, segment: str) -> bytes:
        ids = array("i")
        for piece in stream_pieces(segment, self._ids, self._beginnings, self._step):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise `text`, adding `ids`, `n_tokens` and `round_trip` (whether decoding restores the text).

    The ids match the SentencePiece library's, except that a literal U+2581 is encoded as bytes instead of
    becoming a space. Out-of-vocabulary characters fall back to bytes, and strings such as `</s>` are treated as
    ordinary text. Null and empty texts have no ids. Rows are encoded independently, without truncation or a
    shuffle, so duplicate rows are preserved and empty input gives empty output.

    Other columns pass through, but are overwritten if they share a name with an added column.
    """

    def encode(texts: pa.Array) -> pa.Array:
        codec = _worker_codec(model)
        ids = codec.encode(texts)
        columns = [
            ids,
            ids.value_lengths().cast(pa.int64()),
            pc.equal(codec.decode(ids), texts),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "n_tokens", "round_trip"])

    return expand_struct(
        docs,
        map_text_batches(encode, "ids array<int>, n_tokens long, round_trip boolean"),
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `text` column, which is null where `ids` is null.

    Control ids, null elements and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    ship_package()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _worker_codec(model).decode(ids)

    return encoded.withColumn("text", decode("ids"))


@lru_cache(maxsize=1)
def _worker_codec(model: PieceModel) -> PieceCodec:
    """Return the Python worker's codec, reusing its lookup tables and segment cache across tasks."""
    return PieceCodec(model)
