"""Vectorized tokenization of Arrow text batches within a task, with no per-token Python overhead."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmarts.llm.columns import or_empty
from fieldmarts.llm.shipping import ship_package

SLICE_BYTES = 2 << 20

_BLANK, _WORD, _PUNCTUATION = range(3)
_KINDS = np.full(256, _WORD, np.uint8)
_KINDS[list(string.whitespace.encode())] = _BLANK
_KINDS[list(string.punctuation.encode())] = _PUNCTUATION

_KEY_BYTES = 8
# Padding masks indexed by token length. Unused key bytes are set to 0xFF, which never occurs in UTF-8.
_FILLING = np.frombuffer(
    b"".join(bytes(size).ljust(_KEY_BYTES, b"\xff") for size in range(_KEY_BYTES + 1)),
    "<i8",
)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and their start offsets followed by the final end offset."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `SLICE_BYTES` to limit memory use. Individual texts are never split."""
    _, offsets = text_bytes(texts)
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def map_text_batches(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply an Arrow function to the `text` column slice by slice. Nulls are passed as empty strings."""
    ship_package()

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_slices(texts):
                yield function(batch_slice)
                pa.default_memory_pool().release_unused()

    return apply(or_empty("text"))


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch. Text i has the tokens `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, is_start: np.ndarray, bounds: np.ndarray) -> Tokens:
        """Split UTF-8 data before each byte flagged in `is_start`. `bounds` holds each text's token offset."""
        offsets = np.append(np.flatnonzero(is_start), len(data))
        tokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), bounds
        )

    @classmethod
    def of_words(cls, texts: pa.Array) -> Tokens:
        """Tokenize into lowercase words and runs of ASCII punctuation, discarding ASCII whitespace."""
        data, offsets = text_bytes(pc.utf8_lower(texts))
        padded = data.tobytes() + b" " * _KEY_BYTES
        byte_classes = np.frombuffer(padded.translate(_KINDS), np.uint8, len(data))
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        in_token = byte_classes != _BLANK
        starts = np.flatnonzero(is_boundary[:-1] & in_token)
        ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
        return cls(
            *_dictionary_encode(padded, starts, ends), np.searchsorted(starts, offsets)
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)


def vocabulary_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's vocabulary index, or -1 if it is out of vocabulary."""
    return pc.index_in(values, value_set=vocabulary).fill_null(-1).to_numpy()


def _dictionary_encode(
    padded: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct tokens in order of first occurrence, and each token's dictionary index.

    Integers compare much faster than strings, and most tokens fit in an int64 key. Only longer tokens are
    compared as strings. Their keys start with the padding byte, so they can't collide with a short token's key.
    """

    def extract_tokens(indices: np.ndarray) -> pa.Array:
        offsets = np.append(
            np.stack([starts.take(indices), ends.take(indices)], axis=1), len(padded)
        )
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(padded)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    sizes = ends - starts
    keys = np.ndarray(len(padded) - _KEY_BYTES + 1, "<i8", padded, strides=1)[starts]
    keys |= _FILLING.take(sizes, mode="clip")
    long_indices = np.flatnonzero(sizes > _KEY_BYTES)
    keys[long_indices] = (
        extract_tokens(long_indices)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
        << 8
        | 0xFF
    )
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_first = np.ones(len(codes), bool)
    is_first[1:] = codes[1:] > np.maximum.accumulate(codes)[:-1]
    return extract_tokens(np.flatnonzero(is_first)).cast(pa.string()), codes
