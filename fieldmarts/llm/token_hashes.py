"""Vectorised, Spark-compatible `xxhash64` for Arrow arrays, so token hashes computed in tasks match stored tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from fieldmarts.llm.batches import text_bytes

SPARK_HASH_SEED = 42

_STRIPE_BYTES = 32
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
# XXH64 mixing steps that consume the next 8, 4 or 1 bytes of an input shorter than a stripe.
_STEPS = {
    8: lambda state, lane: _rotate_left(state ^ _rotate_left(lane * _P2, 31) * _P1, 27)
    * _P1
    + _P4,
    4: lambda state, lane: _rotate_left(state ^ lane * _P1, 23) * _P2 + _P3,
    1: lambda state, lane: _rotate_left(state ^ lane * _P5, 11) * _P1,
}


def token_hashes(tokens: pa.Array) -> np.ndarray:
    """Return each token's signed hash. The rare tokens of at least one stripe fall back to a per-token Python call."""
    data, offsets = text_bytes(tokens)
    padded = data.tobytes() + bytes(max(_STEPS))
    sizes = np.diff(offsets)
    ends = offsets[1:]
    hashes = sizes.astype(np.uint64) + (_P5 + SPARK_HASH_SEED)
    unread = sizes * (sizes < _STRIPE_BYTES)
    for width, mix in _STEPS.items():
        lanes = np.ndarray(len(data) + 1, f"<u{width}", padded, strides=1)
        while len(rows := np.flatnonzero(unread >= width)):
            remaining = unread[rows]
            hashes[rows], unread[rows] = (
                mix(hashes[rows], lanes[ends[rows] - remaining].astype(np.uint64)),
                remaining - width,
            )
    for shift, factor in ((33, _P2), (29, _P3), (32, 1)):
        hashes = (hashes ^ hashes >> shift) * factor
    for row in np.flatnonzero(sizes >= _STRIPE_BYTES).tolist():
        hashes[row] = xxh64_intdigest(padded[offsets[row] : ends[row]], SPARK_HASH_SEED)
    return hashes.view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
