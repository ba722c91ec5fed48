"""Lossless compression for series of doubles.

Consecutive prices are close, so values are delta-encoded, zigzag-encoded and byte-shuffled before
zlib compression.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np

_MAX_DECIMALS = 6
# Sentinel stored instead of the decimal scale when deltas are taken between raw bit patterns.
_RAW_ENCODING = 255


def pack(series: np.ndarray) -> bytes:
    """Compress one series. Compression is best when all values have few decimal places."""
    decimals, int_values = _encode_as_int64(np.ascontiguousarray(series, "<f8"))
    deltas = np.diff(int_values, prepend=0)
    zigzag = (deltas << 1) ^ (deltas >> 63)
    return bytes([decimals]) + zlib.compress(
        zigzag.view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def unpack_series(blobs: Sequence[bytes]) -> np.ndarray:
    """Decompress packed series of equal length into a matrix with one row per series."""
    byte_planes = np.frombuffer(
        b"".join(zlib.decompress(blob[1:]) for blob in blobs), np.uint8
    )
    zigzag = (
        byte_planes.reshape(len(blobs), 8, -1)
        .transpose(0, 2, 1)
        .copy()
        .view("<u8")[..., 0]
    )
    int_values = ((zigzag >> 1) ^ -(zigzag & 1)).view("<i8").cumsum(axis=1)
    matrix = int_values.view("<f8")
    for row, blob in enumerate(blobs):
        if blob[0] != _RAW_ENCODING:
            matrix[row] = int_values[row] / 10 ** blob[0]
    return matrix


def _encode_as_int64(series: np.ndarray) -> tuple[int, np.ndarray]:
    if (np.abs(series) < 2**53 / 10**_MAX_DECIMALS).all():
        for decimals in range(_MAX_DECIMALS + 1):
            int_values = np.rint(series * 10**decimals).astype("<i8")
            if (int_values / 10**decimals).tobytes() == series.tobytes():
                return decimals, int_values
    return _RAW_ENCODING, series.view("<i8")
