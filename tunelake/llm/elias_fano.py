"""Elias-Fano encoding: near-optimal compression of sorted integers with random access (Elias, 1974; Fano, 1971).

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits are stored verbatim. The high bits of value ``i`` are encoded
as a set bit at position ``i + (value >> low bits)`` of a bit vector, for under ``3 + log2(u / n)`` bits per value.
To speed up select queries, the position of every 256th set bit is sampled as a 32-bit integer and scans start there.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count and number of low bits.
_HEADER_FORMAT = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SAMPLE_STEP = 256
# The bit vector uses fewer than three bits per value, so this limit keeps its positions within 32 bits.
MAX_VALUES = 1 << 30


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing array of unsigned 64-bit ``values``."""
    values = np.asarray(values, np.uint64)
    if len(values) > MAX_VALUES or (values[1:] < values[:-1]).any():
        raise ValueError(f"Expected at most {MAX_VALUES} values in ascending order.")
    low_bits = (
        max((int(values[-1]) // len(values)).bit_length() - 1, 0) if len(values) else 0
    )
    lows = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :low_bits]
    positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
        len(values)
    )
    parts = (
        positions[::_SAMPLE_STEP].astype("<u4"),
        _pack_bits(lows),
        _pack_bits(np.bincount(positions)),
    )
    return struct.pack(_HEADER_FORMAT, len(values), low_bits) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """Zero-copy reader for an encoded sequence. A lookup unpacks only the bits around the requested values."""

    def __init__(self, encoded: bytes):
        self._count, self._low_bits = struct.unpack_from(_HEADER_FORMAT, encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _SAMPLE_STEP), _HEADER_BYTES
        )
        bits = np.frombuffer(encoded, np.uint8)[_HEADER_BYTES + self._samples.nbytes :]
        self._lows, self._highs = np.split(
            bits, [-(-self._count * self._low_bits // 8)]
        )

    def __len__(self) -> int:
        return self._count

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(
                f"There are no values {start} to {stop} among {self._count}."
            )
        if start == stop:
            return np.empty(0, np.uint64)
        start_sample = start // _SAMPLE_STEP
        end_sample = -(-stop // _SAMPLE_STEP)
        begin = int(self._samples[start_sample])
        end = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._highs)
        )
        positions = (
            begin
            + np.flatnonzero(_unpack_bits(self._highs, begin, end))[
                start % _SAMPLE_STEP :
            ][: stop - start]
        )
        highs = (positions - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self._low_bits
        )
        lows = _unpack_bits(
            self._lows, start * self._low_bits, stop * self._low_bits
        ).reshape(stop - start, self._low_bits)
        return highs | lows @ (
            np.uint64(1) << np.arange(self._low_bits, dtype=np.uint64)
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")[
        begin % 8 :
    ][: end - begin]
