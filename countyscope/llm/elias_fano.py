"""Elias-Fano coding of rising offsets, with a select structure."""

from __future__ import annotations

import struct

import numpy as np

_HEAD, _HEAD_SIZE = "<IIB", struct.calcsize("<IIB")
_STEP = 256


def encode(offsets: np.ndarray, limit: int) -> bytes:
    """Code non-decreasing offsets from 0 to ``limit``.

    The lowest bits of each offset, about log2(limit / count) of them, are
    packed; the rest is one bit per offset and per step of the upper part.
    Every 256th offset's place in those upper bits is listed for ``select``.
    """
    offsets = np.asarray(offsets, dtype=np.uint64)
    count = len(offsets)
    low_bits = max(0, (limit // max(count, 1)).bit_length() - 1)
    upper = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    bits = np.zeros((limit >> low_bits) + count + 1, dtype=np.uint8)
    bits[upper] = 1
    planes = (offsets[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    return b"".join(
        (
            struct.pack(_HEAD, count, len(bits), low_bits),
            upper[::_STEP].astype("<u4").tobytes(),
            np.packbits(bits, bitorder="little").tobytes(),
            np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes(),
        )
    )


class Offsets:
    """Coded offsets, read in place."""

    def __init__(self, coded: bytes):
        self.count, self._size, self._low_bits = struct.unpack_from(_HEAD, coded)
        samples = -(-self.count // _STEP)
        self._samples = np.frombuffer(coded, "<u4", samples, _HEAD_SIZE)
        data = np.frombuffer(coded, np.uint8, -1, _HEAD_SIZE + 4 * samples)
        self._upper, self._lower = np.split(data, [-(-self._size // 8)])

    def _low(self, first: int, last: int) -> np.ndarray:
        width = self._low_bits
        start = first * width
        bits = np.unpackbits(self._lower[start // 8 : -(-last * width // 8)], bitorder="little")
        bits = bits[start % 8 :][: (last - first) * width].reshape(last - first, width)
        return bits.astype(np.int64) @ (np.int64(1) << np.arange(width, dtype=np.int64))

    def select(self, k: int) -> int:
        """The ``k``-th offset, from the nearest listed place on."""
        place = int(self._samples[k // _STEP])
        left, byte = k % _STEP + 1, place // 8
        bits = int(self._upper[byte]) >> (place % 8) << (place % 8)
        while (ones := bits.bit_count()) < left:
            left, byte = left - ones, byte + 1
            bits = int(self._upper[byte])
        for _ in range(left - 1):
            bits &= bits - 1
        place = 8 * byte + (bits & -bits).bit_length() - 1
        return ((place - k) << self._low_bits) + int(self._low(k, k + 1)[0])

    def all(self) -> np.ndarray:
        """Every offset, in order."""
        places = np.flatnonzero(np.unpackbits(self._upper, count=self._size, bitorder="little"))
        return ((places - np.arange(self.count)) << self._low_bits) + self._low(0, self.count)
