"""Elias-Fano encoding of a non-decreasing sequence, with constant-time random access.

Each value is split into low bits, which are stored verbatim, and high bits, which are stored in
unary: the value at index i sets bit ``high + i``. This takes at most ``2 + log2(mean gap)`` bits
per value, rounded up. Decoding value i requires selecting the i-th set bit. The position of every
256th set bit is sampled to give that search a starting point.
"""

from typing import NamedTuple

import numpy as np

_SAMPLE_INTERVAL = 256


class EliasFano(NamedTuple):
    """An encoded sequence of ``length`` values. Bits are packed in little-endian order."""

    length: int
    low_width: int
    lows: bytes
    highs: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, ascending array of non-negative integers. Duplicates are allowed."""
        if not len(values) or values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError(
                "Elias-Fano needs a non-empty ascending sequence without negative values."
            )
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_positions = (values >> low_width) + np.arange(len(values))
        high_bits = np.zeros(set_positions[-1] + 1, bool)
        high_bits[set_positions] = True
        low_bits = values[:, None] >> np.arange(low_width) & 1
        samples = set_positions[_SAMPLE_INTERVAL::_SAMPLE_INTERVAL].astype("<u4")
        return cls(
            len(values),
            low_width,
            _pack_bits(low_bits),
            _pack_bits(high_bits),
            samples.tobytes(),
        )

    def select(self, index: int, count: int = 1) -> np.ndarray:
        """Decode ``count`` values starting at ``index``, reading only the bits between the nearest samples."""
        if index < 0 or count < 1 or index + count > self.length:
            raise IndexError(f"There are {self.length} values.")
        samples = np.frombuffer(self.samples, "<u4")
        first_block = index // _SAMPLE_INTERVAL
        last_block = (index + count - 1) // _SAMPLE_INTERVAL
        start = int(samples[first_block - 1]) if first_block else 0
        stop = (
            int(samples[last_block])
            if last_block < len(samples)
            else 8 * len(self.highs)
        )
        set_positions = (
            start
            + np.flatnonzero(_unpack_bits(self.highs, start, stop))[
                index % _SAMPLE_INTERVAL :
            ][:count]
        )

        low_width = self.low_width
        low_bits = _unpack_bits(
            self.lows, index * low_width, (index + count) * low_width
        ).reshape(count, low_width)
        return (
            set_positions - np.arange(index, index + count)
        ) << low_width | low_bits @ (1 << np.arange(low_width))


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits.astype(bool), axis=None, bitorder="little").tobytes()


def _unpack_bits(packed: bytes, start: int, stop: int) -> np.ndarray:
    byte_slice = np.frombuffer(packed, np.uint8)[start // 8 : (stop + 7) // 8]
    return np.unpackbits(byte_slice, bitorder="little")[start % 8 :][: stop - start]
