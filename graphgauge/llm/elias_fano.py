"""Elias-Fano encoding of a non-decreasing sequence, with random access.

For ``n`` values up to ``u``, the low ``floor(log2(u / n))`` bits of each are stored verbatim. The
high bits of value ``i``, plus ``i``, give the position of a set bit in a vector of fewer than
``3n`` bits. The position of every 256th set bit is sampled, so a select scans only a few words.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_STEP = 256
_MAX_VALUES = 1 << 30
_MAGIC = b"EF01"
# Magic bytes, number of values, low bits per value, and number of 64-bit words of high bits.
_HEADER = struct.Struct("<4sIII")


@dataclass(frozen=True)
class EliasFano:
    size: int
    width: int
    high: np.ndarray
    samples: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values).astype("<u8")
        size = len(values)
        if size > _MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError(
                f"expected at most {_MAX_VALUES} values in ascending order"
            )
        width = max(0, (int(values[-1]) // size).bit_length() - 1) if size else 0
        set_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(size)
        high = np.zeros(64 * (set_positions.max(initial=0) // 64 + 1), bool)
        high[set_positions] = True
        bits = np.unpackbits(
            values.view(np.uint8).reshape(size, 8), axis=1, bitorder="little"
        )
        return cls(
            size,
            width,
            np.packbits(high, bitorder="little").view("<u8"),
            set_positions[::_SAMPLE_STEP].astype("<u4"),
            np.packbits(bits[:, :width], bitorder="little"),
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(_MAGIC, self.size, self.width, len(self.high))
        return (
            header + self.high.tobytes() + self.samples.tobytes() + self.low.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        magic, size, width, n_words = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not an Elias-Fano sequence")
        high = np.frombuffer(data, "<u8", n_words, _HEADER.size)
        offset = _HEADER.size + high.nbytes
        samples = np.frombuffer(data, "<u4", -(-size // _SAMPLE_STEP), offset)
        low = np.frombuffer(
            data, np.uint8, -(-size * width // 8), offset + samples.nbytes
        )
        return cls(size, width, high, samples, low)

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the rest of the sequence."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.size)).any():
            raise IndexError(f"the sequence has {self.size} values")
        values = (self._select(indexes) - indexes).astype(np.uint64) << np.uint64(
            self.width
        )
        for bit in range(self.width):
            pos = indexes * self.width + bit
            values |= (self.low[pos >> 3] >> (pos & 7) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def _select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the position of the i-th set bit (zero-based) for each i in ``indexes``."""
        word, bit = np.divmod(
            self.samples[indexes // _SAMPLE_STEP].astype(np.int64), 64
        )
        to_skip = indexes % _SAMPLE_STEP
        bits = self.high[word] >> bit.astype(np.uint64) << bit.astype(np.uint64)
        pending = np.arange(len(indexes))
        while len(
            pending := pending[np.bitwise_count(bits[pending]) <= to_skip[pending]]
        ):
            to_skip[pending] -= np.bitwise_count(bits[pending])
            word[pending] += 1
            bits[pending] = self.high[word[pending]]
        flags = np.unpackbits(
            bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        return 64 * word + (
            flags.cumsum(axis=1, dtype=np.uint8) <= to_skip[:, None]
        ).sum(axis=1)
