"""Elias-Fano encoding: store n sorted integers below u in about 2 + log2(u / n) bits each.

The low bits of each value are stored verbatim. The high bits are unary-coded: value i sets bit
``high + i`` of a shared bit vector. Decoding value i requires selecting the i-th set bit, and the
position of every 256th set bit is stored to keep that search short.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Header fields: value count, low bits per value, size of the unary vector in bytes.
_HEADER_FORMAT = "<IBI"
_SAMPLE_DTYPE = np.dtype("<u4")
_SAMPLE_STEP = 256


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")
    return unpacked[start % 8 :][: stop - start]


@dataclass(frozen=True, eq=False)
class EliasFano:
    """A non-decreasing uint64 sequence that supports random access without full decompression."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted array of integers."""
        values, count = np.ascontiguousarray(values, "<u8"), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must not decrease")
        low_width = max(
            (int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0
        )
        bit_matrix = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
            count, 64
        )
        positions = (values >> low_width).astype(np.int64) + np.arange(count)
        unary = np.zeros(positions.max(initial=-1) + 1, bool)
        unary[positions] = True
        low, high = (
            np.packbits(bits, bitorder="little")
            for bits in (bit_matrix[:, :low_width], unary)
        )
        return cls(
            count, low_width, low, high, positions[::_SAMPLE_STEP].astype(_SAMPLE_DTYPE)
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialise a sequence produced by :meth:`to_bytes`."""
        count, low_width, high_bytes = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )

        def read_array(length: int, dtype: np.dtype) -> np.ndarray:
            return np.frombuffer(stream.read(length * dtype.itemsize), dtype, length)

        byte_dtype = np.dtype(np.uint8)
        low = read_array((count * low_width + 7) // 8, byte_dtype)
        high = read_array(high_bytes, byte_dtype)
        return cls(
            count,
            low_width,
            low,
            high,
            read_array(-(-count // _SAMPLE_STEP), _SAMPLE_DTYPE),
        )

    def to_bytes(self) -> bytes:
        """Serialise the header, low bits, unary vector and select samples."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start} to {stop} is outside a sequence of {self.count}")
        if start == stop:
            return np.zeros(0, np.uint64)
        low_width = self.low_width
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low_bits = _unpack_bits(self.low, start * low_width, stop * low_width).reshape(
            stop - start, low_width
        )
        return high << low_width | low_bits @ (
            1 << np.arange(low_width, dtype=np.uint64)
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of a range of set bits, scanning between the enclosing samples."""
        start_sample = start // _SAMPLE_STEP
        stop_sample = -(-stop // _SAMPLE_STEP)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.high)
        )
        positions = start_bit + np.flatnonzero(
            _unpack_bits(self.high, start_bit, stop_bit)
        )
        return positions[start % _SAMPLE_STEP :][: stop - start]
