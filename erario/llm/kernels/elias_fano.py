"""Elias-Fano encoding of sorted integers with random access, using about ``2 + log2(max / count)`` bits per value."""

import struct
from dataclasses import dataclass
from math import ceil

import numpy as np

# Header fields: value count, size of the high bit vector in bytes, and low-bit width.
_HEADER_FORMAT = "<IIB"
# Set-bit positions are sampled at this interval, so a select only scans a few hundred bits.
_SAMPLE_STEP = 256


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence. ``low`` packs the lowest ``low_width`` bits of each value. The high bits of
    value ``i``, plus ``i``, give the position of the ``i``-th set bit in ``high``.
    """

    count: int
    low_width: int
    samples: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, sorted_values: np.ndarray) -> "EliasFano":
        """Encode sorted, non-negative integers. Duplicates are allowed."""
        values = sorted_values.astype(np.uint64)
        count = len(sorted_values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must ascend")
        width = max((int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0)
        positions = (values >> width).view(np.int64) + np.arange(count)
        high = np.zeros(positions.max(initial=0) + 1, bool)
        high[positions] = True
        low = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )
        packed = (
            np.packbits(bits, bitorder="little") for bits in (high, low[:, :width])
        )
        return cls(count, width, positions[::_SAMPLE_STEP].astype("<u4"), *packed)

    @classmethod
    def read(cls, data: memoryview) -> tuple["EliasFano", memoryview]:
        """Deserialize the sequence at the start of ``data`` and return it with the remaining bytes."""
        count, high_bytes, width = struct.unpack_from(_HEADER_FORMAT, data)
        arrays = []
        offset = struct.calcsize(_HEADER_FORMAT)
        for dtype, length in (
            ("<u4", ceil(count / _SAMPLE_STEP)),
            ("u1", high_bytes),
            ("u1", ceil(count * width / 8)),
        ):
            arrays.append(np.frombuffer(data, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(count, width, *arrays), data[offset:]

    def __bytes__(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, len(self.high), self.low_width)
        return b"".join([header, self.samples, self.high, self.low])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"positions {start} to {stop} of {self.count}")
        if start == stop:
            return np.zeros(0, np.uint64)
        sample_idx, offset = divmod(start, _SAMPLE_STEP)
        next_samples = self.samples[ceil(stop / _SAMPLE_STEP) :]
        first = int(self.samples[sample_idx])
        last = int(next_samples[0]) if len(next_samples) else 8 * len(self.high)
        positions = (
            first
            + np.flatnonzero(_unpack_bits(self.high, first, last))[
                offset : offset + stop - start
            ]
        )
        low_bits = _unpack_bits(
            self.low, start * self.low_width, stop * self.low_width
        ).reshape(stop - start, self.low_width)
        low = low_bits @ (1 << np.arange(self.low_width, dtype=np.uint64))
        return (positions - np.arange(start, stop)).view(
            np.uint64
        ) << self.low_width | low

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, position: int) -> int:
        return int(self.select(position, position + 1)[0])


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : ceil(stop / 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
