"""Vectorised hashes of byte strings, shared by the operators that compare text pieces.

A piece of a buffer is hashed from two prefix sums, so all pieces of any length
cost a few array operations. Hashes are modulo 2**64 and the same on every machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of every value; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One odd value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)

_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(1 << max(size - 1, 1).bit_length(), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


class PieceHashes:
    """Hashes of the pieces ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), out=self._sums[1:])
        self._shift = _power_table(_INVERSE, len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._shift[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of the piece of this length at each position where one fits."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[length:] - self._sums[:n]) * self._shift[:n])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of every ``size`` neighbours."""
    out, reach = values, 1
    while reach * 2 <= size:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    if rest := size - reach:
        out = np.minimum(out[:-rest], out[rest:])
    return out


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins (with the end last).

    Null texts are empty.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    data, bounds, base = [], [np.zeros(1, np.int64)], 0
    for chunk in chunks:
        if not len(chunk):
            continue
        if chunk.null_count:
            chunk = chunk.fill_null("")
        wide = pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type)
        offsets = np.frombuffer(chunk.buffers()[1], np.int64 if wide else np.int32)
        offsets = offsets[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        if offsets[-1] > offsets[0]:
            data.append(np.frombuffer(chunk.buffers()[2], np.uint8)[offsets[0] : offsets[-1]])
        bounds.append(offsets[1:] - offsets[0] + base)
        base += int(offsets[-1] - offsets[0])
    joined = data[0] if len(data) == 1 else np.concatenate(data) if data else np.zeros(0, np.uint8)
    return joined, np.concatenate(bounds)


def row_ranges(bounds: np.ndarray, size: int = 1 << 20):
    """Ranges of neighbouring texts that hold about ``size`` bytes together, or one longer text."""
    i = 0
    while i + 1 < len(bounds):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield i, j
        i = j
