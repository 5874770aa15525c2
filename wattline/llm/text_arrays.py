"""Arrow text columns as byte arrays, with words and their hashes found by array operations.

A batch is cut into slices of whole rows of about ``SLICE_BYTES`` so that the
temporary arrays stay small; one row longer than that makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
#: Longer spans are compared one by one.
LONG_SPAN = 64
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers: dict[str, np.ndarray] = {}


class Slice(NamedTuple):
    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]] if len(column) else data[:0], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    if not len(column):
        return
    data, offsets = column_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(part: Slice, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of bytes that ``separator`` (a table of 256 flags) does not mark."""
    inside = np.zeros(len(part.data) + 2, np.bool_)
    np.logical_not(separator[part.data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    starts_row = np.zeros(len(part.data) + 1, np.bool_)
    starts_row[part.offsets] = True
    cut = starts_row & inside[1:] & inside[:-1]
    starts = np.flatnonzero((change & inside[1:]) | cut)
    ends = np.flatnonzero((change & inside[:-1]) | cut)
    return starts, ends, np.searchsorted(part.offsets, starts, side="right") - 1


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64, from 0 to ``n`` at least."""
    if len(_powers.get("up", ())) <= n:
        for name, base in (("up", MULTIPLIER), ("down", INVERSE)):
            steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal content wherever it stands."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the spans of equal length that begin at ``a`` and ``b`` hold equal bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    same = np.ones(len(a), np.bool_)
    for k in range(0, min(int(length.max(initial=0)), LONG_SPAN), 8):
        rows = np.flatnonzero(length > k)
        unused = (8 * np.maximum(8 - (length[rows] - k), 0)).astype(np.uint64)
        same[rows] &= ((eights[a[rows] + k] ^ eights[b[rows] + k]) << unused) == 0
    for i in np.flatnonzero(same & (length > LONG_SPAN)):
        same[i] = np.array_equal(data[a[i]:a[i] + length[i]], data[b[i]:b[i] + length[i]])
    return same


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after the other; spans may overlap."""
    lengths = ends - starts
    return data[np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)]


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as an Arrow column of texts."""
    offsets = np.append(0, np.cumsum(ends - starts))
    column = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(spans(data, starts, ends))])
    return column.cast(pa.string())


def table(characters: bytes) -> np.ndarray:
    """A table of 256 flags that marks the given bytes."""
    flags = np.zeros(256, np.bool_)
    flags[list(characters)] = True
    return flags


WHITE_SPACE = table(b" \t\n\x0b\x0c\r")
