"""Arrow text columns as flat numpy arrays: words, hashes and sliding minima without per-word Python."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUE = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def release_memory() -> None:
    """Return what earlier batches freed to the system, as a worker process lives on for many tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and where each row starts (plus the end). NULL is empty."""
    release_memory()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(rows: np.ndarray, size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` text bytes, to bound memory; a longer text stands alone."""
    start = 0
    while start < len(rows) - 1:
        stop = max(start + 1, int(np.searchsorted(rows, rows[start] + size, "right")) - 1)
        yield start, stop
        start = stop


def binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """An Arrow binary column whose row i holds ``data[starts[i]:starts[i + 1]]``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each row (plus the number of words)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = rows[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)[:n]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(first[-1], dtype=np.int32 if first[-1] < 2**31 else np.int64)
    at -= np.repeat(first[:-1], lengths).astype(at.dtype)  # position inside the word
    value = _BYTE_VALUE[data[~IS_SPACE[data]]]
    value *= powers(_BASE, int(lengths.max()))[at]
    return mix(np.add.reduceat(value, first[:-1]))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` values, one multiplication and one subtraction each."""
    n = len(values)
    if n < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(_BASE, n), out=total[1:])
    return mix((total[size:] - total[:-size]) * powers(pow(_BASE, -1, 2**64), n - size + 1))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUE[data]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` values, by doubling the run."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:span - width], values[width - span:]) if width > span else values
