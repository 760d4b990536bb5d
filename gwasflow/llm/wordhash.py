"""Words of whole Arrow text batches and rolling hashes over them, in numpy.

A word is a run of characters other than blank, tab, newline, vertical tab,
form feed and carriage return.  All functions work on the UTF-8 bytes of many
documents at once, so the cost per word is a few vector operations.

Hashes are polynomials modulo 2**64 over random 64-bit symbols: the hash of
any window is the difference of two prefix sums, scaled back to position 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to ``size``."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _prefix_sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(18, int(len(symbols) + 1).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * power[: len(symbols)], out=sums[1:])
    return sums, inverse


def range_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``symbols[start:end]`` for each pair of bounds."""
    sums, inverse = _prefix_sums(symbols)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """The words of consecutive documents in one byte buffer.

    ``starts`` and ``ends`` are byte bounds of each word, ``first`` the index
    of each document's first word (with one more entry for the end).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = ~_SPACES[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return range_hashes(_SYMBOLS[self.data], self.starts, self.ends)


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``CHUNK_BYTES`` of text each.

    Yields the rows, their UTF-8 bytes and each text's byte offsets in them.
    A null text counts as empty; one long text makes a run of its own.
    """
    position = batch.schema.get_field_index(column)
    texts = pc.fill_null(batch.column(position), "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    for row, end in runs(bounds, CHUNK_BYTES):
        offsets = bounds[row : end + 1]
        yield batch.slice(row, end - row), data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs holding ``most`` items at most, or one row each.

    ``bounds`` says where each row's items begin, and where the last ends."""
    row = 0
    while row < len(bounds) - 1:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        yield row, end
        row = end
