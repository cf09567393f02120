"""Character n-grams of text columns as integers, worked out for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starmart.llm.words import mix, row_slices, text_bytes

#: Bytes as n-grams see them: A-Z as a-z, and one blank for all ASCII but letters.
_SEEN = np.arange(256, dtype=np.uint8)
_SEEN[:128] = ord(" ")
for _letters in (slice(ord("a"), ord("z") + 1), slice(ord("A"), ord("Z") + 1)):
    _SEEN[_letters] = np.arange(ord("a"), ord("z") + 1)


def byte_grams(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, each n-gram's row in the run, and the n-grams.

    An n-gram is ``size`` bytes of UTF-8 (8 at most) packed into one integer.  Each text has a blank
    before and after it, and no n-gram reaches into another text.  Memory follows the run's bytes:
    about 256 KB of text, or one longer text.
    """
    for begin, end in row_slices(column, 1 << 18):
        data, offsets = text_bytes(column.slice(begin, end - begin))
        lengths = np.diff(offsets)
        rows = np.repeat(np.arange(end - begin, dtype=np.int32), lengths + 1)
        starts = offsets + np.arange(end - begin + 1)
        padded = np.full(len(rows) + 1, ord(" "), np.uint8)
        inside = np.ones(len(rows) + 1, bool)
        inside[starts] = False
        padded[inside] = _SEEN[data]
        count = len(padded) - size + 1
        if count <= 0:
            yield begin, np.zeros(0, np.int32), np.zeros(0, np.uint64)
            continue
        packed = np.zeros(count, np.uint64)
        for k in range(size):
            packed = (packed << np.uint64(8)) | padded[k:k + count]
        rows = rows[:count]
        whole = np.arange(size - 1, size - 1 + count) <= starts[1:][rows]
        yield begin, rows[whole], packed[whole]


def slots(grams: np.ndarray, bits: int, draw: int = 0) -> np.ndarray:
    """Hash n-grams to ``2 ** bits`` slots; each ``draw`` is another hash."""
    return (mix(grams + np.uint64((draw * 0x9E3779B97F4A7C15) % (1 << 64))) >> np.uint64(64 - bits)).astype(np.int64)
