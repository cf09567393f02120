"""Hash the words of whole text columns inside Arrow tasks.

The texts of a batch are handled as one byte array: a word's hash is a polynomial over its bytes,
read off a running sum, so no Python loop touches single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that end a word when words are runs of anything but white space.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that every bit range of the result is usable."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting takes a fraction of the time of ``np.unique``, which hashes."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row offsets into them; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _block_hashes(data: np.ndarray, is_word: np.ndarray, row_starts: np.ndarray):
    inside = is_word[data]
    if not inside.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[row_starts] = inside[row_starts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = row_starts[row_starts > 0] - 1
    ends[cuts] = inside[cuts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    running = np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[:len(data)])
    before = np.where(starts > 0, running[starts - 1], np.uint64(0))
    hashes = (running[stops] - before) * _power_table(_INVERSE, len(data))[starts]
    return mix(hashes + (stops - starts).astype(np.uint64)), starts


def word_hashes(column: pa.Array, breaks: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, A-Z lower-cased, and where each row's words begin.

    ``breaks`` are the bytes that no word holds.  Row ``i`` has the hashes
    ``hashes[bounds[i]:bounds[i + 1]]``.  Long texts are worked off in blocks that end between
    words, so memory stays near eight bytes a word.
    """
    data, offsets = text_bytes(column)
    is_word = np.ones(256, bool)
    is_word[list(breaks)] = False
    parts, positions, begin = [], [], 0
    while begin < len(data):
        end = min(begin + BLOCK_BYTES, len(data))
        while end < len(data) and is_word[data[end - 1]] and is_word[data[end]]:
            tail = np.flatnonzero(~is_word[data[end:end + 4096]])
            end = end + int(tail[0]) if len(tail) else min(end + 4096, len(data))
        first, last = np.searchsorted(offsets, [begin, end])
        rows = np.unique(offsets[first:last]) - begin
        hashes, starts = _block_hashes(data[begin:end], is_word, rows)
        parts.append(hashes)
        positions.append(starts + begin)
        begin = end
    hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    where = np.concatenate(positions) if positions else np.zeros(0, np.int64)
    return hashes, np.searchsorted(where, offsets)


def row_slices(column: pa.Array, most_bytes: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of rows with about ``most_bytes`` of text each, one row at least."""
    _, offsets = text_bytes(column)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + most_bytes, side="right")) - 1
        end = min(max(end, begin + 1), len(column))
        yield begin, end
        begin = end
