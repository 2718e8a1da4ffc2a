"""Words and characters of many texts at once, as NumPy arrays.

Texts arrive as an Arrow string column, whose bytes already lie in one buffer.
The functions here find and hash the words of that buffer without a Python
loop over words. Rows are taken in runs of about a megabyte, so memory stays
bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_WORD_BYTE = np.zeros(256, bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    _WORD_BYTE[ord(_first):ord(_last) + 1] = True
_WORD_BYTE[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class TextRun:
    """Neighbouring rows of a text column: bytes, and where each row begins and ends in them."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a run in reading order: byte positions, row within the run, and a 64-bit hash."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[TextRun]:
    """Cut a string column into runs of about ``run_bytes``; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + run_bytes, "right")) - 1)
        yield TextRun(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """Lower-case the ASCII and Latin-1 letters of UTF-8 bytes; lengths stay the same."""
    low = _LOWER[data]
    after_c3 = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = after_c3[(data[after_c3] >= 0x80) & (data[after_c3] <= 0x9E) & (data[after_c3] != 0x97)]
    low[accented] += 32
    return low


def _word_mask(data: np.ndarray) -> np.ndarray:
    """True for letters and digits. Latin-1 signs and the general punctuation and spaces of Unicode separate."""
    mask = _WORD_BYTE[data]
    signs = np.flatnonzero(data[:-1] == 0xC2)
    mask[signs] = mask[signs + 1] = False
    for lead, seconds in ((0xE2, (0x80, 0x81)), (0xE3, (0x80,))):
        marks = np.flatnonzero(data[:-2] == lead)
        marks = marks[np.isin(data[marks + 1], seconds)]
        for step in range(3):
            mask[marks + step] = False
    return mask


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        size = max(size, RUN_BYTES * 2)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def find_words(run: TextRun, lowered: np.ndarray | None = None) -> Words:
    """Find and hash the words of a run. Case of ASCII and Latin-1 letters doesn't matter."""
    low = lower_bytes(run.data) if lowered is None else lowered
    mask = _word_mask(low)
    filled = np.flatnonzero(np.diff(run.bounds))
    first, last = run.bounds[filled], run.bounds[filled + 1] - 1
    begins, finishes = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    finishes[:-1] &= ~mask[1:]
    begins[first], finishes[last] = mask[first], mask[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(starts, ends, np.searchsorted(run.bounds, starts, "right") - 1, span_hashes(low, starts, ends))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes between each start and end; equal bytes give equal hashes wherever they lie."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    sums[1:] = data
    sums[1:] += np.uint64(1)
    sums[1:] *= up[:len(data)]
    np.cumsum(sums, out=sums)
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` neighbouring words of one row; returns (index of first word, hash)."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.zeros(count, np.uint64)
    for step in range(size):
        sums = sums * np.uint64(_BASE) + words.hashes[step:step + count]
    inside = np.flatnonzero(words.rows[:count] == words.rows[size - 1:])
    return inside, mixed(sums[inside])


def row_slices(rows: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` rows begins and ends in an ascending array of row numbers."""
    return np.searchsorted(rows, np.arange(count + 1))
