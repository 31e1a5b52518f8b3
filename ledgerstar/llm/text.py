"""Vectorised word splitting and hashing over Arrow string columns.

The functions work on the UTF-8 bytes of many texts at once. Words are runs of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return; the letters A-Z count as a-z. A word is known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are held in widened form at a time.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A") : ord("Z") + 1] += np.uint64(32)
    codes = mix(folded + np.uint64(1))
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()


@dataclass
class TextBlock:
    """Some consecutive texts of a column: their joined bytes and where each begins."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``size`` bytes; a null text counts as empty.

    A text is never divided, so one that is longer than ``size`` makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of pieces that end after white space, so that no word is divided."""
    begin = 0
    while begin < len(data):
        end = begin + 2 * BLOCK_BYTES
        if end >= len(data):
            end = len(data)
        else:
            while end < len(data) and not _SPACE[data[end - 1]]:
                end += 1
        yield begin, end
        begin = end


def words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and for each text the position of its first word.

    The second array has one entry more than there are texts: text ``i`` has the
    words ``hashes[first[i]:first[i + 1]]``.
    """
    hashes, first = word_beginnings(block, ())
    return hashes[0], first


def word_beginnings(block: TextBlock, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """As ``words``, with a row of hashes for the first bytes of each word, for each of ``lengths``.

    The last row has the whole words. A beginning that is the whole word has the word's hash.
    """
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros((len(lengths) + 1, 0), np.uint64)]
    for begin, end in _pieces(block.data):
        piece = block.data[begin:end]
        solid = ~_SPACE[piece]
        opens = solid.copy()
        opens[1:] &= ~solid[:-1]
        edges = block.bounds[(block.bounds >= begin) & (block.bounds < end)] - begin
        opens[edges] = solid[edges]
        at = np.flatnonzero(opens)
        if not len(at):
            continue
        within = np.arange(len(piece)) - at[np.maximum(np.cumsum(opens) - 1, 0)]
        within[: at[0]] = 0
        powers = np.full(int(within.max()) + 1, _FACTOR)
        powers[0] = 1
        values = _CODES[piece] * np.multiply.accumulate(powers)[within]
        starts.append(at + begin)
        sums = [np.add.reduceat(values * (within < length), at) for length in lengths]
        hashes.append(mix(np.stack([*sums, np.add.reduceat(values, at)])))
    start = np.concatenate(starts)
    return np.concatenate(hashes, axis=1), np.searchsorted(start, block.bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * _FACTOR + hashes[i : i + len(runs)]
    return mix(runs + np.uint64(size))
