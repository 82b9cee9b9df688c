"""Words, lines and their hashes for a block of texts at once, as NumPy arrays.

A *block* is a run of consecutive rows of a string column whose UTF-8 bytes lie
in one buffer. Every function here works on whole blocks, so a task spends no
interpreter time on single words. Blocks are cut by size, never by row count:
memory stays in proportion to ``BLOCK_BYTES`` or to the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Random odd multipliers, one for each position in a word or line (multilinear hashing).
_PLACES = 4096
_FACTORS = np.random.default_rng(20240229).integers(1, 1 << 63, _PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Block:
    """``data[offsets[i]:offsets[i + 1]]`` are the UTF-8 bytes of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; a null text counts as an empty one."""
    done = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = pc.fill_null(chunk, "").cast(pa.large_string())
        if not len(chunk):
            continue
        _, places, data = chunk.buffers()
        places = np.frombuffer(places, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        start = 0
        while start < len(chunk):
            stop = max(start + 1, int(np.searchsorted(places, places[start] + limit, "right")) - 1)
            stop = min(stop, len(chunk))
            yield Block(done + start, data[places[start]:places[stop]], places[start:stop + 1] - places[start])
            start = stop
        done += len(chunk)
    # Workers wait for further tasks; Arrow would keep what this one no longer needs.
    pa.default_memory_pool().release_unused()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty byte range ``data[start:end]``; ranges ascend and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    factors = _FACTORS[place % _PLACES]
    if int(sizes.max()) > _PLACES:
        factors = factors * (2 * (place // _PLACES) + 1).astype(np.uint64)
    values = data[place + np.repeat(starts, sizes)].astype(np.uint64) + np.uint64(1)
    return mixed(np.add.reduceat(values * factors, first) + sizes.astype(np.uint64))


def ranges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``inside`` bytes that don't cross from one text into the next."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))[:-1] if len(inside) else inside
    after = np.concatenate((inside, [False]))[1:] if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without white space), and where each text's words begin in them."""
    starts, ends = ranges(~SPACE[block.data], block.offsets)
    return starts, ends, np.searchsorted(starts, block.offsets)


def lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all non-empty ``\\n``-separated lines, and where each text's lines begin in them."""
    starts, ends = ranges(block.data != 10, block.offsets)
    return starts, ends, np.searchsorted(starts, block.offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from where each text's items begin."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingles(hashed: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of one text, and the text of each.

    A text with some words but fewer than ``size`` has one shingle, its whole
    sequence of words; a text without words has none.
    """
    text = owners(bounds)
    count = np.diff(bounds)
    width = np.minimum(count, size)[text]
    place = np.arange(len(text)) - bounds[:-1][text]
    head = np.flatnonzero(place + width <= count[text])
    value = np.zeros(len(head), np.uint64)
    for k in range(size):
        use = k < width[head]
        step = mixed(value * np.uint64(0x9E3779B97F4A7C15) + hashed[np.minimum(head + k, len(hashed) - 1)]) if len(head) else value
        value = np.where(use, step, value)
    return value, text[head]


def spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The given byte ranges joined by single spaces, and where each one stands in the result."""
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    at = place + np.repeat(starts, sizes)
    gap = place == np.repeat(sizes - 1, sizes)
    return np.where(gap, np.uint8(32), data[np.where(gap, 0, at)] if len(data) else np.uint8(32)), first, first + sizes - 1
