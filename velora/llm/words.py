"""Words of many texts at once, as 64-bit ids, with NumPy inside a Spark task.

Texts arrive as Arrow string columns. A text is cut where bytes outside a
character class stand, so the result is what a regular expression over the
class finds, without a Python object per word. Equal words have equal ids;
unequal ones differ but for a chance of about 1 in 2^60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Letters(NamedTuple):
    """A character class by UTF-8 byte: which bytes belong, and a value for each (0 outside).

    A byte of ``stops`` is a word of its own where it ends one, after an ASCII letter.
    """

    inside: np.ndarray
    values: np.ndarray
    stops: np.ndarray | None = None


def letters(outside: list[int], fold_case: bool = True) -> Letters:
    """The class of all bytes but ``outside``; with ``fold_case`` A-Z count as a-z first."""
    folded = np.arange(256)
    if fold_case:
        folded[65:91] += 32
    inside = ~np.isin(folded, outside)
    values = mix((folded.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP))
    return Letters(inside, np.where(inside, values, np.uint64(0)))


# Digits, letters and everything beyond ASCII.
ALPHANUMERIC = letters([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
# Everything but ASCII white space.
VISIBLE = letters([0x20, *range(0x09, 0x0E)])
VISIBLE_CASED = letters([0x20, *range(0x09, 0x0E)], fold_case=False)
STOPS = np.isin(np.arange(256), [0x2C, 0x2E])
_ASCII_LETTERS = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)


class Words(NamedTuple):
    """Words of consecutive texts. Those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    inside: np.ndarray

    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def ends(self) -> np.ndarray:
        """Where each word ends in ``data``."""
        if not len(self.starts):
            return self.starts
        return self.starts + np.add.reduceat(self.inside, self.starts, dtype=np.int64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def split(data: np.ndarray, offsets: np.ndarray, chars: Letters) -> Words:
    """Words of the texts that lie between neighbouring ``offsets`` of ``data`` (UTF-8 bytes)."""
    inside = chars.inside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    first[borders] = inside[borders]
    if chars.stops is not None:
        stops = np.flatnonzero(chars.stops[data])
        follows = np.minimum(stops + 1, len(data) - 1)
        ends = (stops + 1 == len(data)) | first[follows] | ~inside[follows]
        first[stops[ends & (stops > 0) & ~first[stops] & _ASCII_LETTERS[data[stops - 1]]]] = True
    starts = np.flatnonzero(first)
    if len(starts):
        # A polynomial in the place within the buffer, shifted back to the word's start.
        up, down = _powers(max(CHUNK_BYTES, 1 << int(len(data)).bit_length()))
        values = chars.values[data]
        values *= up[: len(data)]
        ids = mix(np.add.reduceat(values, starts) * down[starts])
    else:
        ids = np.empty(0, np.uint64)
    return Words(ids, np.searchsorted(starts, offsets), starts, data, inside)


def in_chunks(texts: pa.Array, chars: Letters, size: int = CHUNK_BYTES) -> Iterator[tuple[int, Words]]:
    """Cuts a column into runs of whole texts of about ``size`` bytes; gives each run's first row and words.

    Null texts have no words. A text longer than ``size`` is a run of its own.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, at, raw = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        last = min(last, len(texts))
        yield row, split(data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], chars)
        row = last


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every run of ``width`` words within one text, and the bounds by text.

    A text with fewer words, but some, has one shingle: all its words.
    """
    counts = np.diff(words.bounds)
    n = len(words.ids)
    total = np.zeros(n, np.uint64)
    left = np.repeat(words.bounds[1:], counts) - np.arange(n)  # words from here to the text's end
    for k in range(width):
        with np.errstate(over="ignore"):
            total[: n - k] += np.where(left[: n - k] > k, words.ids[k:], 0) * np.uint64(2 * k + 1) if k else words.ids
            total = total * np.uint64(0xD6E8FEB86659FD93) if k < width - 1 else total
    keep = (left >= width) | (np.arange(n) == np.repeat(words.bounds[:-1], counts))
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])
