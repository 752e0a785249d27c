"""Elias-Fano coding of sorted integers, searched many values at a time, and files of arrays."""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
from pyarrow import fs

U = np.uint64


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Writes named arrays to one file, in a folder on any file system that pyarrow reaches."""
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    heads, at = {}, 0
    for key, a in arrays.items():
        heads[key] = [a.dtype.str, at, len(a)]
        at += -(-a.nbytes // 8) * 8
    head = json.dumps(heads).encode()
    head += b" " * (-len(head) % 8)
    with store.open_output_stream(name) as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for a in arrays.values():
            out.write(a.tobytes() + bytes(-a.nbytes % 8))


def open_arrays(path: str) -> dict[str, np.ndarray]:
    """Maps a file of arrays into memory; where the file system can't be mapped, reads it."""
    store, name = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        raw = np.asarray(np.memmap(name, np.uint8, "r"))
    else:
        with store.open_input_file(name) as file:
            raw = np.frombuffer(file.read(), np.uint8)
    size = int(raw[:8].view("<u8")[0])
    heads = json.loads(raw[8 : 8 + size].tobytes())
    return {k: raw[8 + size + at :][: n * np.dtype(t).itemsize].view(t) for k, (t, at, n) in heads.items()}


# The place of the r-th set bit of a byte, at 8 * byte + r.
_IN_BYTE = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], np.int64).ravel()
_EACH, _TOPS = U(0x0101010101010101), U(0x8080808080808080)


def _select(words: np.ndarray, ranks: np.ndarray, which: np.ndarray, flip: bool) -> np.ndarray:
    """Places of the set bits (with ``flip``, the clear bits) of these numbers, counted from 0."""
    word = np.searchsorted(ranks, which, "right") - 1
    rest, bits = (which - ranks[word]).astype(U), words[word]
    if flip:
        bits = ~bits
    # Every byte of `sums` counts the set bits up to its end, so the bytes not above `rest` lie before the wanted one.
    sums = bits - ((bits >> U(1)) & U(0x5555555555555555))
    sums = (sums & U(0x3333333333333333)) + ((sums >> U(2)) & U(0x3333333333333333))
    sums = ((sums + (sums >> U(4))) & U(0x0F0F0F0F0F0F0F0F)) * _EACH
    shift = np.bitwise_count(((rest * _EACH | _TOPS) - sums) & _TOPS).astype(U) * U(8)
    rest -= ((sums << U(8)) >> shift) & U(255)
    return word * 64 + shift.astype(np.int64) + _IN_BYTE[((bits >> shift) & U(255)) * U(8) + rest]


def _next_clear(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first clear bit from each place on."""
    at, open_ = at.copy(), slice(None)
    while True:
        here = at[open_]
        clear = ~words[here >> 6] >> (here & 63).astype(U)  # shifted-in zeros count as set
        found = clear != 0
        step = np.where(found, np.bitwise_count((clear & (~clear + U(1))) - U(1)), 64 - (here & 63))
        at[open_] = here + step
        if found.all():
            return at
        open_ = np.flatnonzero(~found) if isinstance(open_, slice) else open_[~found]


class Monotone(NamedTuple):
    """Sorted integers: the low ``width`` bits packed, the rest as gaps between set bits."""

    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray
    width: int
    size: int

    @classmethod
    def encode(cls, values: np.ndarray) -> Monotone:
        n = len(values)
        width = max(0, int(values[-1]).bit_length() - n.bit_length()) if n else 0
        values = values.astype(U)
        high = (values >> U(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros((int(high[-1]) if n else 0) // 64 * 64 + 128, bool)
        bits[high] = True
        words = np.packbits(bits, bitorder="little").view(U)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1]
        low = np.zeros(n * width // 64 + 2, U)
        at, rest = np.divmod(np.arange(n) * width, 64)
        part = values & U((1 << width) - 1)
        np.bitwise_or.at(low, at, part << rest.astype(U))
        np.bitwise_or.at(low, at + 1, (part >> U(1)) >> (63 - rest).astype(U))
        return cls(low, words, ones, np.arange(len(words)) * 64 - ones, width, n)

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        return {f"{name}.low": self.low, f"{name}.high": self.high, f"{name}.ones": self.ones, f"{name}.zeros": self.zeros, f"{name}.shape": np.array([self.width, self.size])}

    @classmethod
    def of(cls, arrays: dict[str, np.ndarray], name: str) -> Monotone:
        width, size = map(int, arrays[f"{name}.shape"])
        return cls(*(arrays[f"{name}.{k}"] for k in ("low", "high", "ones", "zeros")), width, size)

    def _low(self, i: np.ndarray) -> np.ndarray:
        at, rest = np.divmod(i * self.width, 64)
        rest = rest.astype(U)
        return ((self.low[at] >> rest) | ((self.low[at + 1] << U(1)) << (U(63) - rest))) & U((1 << self.width) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The values at these places."""
        return ((_select(self.high, self.ones, i, False) - i).astype(U) << U(self.width)) | self._low(i)

    def successor(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each x, the place of the first value that is not smaller, and whether it equals x."""
        x = x.astype(U)
        top, low = (x >> U(self.width)).astype(np.int64), x & U((1 << self.width) - 1)
        beyond = top > len(self.high) * 64 - self.size - 1 if self.size else np.ones(len(x), bool)
        top = np.where(beyond, 0, top)
        # The values with this high part lie between two clear bits; their low parts are sorted.
        place = np.where(top > 0, _select(self.high, self.zeros, np.maximum(top - 1, 0), True) + 1 - top, 0)
        stop = _next_clear(self.high, place + top) - top
        place, stop = np.where(beyond, self.size, place), np.where(beyond, self.size, stop)
        end, open_ = stop.copy(), np.flatnonzero(place < stop)
        while len(open_):
            middle = (place[open_] + stop[open_]) >> 1
            smaller = self._low(middle) < low[open_]
            place[open_[smaller]] = middle[smaller] + 1
            stop[open_[~smaller]] = middle[~smaller]
            open_ = open_[place[open_] < stop[open_]]
        equal, inside = np.zeros(len(x), bool), np.flatnonzero(place < end)
        equal[inside] = self._low(place[inside]) == low[inside]
        return place, equal
