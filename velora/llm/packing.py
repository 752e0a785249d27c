"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from velora.llm import words as W

REMEMBERED_WORDS = 2_000_000


class WordTokens:
    """Token ids of texts, for a vocabulary that drops white space and joins no words across it, nor a letter and a stop.

    A worker tokenises each distinct word once and remembers up to
    ``REMEMBERED_WORDS`` of them; beyond that it starts afresh. Special tokens are
    found before letters are lowered, so a text that holds one, in whatever case, is
    tokenised as it stands.
    """

    def __init__(self, vocabulary: str, fold_case: bool):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.fold_case = fold_case
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)", re.IGNORECASE)
        self.letters = (W.VISIBLE if fold_case else W.VISIBLE_CASED)._replace(stops=W.STOPS)
        self.forget()

    def forget(self) -> None:
        self.words, self.at, self.size, self.holds_special = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
        self.pool, self.used = np.empty(1 << 16, np.uint32), 0

    def learn(self, ids: np.ndarray, texts: list[str]) -> None:
        if self.fold_case:
            texts = [t.lower() if t.isascii() else t for t in texts]
        # Normalising and splitting leave a word of plain letters as it is: the merges alone decide.
        merge = self.tokenizer.model.tokenize
        plain = [t.isascii() and t.isalpha() for t in texts]
        others = iter(self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain) if not p], add_special_tokens=False))
        found = [[token.id for token in merge(t)] if p else next(others).ids for t, p in zip(texts, plain)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty_like(self.pool)])
        self.pool[self.used : self.used + len(flat)] = flat
        into = np.searchsorted(self.words, ids)
        self.words = np.insert(self.words, into, ids)
        self.at = np.insert(self.at, into, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, into, size)
        self.holds_special = np.insert(self.holds_special, into, [not p and bool(self.special.search(t)) for t, p in zip(texts, plain)])
        self.used += len(flat)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text in turn; none for a null or empty text."""
        for row, words in W.in_chunks(texts, self.letters):
            if len(self.words) > REMEMBERED_WORDS:
                self.forget()
            unique, first, which = np.unique(words.ids, return_index=True, return_inverse=True)
            place = np.searchsorted(self.words, unique)
            new = place == len(self.words)
            new[~new] = self.words[place[~new]] != unique[~new]
            if new.any():
                ends, raw = words.ends(), words.data.tobytes()
                self.learn(unique[new], [raw[words.starts[i] : ends[i]].decode() for i in first[new]])
                place = np.searchsorted(self.words, unique)
            at, size = self.at[place][which], self.size[place][which]
            until = np.concatenate([[0], np.cumsum(size)])
            ids = self.pool[np.repeat(at - until[:-1], size) + np.arange(until[-1])]
            cuts = until[words.bounds]
            as_they_stand = set(words.rows()[self.holds_special[place][which]].tolist()) if self.holds_special.any() else ()
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if i in as_they_stand:
                    yield np.array(self.tokenizer.encode(texts[row + i].as_py(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[a:b]


class Packer:
    """Sum-of-squares online packing of pieces into windows of ``length`` tokens.

    ``levels[h]`` counts the open windows that hold h tokens. A piece goes where
    the sum of the squared counts grows least, which keeps windows of every
    level at hand, so that later pieces find one that they fill exactly.
    """

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self.taken = np.full(length + 1, -(1 << 40), np.int64)  # the same, but far below zero where there is none
        self.windows: list[list[list]] = [[] for _ in range(length + 1)]

    def _change(self, level: int, by: int) -> None:
        self.levels[level] += by
        self.taken[level] = self.levels[level] or -(1 << 40)

    def place(self, piece: tuple, size: int) -> list | None:
        """Puts a piece of ``size`` tokens into a window; returns the window's pieces once it is full."""
        if size == self.length:
            return [(piece, size)]
        # Twice the growth for each level the piece can join; filling a window adds to no level.
        growth = 2 * (self.levels[size + 1 :] - self.taken[1 : self.length - size + 1]) + 2
        growth[-1] -= 1
        level = self.length - size - int(growth[::-1].argmin())
        if growth[level - 1] > 2 * self.levels[size] + 1:
            window, level = [], 0
        else:
            window = self.windows[level].pop()
            self._change(level, -1)
        window.append((piece, size))
        if level + size == self.length:
            return window
        self.windows[level + size].append(window)
        self._change(level + size, 1)
        return None

    def close(self, cut) -> Iterator[list]:
        """Fills the fullest open windows with the contents of the emptiest; at most one stays partly filled.

        ``cut(piece, n)`` returns a piece's part before its last n tokens, and that rest.
        """
        left = [(level, w) for level in range(self.length, 0, -1) for w in self.windows[level]]
        while left:
            level, window = left.pop(0)
            while level < self.length and left:
                other, last = left.pop()
                piece, size = last.pop()
                gap = self.length - level
                if size > gap:
                    piece, rest = cut(piece, gap)
                    last.append((piece, size - gap))
                    piece, size = rest, gap
                window.append((piece, size))
                level += size
                if last:
                    left.append((other - size, last))
            yield window


def pack_documents(documents: DataFrame, vocabulary_path: str | None = None, length: int = 2048, end: int = 1, key: str = "doc_id", text: str = "text", fold_case: bool = True) -> DataFrame:
    """Tokenises every document, adds the token ``end`` and packs all into sequences of ``length`` tokens.

    ``vocabulary_path`` names a tokenizers file that drops white space; by
    default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. With
    ``fold_case`` the vocabulary must itself lower A-Z. Returns a row per piece:
    ``key``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids``,
    the tokens as little-endian unsigned 32-bit integers.

    Each task packs the rows of its own partition as they come, without a
    shuffle, and leaves at most one sequence partly filled. A long document
    fills whole sequences first; its rest is placed by the sum-of-squares rule. A
    null or empty text is the end token alone. Repeated rows are packed one by
    one, and an empty table gives none.
    """
    spark = documents.sparkSession
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    rows = documents.select(documents[key], documents[text])
    kind = rows.schema[0].dataType
    schema = f"`{key}` {kind.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = remembered(vocabulary, fold_case), Packer(length)
        sequence, out, names, held, kind = TaskContext.get().partitionId() << 40, [], None, 0, None

        def emit(window: list) -> None:
            nonlocal sequence, held
            offset = 0
            for (doc, start, ids, total), size in window:
                out.append((doc, start, size, total, sequence, offset, ids.tobytes()))
                offset += size
            sequence, held = sequence + 1, held + offset

        def flush() -> pa.RecordBatch:
            nonlocal held
            columns = list(zip(*out))
            out.clear()
            held = 0
            kinds = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            kind = batch.column(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    if window := packer.place((doc, start, piece, len(ids)), len(piece)):
                        emit(window)
                if held > 1 << 21:
                    yield flush()
        parts = lambda piece, n: ((piece[0], piece[1], piece[2][:-n], piece[3]), (piece[0], piece[1] + len(piece[2]) - n, piece[2][-n:], piece[3]))
        for window in packer.close(parts):
            emit(window)
            if held > 1 << 21:
                yield flush()
        if out:
            yield flush()

    return rows.mapInArrow(pack, schema)


_remembered: dict = {}


def remembered(vocabulary, fold_case: bool) -> WordTokens:
    """This worker's tokeniser of a broadcast vocabulary; it outlives a task."""
    name = (hash(vocabulary.value), fold_case)
    if name not in _remembered:
        _remembered.clear()
        _remembered[name] = WordTokens(vocabulary.value, fold_case)
    return _remembered[name]
