"""An n-gram language model in compressed trie levels that tasks map into memory."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm import words as W
from velora.llm.elias_fano import Monotone, open_arrays, write_arrays
from velora.session import new_output_dir

END = np.uint64(0xE703_7ED1_A0B4_28DB)
# The first level has this many files at least, and one for each so much text.
WORD_PARTS, TEXT_PER_PART = 128, 1 << 28
TOKENS_PER_PART = 4_000_000
# Log probabilities are kept to 1/4000 of a power of ten, in 16 bits.
STEPS = 4000
HELD_COUNTS = 3_000_000
# Text whose words are looked up at once; the more, the fewer searches for each.
CHUNK_BYTES = 1 << 22
DISCOUNT = 0.75


class Part(NamedTuple):
    """One file of a level: the nodes from number ``first`` on."""

    level: int
    part: int
    path: str
    nodes: int
    total: int


class Model(NamedTuple):
    """The files of each level, the number of training tokens, the weight kept for shorter contexts, and the bits of a word's hash that name its file."""

    levels: list[list[Part]]
    tokens: int
    weight: float
    file_bits: int

    @property
    def words(self) -> int:
        return sum(p.nodes for p in self.levels[0])


def tokens_of(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Word ids with an end token after each text, and the bounds by text."""
    return np.insert(words.ids, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


class Trie:
    """A model's levels, opened for search.

    The nodes of the first level are words, sorted by hash. A node of a later
    level is a word after a context, itself a node of the level before. The
    contexts' first successors are a monotone list of pointers. Successors are
    stored relative to their context, each context's range continuing after the
    last value of the one before, so that a level is one monotone list too.
    """

    def __init__(self, model: Model):
        self.model = model
        self.files = [[open_arrays(p.path) for p in level] for level in model.levels]
        self.first = [np.concatenate([[0], np.cumsum([p.nodes for p in level])]) for level in model.levels]
        self.words = [Monotone.of(f, "hashes") for f in self.files[0]]
        self.pointers = [[Monotone.of(f, "pointers") for f in level] for level in self.files[1:]]
        self.successors = [[Monotone.of(f, "successors") for f in level] for level in self.files[1:]]

    def look_up(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word (-1: unknown) and its count."""
        unique, which = np.unique(ids, return_inverse=True)
        number, count = np.full(len(unique), -1), np.zeros(len(unique), np.int64)
        part = _part_of_hash(unique, self.model.file_bits)
        have = {p.part: i for i, p in enumerate(self.model.levels[0])}
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else []
        for a, b in zip(starts, [*starts[1:], len(part)]):
            if part[a] in have:
                i, here = have[part[a]], slice(a, b)
                place, known = self.words[i].successor(unique[here])
                number[here][known] = place[known] + self.first[0][i]
                count[here][known] = self.files[0][i]["counts"][place[known]]
        return number[which], count[which]

    def step(self, level: int, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Looks for words after contexts (nodes of the level before; -1: none).

        Gives the node (-1: never seen), the word's share after the context, and
        the weight that remains for shorter contexts.
        """
        parts, asked = len(self.model.levels[level]), np.flatnonzero(contexts >= 0)
        total = int(self.first[level - 1][-1])
        # Every pair is sought once, in the order of the files, so that searches stay near each other.
        pairs, which = np.unique(_pair(contexts[asked], words[asked] + 1, self.model.words + 1, total), return_inverse=True)
        context, word = (pairs // np.uint64(self.model.words + 1)).astype(np.int64), (pairs % np.uint64(self.model.words + 1)).astype(np.int64) - 1
        node, share, rest = np.full(len(pairs), -1), np.zeros(len(pairs)), np.ones(len(pairs))
        edges = np.searchsorted(context, [_first_context(k, total, parts) for k in range(parts + 1)])
        for k in np.flatnonzero(np.diff(edges)):
            if not self.model.levels[level][k].nodes:
                continue
            file, pointers, successors = self.files[level][k], self.pointers[level - 1][k], self.successors[level - 1][k]
            own, mine = context[edges[k] : edges[k + 1]] - _first_context(k, total, parts), np.arange(edges[k], edges[k + 1])
            left = file["rest"][own]
            rest[mine] = _POWERS[left]
            known = (left > 0) & (word[mine] >= 0)  # the other contexts have no successors
            mine, own = mine[known], own[known]
            if not len(own):
                continue
            new = np.append(True, own[1:] != own[:-1])
            start, stop = pointers[own[new]].astype(np.int64), pointers[own[new] + 1].astype(np.int64)
            base = np.where(start > 0, successors[np.maximum(start - 1, 0)] + np.uint64(1), np.uint64(0))
            each = np.cumsum(new) - 1
            place, equal = successors.successor(base[each] + word[mine].astype(np.uint64))
            seen = equal & (place < stop[each])
            node[mine[seen]] = place[seen] + self.first[level][k]
            share[mine[seen]] = _POWERS[file["share"][place[seen]]]
        found = np.full(len(words), -1), np.zeros(len(words)), np.ones(len(words))
        for result, values in zip(found, (node, share, rest)):
            result[asked] = values[which]
        return found

    def walk(self, words: np.ndarray, bounds: np.ndarray, upto: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level after the first, what ``step`` says of every word of the texts."""
        nodes, first = words, np.zeros(len(words), bool)
        first[bounds[:-1]] = True
        for level in range(1, upto):
            nodes, share, rest = self.step(level, _before(nodes, first), words)
            yield nodes, share, rest


# The probability of each code.
_POWERS = 10.0 ** (np.arange(1 << 16) / -STEPS)


def _pair(contexts: np.ndarray, words: np.ndarray, sizes: int, total: int) -> np.ndarray:
    """A context and a word below ``sizes`` as one number, which sorts like both."""
    if total * sizes >= 1 << 64:
        raise OverflowError(f"{total} contexts of {sizes} words do not fit 64 bits: train on a part of the corpus")
    return contexts.astype(np.uint64) * np.uint64(sizes) + words.astype(np.uint64)


def _before(nodes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The node of the place before, within the same text."""
    return np.where(first, -1, np.append(-1, nodes[:-1]))


def _part_of_hash(ids: np.ndarray, bits: int) -> np.ndarray:
    return (ids >> np.uint64(64 - bits)).astype(np.int64)


def _part_of_context(nodes: np.ndarray, total: int, parts: int) -> np.ndarray:
    return nodes * parts // max(int(total), 1)


def _first_context(part: int, total: int, parts: int) -> int:
    return -(-part * int(total) // parts)


def _packed(level: int, part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and their counts as one compressed row for each part."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    parts, starts = np.unique(part, return_index=True)
    slices = list(zip(starts, np.append(starts[1:], len(part))))
    gaps = [np.diff(keys[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in slices]
    return pa.RecordBatch.from_arrays([
        pa.array(parts, pa.int32()), pa.array([squeeze(g) for g in gaps], pa.binary()),
        pa.array([squeeze(counts[a:b].astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()) for a, b in slices], pa.binary()),
    ], names=["part", "keys", "counts"])


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys once, in order, with the sum of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(texts: DataFrame, level: int, keys_of, part_of) -> DataFrame:
    """Counts keys over all texts: each task adds up its own, in compressed blocks by part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, held = [], 0
        for batch in batches:
            for _, words in W.in_chunks(batch.column(0), W.VISIBLE, CHUNK_BYTES):
                keys, counts = np.unique(keys_of(*tokens_of(words)), return_counts=True)
                kept.append((keys, counts))
                held += len(keys)
                if held > HELD_COUNTS:
                    keys, counts = _added(*map(np.concatenate, zip(*kept)))
                    kept, held = [], 0
                    yield _packed(level, part_of(keys), keys, counts)
        if held:
            keys, counts = _added(*map(np.concatenate, zip(*kept)))
            yield _packed(level, part_of(keys), keys, counts)

    return texts.mapInArrow(count, "part int, keys binary, counts binary")


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a part with their total counts."""
    expand = zstandard.ZstdDecompressor().decompress
    columns = lambda raw: np.ascontiguousarray(np.frombuffer(expand(raw.as_buffer()), np.uint8).reshape(8, -1).T)
    keys = [np.cumsum(columns(raw).view(np.uint64).ravel(), dtype=np.uint64) for raw in table["keys"]]
    counts = [columns(raw).view(np.int64).ravel() for raw in table["counts"]]
    return _added(np.concatenate(keys), np.concatenate(counts))


_PART = "level int, part int, path string, nodes long, total long"


def _part_row(part: Part) -> pa.Table:
    return pa.table({k: pa.array([v], t) for (k, v), t in zip(part._asdict().items(), (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))})


def train(documents: DataFrame, text: str = "text", order: int = 3, least: int = 1, weight: float = 0.0) -> Model:
    """Learns the words and n-grams of up to ``order`` words from whole texts.

    Words are what stands between white space, with A-Z in lower case; each text
    ends with a token of its own, and null is an empty text. Longer n-grams need
    ``least`` occurrences. A word's share after a context is its count, less
    ``DISCOUNT``, over the context's count plus ``weight``. What the shares leave,
    rarer successors included, goes to the probability after the shorter context.
    At the first level, half a count is added to every word and to an unknown one.

    Counting is a pass over the texts for each level. Tasks add up their own
    counts before the shuffle; each file is written by one task from a bounded
    part of the keys, so more text makes more files, not larger ones. The files
    lie in the cluster's shared folder, and the driver holds their names only.
    """
    folder = new_output_dir(documents.sparkSession, "language-model")
    texts = documents.select(documents[text].alias("text"))

    def write_words(key: tuple, table: pa.Table) -> pa.Table:
        hashes, counts = _unpacked(table)
        path = f"{folder}/1-{key[0].as_py()}-{uuid4().hex}"
        write_arrays(path, Monotone.encode(hashes).arrays("hashes") | {"counts": counts})
        return _part_row(Part(0, key[0].as_py(), path, len(hashes), int(counts.sum())))

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(WORD_PARTS, size // TEXT_PER_PART).bit_length() - 1
    counted = _count(texts, 0, lambda ids, bounds: ids, lambda ids: _part_of_hash(ids, bits))
    first = sorted(Part(*r) for r in counted.groupBy("part").applyInArrow(write_words, _PART).collect())
    model = Model([first], sum(p.total for p in first), weight, bits)
    parts = 1 + model.tokens // TOKENS_PER_PART
    for level in range(1, order):
        model = _grown(texts, model, level, parts, least, folder)
    return model


def _grown(texts: DataFrame, model: Model, level: int, parts: int, least: int, folder: str) -> Model:
    """The model with one more level."""
    words, contexts = max(model.words, 1), sum(p.nodes for p in model.levels[-1])
    weight = model.weight

    def keys_of(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        trie = opened(model)
        numbers, _ = trie.look_up(ids)
        nodes, first = numbers, np.zeros(len(ids), bool)
        first[bounds[:-1]] = True
        for nodes, _, _ in trie.walk(numbers, bounds, level):
            pass
        before = _before(nodes, first)
        there = before >= 0
        return _pair(before[there], numbers[there], words, contexts)

    def write_level(key: tuple, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        keys, counts = _unpacked(table)
        start, stop = _first_context(part, contexts, parts), _first_context(part + 1, contexts, parts)
        everything = np.bincount((keys // np.uint64(words)).astype(np.int64) - start, counts, stop - start) + weight
        keys, counts = keys[counts >= least], counts[counts >= least]
        context, word = (keys // np.uint64(words)).astype(np.int64) - start, keys % np.uint64(words)
        pointers = np.searchsorted(context, np.arange(stop - start + 1))
        share = (counts - DISCOUNT) / everything[context]
        rest = 1 - np.bincount(context, share, stop - start)
        last = pointers[1:][np.diff(pointers) > 0] - 1  # each context's last successor
        bases = np.concatenate([[0], np.cumsum(word[last] + np.uint64(1), dtype=np.uint64)]).astype(np.uint64)
        successors = word + bases[np.searchsorted(last, np.arange(len(word)))]
        code = lambda p: np.minimum(np.rint(-np.log10(p) * STEPS), 65535).astype(np.uint16)
        # A context with successors leaves less than all weight, even after rounding.
        rest = np.where(np.diff(pointers) > 0, np.maximum(code(rest), 1), 0).astype(np.uint16)
        path = f"{folder}/{level + 1}-{part}-{uuid4().hex}"
        write_arrays(path, Monotone.encode(pointers).arrays("pointers") | Monotone.encode(successors).arrays("successors")
                     | {"share": code(share), "rest": rest})
        return _part_row(Part(level, part, path, len(keys), int(counts.sum())))

    part_of = lambda keys: _part_of_context((keys // np.uint64(words)).astype(np.int64), contexts, parts)
    found = {r["part"]: Part(*r) for r in _count(texts, level, keys_of, part_of).groupBy("part").applyInArrow(write_level, _PART).collect()}
    if len(found) < parts:  # parts without any n-gram
        path = f"{folder}/{level + 1}-none"
        write_arrays(path, Monotone.encode(np.zeros(0, np.uint64)).arrays("pointers") | Monotone.encode(np.zeros(0, np.uint64)).arrays("successors"))
        found |= {k: Part(level, k, path, 0, 0) for k in range(parts) if k not in found}
    return model._replace(levels=[*model.levels, [found[k] for k in range(parts)]])


_opened: dict = {}


def opened(model: Model) -> Trie:
    """This worker's view of a model; it outlives a task."""
    name = (len(model.levels), model.levels[-1][-1].path if model.levels[-1] else "")
    if name not in _opened:
        _opened.clear()
        _opened[name] = Trie(model)
    return _opened[name]


def score_texts(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds to each row the log10 probability of its whole text.

    Columns added: ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``base_score`` (by word counts alone) and ``score`` (by the whole
    model). A null or empty text is scored as the end token alone. Columns of
    these names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    added = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    own = [f for f in documents.schema.fields if f.name not in added]
    place = [f.name for f in own].index(text)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own), *(f"{k} {v}" for k, v in added.items())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        trie = opened(model)
        for batch in batches:
            results = []
            for _, words in W.in_chunks(batch.column(place), W.VISIBLE, CHUNK_BYTES):
                ids, bounds = tokens_of(words)
                numbers, counts = trie.look_up(ids)
                base = chance = (counts + 0.5) / (model.tokens + 0.5 * (model.words + 1))
                for _, share, rest in trie.walk(numbers, bounds, len(model.levels)):
                    chance = share + rest * chance
                add = lambda x: np.add.reduceat(x, bounds[:-1])
                results.append((np.diff(bounds), add((counts > 0).astype(np.int64)), add(np.log10(base)), add(np.log10(chance))))
            columns = [pa.array(np.concatenate(c)) for c in zip(*results)] or [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    return documents.select(*[documents[f"`{f.name}`"] for f in own]).mapInArrow(score, schema)
