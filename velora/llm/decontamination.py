"""A positional inverted index over documents, and phrase search in it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from velora.llm import words as W
from velora.llm.tables import stored

SEGMENT_BYTES = 1 << 22
PHRASE_WORDS_PER_PASS = 4_000_000
_CANDIDATES = 1 << 21


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the positional inverted index of all words of ``documents``, and returns it as a table.

    Each row is the index of a segment, a few megabytes of whole documents:
    the ``segment``'s number, their ``keys``, where each begins (``bounds``), the sorted ids of the segment's
    words (``terms``), and the places of each word (``places``, from ``starts``).
    Segments are built where the documents are read, without a shuffle.
    """
    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, words in W.in_chunks(batch.column(1), W.ALPHANUMERIC, SEGMENT_BYTES):
                order = np.argsort(words.ids, kind="stable").astype(np.int32)
                terms, starts = np.unique(words.ids[order], return_index=True)
                n = len(words.bounds) - 1
                keys = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column(0).slice(row, n))
                parts = [words.bounds.astype(np.int32), terms, starts.astype(np.int32), order]
                yield pa.RecordBatch.from_arrays([pa.array([segment]), keys, *[pa.array([p.tobytes()], pa.binary()) for p in parts]], names=["segment", "keys", "bounds", "terms", "starts", "places"])
                segment += 1

    schema = f"segment long, keys array<{kind}>, bounds binary, terms binary, starts binary, places binary"
    return stored(rows.mapInArrow(build, schema), "positional-index")


class Phrases:
    """Windows of the items' words: every run of ``width`` words, or all words of a shorter item."""

    def __init__(self, texts: list[str | None], width: int):
        rows, terms, sizes = [], [], []
        for row, words in W.in_chunks(pa.array(texts, pa.string()), W.ALPHANUMERIC):
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                size = min(width, b - a)
                for start in range(a, b - size + 1 if size else a):
                    rows.append(row + i)
                    sizes.append(size)
                    terms.append(np.pad(words.ids[start : start + size], (0, width - size)))
        self.rows, self.sizes = np.array(rows, np.int64), np.array(sizes, np.int64)
        self.terms = np.array(terms, np.uint64).reshape(-1, width)


def find_in_segment(phrases: Phrases, bounds: np.ndarray, terms: np.ndarray, starts: np.ndarray, places: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yields (window, first place, last place) of each match, window by window in groups.

    The places of a window's rarest word propose where it could stand. Its other
    words, rarest first, must each have a place at most ``slop`` from where the
    proposal puts it.
    """
    if not len(terms) or not len(phrases.rows):
        return
    width = phrases.terms.shape[1]
    term = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    used = np.arange(width) < phrases.sizes[:, None]
    there = np.flatnonzero(((terms[term] == phrases.terms) | ~used).all(axis=1))
    if not len(there):
        return
    counts = np.diff(np.append(starts, len(places)))
    term, used = term[there], used[there]
    rarity = np.where(used, counts[term], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    anchors = term[np.arange(len(there)), order[:, 0]]
    gap = len(places) + 2 * slop + 1  # keeps the places of neighbouring words apart
    lists = np.repeat(np.arange(len(terms)), counts) * gap + places
    group = np.cumsum(counts[anchors]) // _CANDIDATES
    for g in np.unique(group):
        mine = np.flatnonzero(group == g)
        many = counts[anchors[mine]]
        window = np.repeat(mine, many)
        at = places[np.repeat(starts[anchors[mine]] - np.cumsum(many) + many, many) + np.arange(many.sum())].astype(np.int64)
        begin, low, high = at - order[window, 0], at, at
        for k in range(1, width):
            more = phrases.sizes[there[window]] > k
            if not more.any():
                break
            word = order[window, k]
            wanted = term[window, word] * gap + begin + word
            near = np.minimum(np.searchsorted(lists, wanted - slop), len(lists) - 1)
            fits = ~more | (np.abs(lists[near] - wanted) <= slop)
            place = np.where(more, lists[near] - term[window, word] * gap, low)
            window, begin = window[fits], begin[fits]
            low, high = np.minimum(low, place)[fits], np.maximum(high, place)[fits]
        document = np.searchsorted(bounds, low, "right")
        whole = document == np.searchsorted(bounds, high, "right")
        if slop == 0:
            whole &= high - low + 1 == phrases.sizes[there[window]]
        yield there[window[whole]], low[whole], high[whole]


def find_phrases(index: DataFrame, items: DataFrame, item_key: str = "item_id", item_text: str = "text", width: int = 13, slop: int = 0) -> DataFrame:
    """Finds where documents of ``index`` hold windows of the items' texts.

    A window is ``width`` consecutive words of an item, or all words of a
    shorter one. With ``slop`` 0 a match is the exact phrase; otherwise each word
    may stand up to ``slop`` places from where the phrase has it (a proximity
    match). Returns a row per document and matching item: ``segment`` and ``row``
    name the document, then ``key``, ``n_words``, ``item`` and ``spans``, the
    matched stretches of word places, joined where they touch. Every document
    also has one row without an item, so that documents without matches appear.

    The items are the query set. They are read in blocks of
    ``PHRASE_WORDS_PER_PASS`` words at most (or a single item); each block is
    sent to all segments.
    """
    spark = index.sparkSession
    found = None
    kind = index.schema["keys"].dataType.elementType.simpleString()
    item_kind = items.select(item_key).schema[0].dataType.simpleString()
    schema = f"segment long, row int, key {kind}, n_words long, item {item_kind}, spans array<struct<start: int, stop: int>>"
    names = ["segment", "row", "key", "n_words", "item", "spans"]
    batch_item = to_arrow_type(items.schema[item_key].dataType)

    def search(block, first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, texts = block.value
            phrases = Phrases(texts, width)
            for batch in batches:
                for i in range(len(batch)):
                    segment = batch.column(0)[i].as_py()
                    documents = batch.column(1)[i].values
                    bounds, terms, starts, places = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in ((2, np.int32), (3, np.uint64), (4, np.int32), (5, np.int32)))
                    hits = [np.stack([np.searchsorted(bounds, low, "right") - 1, phrases.rows[w], low, high + 1]) for w, low, high in find_in_segment(phrases, bounds, terms, starts, places, slop)]
                    rows, items_, spans = merged(np.concatenate(hits, axis=1) if hits else np.empty((4, 0), np.int64), bounds)
                    sizes = np.diff(bounds)
                    listed = np.concatenate([np.arange(len(sizes)) if first else np.empty(0, np.int64), rows]).astype(np.int32)
                    blank = len(listed) - len(rows)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([segment] * len(listed), pa.int64()), pa.array(listed), documents.take(pa.array(listed)), pa.array(sizes[listed].astype(np.int64)),
                        pa.array([None] * blank + [keys[j] for j in items_], batch_item), pa.array([None] * blank + spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    ], names=names)
        return run

    for number, block in enumerate(_blocks(items.select(item_key, item_text))):
        part = index.mapInArrow(search(spark.sparkContext.broadcast(block), number == 0), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """The items in blocks; there is one block at least, which may be empty."""
    keys, texts, size, made = [], [], 0, False
    for key, text in items.toLocalIterator():
        if keys and size + len(text or "") > PHRASE_WORDS_PER_PASS:
            yield keys, texts
            keys, texts, size, made = [], [], 0, True
        keys.append(key)
        texts.append(text)
        size += len(text or "")
    if keys or not made:
        yield keys, texts


def merged(hits: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Joins matches (document, item, start, stop) that touch; gives documents, items and their stretches."""
    if not hits.shape[1]:
        return np.empty(0, np.int64), np.empty(0, np.int64), []
    hits = hits[:, np.lexsort((hits[2], hits[1], hits[0]))]
    rows, items, start, stop = hits
    new = np.append(True, (rows[1:] != rows[:-1]) | (items[1:] != items[:-1]))
    shift = np.cumsum(new) * (int(bounds[-1]) + 1)
    until = np.maximum.accumulate(stop + shift)
    cut = new | np.append(True, (start + shift)[1:] > until[:-1])
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(cut)) - 1
    begin = bounds[rows[first]]
    pairs = list(zip((start[first] - begin).tolist(), (until[last] - shift[last] - begin).tolist()))
    groups = np.flatnonzero(new[first])
    edges = [*groups.tolist(), len(first)]
    spans = [[{"start": a, "stop": b} for a, b in pairs[i:j]] for i, j in zip(edges[:-1], edges[1:])]
    return rows[first[groups]], items[first[groups]], spans


def contamination(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", width: int = 13, share: int = 20) -> DataFrame:
    """Judges every document by how many of its words lie inside the items' phrases.

    Returns a row per document: ``key``, ``n_words``, ``n_hit`` (words inside any
    matched window), ``items`` (keys of the items with matches, as sorted
    strings) and ``contaminated``: at least one word in ``share`` is hit. A null
    or empty text has no words and is clean. Repeated rows and keys are judged
    one by one. Without items every document is clean; without documents the
    result is empty. An item with a null key counts by its words, not by name.
    """
    found = find_phrases(build_index(documents, key, text), items, item_key, item_text, width)
    by_document = found.groupBy("segment", "row").agg(
        F.first("key").alias("key"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"), F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"),
    )
    # Stretches of different items can overlap: count each word once.
    ordered = F.array_sort("spans")
    step = lambda so_far, s: F.struct(
        (so_far["hit"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], so_far["until"]))).alias("hit"), F.greatest(so_far["until"], s["stop"]).alias("until")
    )
    hit = F.aggregate(ordered, F.struct(F.lit(0).alias("hit"), F.lit(0).alias("until")), step, lambda x: x["hit"].cast("long"))
    counted = by_document.withColumn("n_hit", hit)
    return counted.select(F.col("key").alias(key), "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))).alias("contaminated"))
