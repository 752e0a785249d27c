"""Near-duplicate documents by dart signatures, banded joins and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.functions.runs import whole_groups
from velora.llm import words as W
from velora.llm.components import connected_components
from velora.llm.tables import digest, stored

COORDINATES = 256
BANDS, ROWS = 36, 7
# Four standard deviations of the estimate from COORDINATES at a similarity of 0.8.
MARGIN = 0.1
# Nodes of one band, and elements of one family, that are compared in one go.
BLOCK_NODES = 1024
BLOCK_ELEMENTS = 1 << 18
# A short text counts as this many elements more, which bounds a block's nodes too.
LEAST_ELEMENTS = 256
# Text that a task sketches in one go; its darts take about a hundred times as much memory.
SKETCH_BYTES = 1 << 20


def dart_signatures(elements: np.ndarray, bounds: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """A weighted signature for each set of ``elements`` between neighbouring ``bounds``.

    An element that occurs w times has a region of width w. Each unit of width
    is hit by darts whose heights are the arrivals of a Poisson process drawn
    from the element's hash, and every dart is hashed to a coordinate. The
    lowest dart of each coordinate is its value. Two sets agree in a coordinate
    with the probability of their weighted Jaccard similarity. Darts are thrown
    up to a height that fills nearly all sets at once; a set with a gap gets
    twice the height. Every set must have an element.
    """
    sets = len(bounds) - 1
    sizes = np.diff(bounds)
    units = unit_regions(elements, bounds)
    signature = np.zeros((sets, coordinates), np.uint64)
    todo, height = np.arange(sets), coordinates * (np.log(coordinates) + 3) / np.maximum(sizes, 1)
    while len(todo):
        mine = units if len(todo) == sets else units[np.repeat(np.isin(np.arange(sets), todo), sizes)]
        row, top = np.repeat(np.arange(len(todo)), sizes[todo]), height[todo]
        lowest = np.full(len(todo) * coordinates, np.inf)
        slots, heights, darts = [], [], []
        at, throw = np.zeros(len(mine)), 0
        while len(mine):
            throw += 1
            dart = W.mix(mine + np.uint64(throw * 0x9E3779B97F4A7C15 % (1 << 64)))
            at = at - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
            hit = at < top[row]
            mine, row, at, dart = mine[hit], row[hit], at[hit], W.mix(dart[hit])
            slots.append(row * coordinates + (dart % np.uint64(coordinates)).astype(np.int64))
            heights.append(at)
            darts.append(dart)
        slots, heights, darts = map(np.concatenate, (slots, heights, darts))
        np.minimum.at(lowest, slots, heights)
        first = heights == lowest[slots]
        values = np.zeros(len(lowest), np.uint64)
        values[slots[first]] = darts[first]
        signature[todo] = values.reshape(-1, coordinates)
        todo = todo[np.isinf(lowest).reshape(-1, coordinates).any(axis=1)]
        height[todo] *= 2
    return signature


def unit_regions(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """An id for each unit of weight: the n-th occurrence of an element differs from its others."""
    return W.mix(elements + _occurrence(elements, bounds) * np.uint64(0xA0761D6478BD642F))


def _occurrence(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each element, how many equal ones stand before it in its set."""
    own = elements ^ W.mix(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
    ordered = np.sort(own)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    result = np.zeros(len(elements), np.uint64)
    if len(repeated):
        # A table of leading bits rules out nearly all elements before the exact search.
        table = np.zeros(1 << 20, bool)
        table[repeated >> np.uint64(44)] = True
        maybe = np.flatnonzero(table[own >> np.uint64(44)])
        maybe = maybe[repeated[np.minimum(np.searchsorted(repeated, own[maybe]), len(repeated) - 1)] == own[maybe]]
        order = maybe[np.argsort(own[maybe], kind="stable")]
        new = np.flatnonzero(np.append(True, own[order][1:] != own[order][:-1]))
        result[order] = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    return result


def _elements(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of ``width`` words of each text, in chunks: first row, ids and bounds.

    A text without words has one element, the hash of its bytes, so that equal
    ones are copies. Null counts as empty.
    """
    for row, words in W.in_chunks(texts, W.ALPHANUMERIC, SKETCH_BYTES):
        elements, bounds = W.shingles(words, width)
        if (empty := np.flatnonzero(np.diff(bounds) == 0)).size:
            raw = [b"\1" + (t or "").encode() for t in texts.take(pa.array(row + empty)).to_pylist()]
            whole = [W.split(np.frombuffer(r, np.uint8), np.array([0, len(r)]), _BYTES).ids[0] for r in raw]
            elements = np.insert(elements, bounds[empty], np.array(whole, np.uint64))
            bounds = bounds + np.searchsorted(empty, np.arange(len(bounds)))
        yield row, elements, bounds


_BYTES = W.letters([], fold_case=False)


def sketch_documents(documents: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """A row per document: ``key``, ``text_id``, ``sign`` (128 bits of the signature), ``marks`` (a byte per coordinate) and ``bands``."""
    rows = documents.select(documents[key].alias("key"), digest(documents[text]).alias("text_id"), documents[text].alias("text"))
    kind, pair = (rows.schema[c].dataType.simpleString() for c in ("key", "text_id"))
    powers = np.cumprod(np.full(COORDINATES, 0xD1342543DE82EF95, np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, elements, bounds in _elements(batch.column(2), width):
                signature = dart_signatures(elements, bounds)
                signs = [pa.array(W.mix((s * powers).sum(axis=1, dtype=np.uint64)).view(np.int64)) for s in (signature, W.mix(signature))]
                band = signature[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
                bands = W.mix((band * powers[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                marks = (signature >> np.uint64(56)).astype(np.uint8)  # the low bits chose the coordinate
                n = len(signature)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n), batch.column(1).slice(row, n), pa.StructArray.from_arrays(signs, ["first", "second"]), pa.array([m.tobytes() for m in marks], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel())),
                ], names=["key", "text_id", "sign", "marks", "bands"])

    return rows.mapInArrow(sketch, f"key {kind}, text_id {pair}, sign {pair}, marks binary, bands array<long>")


def _alike(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The similarity that marks suggest; unequal darts share a mark in one case of 256."""
    return ((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256)


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the similarity that the marks of two nodes suggest."""
    for batch in batches:
        if len(batch):
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COORDINATES) for c in ("left", "right"))
            yield pa.RecordBatch.from_arrays([*batch.select(["a", "b"]).columns, pa.array(_alike(left, right))], names=["a", "b", "similarity"])


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the weighted Jaccard similarity of two nodes from all their elements."""
    for batch in batches:
        same = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            left, right = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            same.append(shared / (len(left) + len(right) - shared))
        yield pa.RecordBatch.from_arrays([*batch.select(["a", "b"]).columns, pa.array(same, pa.float64())], names=["a", "b", "similarity"])


def _in_cells(rows: DataFrame, unit: str, budget: int) -> DataFrame:
    """Deals the rows of each ``unit`` into cells, so that any two of different ``group`` share one.

    Rows are dealt into blocks of about ``budget`` in total ``weight``, and a cell holds two
    blocks, ``low`` and ``high``; ``own`` is the row's. Rows of a unit's heaviest group need not meet
    each other, so they are copied only to cells with blocks of the rest.
    """
    weights = rows.groupBy(unit, "group").agg(F.sum("weight").alias("weight"))
    parts = weights.groupBy(unit).agg(F.max(F.struct("weight", "group")).alias("main"), F.sum("weight").alias("all"), F.count("*").alias("groups")).where("groups > 1")
    blocks = parts.select(unit, F.col("main.group").alias("main"), F.ceil(F.col("main.weight") / budget).alias("mains"), F.ceil((F.col("all") - F.col("main.weight")) / budget).alias("others"))
    dealt = rows.join(blocks, unit).withColumn("own", F.expr("if(group = main, pmod(xxhash64(node), mains), mains + pmod(xxhash64(node), others))"))
    met = dealt.withColumn("met", F.explode(F.expr("sequence(if(group = main, mains, 0L), mains + others - 1)")))
    return met.select(unit, F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "node", "group")


def _joined_in_cells(cells: DataFrame, unit: str, matches_of) -> DataFrame:
    """Finds the groups that have a match, cell by cell, and gives as few pairs (``a``, ``b``) as join them.

    ``matches_of(table)`` gets a cell's rows and returns a function that says which rows of a range match a given one.
    """
    names = [unit, "low", "high"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, names):
            found = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                cell = table.slice(a, b - a)
                group, own = cell["group"].to_numpy(), cell["own"].to_numpy()
                together, matches = group.copy(), None
                alone = cell["low"][0] == cell["high"][0]
                # Rows are sorted by block: those of the higher one look for matches in the lower one.
                middle = 0 if alone else int(np.searchsorted(own, own[-1]))
                for i in range(max(middle, 1), len(cell)):
                    stop = i if alone else middle
                    if (together[:stop] == together[i]).all():
                        continue
                    matches = matches or matches_of(cell)
                    here = matches(i, stop)
                    for j in here[np.unique(together[here], return_index=True)[1]]:
                        if together[j] != together[i]:
                            found.append((group[i], group[j]))
                            together[together == together[j]] = together[i]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    ordered = cells.repartition(*names).sortWithinPartitions(*names, "own")
    return ordered.mapInArrow(join, "a long, b long")


def _by_marks(least: float):
    """Rows whose marks suggest a similarity of at least ``least``."""

    def matches_of(cell: pa.Table):
        marks = np.frombuffer(b"".join(cell["marks"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        return lambda i, stop: np.flatnonzero(_alike(marks[:stop], marks[i]) >= least)

    return matches_of


def _by_elements(similarity: float):
    """Rows whose weighted Jaccard similarity, from all their elements, is at least ``similarity``."""

    def matches_of(cell: pa.Table):
        whole = [np.frombuffer(e.as_buffer(), np.uint64) for e in cell["elements"]]
        sizes = np.fromiter(map(len, whole), np.int64, len(whole))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        different, place = np.unique(np.concatenate(whole), return_inverse=True)
        asked = np.zeros(len(different), np.int32)

        def matches(i: int, stop: int) -> np.ndarray:
            mine = place[ends[i] : ends[i + 1]]
            asked[mine] = 1
            shared = np.add.reduceat(asked[place[: ends[stop]]], ends[:stop])
            asked[mine] = 0
            return np.flatnonzero(shared / (sizes[:stop] + sizes[i] - shared) >= similarity)

        return matches

    return matches_of


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, width: int = 5) -> DataFrame:
    """Groups documents whose runs of ``width`` words are similar, directly or through others.

    Returns a row per document: ``key``, ``class_id`` (the smallest key of its
    group) and ``members``, the group's size. A document like no other is a
    group of its own.

    Documents with equal signatures are one node from the start, so thousands of
    copies weigh as much as one. Nodes that share a band of their signatures are
    candidates. Each is compared with one node of the band, the one that meets
    most others, and similar ones are grouped. Nodes that may be similar by their
    signatures, directly or through others, are a family. Within a family, nodes of
    different groups are then compared in full, in blocks of bounded size. A block
    hands on fewer links than it has nodes, however many of its nodes are alike.

    Null and empty texts are copies of each other. Texts with fewer words than
    ``width`` are compared as a whole. Rows with equal or null keys take part like
    others; a group whose keys are all null has a null ``class_id``.
    """
    sketches = stored(sketch_documents(documents, key, text, width), "sketches")
    rows = documents.select(digest(documents[text]).alias("text_id"), documents[text].alias("text"))
    signs = sketches.groupBy("sign").agg(F.min("key").alias("first"), F.count("*").alias("copies"), F.min(F.struct("text_id", "marks", "bands")).alias("one"))
    nodes = stored(signs.select(F.monotonically_increasing_id().alias("node"), "sign", "first", "copies", "one.*"), "nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(banded.join(sizes, "band"), "shared-bands")
    # The node that meets most others speaks for a band: near it lies most of a large group.
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    heads = shared.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("head")).select("band", F.col("head.node").alias("head"))
    pairs = shared.join(heads, "band").where("node <> head").select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()
    sides = pairs.join(nodes.select(F.col("node").alias("a"), F.col("marks").alias("left")), "a").join(nodes.select(F.col("node").alias("b"), F.col("marks").alias("right")), "b")
    least = similarity - MARGIN
    judged = stored(sides.select("a", "b", "left", "right").mapInArrow(_estimate, _PAIRS).where(F.col("similarity") >= least), "candidates")
    links = _links(judged, nodes, rows, similarity, width)
    groups = connected_components(links)

    # Bands whose nodes are in different families so far may join them.
    families = connected_components(judged)
    known = shared.join(families, "node", "left").select("band", "node", F.coalesce("component", "node").alias("group"), F.lit(1).alias("weight"))
    cells = _in_cells(known, "band", BLOCK_NODES).join(nodes.select("node", "marks"), "node")
    more = stored(_joined_in_cells(cells, "band", _by_marks(least)), "more-candidates")
    if not more.isEmpty():
        families = connected_components(judged.select("a", "b").unionByName(more))

    placed = families.withColumnRenamed("component", "family").join(groups, "node", "left").select("node", "family", F.coalesce("component", "node").alias("group"))
    apart = placed.join(placed.groupBy("family").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("family"), "family")
    whole = stored(apart.join(_whole(apart, nodes, rows, width), "node"), "families")
    weighed = whole.select("family", "node", "group", (F.octet_length("elements") / 8 + LEAST_ELEMENTS).cast("long").alias("weight"))
    cells = _in_cells(weighed, "family", BLOCK_ELEMENTS).join(whole.select("node", "elements"), "node")
    found = stored(_joined_in_cells(cells, "family", _by_elements(similarity)), "more-links")
    if not found.isEmpty():
        groups = connected_components(links.unionByName(found))

    named = nodes.join(groups, "node", "left").select("sign", "first", "copies", F.coalesce("component", "node").alias("component"))
    classes = named.groupBy("component").agg(F.min("first").alias("class_id"), F.sum("copies").alias("members"))
    return sketches.select(F.col("key").alias(key), "sign").join(named.join(classes, "component").select("sign", "class_id", "members"), "sign").select(key, "class_id", "members")


_PAIRS = "a long, b long, similarity double"


def _whole(asked: DataFrame, nodes: DataFrame, rows: DataFrame, width: int) -> DataFrame:
    """``node`` and ``elements``, all units of its text, for the nodes in ``asked``."""
    wanted = asked.select("node").distinct().join(nodes.select("node", "text_id"), "node")

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes = batch.column(0).to_pylist()
            for row, ids, bounds in _elements(batch.column(1), width):
                units = unit_regions(ids, bounds)
                new = [i for i, node in enumerate(nodes[row : row + len(bounds) - 1]) if node not in seen and not seen.add(node)]
                whole = [units[bounds[i] : bounds[i + 1]].tobytes() for i in new]
                yield pa.RecordBatch.from_arrays([pa.array([nodes[row + i] for i in new], pa.int64()), pa.array(whole, pa.binary())], names=["node", "elements"])

    read = rows.join(wanted, "text_id").select("node", "text").mapInArrow(elements, "node long, elements binary")
    return read.groupBy("node").agg(F.min("elements").alias("elements"))


def _links(judged: DataFrame, nodes: DataFrame, rows: DataFrame, similarity: float, width: int) -> DataFrame:
    """Of pairs with an estimated similarity, those that are similar.

    The estimate settles the clear cases. For pairs within ``MARGIN`` of the threshold
    the texts are read again and compared in full.
    """
    close = judged.where(F.col("similarity") < similarity + MARGIN).select("a", "b")
    sure = judged.where(F.col("similarity") >= similarity + MARGIN).select("a", "b")
    if close.isEmpty():
        return sure
    full = stored(_whole(close.select(F.col("a").alias("node")).unionByName(close.select(F.col("b").alias("node"))), nodes, rows, width), "elements")
    both = close.join(full.toDF("a", "left"), "a").join(full.toDF("b", "right"), "b").select("a", "b", "left", "right")
    checked = both.mapInArrow(_exact, _PAIRS).where(F.col("similarity") >= similarity)
    return stored(sure.unionByName(checked.select("a", "b")), "links")
