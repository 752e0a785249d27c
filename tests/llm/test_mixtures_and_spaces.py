"""Mixing, whitening and clustering jobs against plain recomputations, on small tables made up for these tests."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from velora.llm import centroids, mixing, queries, whitening


def folder_with(spark, scratch_dir, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_slots_hold_sources_in_proportion(spark):
    blocks = [5, 0, 400, 100, 1]
    slots = mixing.schedule(spark, blocks).orderBy("slot").collect()
    ranks = collections.defaultdict(list)
    for r in slots:
        ranks[r["source_no"]].append(r["block"])
    assert {k: len(v) for k, v in ranks.items()} == {k: n for k, n in enumerate(blocks) if n}
    assert all(v == list(range(len(v))) for v in ranks.values())
    for stop in range(1, len(slots)):
        large = sum(r["source_no"] == 2 for r in slots[:stop])
        assert abs(large - stop * 400 / sum(blocks)) <= math.log2(len(slots)) + 1


def test_mix_takes_each_source_to_its_target(spark, scratch_dir):
    draw = random.Random(3)
    text = lambda n: draw.choice(["", " \t"]) + "\v".join(draw.choice(["a", "é b", "x."]) for _ in range(n))
    rows = [(i, text(draw.choice([0, 1, 7, 60])), draw.choice(["a", "b", "B", "é", None, "tiny"]), i) for i in range(600)]
    rows = [r if r[2] != "tiny" or r[0] < 50 else (*r[:2], "a", r[3]) for r in rows] + [(700, text(9000), "b", 0), (701, None, "b", 0), (702, "", "empty", 0)] + [(703, "one two", None, 0)] * 3
    folder = folder_with(spark, scratch_dir, "documents", rows, "doc_id long, text string, source string, block int")
    got = queries.mixed_documents(spark, folder).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)

    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    totals = collections.Counter()
    for r in rows:
        totals[r[2]] += sizes[r[0]]
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 1e9  # the level at which capped shares add up to the whole
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * totals[s], level * weights[s]) for s in order) < 1.5 * sum(totals.values()) else (low, level)
    taken = collections.Counter()
    for r in got:
        assert r["size"] == sizes[r["doc_id"]] and r["source_size"] == totals[r["source"]] and 0 <= r["taken"] <= 2 * r["size"]
        assert r["target"] == pytest.approx(min(2 * totals[r["source"]], low * weights[r["source"]]), abs=1e-6)
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 1 for r in got)
    again = queries.mixed_documents(spark, folder)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, got), key=str)

    documents = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = mixing.mix_sources(documents, weights, block_words=64).pieces.orderBy("slot", "at").collect()
    slots = collections.defaultdict(list)
    for p in pieces:
        slots[p["slot"]].append((p["at"], p["length"]))
    assert all([at for at, _ in s] == [sum(n for _, n in s[:i]) for i in range(len(s))] and sum(n for _, n in s) <= 64 for s in slots.values())
    assert mixing.mix_sources(documents.limit(0), weights).pieces.count() == 0
    assert mixing.words_taken(mixing.mix_sources(documents, {})).where("taken > 0").count() == 0


def odd_vectors(size):
    nan = float("nan")
    return [(None, [1.0] * size), (901, None), (902, [nan] * size), (903, [None] * size), (904, [1.0]), (905, []), (906, [float("inf")] * size), (907, [1e30] * size)]


def test_whitened_vectors_match_exact_moments(spark, scratch_dir):
    draw = np.random.default_rng(2)
    data = (draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) + 5).astype("f4")
    data[17] *= 3e5  # squares of this one pass 64 bits
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(3, data[3].tolist())] + odd_vectors(12)
    folder = folder_with(spark, scratch_dir, "embeddings", rows, "vec_id long, embedding array<float>")
    whole = [[math.floor(1024 * float(c)) + 100000 for c in v] for i, v in rows if v and len(v) == 12 and all(c is not None and abs(c) < 1e12 for c in v)]
    n, sums = len(whole), [sum(c) for c in zip(*whole)]
    centred = np.array([[n * c - s for c, s in zip(v, sums)] for v in whole], dtype=object)
    spread = ((centred.T @ centred) / n**3).astype(float)
    values, axes = np.linalg.eigh(spread)

    fitted = whitening.fit_whitening(whitening.usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", whitening.LARGEST))
    assert (fitted.n, fitted.sums) == (n, sums) and fitted.trace == pytest.approx(np.trace(spread), rel=1e-12)
    whitened, _ = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    exact = sorted((sum(int(c) ** 2 for c in v)) for v in centred)
    assert sorted(int(r["deviation"]) for r in whitened.collect()) == exact

    got = collections.defaultdict(dict)
    for r in queries.whitened_vectors(spark, folder).collect():
        got[r["component"]].setdefault(r["vec_id"], r)
        assert r["n"] == n and r["identity_error"] < 1e-4
    assert sorted(got) == list(range(1, 9)) and all(len(g) == 301 for g in got.values())
    for k, found in got.items():
        # The rows lie in the order of their ids, the repeated and the odd ones last.
        expected = (centred[:300].astype(float) / n) @ axes[:, -k] / math.sqrt(values[-k])
        actual = np.array([found[i]["whitened"] for i in range(300)])
        assert min(np.abs(actual - expected).max(), np.abs(actual + expected).max()) < 1e-6
        assert found[0]["explained"] == pytest.approx(values[-k] / np.trace(spread), rel=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])] * 4, [(1, None)]])
def test_vectors_without_spread_have_no_axes(spark, rows):
    whitened, fitted = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert len(fitted.variances) == 0 and all(r["whitened"] == [] and r["deviation"] == 0 for r in whitened.collect())


def plain_clusters(rows, clusters, rounds):
    """The same rounds, one vector at a time."""
    whole = [(i, [math.floor(64 * float(c)) for c in v]) for i, v in rows]
    digest = lambda i: hashlib.sha256(f"1:{'null' if i is None else i}".encode()).hexdigest()
    centres = [v for _, v in sorted(whole, key=lambda r: (digest(r[0]), r[1]))[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for turn in range(rounds + 1):
        near = [min((apart(v, c), k) for k, c in enumerate(centres)) for _, v in whole]
        if turn < rounds:
            own = [[v for (_, k), (_, v) in zip(near, whole) if k == j] for j in range(len(centres))]
            centres = [[sum(c) // len(o) for c in zip(*o)] if o else old for o, old in zip(own, centres)]
    return sorted((str(i), k, d) for (i, _), (d, k) in zip(whole, near)), centres


def test_clusters_match_plain_rounds(spark, scratch_dir):
    draw = np.random.default_rng(4)
    data = (draw.normal(size=(250, 64)) + 3 * draw.integers(0, 3, size=(250, 1))).astype("f4")
    good = [(i, v.tolist()) for i, v in enumerate(data)] + [(7, data[7].tolist())] * 20 + [(None, [1.0] * 64)]
    folder = folder_with(spark, scratch_dir, "embeddings", good + odd_vectors(64)[1:], "vec_id long, embedding array<float>")
    expected, centres = plain_clusters(good, 16, 3)
    got = queries.clustered_vectors(spark, folder).collect()
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in got) == expected
    inertia = collections.Counter()
    for _, k, d in expected:
        inertia[k] += d
    for r in got:
        assert (r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], sum(inertia.values()))
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()
    few = spark.createDataFrame(good[:3], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(few)[0].where("distance = 0").count() == 3
    assert centroids.cluster_vectors(few.limit(0))[0].count() == 0
