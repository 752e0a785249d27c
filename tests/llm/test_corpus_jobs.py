"""The derived columns of each corpus job, recomputed from tables made up for these tests."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from velora.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(1)
    words = ["river", "stone", "Cloud", "letter", "garden", "é", "window"]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    texts = {i: text(draw.randrange(80)) for i in range(240)} | {240: None, 241: ""}
    path = str(tmp_path_factory.mktemp("corpus"))
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    save("documents", [(i, t, f"s{i % 3}") for i, t in texts.items()], "doc_id long, text string, source string")
    save("labels", [(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    save("benchmark", [("q2", text(20)), ("q10", " ".join((texts[5] + " " + text(20)).split()[:14])), ("q1", texts[7])], "item_id string, text string")
    pages = [(i, f"http://{draw.choice(['a.net', 'example.net', 'b.org'])}/{draw.choice(['en/', 'fr/', ''])}", draw.choice(["x" * 1200, "short", None])) for i in range(60)]
    save("pages", pages, "page_id long, url string, html string")
    return path, texts, dict((p[0], p[1:]) for p in pages)


held_out = lambda i, folds: zlib.crc32(str(i).encode()) % folds == 1


def test_shards(spark, folder):
    rows = queries.balanced_shards(spark, folder[0]).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in folder[1].items()}
    assert all((r["law"], r["grown_shard"]) == ("rows", None) for r in rows)


def test_archives(spark, folder):
    rows = {r["page_id"]: r for r in queries.archived_pages(spark, folder[0]).collect()}
    kept = max(i for i, (_, html) in folder[2].items() if html and len(html) > 1000)
    for i, (_, html) in folder[2].items():
        payload = (html or "").encode()
        again = len(payload) >= 1000 and i != kept
        expected = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", kept if again else None)
        assert tuple(rows[i][c] for c in ("payload_bytes", "payload_digest", "record_type", "refers_to")) == expected


def test_scores_tell_held_out_rows(spark, folder):
    toxic = queries.toxicity_scores(spark, folder[0]).collect()
    assert {r["doc_id"]: r["held_out"] for r in toxic} == {i: held_out(i, 3) for i in folder[1]}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in toxic)

    model = queries.language_model_scores(spark, folder[0]).collect()
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("C", "c")) + [0] for i, t in folder[1].items()}
    seen = collections.Counter(w for i, t in tokens.items() if not held_out(i, 5) for w in t)
    assert {r["doc_id"]: (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in model} == {
        i: (held_out(i, 5), len(t), sum(seen[w] > 0 for w in t), seen.total()) for i, t in tokens.items()}


def test_url_verdicts(spark, folder):
    for r in queries.url_verdicts(spark, folder[0]).collect():
        host, path = re.fullmatch("http://([^/]*)(.*)", folder[2][r["page_id"]][0]).groups()
        rule = {"a.net": "net/", "example.net": "example.net/en/" if path == "/en/" else "net/", "b.org": "org/fr/" if path == "/fr/" else None}[host]
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, "block" if rule == "net/" else "allow")


def test_contamination(spark, folder):
    rows = {r["doc_id"]: r for r in queries.benchmark_contamination(spark, folder[0]).collect()}
    assert len(rows) == len(folder[1]) and rows[7]["contaminated"] and rows[7]["n_words"] == len(folder[1][7].split())
    assert rows[240]["n_items"] == 0 and rows[240]["items_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[7]["items_sha256"] in {hashlib.sha256(i).hexdigest() for i in (b"q1", b"q1,q10", b"q1,q2", b"q1,q10,q2")}


def test_packed_sequences(spark, folder):
    pieces = collections.defaultdict(list)
    for r in queries.packed_sequences(spark, folder[0]).collect():
        pieces[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"], r["ids_crc32"]))
    assert set(pieces) == set(folder[1]) and all(sum(p[1] for p in ps) == ps[0][2] for ps in pieces.values())
    assert pieces[240] == pieces[241] == [(0, 1, 1, zlib.crc32(np.array([1], "<u4").tobytes()))]


def test_groups_of_equal_texts(spark, folder):
    rows = {r["doc_id"]: r["class_id"] for r in queries.near_duplicate_groups(spark, folder[0]).collect()}
    assert set(rows) == set(folder[1]) and rows[240] == rows[241]
