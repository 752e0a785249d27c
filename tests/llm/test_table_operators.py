"""Operators on pages, vectors and shards, on small tables made up for these tests."""

import collections
import hashlib
import io
import random
import re

import numpy as np
import pytest

from velora.llm import hamming_search, sharding, url_rules, warc


def test_every_shard_holds_the_mixture(spark):
    rows = [(i, f"s{i % 7 % 3}" if i % 11 else None, i % 5) for i in range(1003)] + [(5, "s0", 0)] * 3
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id int, source string, shard int").repartition(4), "source", 16)
    assert got.columns == ["doc_id", "source", "shard", "slot"]
    shards, sources = collections.defaultdict(list), collections.defaultdict(collections.Counter)
    for r in got.collect():
        shards[r["shard"]].append(r["slot"])
        sources[r["source"]][r["shard"]] += 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values()) and set(map(len, shards.values())) == {62, 63}
    assert all(max(c.values()) - min(c[k] for k in range(16)) <= 2 for c in sources.values())
    few = spark.createDataFrame(rows[:3], "doc_id int, source string, shard int")
    assert sorted(r["shard"] for r in sharding.assign_shards(few, "source", 16).collect()) == [0, 1, 2]
    assert sharding.assign_shards(few.limit(0), "source", 16).count() == 0


def test_longest_fitting_rule_wins(spark):
    rules = [url_rules.Rule("block", "net"), url_rules.Rule("allow", "a.net", "/en/"), url_rules.Rule("block", "org", "/x*.php")]
    cases = {
        "http://A.NET/en/1?q": ("a.net", "/en/1", "allow"), "http://b.a.net/de#/en/": ("b.a.net", "/de", "block"), "http://ba.net/en/": ("ba.net", "/en/", "block"),
        "http://net": ("net", "", "allow"), "x": ("", "", "allow"), None: ("", "", "allow"), "": ("", "", "allow"), "http://a.org/x/y.php": ("a.org", "/x/y.php", "block"),
        "http://a.org/y.php": ("a.org", "/y.php", "allow"), "//://q.net/a\nb": ("q.net", "/a\nb", "block"), "http://aXnet/": ("axnet", "/", "allow"),
    }
    pages = spark.createDataFrame([(u, "old", 1) for u in cases] * 2, "url string, rule string, best int")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    assert all((r["host"], r["path"], r["verdict"], r["best"]) == (*cases[r["url"]], 1) for r in got)


def test_rules_match_a_plain_search(spark):
    """Addresses and rules drawn from few words, against a check of every rule on every address."""
    draw = random.Random(3)
    host = lambda n: ".".join(draw.choice(["a", "b", "net", "org"]) for _ in range(n))
    path = lambda: "/" + "".join(draw.choice(["a/", "b/", "ab", ".c"]) for _ in range(draw.randrange(4)))
    rules = list({r.name: r for r in (url_rules.Rule(draw.choice(["allow", "block"]), host(draw.randint(1, 3)), path()) for _ in range(60))}.values())
    urls = [f"http://{host(draw.randint(1, 5))}{path()}{draw.choice(['', '?a/', '#b/'])}" for _ in range(800)]
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    for url in urls:
        where, _, rest = re.split("[?#]", url)[0].removeprefix("http://").partition("/")
        fits = [r for r in rules if f".{where}".endswith(f".{r.host}") and f"/{rest}".startswith(r.path)]
        best = min(fits, key=lambda r: (-len(r.name), r.name), default=None)
        assert got[url] == ((best.name, best.verdict) if best else (None, "allow"))


def test_archives_return_every_page(spark):
    long, longer = "é" * 600, "x" * 5000
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/\r\nWARC-Type: x", "short"), (4, "", "short"), (5, "c", None), (6, "c", longer), (7, "d", longer + "\r\n\r\nWARC/1.1"), (8, "e", long)]
    df = spark.createDataFrame(pages, "page_id int, url string, html string").repartition(3)
    got = {r["page"]: r for r in warc.read_archives(warc.archive_pages(df)).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 8) if page in (1, 2) else ("response", None))
        assert r["payload"] is None if page in (1, 2) else bytes(r["payload"]) == payload
    assert warc.read_archives(warc.archive_pages(df.limit(0))).count() == 0


def test_cut_off_archives_are_an_error():
    whole = warc.response(1, "http://a/", b"x" * 50, "2026-01-01T00:00:00Z").encode()
    assert len(list(warc.read_records(io.BytesIO(whole * 2)))) == 2
    with pytest.raises(ValueError, match="ends after"):
        list(warc.read_records(io.BytesIO(whole[:-20])))


@pytest.mark.parametrize("rows,queries", [(4096, 32_768), (150, 4)])
def test_neighbours_match_brute_force(spark, monkeypatch, rows, queries):
    monkeypatch.setattr(hamming_search, "BLOCK_ROWS", rows)
    monkeypatch.setattr(hamming_search, "QUERY_ROWS", queries)
    draw = np.random.default_rng(1)
    data = np.concatenate([draw.normal(size=(700, 24)), np.repeat(draw.normal(size=(1, 24)), 40, axis=0)]).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1050, [None] * 24), (1003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in sorted(hamming_search.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect(), key=lambda r: r["rank"]):
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 740, 50):
        score = unit @ unit[query]
        score[query] = -2
        best = np.lexsort((np.arange(740), -score.round(12)))[:5]
        hits += len({v for v, _ in got[query]} & set(best.tolist()))
        assert all(abs(score[v] - s) < 1e-12 for v, s in got[query])
    assert set(got) == set(range(0, 740, 50)) and hits >= 0.9 * 5 * len(got)
    assert [v for v, _ in got[700]] == [701, 702, 703, 704, 705]
    asked = vectors.where("vec_id = 50")
    other = vectors.where("vec_id = 100").selectExpr("50L as vec_id", "embedding")
    ranked = lambda queries: sorted((r["rank"], r["vec_id"]) for r in hamming_search.nearest(vectors, queries).collect())
    assert ranked(asked.union(asked)) == ranked(asked) and len(ranked(asked)) == 5
    assert ranked(asked.union(other)) == sorted(ranked(asked) + ranked(other))
    few = vectors.where("vec_id in (0, 1, 2)")
    assert hamming_search.nearest(few, few.where("vec_id = 0")).count() == 2
    assert hamming_search.nearest(vectors.limit(0), vectors).count() == 0
