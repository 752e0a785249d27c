"""Text operators on small tables made up for these tests, against brute-force versions."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from velora.llm import components, decontamination, licenses, near_duplicates, ngram_trie, packing, toxicity
from velora.llm import words as W
from velora.llm.elias_fano import Monotone

ODD_TEXTS = [None, "", " ", "...", "É", "one", "One, two.", "a\x00b", "it's 'S <|endoftext|>", "a<|ENDOFTEXT|>.b <|startoftext|>", "<|EndOfText|> C", "naïve Σίσυφος 東京", "word " * 5000]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def corpus(n=60, seed=1):
    """Invented texts of random words, with odd ones in between."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 6))) for _ in range(300)]
    return ODD_TEXTS + [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(n)]


def table(spark, texts):
    rows = [(i, t, "x", i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int").repartition(3)


def test_words_are_those_of_the_regular_expression():
    texts = corpus()
    found, seen = [], {}
    for row, words in W.in_chunks(pa.array(texts), W.ALPHANUMERIC, 500):
        ends = words.ends()
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            assert row + i == len(found)
            found.append([lower(words.data[s:e].tobytes().decode()) for s, e in zip(words.starts[a:b], ends[a:b])])
            seen.update(zip(found[-1], words.ids[a:b].tolist()))
    assert found == [split(t) for t in texts]
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1 << 63), (500, 700), (3000, 1 << 50)])
def test_monotone_lists_find_successors(size, top):
    values = np.unique(np.random.default_rng(0).integers(0, top, size, dtype=np.uint64))
    asked = np.append(values, np.random.default_rng(1).integers(0, top, 200, dtype=np.uint64))
    coded = Monotone.encode(values)
    place, equal = coded.successor(asked)
    assert (place == np.searchsorted(values, asked)).all() and (equal == np.isin(asked, values)).all()
    assert (coded[np.arange(len(values))] == values).all()


def test_packing_returns_every_token_once(spark):
    import os

    from tokenizers import Tokenizer

    texts = corpus()
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(table(spark, texts), length=64).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        expected = tokens.encode(text, add_special_tokens=False).ids if text else []
        got = [t for _, ids in sorted(pieces[i]) for t in ids]
        assert got == [*expected, 1]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(sum(n for _, n in p) < 64 for p in sequences.values()) <= 3  # one for each task
    assert packing.pack_documents(table(spark, texts).limit(0)).count() == 0


def test_contamination_matches_a_search_of_all_windows(spark):
    texts, draw = corpus(), random.Random(3)
    items = [None, "", "one two", *[" ".join(split(t)[5:30]) for t in draw.sample(texts[len(ODD_TEXTS):], 8)]]
    texts += [f"{texts[20]} {items[5]} {items[6]}", items[4], items[4]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination(table(spark, texts), bench).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, hit, named = split(text), set(), set()
        for k, item in enumerate(map(split, items)):
            size = min(13, len(item))
            windows = {tuple(item[a : a + size]) for a in range(len(item) - size + 1)} if size else set()
            for a in range(len(words) - size + 1):
                if tuple(words[a : a + size]) in windows:
                    hit.update(range(a, a + size))
                    named.add(str(k))
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(named))
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_proximity_allows_words_to_shift(spark):
    documents = spark.createDataFrame([(1, "a b x c d"), (2, "a b c d"), (3, "d c b a"), (4, "a b x x x c d")], "doc_id int, text string")
    index = decontamination.build_index(documents)
    item = spark.createDataFrame([("q", "a b c d")], "item_id string, text string")
    found = lambda slop: {r["key"] for r in decontamination.find_phrases(index, item, slop=slop).where("item is not null").collect()}
    assert found(0) == {2} and found(1) == {1, 2}


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(2)
    shared, left, right = (draw.integers(1 << 62, size=n, dtype=np.uint64) for n in (300, 100, 100))
    a, b = np.concatenate([shared, shared[:100], left]), np.concatenate([shared, right])
    both = near_duplicates.dart_signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 1024)
    assert abs((both[0] == both[1]).mean() - 300 / 600) < 0.06


def test_near_duplicates_match_all_pairs(spark):
    draw, texts = random.Random(5), corpus(40)
    long = [t for t in texts[len(ODD_TEXTS):] if len(t.split()) > 40]
    for text in long[:12]:
        for changes in (0, 1, 3, 8):
            words = text.split()
            for _ in range(changes):
                words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += ["one"] * 30
    sets = [collections.Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if (w := split(t)) else t or "" for t in texts]
    group = list(range(len(texts)))

    def similar(a, b):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return (a & b).total() >= 0.8 * (a | b).total()

    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and similar(sets[i], sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["class_id"], r["members"]) for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (g, group.count(g)) for i, g in enumerate(group)}
    assert near_duplicates.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_texts_near_the_threshold_are_compared_in_full(spark):
    """Pairs of invented texts whose signatures mislead: 0.8 similar but estimated below 0.74, or less similar but estimated from 0.86 on."""
    draw, texts, alike = np.random.default_rng(11), [], []
    for common, similar in ((44, True), (43, False)):  # 40 of 50 and 39 of 49 runs of five words
        pairs = []
        for _ in range(4000):
            shared, left, right = (" ".join(f"w{n}" for n in draw.integers(1 << 40, size=size)) for size in (common, 5, 5))
            pairs += [f"{shared} {left}", f"{shared} {right}"]
        signatures = np.concatenate([near_duplicates.dart_signatures(*W.shingles(words, 5)) for _, words in W.in_chunks(pa.array(pairs), W.ALPHANUMERIC, 1 << 19)])
        equal = signatures[::2] == signatures[1::2]
        meet = equal[:, : near_duplicates.BANDS * near_duplicates.ROWS].reshape(len(equal), near_duplicates.BANDS, -1).all(axis=2).any(axis=1)
        misled = np.flatnonzero(meet & (equal.mean(axis=1) < 0.735 if similar else equal.mean(axis=1) > 0.865))
        assert len(misled)
        for i in misled:
            texts += pairs[2 * i : 2 * i + 2]
            alike.append(similar)
    got = {r["doc_id"]: r["members"] for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [got[2 * i] == 2 for i in range(len(alike))] == alike


@pytest.mark.parametrize("changes", [2, 3, 5])
def test_large_families_are_compared_in_many_blocks(spark, monkeypatch, changes):
    """Copies of one invented text with some words changed, most of them near 0.8 similar to each other."""
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 150)
    monkeypatch.setattr(near_duplicates, "BLOCK_ELEMENTS", 60_000)
    draw = np.random.default_rng(changes)
    texts = np.tile([f"w{i}" for i in range(120)], (900, 1)).astype(object)
    for row in texts:
        row[draw.choice(120, draw.integers(changes, changes + 2), replace=False)] = f"n{draw.integers(3)}"
    runs = [{tuple(row[i : i + 5]) for i in range(116)} for row in texts]
    place = {run: i for i, run in enumerate(set().union(*runs))}
    holds = np.zeros((len(runs), len(place)), np.float32)
    for row, mine in zip(holds, runs):
        row[[place[run] for run in mine]] = 1
    both = holds @ holds.T
    alike = both / (holds.sum(axis=1)[:, None] + holds.sum(axis=1) - both) >= 0.8
    group = np.arange(len(runs))
    while (least := np.where(alike, group, len(runs)).min(axis=1)).tolist() != group.tolist():
        group = least
    got = near_duplicates.near_duplicates(table(spark, [" ".join(row) for row in texts])).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == dict(enumerate(group.tolist()))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(30)}}


def test_language_model_matches_plain_counts(spark):
    """Interpolated probabilities from dictionaries of n-grams, within the rounding of the stored codes."""
    draw = random.Random(12)
    vocabulary = ["a", "b", "c", "d", "Ab", "é", "x.y"]
    write = lambda: " ".join(draw.choices(vocabulary, weights=[9, 5, 3, 2, 1, 1, 1], k=draw.randrange(25)))
    train, asked = [write() for _ in range(150)], [write() + draw.choice(["", " new"]) for _ in range(40)]
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + [0]
    counts = [collections.Counter(tuple(t[i : i + n]) for t in map(tokens, train) for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total, weight = counts[0].total(), 2.0

    def chance(words):
        """Of the last word after the others."""
        if len(words) == 1:
            return (counts[0][words] + 0.5) / (total + 0.5 * (len(counts[0]) + 1))
        after = {k: n for k, n in counts[len(words) - 1].items() if k[:-1] == words[:-1]}
        everything = sum(after.values()) + weight
        share = {k: (n - ngram_trie.DISCOUNT) / everything for k, n in after.items()}
        return share.get(words, 0) + (1 - sum(share.values())) * chance(words[1:])

    model = ngram_trie.train(spark.createDataFrame([(t,) for t in train], "text string"), weight=weight)
    for r in ngram_trie.score_texts(table(spark, asked), model).collect():
        words = tokens(asked[r["doc_id"]])
        expected = sum(math.log10(chance(tuple(words[max(0, i - 2) : i + 1]))) for i in range(len(words)))
        assert r["score"] == pytest.approx(expected, abs=0.001 * len(words))


def test_machine_sums_all_pairs_of_terms():
    draw = np.random.default_rng(5)
    machine = toxicity.Machine(np.arange(9, dtype=np.uint64), draw.normal(size=9), draw.normal(size=(9, 4)), 0.3)
    texts = [draw.choice(9, n, replace=False) for n in (0, 1, 2, 5, 9)]
    odds = machine.log_odds(np.repeat(np.arange(5), [len(t) for t in texts]), np.concatenate(texts).astype(int), 5)
    for text, found in zip(texts, odds):
        pairs = sum(machine.vectors[a] @ machine.vectors[b] for i, a in enumerate(text) for b in text[:i])
        assert found == pytest.approx(machine.bias + machine.weights[text].sum() + pairs)


def test_language_model_counts_and_learns(spark):
    draw = random.Random(8)
    phrases = ["the cat sat on the mat", "a dog ran to the park", "Rain fell all day long"]
    train = [None, ""] + [" ".join(draw.choices(phrases, k=4)) for _ in range(80)]
    model = ngram_trie.train(spark.createDataFrame([(t,) for t in train], "text string"))
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + [0]
    counts = collections.Counter(t for text in train for t in tokens(text))
    assert (model.tokens, model.words) == (counts.total(), len(counts))
    texts = [None, "the cat sat on the mat", "mat the on sat cat the", "unseen words only", *ODD_TEXTS]
    rows = {r["doc_id"]: r for r in ngram_trie.score_texts(table(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        base = sum(math.log10((counts[t] + 0.5) / (model.tokens + 0.5 * (len(counts) + 1))) for t in tokens(text))
        assert rows[i]["n_tokens"] == len(tokens(text)) and rows[i]["n_known"] == sum(counts[t] > 0 for t in tokens(text))
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["score"] < 0
    assert rows[1]["score"] > rows[1]["base_score"] + 2 and rows[1]["score"] > rows[2]["score"] + 2
    # After any context the known words and an unknown one share all probability.
    nexts = [w for w in counts if w]
    after = spark.createDataFrame([(0, "the")] + [(i + 1, f"the {w}") for i, w in enumerate(nexts)], "doc_id long, text string")
    trie, total = ngram_trie.Trie(model), 0.0
    for _, words in W.in_chunks(pa.array([r["text"] for r in after.collect()[1:]]), W.VISIBLE):
        numbers, seen = trie.look_up(words.ids)
        base = (seen + 0.5) / (model.tokens + 0.5 * (model.words + 1))
        _, share, rest = next(trie.walk(numbers, words.bounds, 2))
        total = (share + rest * base)[words.bounds[1:] - 1].sum()
    assert 0.9 < total < 1.001


def test_toxicity_finds_insults_in_held_out_texts(spark):
    """The labelled texts are made up: invented words, some with a mild insult."""
    draw, texts = random.Random(6), corpus(2400, seed=6)[len(ODD_TEXTS):]
    toxic = [i % 4 == 0 for i in range(len(texts))]
    texts = [t + " " + draw.choice(["Nitwit", "dimwit!", "numskull"]) if y else t for t, y in zip(texts, toxic)]
    documents = table(spark, texts)
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic) if i < 2000] + [(2001, None)], "doc_id long, toxic int")
    machine = toxicity.train_toxicity(documents, labels)
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents, machine).collect()}
    right = [(scored[i] >= 0.5) == toxic[i] for i in range(2000, len(texts))]
    assert len(scored) == len(texts) and sum(right) / len(right) > 0.95
    blank = toxicity.train_toxicity(documents, labels.limit(0))
    assert len({r["score"] for r in toxicity.score_toxicity(table(spark, ODD_TEXTS), blank).collect()}) == 1


def test_machine_learns_what_only_a_pair_of_words_tells():
    draw, texts, toxic = np.random.default_rng(4), [], []
    for _ in range(1200):
        a, b = draw.integers(2, size=2)
        texts.append(np.array(sorted([10 + a, 20 + b]), np.uint64))
        toxic.append(float(a == b))
    machine = toxicity.fit_machine(texts, np.array(toxic))
    pairs = [(10, 20), (10, 21), (11, 20), (11, 21)]
    odds = [machine.log_odds(np.zeros(2, int), np.searchsorted(machine.terms, np.array(p, np.uint64)), 1)[0] if len(machine.terms) == 4 else 0 for p in pairs]
    assert odds[0] > 0 > odds[1] and odds[3] > 0 > odds[2]


def test_notices_are_found_wherever_they_stand(spark):
    notice = licenses.TEMPLATES["MIT"]
    draw, filler = random.Random(9), corpus(30)[len(ODD_TEXTS):]
    texts = [*ODD_TEXTS, notice.upper(), notice.replace("publish", "print")]
    texts += [" ".join([*draw.choices(filler, k=draw.randrange(6)), notice, *draw.choices(filler, k=draw.randrange(6))]) for _ in range(25)]
    texts += [" ".join(notice.split()[:20]), *filler]
    found = licenses.scan_licenses(table(spark, texts)).where("license = 'MIT'").collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(ODD_TEXTS), len(ODD_TEXTS) + 27))
    assert all(split(r["passage"])[0] == "permission" and split(r["passage"])[-1] == "so" for r in found)


def test_notices_name_the_right_licence_and_version(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    apache = "Licensed under the {} License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"
    notices = {
        gnu.format("program", "General Public License", "2"): "GPL-2.0",
        gnu.format("program", "General Public License", "3"): "GPL-3.0",
        gnu.format("program", "Affero General Public License", "3"): "AGPL-3.0",
        gnu.format("library", "Lesser General Public License", "2.1"): "LGPL-2.1",
        gnu.format("library", "Lesser General Public License", "2"): "LGPL-2.0",
        gnu.format("program", "General Public License", "1"): None,
        apache.format("Apache"): "Apache-2.0",
        apache.format("Invented"): None,
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-short",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
        "Licensed under the MIT License.": "MIT-short",
        "Released under the MIT License.": "MIT-short",
        "Licensed under CC BY 4.0.": "CC-BY-4.0-short",
        "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0-short",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0-short",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0-short",
    }
    filler = corpus(30)[len(ODD_TEXTS):]
    texts = [f"{filler[i]} {notice} {filler[-i]}" for i, notice in enumerate(notices, 1)]
    found = licenses.scan_licenses(table(spark, texts)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, name in enumerate(notices.values()) if name]


def test_notices_in_a_row_are_told_apart(spark):
    short, long = "Released under the MIT License.", licenses.TEMPLATES["MIT"]
    texts = [f"{short} {short}", " ".join([short] * 9), f"{long}. {long}. {long}", f"{short} {long}"]
    found = licenses.scan_licenses(table(spark, texts)).collect()
    assert collections.Counter(r["doc_id"] for r in found) == {0: 2, 1: 9, 2: 3, 3: 2}
    assert {r["passage"] for r in found} == {short[:-1], long}
