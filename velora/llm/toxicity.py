"""Toxicity scores from a factorization machine over hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm import words as W

SAMPLE_ROWS = 10_000
LEAST_DOCUMENTS = 4
FACTORS = 4
EPOCHS, BATCH, RATE = 30, 256, 0.1
SPARSITY = 3e-3


class Machine(NamedTuple):
    """Terms that bear on toxicity, with a weight and a vector each.

    A text's log-odds are the bias, the weights of its terms, and the product
    of the vectors of every two of its terms.
    """

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def log_odds(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Scores ``n`` texts, given the place of each distinct term (``terms``) in each text (``rows``)."""
        linear = np.bincount(rows, self.weights[terms], n)
        pairs = np.zeros(n)
        for vector in self.vectors.T:
            pairs += np.bincount(rows, vector[terms], n) ** 2 - np.bincount(rows, vector[terms] ** 2, n)
        return self.bias + linear + pairs / 2


def distinct_terms(words: W.Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' distinct words that are in the sorted array ``known``: the text of each, and its place there."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(known, words.ids), len(known) - 1)
    there = known[place] == words.ids
    both = np.unique(words.rows()[there] * len(known) + place[there])
    return both // len(known), both % len(known)


def fit_machine(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 11) -> Machine:
    """Fits a machine to texts, given as arrays of distinct word ids, by gradient steps on the log loss.

    Words in fewer than ``LEAST_DOCUMENTS`` texts are left out. A first fit
    shrinks weights and vectors towards zero at each step, which leaves only the
    words that bear on the label; a second fit of those words, without the
    shrinking, gives them their full weight.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    terms, which, counts = np.unique(np.concatenate([*texts, np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)
    rows, kept = np.repeat(np.arange(len(texts)), sizes), counts >= LEAST_DOCUMENTS
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 0.01, 0.99)
    bias, values = float(np.log(share / (1 - share))), np.zeros((len(terms), 1 + FACTORS))
    for sparsity, rate in ((SPARSITY, RATE), (0, RATE)):
        place, use = np.cumsum(kept) - 1, kept[which]
        bias, values[kept] = _descend(rows[use], place[which[use]], toxic, int(kept.sum()), bias, sparsity, rate, np.random.default_rng(seed))
        kept &= np.abs(values).max(axis=1, initial=0) > 0.02
    return Machine(terms[kept], values[kept, 0], values[kept, 1:], bias)


def _descend(row: np.ndarray, column: np.ndarray, toxic: np.ndarray, terms: int, bias: float, sparsity: float, speed: float, draw: np.random.Generator) -> tuple[float, np.ndarray]:
    """Fits the bias and, for each term, a weight (first column) and a vector (the others)."""
    ends = np.searchsorted(row, np.arange(len(toxic) + 1))
    # Vectors learn from one another: much smaller ones would shrink to nothing before they tell anything.
    values = np.concatenate([np.zeros((terms, 1)), draw.normal(0, 0.03, (terms, FACTORS))], axis=1)
    squares, bias_square = np.full(values.shape, 1e-6), 1e-6
    for _ in range(EPOCHS if terms else 0):
        order = draw.permutation(len(toxic))
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            many = ends[batch + 1] - ends[batch]
            at = np.repeat(ends[batch] - np.cumsum(many) + many, many) + np.arange(many.sum())
            mine, here = np.repeat(np.arange(len(batch)), many), column[at]
            own = values[here]
            sums = np.stack([np.bincount(mine, c, len(batch)) for c in own.T], axis=1)
            odds = bias + sums[:, 0] + (sums[:, 1:] ** 2).sum(axis=1) / 2 - np.bincount(mine, (own[:, 1:] ** 2).sum(axis=1), len(batch)) / 2
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[batch]) / len(batch)
            slope = error[mine][:, None] * np.concatenate([np.ones((len(here), 1)), sums[mine, 1:] - own[:, 1:]], axis=1)
            step = np.stack([np.bincount(here, c, terms) for c in slope.T], axis=1)
            squares += step**2
            rate = speed / np.sqrt(squares) * (squares > 1e-6)
            values -= rate * step
            values = np.sign(values) * np.maximum(np.abs(values) - rate * sparsity, 0)
            bias_square += error.sum() ** 2
            bias -= speed / np.sqrt(bias_square) * error.sum()
    return bias, values


def train_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Machine:
    """Fits a machine to at most ``sample_rows`` labelled documents, those whose keys hash lowest.

    Labels that are null are left out. Without any labelled text the machine has
    no terms, and every text gets the same score.
    """
    asked = labels.select(F.col(key), F.col(label).cast("double").alias("_label")).dropna().orderBy(F.xxhash64(key), key).limit(sample_rows)
    sample = documents.select(key, text).join(F.broadcast(asked), key).select("_label", F.col(text).alias("_text"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in W.in_chunks(batch.column(1), W.ALPHANUMERIC):
                found = [np.unique(words.ids[a:b]).tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found)), pa.array(found, pa.binary())], names=["label", "terms"])

    rows = sample.mapInArrow(terms, "label double, terms binary").toArrow().sort_by([("label", "ascending"), ("terms", "ascending")])
    return fit_machine([np.frombuffer(t.as_buffer(), np.uint64) for t in rows["terms"]], rows["label"].to_numpy())


def score_toxicity(documents: DataFrame, machine: Machine, text: str = "text", score: str = "score", below: float | None = None) -> DataFrame:
    """Adds each text's probability of being toxic, from all its words.

    A null or empty text has the bias's probability. With ``below``, rows that
    score as much or more are left out. A column named ``score`` is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(machine)
    own = [f for f in documents.schema.fields if f.name != score]
    rows = documents.select(*[documents[f"`{f.name}`"] for f in own])
    place = [f.name for f in own].index(text)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own), f"`{score}` double"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = sent.value
        for batch in batches:
            odds = [np.empty(0)]
            for _, words in W.in_chunks(batch.column(place), W.ALPHANUMERIC):
                odds.append(machine.log_odds(*distinct_terms(words, machine.terms), len(words.bounds) - 1))
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -700, 700)))
            scored = pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], names=[*batch.schema.names, score])
            yield scored if below is None else scored.filter(pa.array(chance < below))

    return rows.mapInArrow(judge, schema)
