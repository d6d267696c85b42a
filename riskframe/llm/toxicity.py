"""Toxic texts and the sentences that make them so, learned from labels of whole documents.

A document is toxic if any of its sentences is. Each sentence gets a logistic
score from the terms in it, and a noisy-or of the sentence scores gives the
document's. Fitting that to document labels teaches the sentence scores,
which then point at the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.samples import labelled_sample

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W_]+")
#: Besides whole words, their beginnings of these lengths are terms; they stand for inflected forms.
STEMS = (4, 5)
#: Terms kept, and in how many sampled documents each must be.
MOST_TERMS, LEAST_DOCS = 1_000, 8
#: Labelled documents that a fit uses at most.
SAMPLE_ROWS = 20_000
#: Terms that a task counts before it hands the counts on.
MOST_COUNTED = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each term in a sentence's logit, and the bias. A sentence without any term can't be toxic."""

    weights: dict[str, float]
    bias: float


def terms(word: str) -> list[str]:
    return [word, *[word[:n] + "*" for n in STEMS if len(word) >= n]]


def _found(sentence: str, vocabulary: dict, stems: set[str]) -> set[str]:
    """Terms of the vocabulary in a lower-case sentence; ``stems`` are all their first four letters."""
    return {t for w in WORD.findall(sentence) if w[:4] in stems for t in terms(w) if t in vocabulary}


def _starts(vocabulary) -> set[str]:
    return {t.rstrip("*")[:4] for t in vocabulary}


def _term_counts(labelled: DataFrame) -> DataFrame:
    """``term, toxic, clean``: sampled documents of either label that have the term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}

        def out():
            both = list(seen[0].keys() | seen[1].keys())
            batch = pa.RecordBatch.from_arrays(
                [pa.array(both, pa.string()), pa.array([seen[1][t] for t in both], pa.int64()), pa.array([seen[0][t] for t in both], pa.int64())],
                ["term", "toxic", "clean"])
            seen[0].clear()
            seen[1].clear()
            return batch

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[label.as_py()].update({t for w in set(WORD.findall(text.as_py().lower())) for t in terms(w)})
                if len(seen[0]) + len(seen[1]) > MOST_COUNTED:
                    yield out()
        yield out()

    return labelled.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit(labels: np.ndarray, docs: np.ndarray, sentence: np.ndarray, term: np.ndarray, n_terms: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Noisy-or logistic weights by gradient steps with momentum and a small ridge.

    ``docs`` names the document of each sentence that has terms; those terms
    are given as pairs of ``sentence`` and ``term``.
    """
    weights, bias = np.zeros(n_terms), -4.0
    first, second = np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-bias - np.bincount(sentence, weights[term], len(docs))))
        # log of the chance that no sentence is toxic
        none = np.bincount(docs, np.log1p(-np.minimum(p, 1 - 1e-12)), len(labels))
        toxic = np.clip(-np.expm1(none), 1e-9, 1 - 1e-12)
        # derivative of the log-likelihood by that log, then by each logit
        by_logit = -np.where(labels == 1, -(1 - toxic) / toxic, 1.0)[docs] * p / len(labels)
        slope = np.append(np.bincount(term, by_logit[sentence], n_terms) - 3e-5 * weights, by_logit.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights + move[:-1], float(bias + move[-1])
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns from the ``text`` of ``docs`` and the ``label`` (0 or 1) that ``labels`` has for its ``doc_id``.

    At most ``rows`` labelled documents are used (see ``labelled_sample``); that
    bounds what reaches the driver. Without both labels the model knows no terms
    and gives every text a score of 0.
    """
    labelled = labelled_sample(docs, labels, rows)
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return ToxicityModel({}, -10.0)
    lift = F.col("toxic") / counts[1] - F.col("clean") / counts[0]
    best = _term_counts(labelled).where(F.col("toxic") + F.col("clean") >= min(LEAST_DOCS, 1 + sum(counts.values()) // 100)).where(
        F.col("toxic") / counts[1] > 3 * F.col("clean") / counts[0]).orderBy(lift.desc(), "term").limit(MOST_TERMS).collect()
    vocabulary = {r.term: i for i, r in enumerate(best)}

    def instances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = _starts(vocabulary)
        for batch in batches:
            found = []
            for text in batch["text"]:
                each = (sorted(vocabulary[t] for t in _found(s, vocabulary, starts)) for s in SENTENCE.findall(text.as_py().lower()))
                found.append([s for s in each if s])
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.list_(pa.list_(pa.int32())))], ["label", "found"])

    sample = labelled.mapInArrow(instances, "label int, found array<array<int>>").collect()
    docs, sentence, term = [], [], []
    for i, r in enumerate(sample):
        for s in r.found:
            sentence += [len(docs)] * len(s)
            term += s
            docs.append(i)
    weights, bias = _fit(np.array([r.label for r in sample]), np.array(docs, np.int64), np.array(sentence, np.int64), np.array(term, np.int64), len(vocabulary))
    return ToxicityModel({t: float(weights[i]) for t, i in vocabulary.items()}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, locate: bool = False) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, and with ``locate`` also ``toxic_sentences``.

    Those are ``start, end, score`` (code points) of each sentence that is toxic
    by itself. Null and empty texts have no sentences and score 0. Columns with
    these names are replaced.
    """
    starts = _starts(model.weights)

    def score(text: str) -> tuple[float, list[dict]]:
        none, spans = 0.0, []
        for m in SENTENCE.finditer(text):
            found = _found(m[0].lower(), model.weights, starts)
            if not found:
                continue
            p = 1 / (1 + np.exp(-(model.bias + sum(model.weights[t] for t in found))))
            none += np.log1p(-min(p, 1 - 1e-12))
            if locate and p >= 0.5:
                spans.append({"start": m.start(), "end": m.end(), "score": float(p)})
        return float(-np.expm1(none)), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(text.as_py() or "") for text in batch["text"]]
            columns = {n: batch[n] for n in batch.schema.names} | {"toxicity": pa.array([f[0] for f in found], pa.float64())}
            if locate:
                columns["toxic_sentences"] = pa.array([f[1] for f in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    docs = docs.drop("toxicity", "toxic_sentences")
    extra = [F.lit(0.0).alias("toxicity")] + locate * [F.expr("CAST(array() AS array<struct<start: long, end: long, score: double>>)").alias("toxic_sentences")]
    return docs.mapInArrow(run, docs.select("*", *extra).schema)
