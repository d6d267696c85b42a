"""Toxicity and quality: accuracy on labels the models have not seen, and odd inputs."""

import math

import pyarrow.parquet as pq
import pytest

from riskframe.llm import jobs, quality, samples, toxicity

ODD = [(1, None), (2, ""), (3, " \n"), (None, "words without an id"), (5, "w " * 50_000), (5, "!!!")]


def labelled(spark, rows):
    """Documents and labels from (doc_id, text, label)."""
    both = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return both.select("doc_id", "text"), both.select("doc_id", "label")


@pytest.fixture(scope="module")
def larger(data_root):
    return f"{data_root}/sf0.1"


@pytest.mark.parametrize("job, label, least", [("document_toxicity", "toxic", (0.98, 0.8)), ("document_quality", "quality", (0.95, 0.95))])
def test_held_out_labels(spark, larger, job, label, least):
    labels = {r["doc_id"]: r[label] for r in pq.read_table(f"{larger}/labels.parquet").to_pylist() if r[label] is not None}
    rows = getattr(jobs, job)(spark, larger).collect()
    unseen = [r for r in rows if r.held_out and r.doc_id in labels]
    assert len(rows) == pq.read_metadata(f"{larger}/documents.parquet").num_rows and len(unseen) > 500
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    for value in (0, 1):
        right = [r.predicted == value for r in unseen if labels[r.doc_id] == value]
        assert sum(right) >= least[value] * len(right)


def test_offending_sentences(spark, docs):
    #: Made-up training texts; the insult is the only thing the toxic ones share.
    texts = [(i, f"Fine words here {i}. " * 3 + f"Thing{i} " + ("blockhead" if i % 2 else "day") + f" other{i}! Bye.", i % 2) for i in range(200)]
    model = toxicity.fit_toxicity(*labelled(spark, texts + [(200, None, 1), (201, "x", None)]))
    text = "A fine day. You blockhead! Bye."
    got = toxicity.score_toxicity(docs([(1, text), (2, "A fine day."), *ODD]), model, locate=True).collect()
    assert [text[s.start : s.end] for s in got[0].toxic_sentences] == [" You blockhead!"] and got[0].toxicity >= 0.5
    assert len(got) == 2 + len(ODD) and all(0 <= r.toxicity < 0.5 and not r.toxic_sentences for r in got[1:])


@pytest.mark.parametrize("rows", [[], [("a", 1)], [("a", None)], [("a", 1), ("b", 0)], [("", 0), (None, 1)]])
def test_too_few_labels(spark, docs, rows):
    rows = labelled(spark, [(i, *r) for i, r in enumerate(rows)])
    for scored in (toxicity.score_toxicity(docs(ODD), toxicity.fit_toxicity(*rows)), quality.score_quality(docs(ODD), quality.fit_quality(*rows), "doc_id")):
        assert len(scores := [r[-1] for r in scored.collect()]) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_equal_texts_are_sampled_fairly(spark):
    rows = [(i, "you blockhead" if i % 3 == 0 else f"a fine day {i}", int(i % 3 == 0)) for i in range(3000)]
    sample = samples.labelled_sample(*labelled(spark, rows + [(0, "again", 1), (None, "no id", 1)]), 300).collect()
    assert len(sample) == 300 and 60 < sum(r.label for r in sample) < 140


def test_rules_score_as_in_plain_python(spark, docs):
    rows = [(i, "Good words make a calm text. " * (i % 5 + 2) if i % 2 else "$$$ BUY NOW " * (i % 7 + 1), i % 2) for i in range(200)]
    model = quality.fit_quality(*labelled(spark, rows))
    figures = quality._with_statistics(docs(rows), "doc_id").collect()
    scores = {r.doc_id: r.quality for r in quality.score_quality(docs(rows), model, "doc_id").collect()}
    for r in figures:
        logit = model.bias + sum(rule.weight for rule in model.rules if all(above < r[name] <= up_to for name, above, up_to in rule.intervals))
        assert abs(scores[r.doc_id] - 1 / (1 + math.exp(-logit))) < 1e-12 and (scores[r.doc_id] > 0.5) == r.doc_id % 2


def test_noisy_or_as_in_plain_python(spark, docs):
    model = toxicity.ToxicityModel({"foo": 2.0, "ba*": 9.0, "barb*": 1.5, "fool*": 0.5}, -1.0)
    chance = [1 / (1 + math.exp(-x)) for x in (2.0 - 1, 2.0 + 1.5 - 1)]
    [row] = toxicity.score_toxicity(docs([(1, "Foo! Nothing here. FOO, barbed foo?")]), model).collect()
    assert abs(row.toxicity - (1 - (1 - chance[0]) * (1 - chance[1]))) < 1e-12
