"""Text quality by a sparse set of rules over simple statistics.

Shallow trees suggest conjunctions such as "few distinct words and few full
stops". A logistic regression with an L1 penalty keeps the useful ones, and
what is left runs as plain column expressions.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.samples import labelled_sample


def statistics(text: Column, words: Column) -> dict[str, Column]:
    """Figures that need no model; ``words`` are the text's words. All are 0 for an empty text."""
    chars, n = F.char_length(text), F.size(words)

    def share(part: Column, of: Column) -> Column:
        return F.coalesce(part / F.nullif(of, F.lit(0)), F.lit(0.0))

    def among_chars(characters: str) -> Column:
        return share(chars - F.char_length(F.translate(text, characters, "")), chars)

    return {
        "words": n.cast("double"),
        "distinct_words": share(F.size(F.array_distinct(words)), n),
        "chars_per_word": share(chars, n),
        "capitals": among_chars(string.ascii_uppercase),
        "digits": among_chars(string.digits),
        "stops": among_chars("."),
        "marks": among_chars("!?"),
        "symbols": among_chars("|{}[]<>#*=_~^\\/@$%&+"),
        "line_breaks": among_chars("\n"),
    }


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic lies in its interval (above, up to]; ``weight`` is added to the logit."""

    intervals: tuple[tuple[str, float, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        holds = F.lit(True)
        for name, above, up_to in self.intervals:
            if above > -math.inf:
                holds = holds & (F.col(name) > above)
            if up_to < math.inf:
                holds = holds & (F.col(name) <= up_to)
        return holds.cast("double")


@dataclass(frozen=True)
class QualityModel:
    rules: tuple[Rule, ...]
    bias: float

    def score(self) -> Column:
        """The chance of good quality, over columns named as in ``statistics``."""
        logit = F.lit(self.bias)
        for rule in self.rules:
            logit = logit + rule.weight * rule.column()
        return 1 / (1 + F.exp(-logit))


def _with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    figures = statistics(F.col("text"), F.col("word_list"))
    return rows.withColumn("word_list", words).select(*keep, *[c.alias(n) for n, c in figures.items()])


def _paths(node, names: list[str], bounds: dict[str, tuple[float, float]]) -> set[tuple]:
    """The conditions on the way to each node below the root."""
    found = {tuple((n, *b) for n, b in sorted(bounds.items()))} if bounds else set()
    if node.getClass().getSimpleName() == "InternalNode":
        name, cut = names[node.split().featureIndex()], node.split().threshold()
        above, up_to = bounds.get(name, (-math.inf, math.inf))
        found |= _paths(node.leftChild(), names, bounds | {name: (above, min(up_to, cut))})
        found |= _paths(node.rightChild(), names, bounds | {name: (max(above, cut), up_to)})
    return found


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> QualityModel:
    """Learns from the ``text`` of ``docs`` and the ``label`` (1 good, 0 poor) that ``labels`` has for its ``doc_id``.

    At most ``rows`` labelled documents are used (see ``labelled_sample``). With
    one label only, or none, every text gets the same score.
    """
    labelled = labelled_sample(docs, labels, rows)
    sample = _with_statistics(labelled.withColumn("label", F.col("label").cast("double")), "label").checkpoint()
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel((), 0.0 if not counts else 4.0 if 1.0 in counts else -4.0)
    names = [c for c in sample.columns if c != "label"]
    # either label weighs as much as the other
    balanced = sample.withColumn("share", F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0]) * sum(counts.values()))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, weightCol="share", featureSubsetStrategy="onethird").fit(
        balanced.select("label", "share", array_to_vector(F.array(*names)).alias("features")))
    paths = sorted(set().union(*[_paths(t._call_java("rootNode"), names, {}) for t in forest.trees]))
    rules = [Rule(p) for p in paths]
    if not rules:
        return QualityModel((), 0.0)
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=100, weightCol="share").fit(
        balanced.select("label", "share", array_to_vector(F.array(*[r.column() for r in rules])).alias("features")))
    kept = tuple(Rule(r.intervals, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w)
    return QualityModel(kept, float(lasso.intercept))


def score_quality(docs: DataFrame, model: QualityModel, *keep: str) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and ``quality``, from 0 to 1. Null text counts as empty."""
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    return _with_statistics(rows, "row").select("row.*", model.score().alias("quality"))
