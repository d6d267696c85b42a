"""Folds and the comparison of models on them."""

import os
from collections import Counter, defaultdict

import pytest

from riskframe import FEATURES, LABEL
from riskframe.operators.folds import with_folds
from riskframe.plans import challengers
from riskframe.sources.tables import read_table


def test_folds_keep_customers_together_and_labels_level(spark):
    rows = [(f"c{i}", int(i % 7 == 0), float(i)) for i in range(1000)] + [("c3", 1, 0.5), ("c3", 0, 0.5)] + [(None, 0, float(i)) for i in range(50)]
    table = spark.createDataFrame(rows, "customer_id string, y int, x double")
    found = with_folds(table, label="y").collect()
    assert sorted((str(r.customer_id), r.y, r.x) for r in found) == sorted((str(c), y, x) for c, y, x in rows)
    folds = defaultdict(set)
    for r in found:
        folds[r.customer_id].add(r.fold)
    assert all(len(f) == 1 for c, f in folds.items() if c) and len(folds[None]) == 5
    for label in (0, 1):
        sizes = Counter(r.fold for r in found if r.y == label)
        assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) <= 3
    again = with_folds(table.repartition(7, "x"), label="y").collect()
    assert {(r.customer_id, r.x, r.fold) for r in again} == {(r.customer_id, r.x, r.fold) for r in found}


def test_comparison(spark, tiny, tmp_path):
    found = challengers.challenger_comparison(spark, tiny, str(tmp_path)).collect()
    kept = read_table(spark, tiny, "training_rows").dropna(subset=[*FEATURES, LABEL]).count()
    assert {r.model_type for r in found} == {"LogisticRegression", "RandomForestClassifier", "GradientBoosting"}
    assert all(0 <= r.mean_auc <= 1 and r.std_auc >= 0 and r.test_rows == kept for r in found)
    scores = spark.read.parquet(os.path.join(tmp_path, "scores")).collect()
    aucs = {(r.model_type, r.fold): r.auc for r in spark.read.parquet(os.path.join(tmp_path, "fold_aucs")).collect()}
    assert len(aucs) == 15
    for (model_type, fold), auc in aucs.items():
        ones, zeros = ([r.score for r in scores if (r.model_type, r.fold, r.label) == (model_type, fold, y)] for y in (1, 0))
        assert auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros))


def test_rows_of_one_label_are_refused(spark, tmp_path):
    table = spark.createDataFrame([(f"c{i}", *[float(i)] * 7, 0) for i in range(20)], "customer_id string, " + ", ".join(f"{f} double" for f in FEATURES) + f", {LABEL} int")
    with pytest.raises(ValueError, match="both labels"):
        challengers.cross_validate(table, str(tmp_path))
