"""Hold-out metrics: worked example, edge cases and the expected-result SQL."""

from __future__ import annotations

import numpy as np
import pytest

from riskframe.operators import metrics as ops
from riskframe.plans import evaluation as plans
from tests.conftest import assert_matches_sql

LABELS = [1, 1, 0, 1, 0, 0, 1, 0]
SCORES = [0.9, 0.6, 0.6, 0.5, 0.4, 0.2, 0.2, 0.1]


def _scores(spark, labels, scores, run="r"):
    return spark.createDataFrame([(run, str(i), y, s) for i, (y, s) in enumerate(zip(labels, scores))],
                                 "run_id string, customer_id string, label int, score double")


def test_worked_example(spark):
    r = ops.classification_metrics(_scores(spark, LABELS, SCORES)).collect()[0]
    assert (r.accuracy, r.precision, r.recall, r.f1_score, r.auc) == pytest.approx((0.625, 2 / 3, 0.5, 4 / 7, 0.75))


def test_all_negative_predictions_and_one_class(spark):
    r = ops.classification_metrics(_scores(spark, LABELS, [0.1] * 8)).collect()[0]
    assert (r.precision, r.recall, r.f1_score) == (0.0, 0.0, 0.0)
    r = ops.classification_metrics(_scores(spark, [0] * 8, SCORES)).collect()[0]
    assert r.auc is None


def test_auc_matches_pairwise_count_with_many_buckets_and_ties(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 3000)
    scores = np.round(rng.beta(2, 5, 3000) + labels * 0.1, 2)
    pos, neg = scores[labels == 1], scores[labels == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    for buckets in (1, 7, 4096):
        got = ops.roc_auc(_scores(spark, labels.tolist(), scores.tolist()), buckets=buckets).collect()[0].auc
        assert got == pytest.approx(want, rel=1e-12)


def test_auc_of_scores_packed_at_both_ends_and_of_unscored_runs(spark):
    rng = np.random.default_rng(4)
    labels, near = rng.integers(0, 2, 2000), rng.random(2000) * 1e-9
    scores = np.where(rng.random(2000) < 0.5, near, 1 - near)
    pos, neg = scores[labels == 1], scores[labels == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    rows = _scores(spark, labels.tolist(), scores.tolist()).union(_scores(spark, [0, 1], [None, None], "unscored"))
    got = {r.run_id: r for r in ops.roc_auc(rows).collect()}
    assert got["r"].auc == pytest.approx(want, rel=1e-12)
    assert tuple(got["unscored"]) == ("unscored", 0, 0, None)


NAMES = ["holdout_predictions", "confusion_counts", "roc_auc", "classification_metrics", "model_comparison", "best_model"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    fn = getattr(plans, name)
    df = fn(spark, tables_dir, str(tmp_path)) if name == "model_comparison" else fn(spark, tables_dir)
    assert_matches_sql(df, tables_dir, getattr(plans, f"{name.upper()}_SQL"))
