"""Laws for the jobs whose result no SQL statement pins down."""

from __future__ import annotations

import math

import pytest
from riskframe.plans import features, profiling, scoring


def _amounts(spark, tables_dir):
    tx = spark.read.parquet(f"{tables_dir}/transactions.parquet")
    return sorted(r.amount for r in tx.select("amount").collect() if r.amount is not None and not math.isnan(r.amount))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_box_statistics(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    r = profiling.approx_box_statistics(spark, tables_dir).collect()[0]
    vals = _amounts(spark, tables_dir)
    n = len(vals)
    for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
        ranks = [i for i, v in enumerate(vals) if v == q]
        assert ranks and ranks[0] - 0.01 * n <= (n - 1) * p <= ranks[-1] + 0.01 * n
    iqr = r.q3 - r.q1
    assert r.iqr == pytest.approx(iqr)
    assert (r.lower_fence, r.upper_fence) == pytest.approx((r.q1 - 1.5 * iqr, r.q3 + 1.5 * iqr))
    assert r.lower_whisker == min(v for v in vals if v >= r.lower_fence)
    assert r.upper_whisker == max(v for v in vals if v <= r.upper_fence)
    assert r.outliers == sum(1 for v in vals if v < r.lower_fence or v > r.upper_fence)


def test_outlier_rows_count_equals_box_outliers(spark, sf001):
    box = profiling.box_statistics(spark, sf001).collect()[0]
    assert profiling.outlier_rows(spark, sf001).count() == box.outliers


def test_customer_scores_cover_customers_with_a_valid_time(spark, sf001):
    scored = scoring.score_customers_from_transactions(spark, sf001)
    want = {r.customer_id for r in features.customer_features(spark, sf001).where("recency is not null").collect()}
    rows = scored.collect()
    assert {r.customer_id for r in rows} == want and len(rows) == len(want)
    assert all(0.0 <= r.risk_probability <= 1.0 and r.prediction == int(r.risk_probability > 0.5) for r in rows)


def test_risk_score_distribution_matches_scores(spark, sf001):
    bins = scoring.risk_score_distribution(spark, sf001).orderBy("bin").collect()
    scores = [r.risk_probability for r in scoring.score_customers_from_transactions(spark, sf001).collect()]
    assert [r.bin for r in bins] == list(range(10))
    want, flagged = [0] * 10, [0] * 10
    for p in scores:
        i = min(int(math.floor(p * 10)), 9)
        want[i] += 1
        flagged[i] += p > 0.5
    assert [r.customers for r in bins] == want
    assert [r.predicted_high_risk for r in bins] == flagged
    assert sum(r.share for r in bins) == pytest.approx(1.0)
