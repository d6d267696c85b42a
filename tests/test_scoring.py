"""The daily spread of served risk probabilities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from riskframe.plans.scoring import daily_tenths, probability_bins


def test_tenths_of_each_arrival_day(spark):
    scored = spark.sql("""
        SELECT TIMESTAMP '2024-01-01 23:59:59.999999Z' AS received_at, 1.0D AS risk_probability
        UNION ALL SELECT TIMESTAMP '2024-01-01 00:00:00Z', 0.05D
        UNION ALL SELECT TIMESTAMP '2024-01-02 00:00:00Z', 0.1D
    """)
    rows = {(r.arrival_date, r.tenth): (r.requests, r.day_requests, r.share) for r in daily_tenths(scored).collect()}
    first, second = date(2024, 1, 1), date(2024, 1, 2)
    assert set(rows) == {(day, tenth) for day in (first, second) for tenth in range(10)}
    assert {k: v for k, v in rows.items() if v[0]} == {(first, 9): (1, 2, 0.5), (first, 0): (1, 2, 0.5), (second, 1): (1, 1, 1.0)}


def test_bins_score_each_customer_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        calls.add(1)
        return None if i == 4 else i / 4

    scored = spark.range(5).select(score("id").alias("risk_probability")).withColumn("prediction", (F.col("risk_probability") > 0.5).cast("int"))
    rows = probability_bins(scored, 4).collect()
    assert [tuple(r) for r in rows] == [(0, 0.0, 0.25, 1, 0, 0.25), (1, 0.25, 0.5, 1, 0, 0.25), (2, 0.5, 0.75, 1, 0, 0.25), (3, 0.75, 1.0, 1, 1, 0.25)]
    assert calls.value == 5
    assert [tuple(r[3:]) for r in probability_bins(scored.limit(0), 4).collect()] == [(0, 0, 0.0)] * 4
