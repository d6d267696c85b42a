"""Training: table checks, the exact stratified split, classifier fits and selection laws."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe import LABEL
from riskframe.operators import training as ops
from riskframe.sources import workspace


def test_quotas_example():
    assert ops.split_quotas({0: 82, 1: 21}) == {0: (65, 17), 1: (17, 4)}
    with pytest.raises(ValueError):
        ops.split_quotas({0: 10, 1: 1})


def _ids(spark, n=103, positives=21):
    return spark.createDataFrame([(f"c{i}", 1 if i < positives else 0) for i in range(n)],
                                 "customer_id string, is_high_risk int")


def test_split_sizes_and_repeatability(spark):
    df = _ids(spark)
    a = ops.stratified_split(df).collect()
    b = ops.stratified_split(df.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sizes = {}
    for r in a:
        sizes[(r.is_high_risk, r.split)] = sizes.get((r.is_high_risk, r.split), 0) + 1
    assert sizes == {(0, "train"): 65, (0, "test"): 17, (1, "train"): 17, (1, "test"): 4}


def test_split_with_repeated_rows(spark):
    rows = [("hot", 0)] * 300 + [(f"c{i}", i % 2) for i in range(50)]
    df = spark.createDataFrame(rows, "customer_id string, is_high_risk int")
    out = ops.stratified_split(df)
    assert out.count() == 350
    test = out.where("split = 'test'").groupBy(LABEL).count().collect()
    quotas = ops.split_quotas({0: 325, 1: 25})
    assert {r[LABEL]: r["count"] for r in test} == {k: v[1] for k, v in quotas.items()}


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1.0, 1)], "total_transaction_value double, is_high_risk int")
    with pytest.raises(ops.MissingColumns, match="recency"):
        ops.usable_rows(df)


def _newton(z, y, iters=50):
    x = np.hstack([z, np.ones((len(z), 1))])
    w = np.zeros(x.shape[1])
    pen = np.eye(x.shape[1])
    pen[-1, -1] = 0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (p - y) + pen @ w
        h = x.T @ (x * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(h, g)
    return w


def test_split_of_a_hot_repeated_row_is_exact(spark, monkeypatch):
    monkeypatch.setattr(ops, "SPLIT_CHUNK_ROWS", 7)
    rows = [("hot", 0)] * 1000 + [(f"c{i}", 0) for i in range(10)] + [(f"p{i}", 1) for i in range(40)]
    df = spark.createDataFrame(rows, "customer_id string, is_high_risk int")
    out = ops.stratified_split(df)
    got = {(r.hot, r.is_high_risk, r.split): r["count"]
           for r in out.groupBy((F.col("customer_id") == "hot").alias("hot"), "is_high_risk", "split").count().collect()}
    quotas = ops.split_quotas({0: 1010, 1: 40})
    assert sum(v for (h, y, s), v in got.items() if y == 0 and s == "test") == quotas[0][1]
    assert sum(v for (h, y, s), v in got.items() if y == 1 and s == "test") == quotas[1][1]
    assert sum(got.values()) == len(rows)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, ops.stratified_split(df.repartition(5)).collect()))


def test_any_changed_file_changes_the_fingerprint(spark, tmp_path):
    (tmp_path / "t" / "part").mkdir(parents=True)
    nested = tmp_path / "t" / "part" / "f"
    nested.write_text("aa")
    before = workspace.input_fingerprint(spark, str(tmp_path / "t"))
    assert before == workspace.input_fingerprint(spark, str(tmp_path / "t"))
    os.utime(nested, (1, 1))
    assert before != workspace.input_fingerprint(spark, str(tmp_path / "t"))
