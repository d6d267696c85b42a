"""Profiling: worked examples, edge cases, exact quantiles and the expected-result SQL."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskframe.operators import order_stats
from riskframe.operators import profiling as ops
from riskframe.plans import profiling as plans
from tests.conftest import assert_matches_sql

AMOUNTS = [-50.0, 0.0, 10.0, 20.0, 30.0, 40.0, 50.0, 450.0, None]


def _amounts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "amount double")


def test_summary_example(spark):
    row = ops.numeric_summary(spark, _amounts(spark, AMOUNTS)).collect()[0]
    assert row["count"] == 8
    assert row["mean"] == pytest.approx(68.75)
    assert row["std"] == pytest.approx(157.06572782482772)
    assert (row["min"], row["q25"], row["q50"], row["q75"], row["max"]) == pytest.approx((-50, 7.5, 25, 42.5, 450))


def test_box_example(spark):
    r = ops.box_statistics(spark, _amounts(spark, AMOUNTS)).collect()[0]
    assert (r.lower_fence, r.upper_fence, r.lower_whisker, r.upper_whisker, r.outliers) == (-45, 95, 0, 50, 2)
    assert sorted(x.amount for x in ops.outlier_rows(
        spark, spark.createDataFrame([("t", "c", v, "x", None) for v in AMOUNTS],
                                     "transaction_id string, customer_id string, amount double, "
                                     "transaction_start_time string, received_at timestamp")).collect()) == [-50, 450]


def test_histogram_example_and_edges(spark):
    rows = ops.histogram(spark, _amounts(spark, AMOUNTS)).orderBy("bin").collect()
    assert len(rows) == 50
    assert [r.bin for r in rows if r["count"] == 1] == [0, 5, 6, 7, 8, 9, 10, 49]
    grid = [round(i / 100, 2) for i in range(101)]
    got = [r["count"] for r in ops.histogram(spark, _amounts(spark, grid)).orderBy("bin").collect()]
    want, _ = np.histogram(grid, bins=50)
    assert got == list(want)


def test_histogram_constant_and_empty(spark):
    rows = ops.histogram(spark, _amounts(spark, [3.0, 3.0])).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5 and sum(r["count"] for r in rows) == 2
    assert ops.histogram(spark, _amounts(spark, [None])).count() == 0


def test_density_example(spark):
    rows = ops.density(spark, _amounts(spark, AMOUNTS)).orderBy("point").collect()
    assert len(rows) == 200
    assert rows[0].bandwidth == pytest.approx(103.62473518808123)
    assert rows[0].density == pytest.approx(0.002688958257407682)
    assert rows[-1].density == pytest.approx(0.000482025581734773)
    assert ops.density(spark, _amounts(spark, [1.0, 1.0])).count() == 0


def test_exact_quantiles_against_numpy(spark):
    rng = np.random.default_rng(7)
    hot = [1000.0] * 3000
    values = list(rng.lognormal(7, 2, 4000).round(2)) + hot + list(rng.normal(0, 1e-9, 500))
    df = _amounts(spark, [float(v) for v in values])
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    _, q = order_stats.quantiles(spark, df, ["amount"], probs, accuracy=16)
    for p in probs:
        assert q["amount"][p] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-15)


def test_quantiles_of_extreme_and_repeated_values(spark):
    values = [0.0, 5e-324, -math.inf, math.inf, 1.0] + [7.0] * 500 + [float(i) for i in range(300)]
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 1.0]
    for accuracy in (8, 10_000):
        got = order_stats.order_statistics(_amounts(spark, values), {"amount": list(range(0, 805, 23)) + [804]}, {"amount": 805}, accuracy)
        assert got == {("amount", r): sorted(values)[r] for r in [*range(0, 805, 23), 804]}
    assert order_stats.quantiles(spark, _amounts(spark, values), ["amount"], probs)[1]["amount"][0.5] == 7.0


def test_category_rank_is_code_point_order(spark):
    df = spark.createDataFrame([(c,) for c in ["b", "B", " b", "b ", "b", None]], "product_category string")
    rows = [(r.product_category, r["count"], r["rank"]) for r in ops.category_counts(df).orderBy("rank").collect()]
    assert rows == [("b", 2, 1), (" b", 1, 2), ("B", 1, 3), ("b ", 1, 4)]


NAMES = ["table_shape", "column_overview", "numeric_summary", "amount_histogram", "amount_density",
         "category_counts", "missing_values", "box_statistics", "outlier_rows", "preview"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(plans, name)(spark, tables_dir)
    assert_matches_sql(df, tables_dir, getattr(plans, f"{name.upper()}_SQL"), rel=1e-7)


def test_approximate_quartiles_within_rank_error(spark, sf001):
    exact = {r.column_name: r for r in plans.numeric_summary(spark, sf001).collect()}
    approx = {r.column_name: r for r in plans.approx_numeric_summary(spark, sf001).collect()}
    tx = spark.read.parquet(f"{sf001}/transactions.parquet")
    for c, e in exact.items():
        a = approx[c]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        vals = sorted(v[0] for v in tx.select(c).collect() if v[0] is not None and v[0] == v[0])
        n = len(vals)
        for p, q in [(0.25, a.q25), (0.5, a.q50), (0.75, a.q75)]:
            lo_rank = vals.index(q)
            hi_rank = n - 1 - vals[::-1].index(q)
            target = (n - 1) * p
            assert lo_rank - 0.01 * n <= target <= hi_rank + 0.01 * n


def test_approx_distinct_customers(spark, sf001):
    r = plans.approx_distinct_customers(spark, sf001).collect()[0]
    tx = spark.read.parquet(f"{sf001}/transactions.parquet")
    exact = tx.where("customer_id is not null").select("customer_id").distinct().count()
    assert abs(r.customers - exact) <= 0.02 * exact and r.transactions == tx.count()


def test_profile_report_has_every_section(spark, tiny):
    sections = {r.section for r in plans.profile_report(spark, tiny).select("section").distinct().collect()}
    assert sections >= {"shape", "column_overview", "numeric_summary", "amount_histogram", "amount_density",
                        "category_counts", "box_statistics"}
