"""Segmentation: given centroids against the expected-result SQL, and the k-means invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators import segments as ops
from riskframe.plans import segments as plans
from tests.conftest import assert_matches_sql

NAMES = ["scaler_constants", "standardized_rfm", "segment_assignment", "segmentation_cost",
         "segment_summary", "riskiest_segment", "risk_flag"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(plans, name)(spark, tables_dir)
    assert_matches_sql(df, tables_dir, getattr(plans, f"{name.upper()}_SQL"), rel=1e-7)


def test_three_separated_segments(spark):
    rows = [(str(i), r, f, m) for i, (r, f, m) in enumerate(
        [(1, 50, 5000.0), (2, 52, 5200.0), (3, 48, 4800.0), (20, 10, 1000.0), (22, 12, 1200.0),
         (25, 11, 1100.0), (88, 1, 50.0), (90, 2, 80.0), (91, 1, 20.0)], start=1)]
    rfm = spark.createDataFrame(rows, "customer_id string, recency long, frequency long, monetary double")
    seg = plans.fit_segmentation(spark, rfm, starts=3)
    assigned = ops.assign(rfm, seg)
    summary = {r.cluster_id: r for r in ops.segment_summary(assigned).collect()}
    got = sorted((r.mean_recency, r.mean_frequency, r.mean_monetary) for r in summary.values())
    assert got == [(2.0, 50.0, 5000.0), (22.33, 11.0, 1100.0), (89.67, 1.33, 50.0)]
    flagged = ops.flag(assigned, ops.riskiest_cluster(ops.segment_summary(assigned)))
    risky = {r.customer_id for r in flagged.where("is_high_risk = 1").collect()}
    assert risky == {"7", "8", "9"}


def test_rounding_is_half_even_on_the_double(spark):
    df = spark.createDataFrame([(0, 0.125), (0, 1.015)], "cluster_id int, v double")
    got = [r[0] for r in df.select(ops.round_cents(F.col("v"))).collect()]
    assert got == [0.12, 1.01]


def test_kmeans_invariants(spark, sf001):
    seg, _ = plans.stored_segmentation(spark, sf001)
    out = plans.kmeans_segments(spark, sf001)
    rfm = plans._rfm(spark, sf001)
    assigned = ops.assign(rfm, seg).cache()
    assert out.count() == ops.usable(rfm).count()
    assert out.select("cluster_id").distinct().count() == 3
    centers = sorted(seg.centers)
    assert list(seg.centers) == centers
    means = {r.cluster_id: r for r in assigned.groupBy("cluster_id").agg(*[F.avg(z).alias(z) for z in ops.Z]).collect()}
    for j, c in enumerate(seg.centers):
        assert tuple(means[j][z] for z in ops.Z) == pytest.approx(c, abs=1e-9)
    for r in assigned.collect():
        z = (r.z_recency, r.z_frequency, r.z_monetary)
        d = [sum((a - b) ** 2 for a, b in zip(z, c)) for c in seg.centers]
        assert d[r.cluster_id] <= min(d) + 1e-12
    assigned.unpersist()


def test_proxy_label_and_training_table(spark, sf001, tmp_path):
    labelled = plans.proxy_risk_label(spark, sf001, str(tmp_path / "label"))
    flagged = labelled.where("is_high_risk = 1").select("cluster_id").distinct().collect()
    assert len(flagged) == 1
    summary = spark.read.parquet(str(tmp_path / "label" / "segment_summary")).collect()
    top = max(summary, key=lambda r: (r.mean_recency, -r.cluster_id))
    assert flagged[0].cluster_id == top.cluster_id
    table = plans.training_table_build(spark, sf001, str(tmp_path / "build"))
    assert table.columns[0] == "customer_id" and table.columns[-1] == "is_high_risk"
    assert table.count() == labelled.count()
    export = spark.read.option("header", True).csv(str(tmp_path / "build" / "export"))
    assert "customer_id" not in export.columns and export.count() == table.count()


def test_stored_cluster_ids_come_back(spark):
    rows = [("m", i, None, float(c), 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0) for i, c in ((1, 10), (2, 20), (5, 30))]
    stored = spark.createDataFrame(rows, ops.CENTROID_SCHEMA)
    seg = ops.load_segmentations(stored)["m"]
    rfm = spark.createDataFrame([("a", 31, 0, 0.0), ("b", 9, 0, 0.0), ("c", 15, 0, 0.0)], "customer_id string, recency long, frequency long, monetary double")
    assert {r.customer_id: r.cluster_id for r in ops.assign(rfm, seg).collect()} == {"a": 5, "b": 1, "c": 1}
    cost = [tuple(r) for r in ops.segmentation_cost(rfm, stored).collect()]
    assert cost == [("m", 27.0, 3, 2)]  # 1 + 1 + 25 from the centres at 30, 10 and 10
    assert [tuple(r) for r in ops.segmentation_cost(rfm.limit(0), stored).collect()] == [("m", 0.0, 0, 0)]
