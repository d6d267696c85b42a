"""Whether flagged customers came back after past cut-offs."""

from __future__ import annotations

from riskframe.operators.segments import CENTROID_SCHEMA
from riskframe.plans import segments


def test_labels_rest_on_earlier_rows_alone(spark, tmp_path):
    log = [
        ("a", "active", "2024-03-11T12:00:00Z", 0.0), ("b", "active", "2024-03-12T00:00:00Z", 0.0),
        ("c", "dormant", "2024-01-10T00:00:00Z", None), ("d", "new", "2024-04-10T00:00:00Z", 5.0),
        ("e", None, "2024-01-10T00:00:00Z", 5.0), ("f", "untimed", "soon", 5.0),
    ]
    schema = "transaction_id string, customer_id string, transaction_start_time string, value double"
    spark.createDataFrame(log, schema).write.parquet(f"{tmp_path}/transactions.parquet")
    centres = spark.sql("""SELECT 'm' AS model_id, id AS cluster_id, TIMESTAMP '2024-01-01' AS fitted_at, recency, 1D, 0D, 0D, 0D, 0D, 1D, 1D, 1D
                           FROM VALUES (4, 0D), (7, 50D) AS t(id, recency)""")
    centres.toDF(*[c.split()[0] for c in CENTROID_SCHEMA.split(", ")]).write.parquet(f"{tmp_path}/segment_centroids.parquet")
    out = segments.proxy_label_backtest(spark, str(tmp_path), days_back=(30,))
    got = out.selectExpr("cutoff = TIMESTAMP '2024-03-12 00:00:00Z'", "is_high_risk", "customers", "returned", "return_rate").collect()
    assert sorted(map(tuple, got)) == [(True, 0, 1, 1, 1.0), (True, 1, 1, 0, 0.0)]
