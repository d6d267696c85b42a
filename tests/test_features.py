"""Customer features: day boundaries, nulls, repeats and the expected-result SQL."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from riskframe.operators import features as ops
from riskframe.plans import features as plans
from tests.conftest import assert_matches_sql, assert_same_rows

TX_SCHEMA = "transaction_id string, customer_id string, transaction_start_time string, value double"


def _tx(spark, rows):
    return spark.createDataFrame(rows, TX_SCHEMA)


def test_value_statistics_columns_and_single_transaction(spark):
    df = spark.createDataFrame([("t1", "1", "2024-01-01T00:00:00Z", 100.0), ("t2", "1", "2024-01-02T00:00:00Z", 200.0),
                                ("t3", "2", "2024-01-02T00:00:00Z", 50.0)], TX_SCHEMA)
    out = ops.value_statistics(df)
    assert out.columns == ["customer_id", "total_transaction_value", "avg_transaction_value",
                           "transaction_count", "std_dev_transaction_value"]
    got = {r.customer_id: tuple(r)[1:] for r in out.collect()}
    assert got["1"] == pytest.approx((300.0, 150.0, 2, 70.71067811865476))
    assert got["2"] == (50.0, 50.0, 1, 0.0)


def test_day_boundaries_nulls_and_repeats(spark):
    rows = [
        ("t1", "A", "2024-03-01T12:00:00Z", 100.0),
        ("t2", "A", "2024-03-09T23:00:00Z", 300.0),
        ("t3", "B", "2024-03-09T01:00:00Z", 50.0),
        ("t4", "C", "2024-03-05T00:00:00Z", None),
        (None, "D", "2024-03-08T01:00:01Z", 70.0),
        ("t6", None, "2024-03-10T01:00:00Z", 999.0),
        ("t7", "E", None, 10.0),
        ("t7", "E", None, 10.0),
        ("t8", "F", "2024-02-30T01:00:00Z", float("nan")),
    ]
    df = _tx(spark, rows)
    snap = ops.snapshot_date(df).collect()[0]
    assert str(snap.snapshot_time) == "2024-03-11 01:00:00"
    got = [tuple(r) for r in ops.customer_features(df).select(
        "customer_id", "recency", "frequency", "monetary", "avg_transaction_value",
        "transaction_count", "std_dev_transaction_value").collect()]
    want = [
        ("A", 1, 2, 400.0, 200.0, 2, 141.4213562373095),
        ("B", 2, 1, 50.0, 50.0, 1, 0.0),
        ("C", 6, 1, 0.0, None, 0, 0.0),
        ("D", 2, 0, 70.0, 70.0, 1, 0.0),
        ("E", None, 2, 20.0, 10.0, 2, 0.0),
        ("F", None, 1, 0.0, None, 0, 0.0),
    ]
    assert_same_rows(got, want)


def test_customer_lookup_keeps_global_snapshot(spark):
    df = _tx(spark, [("a", "X", "2024-01-01T00:00:00Z", 1.0), ("b", "Y", "2024-01-05T00:00:00Z", 2.0)])
    row = ops.customer_lookup(df, "X").collect()
    assert len(row) == 1 and row[0].recency == 5


def test_empty_table_has_null_snapshot(spark):
    df = _tx(spark, [])
    snap = ops.snapshot_date(df).collect()
    assert len(snap) == 1 and snap[0].latest_event_time is None and snap[0].snapshot_time is None
    assert ops.rfm_features(df).count() == 0


@pytest.mark.parametrize("name", ["snapshot_date", "rfm_features", "value_statistics", "customer_features", "customer_lookup"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(plans, name)(spark, tables_dir)
    sql = getattr(plans, f"{name.upper()}_SQL")
    assert_matches_sql(df, tables_dir, sql)


def test_window_keeps_dormant_customers(spark):
    df = _tx(spark, [
        ("a", "X", "2024-01-01T00:00:00Z", 5.0), ("b", "X", "2024-01-09T00:00:00Z", 1.0), ("b", "X", "2024-01-09T00:00:00Z", 3.0),
        ("c", "dormant", "2024-01-03T00:00:00Z", 7.0), ("d", "later", "2024-01-11T00:00:01Z", 7.0), ("e", "untimed", "soon", 7.0),
    ])
    at = datetime(2024, 1, 10, tzinfo=timezone.utc)
    got = [tuple(r) for r in ops.customer_features_window(df, at, days=7).collect()]
    assert_same_rows(got, [("X", 4.0, 2.0, 2, 2.0**0.5, 1, 2, 4.0), ("dormant", 0.0, None, 0, 0.0, 7, 0, 0.0)])


def test_window_matches_sql(spark, tiny):
    assert_matches_sql(plans.customer_features_window(spark, tiny), tiny, plans.CUSTOMER_FEATURES_WINDOW_SQL)
