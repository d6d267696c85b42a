"""Streams equal their batch jobs after a restart between micro-batches."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from riskframe.operators import features as feature_ops
from riskframe.operators import quality as quality_ops
from riskframe.streaming import features as feature_stream
from riskframe.streaming import ingest as ingest_stream
from riskframe.streaming import keyed
from riskframe.streaming import requests as request_stream
from riskframe.streaming.sources import parquet_stream

TX = (
    "transaction_id string, batch_id string, account_id string, subscription_id string, customer_id string, "
    "currency_code string, country_code int, provider_id string, product_id string, product_category string, "
    "channel_id string, amount double, value double, transaction_start_time string, pricing_strategy int, "
    "fraud_result int, received_at timestamp"
)


def _tx_row(tid, customer, text, value, received, batch):
    return (tid, batch, "AC1", "SB1", customer, "XCU", 700, "PV-1", "PR-1", "airtime", "CH-1", value, value, text,
            2, 0, dt.datetime.fromisoformat(received))


def _tx_batches(spark):
    first = [
        ("t1", "A", "2024-03-01T12:00:00Z", 100.0, "2024-03-01 12:00:05", "b1"),
        ("t2", "A", "2024-03-09T23:00:00Z", 300.0, "2024-03-09 23:00:01", "b1"),
        ("t3", "B", "bad", 5.0, "2024-03-09 23:10:00", "b2"),
        ("t4", None, "2024-03-10T01:00:00Z", 999.0, "2024-03-10 01:00:03", "b2"),
    ]
    second = [
        ("t2", "A", "2024-03-09T23:00:00Z", 300.0, "2024-03-09 23:00:01", "b1"),
        ("t2", "A", "2024-03-09T23:00:00Z", 310.0, "2024-03-12 08:00:00", "b9"),
        ("t5", "B", "2024-03-09T01:00:00Z", float("nan"), "2024-03-12 09:00:00", "b3"),
        ("t6", "C", None, 7.0, "2024-03-12 09:30:00", "b3"),
    ]
    return [spark.createDataFrame([_tx_row(*r) for r in b], TX) for b in (first, second)]


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _norm(df):
    rows = (tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())
    return sorted(rows, key=repr)


def _same(a, b):
    ra, rb = _norm(a), _norm(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            assert (math.isclose(u, v, rel_tol=1e-12) if isinstance(u, float) and isinstance(v, float) else u == v), (x, y)


def test_customer_state_and_ingest_survive_restart(spark, tmp_path):
    batches = _tx_batches(spark)
    schema = batches[0].schema
    feed, root = str(tmp_path / "feed"), str(tmp_path)
    for b in batches:
        _land(b, feed)
        stream = parquet_stream(spark, feed, schema)
        feature_stream.run_customer_state(stream, f"{root}/customers", f"{root}/ck1", compact_every=1)
        ingest_stream.run_ingest(parquet_stream(spark, feed, schema), f"{root}/clean", f"{root}/quarantine",
                                 f"{root}/ck2", compact_every=None)
    everything = batches[0].unionByName(batches[1])
    _same(feature_stream.current_customer_features(spark, f"{root}/customers"), feature_ops.customer_features(everything))
    want = quality_ops.latest_versions(everything)
    got = ingest_stream.current_clean(spark, f"{root}/clean").select(*want.columns)
    _same(got, want)
    assert got.where("transaction_id = 't2'").collect()[0].value == 310.0
    quarantined = keyed.log_rows(spark, f"{root}/quarantine")
    assert [r.transaction_id for r in quarantined.collect()] == ["t3"]


def test_compaction_reads_only_newer_batches(spark, tmp_path):
    table = str(tmp_path / "t")
    def mk(rows):
        return spark.createDataFrame(rows, "k string, v long")

    keyed.write_batch(mk([("a", 1), ("b", 1)]), table, 0)
    keyed.write_batch(mk([("a", 2)]), table, 1)
    order = [F.col(keyed.BATCH_COLUMN)]
    keyed.compact(spark, table, ["k"], order, 1)
    keyed.write_batch(mk([("b", 3)]), table, 2)
    got = {r.k: r.v for r in keyed.current(spark, table, ["k"], order).collect()}
    assert got == {"a": 2, "b": 3}


def test_a_compacted_table_is_read_without_merging_and_rows_travel_once(spark, tmp_path):
    table, rows = str(tmp_path / "t"), spark.createDataFrame([("a", 1, 7), ("a", 2, None), ("b", None, 5)], "k string, v long, w long")
    keyed.write_batch(rows, table, 0)
    merged = keyed.current(spark, table, ["k"], ["v", "w"])
    packed = merged._jdf.queryExecution().optimizedPlan().toString().split("max(struct(")[1].split(")")[0]
    assert packed.count("v, v#") == packed.count("w, w#") == 1
    keyed.compact(spark, table, ["k"], ["v", "w"], 0)
    after = keyed.current(spark, table, ["k"], ["v", "w"])
    assert "Aggregate" not in after._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(after.collect()) == sorted(merged.collect()) == [("a", 2, None, 0), ("b", None, 5, 0)]


def test_a_micro_batch_is_not_shuffled_again(spark, tmp_path, monkeypatch):
    # Made-up request bodies for the test.
    t0 = dt.datetime(2024, 1, 1)
    schema = "request_id bigint, customer_id string, sent_at timestamp, received_at timestamp, body string"
    requests = spark.createDataFrame([(1, "A", t0, t0, "{}"), (1, "A", t0, t0, "{}"), (2, "B", t0, t0, "{bad")], schema)
    feed, root, plans, write = str(tmp_path / "feed"), str(tmp_path), [], keyed.write_batch
    monkeypatch.setattr(keyed, "write_batch", lambda batch, *to: (plans.append(batch._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")), write(batch, *to)))
    _land(requests, feed)
    request_stream.run_validate(parquet_stream(spark, feed, requests.schema), f"{root}/ok", f"{root}/bad", f"{root}/ck")
    assert len(plans) == 2 and all(len(p) == 2 and "Aggregate" not in p[0] and "Deduplicate" not in p[0] for p in plans)
    assert request_stream.appended(spark, f"{root}/bad", ["request_id"]).count() == 2
