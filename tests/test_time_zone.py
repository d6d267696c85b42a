"""Results do not depend on the session time zone or ANSI mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.plans import exports, features, quality


def _micros(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "timestamp" else F.col(f.name)
            for f in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", [features.snapshot_date, features.rfm_features, quality.late_transactions])
def test_same_instants_in_any_zone(spark, tiny, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _micros(job(spark, tiny))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = _micros(job(spark, tiny))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == pacific


def test_csv_roundtrip_across_zones(spark, tiny, tmp_path):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        back = exports.transactions_csv_roundtrip(spark, tiny, str(tmp_path))
        got = _micros(back.select("transaction_id", "received_at"))
        want = _micros(spark.read.parquet(f"{tiny}/transactions.parquet").select("transaction_id", "received_at"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want


@pytest.mark.parametrize("job", [features.customer_features, quality.quarantined_transactions])
def test_same_rows_with_ansi_off(spark, odd, job):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = sorted(map(tuple, job(spark, odd).collect()), key=repr)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = sorted(map(tuple, job(spark, odd).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert len(strict) == len(lenient)
    assert [r[0] for r in strict] == [r[0] for r in lenient]


def test_validation_same_with_ansi_off(spark, odd):
    from riskframe.plans import requests

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = sorted(map(tuple, requests.rejected_requests(spark, odd).collect()), key=repr)
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = sorted(map(tuple, requests.rejected_requests(spark, odd).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient
