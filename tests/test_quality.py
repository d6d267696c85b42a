"""Duplicates, late rows, quarantine, ingest and run parameters against the expected-result SQL."""

from __future__ import annotations

import json

import pytest

from riskframe.plans import quality, runs
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("name", ["duplicate_transactions", "late_transactions", "quarantined_transactions"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(quality, name)(spark, tables_dir)
    assert_matches_sql(df, tables_dir, getattr(quality, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_expected_sql(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    df = quality.transaction_ingest(spark, tables_dir, str(tmp_path / "ingest"))
    assert df.groupBy("transaction_id").count().where("count > 1").count() == 0
    assert_matches_sql(df, tables_dir, quality.TRANSACTION_INGEST_SQL)
    report = json.loads((tmp_path / "ingest" / "report.json").read_text())
    assert report["clean_rows"] == df.count()
    assert report["quarantined"] == spark.read.parquet(str(tmp_path / "ingest" / "quarantine")).count()
    assert report["input_rows"] == report["quarantined"] + report["clean_rows"] + report["replays"] + report["corrections"]


def test_run_parameters(spark, sf001):
    assert_matches_sql(runs.run_parameters(spark, sf001), sf001, runs.RUN_PARAMETERS_SQL)
