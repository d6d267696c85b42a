"""The CSV workflow: raw CamelCase file -> training table -> fitted and selected models."""

from __future__ import annotations

import pytest

from riskframe import FEATURES, LABEL
from riskframe.plans import csv_jobs
from riskframe.sources.csv import HeaderMismatch, read_transactions_csv, snake_case


def test_snake_case_rule():
    assert [snake_case(c) for c in ["TransactionId", "CustomerId", "TransactionStartTime", "FraudResult",
                                    "value", "received_at"]] == [
        "transaction_id", "customer_id", "transaction_start_time", "fraud_result", "value", "received_at"]


def test_raw_csv_to_selected_model(spark, sf001, tmp_path):
    tx = spark.read.parquet(f"{sf001}/transactions.parquet").drop("received_at")
    camel = tx.toDF(*["".join(p.capitalize() for p in c.split("_")) for c in tx.columns])
    raw = str(tmp_path / "raw")
    camel.write.option("header", True).csv(raw)
    back = read_transactions_csv(spark, raw)
    assert back.columns == tx.columns and back.count() == tx.count()
    table = csv_jobs.build_training_table_csv(spark, raw, str(tmp_path / "build"))
    assert table.columns == ["customer_id", *FEATURES, LABEL]
    assert table.where(f"{LABEL} = 1").count() > 0
    result = csv_jobs.train_and_select_csv(spark, str(tmp_path / "build" / "export"), str(tmp_path / "train"))
    assert sorted(r.model_type for r in result.collect()) == ["LogisticRegression", "RandomForestClassifier"]
    assert result.where("is_best").count() == 1


def test_missing_inputs_fail_clearly(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_transactions_csv(spark, str(tmp_path / "nothing"))
    spark.createDataFrame([("1", "x")], "a string, b string").write.option("header", True).csv(str(tmp_path / "t"))
    with pytest.raises(HeaderMismatch, match="transaction_id"):
        read_transactions_csv(spark, str(tmp_path / "t"))


def test_command_line_profile(spark, tiny, capsys):
    from riskframe.__main__ import main

    assert main(["profile", tiny]) == 0
    assert "numeric_summary" in capsys.readouterr().out


def test_other_time_layouts(spark, tmp_path):
    lines = ["TransactionId,CustomerId,TransactionStartTime,Value"] + [f"t{i},c{i % 7},{1 + i % 28:02d}/01/2026 10:00,{i}.5" for i in range(60)]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="time_pattern"):
        csv_jobs.build_training_table_csv(spark, str(tmp_path / "raw.csv"), str(tmp_path / "a"))
    table = csv_jobs.build_training_table_csv(spark, str(tmp_path / "raw.csv"), str(tmp_path / "b"), "dd/MM/yyyy HH:mm")
    assert table.count() == 7 and table.where("recency IS NULL").count() == 0
