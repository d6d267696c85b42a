"""The two file-driven jobs of a plain CSV workflow.

``build_training_table_csv`` reads a raw transaction file and writes the
training table (Parquet and headed CSV); ``train_and_select_csv`` reads that
CSV export (with or without the customer key) and fits, evaluates, records
and selects the classifiers, comparing with any earlier run records given.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import FEATURES, LABEL
from riskframe.operators import features as feature_ops
from riskframe.operators import segments as segment_ops
from riskframe.plans.segments import fit_segmentation
from riskframe.plans.training import RUN_COLUMNS, fit_and_record
from riskframe.sources import workspace
from riskframe.sources.csv import read_training_csv, read_transactions_csv


def build_training_table_csv(spark: SparkSession, transactions_csv: str, output_dir: str, time_pattern: str | None = None) -> DataFrame:
    """Raw transaction CSV -> features and proxy label per customer, written to ``output_dir``.

    ``time_pattern`` is the layout of event times, if not ``2026-01-31T23:59:59Z``.
    """
    workspace.ensure_checkpoint_dir(spark)
    tx = read_transactions_csv(spark, transactions_csv, time_pattern)
    feats = feature_ops.customer_features(tx).checkpoint()
    if feats.where(F.col("recency").isNotNull()).isEmpty():
        raise ValueError(f"no event time in {transactions_csv} can be read; pass the layout as time_pattern")
    seg = fit_segmentation(spark, feats)
    assigned = segment_ops.assign(feats, seg)
    summary = segment_ops.segment_summary(assigned)
    labelled = segment_ops.flag(assigned, segment_ops.riskiest_cluster(summary))
    labelled.select("customer_id", *FEATURES, LABEL).write.mode("overwrite").parquet(f"{output_dir}/training_table")
    table = spark.read.parquet(f"{output_dir}/training_table")
    table.select(*FEATURES, LABEL).write.mode("overwrite").option("header", True).csv(f"{output_dir}/export")
    summary.write.mode("overwrite").parquet(f"{output_dir}/segment_summary")
    left_out = feats.where(F.col("recency").isNull()).count()
    workspace.write_text(spark, f"{output_dir}/report.json",
                         json.dumps({"customers": table.count(), "left_out_without_valid_time": left_out}))
    return table


def train_and_select_csv(spark: SparkSession, training_csv: str, output_dir: str, runs: DataFrame | None = None) -> DataFrame:
    """Training CSV -> two fitted, evaluated and recorded classifiers, best marked."""
    rows = read_training_csv(spark, training_csv, FEATURES, LABEL)
    if runs is None:
        schema = "run_id string, experiment_id string, model_type string, status string, accuracy double, " \
                 "precision double, recall double, f1_score double, auc double, created_at timestamp, artifact_uri string"
        runs = spark.createDataFrame([], schema)
    fit_and_record(spark, rows, runs.select(*RUN_COLUMNS), output_dir)
    return spark.read.parquet(f"{output_dir}/result")
