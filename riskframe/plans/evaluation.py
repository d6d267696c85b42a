"""Evaluation jobs over hold-out scores and the recorded fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import metrics as ops
from riskframe.operators import runs as run_ops
from riskframe.sources import workspace
from riskframe.sources.tables import read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holdout_scores")


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hold-out row with its predicted class: 1 above 0.5, 0 at or below, NULL without a score."""
    return ops.with_prediction(_scores(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positives and negatives per fit, and the rows it left unscored."""
    return ops.confusion_counts(_scores(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per fit, ties counted as one half; NULL when one label is absent."""
    return ops.roc_auc(_scores(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 (positive class 1) and ROC AUC per fit."""
    return ops.classification_metrics(_scores(spark, tables_dir))


def _comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "model_runs")
    computed = ops.classification_metrics(_scores(spark, tables_dir))
    return run_ops.model_comparison(runs, computed)


def model_comparison(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every recorded fit with its metrics; computed rows that the run records lack are appended there."""
    output_dir = output_dir or workspace.workspace(spark, "run_records")
    comparison = _comparison(spark, tables_dir)
    records, computed = f"{output_dir}/computed_metrics", comparison.where("source = 'computed'")
    if workspace.exists(spark, records):
        computed = computed.join(spark.read.parquet(records).select("run_id"), "run_id", "left_anti").select(*computed.columns)
    computed.write.mode("append").parquet(records)
    return comparison


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded fit with the highest AUC (ties: latest, then smallest id) and where its model is kept."""
    runs = read_table(spark, tables_dir, "model_runs")
    return run_ops.best_model(runs, _comparison(spark, tables_dir))


HOLDOUT_PREDICTIONS_SQL = """
SELECT run_id, customer_id, label, score,
       CASE WHEN score > 0.5 THEN 1 WHEN score IS NOT NULL THEN 0 END AS prediction
FROM holdout_scores
"""

_CONFUSION = """
SELECT run_id,
       count(*) FILTER (WHERE score IS NOT NULL AND label = 1 AND score > 0.5) AS tp,
       count(*) FILTER (WHERE score IS NOT NULL AND label = 0 AND score > 0.5) AS fp,
       count(*) FILTER (WHERE score IS NOT NULL AND label = 0 AND score <= 0.5) AS tn,
       count(*) FILTER (WHERE score IS NOT NULL AND label = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (WHERE score IS NULL) AS unscored
FROM holdout_scores GROUP BY run_id
"""

CONFUSION_COUNTS_SQL = _CONFUSION

_AUC = """
WITH s AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM holdout_scores WHERE score IS NOT NULL GROUP BY run_id, score
),
c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
),
a AS (
  SELECT run_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
         sum(pos * (below + neg / 2.0)) AS pairs
  FROM c GROUP BY run_id
)
SELECT run_id, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN pairs / (positives * negatives) END AS auc
FROM a
"""

ROC_AUC_SQL = _AUC

CLASSIFICATION_METRICS_SQL = f"""
WITH cm AS ({_CONFUSION}), au AS ({_AUC})
SELECT cm.run_id, tp + fp + tn + fn AS rows,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_score,
       au.auc
FROM cm LEFT JOIN au USING (run_id)
"""

_COMPARISON = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}),
ids AS (SELECT run_id FROM model_runs UNION SELECT run_id FROM m)
SELECT ids.run_id, r.experiment_id, r.model_type, r.status,
       CASE WHEN m.run_id IS NOT NULL THEN m.accuracy ELSE r.accuracy END AS accuracy,
       CASE WHEN m.run_id IS NOT NULL THEN m.precision ELSE r.precision END AS precision,
       CASE WHEN m.run_id IS NOT NULL THEN m.recall ELSE r.recall END AS recall,
       CASE WHEN m.run_id IS NOT NULL THEN m.f1_score ELSE r.f1_score END AS f1_score,
       CASE WHEN m.run_id IS NOT NULL THEN m.auc ELSE r.auc END AS auc,
       r.created_at,
       CASE WHEN m.run_id IS NOT NULL THEN 'computed' ELSE 'logged' END AS source
FROM ids LEFT JOIN model_runs r USING (run_id) LEFT JOIN m USING (run_id)
"""

MODEL_COMPARISON_SQL = _COMPARISON

BEST_MODEL_SQL = f"""
WITH c AS ({_COMPARISON})
SELECT c.run_id, c.model_type, c.auc, c.created_at, r.artifact_uri
FROM c LEFT JOIN model_runs r USING (run_id)
WHERE c.auc IS NOT NULL
ORDER BY c.auc DESC, c.created_at DESC NULLS LAST, c.run_id
LIMIT 1
"""
