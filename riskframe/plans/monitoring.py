"""Jobs that judge models and their inputs: drift, calibration, margins, a scorecard and encoded categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import calibration, drift, encoding, requests, scorecard, training
from riskframe.plans.segments import risk_flag
from riskframe.sources import workspace
from riskframe.sources.tables import read_table, transactions


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of a day's valid scoring requests is from the training table, to tell when to retrain."""
    valid = requests.validate_requests(read_table(spark, tables_dir, "score_requests"))
    return drift.feature_drift(valid, training.usable_rows(read_table(spark, tables_dir, "training_rows")))


def woe_scorecard(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fits a scorecard on the training table; writes it, with each feature's information value, for scoring by hand."""
    output_dir = output_dir or workspace.fresh_folder(spark, "woe_scorecard")
    scorecard.fit_scorecard(training.usable_rows(read_table(spark, tables_dir, "training_rows"))).write.parquet(f"{output_dir}/card")
    card = spark.read.parquet(f"{output_dir}/card")
    scorecard.information_values(card).write.parquet(f"{output_dir}/information_values")
    return card


def calibrated_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each hold-out score of each fit means as a probability of high risk."""
    return calibration.calibrated_probabilities(read_table(spark, tables_dir, "holdout_scores"))


def best_model_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the best fit's lead in AUC over each other fit exceeds chance, before it is served."""
    return calibration.best_model_margin(*(read_table(spark, tables_dir, t) for t in ("holdout_scores", "model_runs")))


def category_risk_encoding(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """What customers buy, from whom and through which channel as three risk features; writes the weight of every category."""
    output_dir = output_dir or workspace.fresh_folder(spark, "category_risk_encoding")
    encoded = {"product_category_woe": encoding.plain_category("product_category"), "provider_woe": F.col("provider_id"), "channel_woe": F.col("channel_id")}
    shares = encoding.category_shares(transactions(spark, tables_dir), risk_flag(spark, tables_dir), encoded)
    encoding.category_weights(shares).write.parquet(f"{output_dir}/weights")
    return encoding.encode_customers(shares, spark.read.parquet(f"{output_dir}/weights"), list(encoded))
