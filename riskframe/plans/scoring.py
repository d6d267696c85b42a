"""Scoring jobs: validated requests and current customers, scored by the served model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.times import MICROS_PER_DAY
from riskframe.operators import features as feature_ops
from riskframe.operators import requests as request_ops
from riskframe.operators import training as training_ops
from riskframe.plans.training import served_model
from riskframe.sources import workspace
from riskframe.sources.tables import read_table, transactions


def score_rows(model, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` plus risk_probability and prediction; a narrow transform, no shuffle."""
    return training_ops.probability_of_one(model.transform(rows)).select(
        *keys, "risk_probability", F.col("prediction").cast("int").alias("prediction")
    )


def score_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate every scoring request and score the valid ones; writes rejects and scores."""
    output_dir = output_dir or workspace.fresh_folder(spark, "score_batch")
    model = served_model(spark, tables_dir)
    checked = request_ops.checked_once(read_table(spark, tables_dir, "score_requests")).persist(StorageLevel.DISK_ONLY)
    try:
        request_ops.invalid(checked).write.mode("errorifexists").parquet(f"{output_dir}/rejected")
        score_rows(model, request_ops.valid(checked), ["request_id", "customer_id"]).write.mode("errorifexists").parquet(f"{output_dir}/scores")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{output_dir}/scores")


def score_customers_from_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current features of every customer with a valid time, scored by the served model.

    A customer whose values are all missing has no mean value; the model gets
    0 there, as it gets 0 for that customer's sum and count.
    """
    model = served_model(spark, tables_dir)
    feats = feature_ops.customer_features(transactions(spark, tables_dir)).where(F.col("recency").isNotNull())
    feats = feats.fillna(0.0, subset=["avg_transaction_value"])
    return score_rows(model, feats, ["customer_id"])


def probability_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Customers per equal-width bin of ``risk_probability`` on [0, 1]; empty bins kept.

    Bin i covers [i / bins, (i + 1) / bins), the last bin also holds 1.0. One
    pass over ``scored`` counts all bins, so that no row is scored twice.
    """
    score = F.col("risk_probability")
    index = F.when(score.isNotNull(), F.least(F.floor(score * F.lit(bins)), F.lit(bins - 1)))
    counts = scored.agg(
        F.array(*[F.struct(F.count_if(index == i).alias("customers"), F.sum(F.when(index == i, F.col("prediction"))).alias("flagged")) for i in range(bins)]).alias("counts"),
        F.count("risk_probability").alias("total"),
    )
    return counts.select(F.posexplode("counts").alias("bin", "x"), "total").select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        F.col("x.customers").alias("customers"),
        F.coalesce(F.col("x.flagged"), F.lit(0)).cast("long").alias("predicted_high_risk"),
        F.coalesce(F.try_divide(F.col("x.customers").cast("double"), F.col("total")), F.lit(0.0)).alias("share"),
    )


def risk_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the served model's risk probabilities spread over current customers, in ten bins.

    A monitoring view: a shift of customers between bins from one snapshot
    to the next shows the proxy label or the model drifting.
    """
    return probability_bins(score_customers_from_transactions(spark, tables_dir), 10)


def daily_tenths(scored: DataFrame) -> DataFrame:
    """Requests per UTC day of arrival and tenth of ``risk_probability``, empty tenths kept.

    Expects one row per request. A probability of 1 belongs to the last tenth.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    tenth = F.least(F.floor(F.col("risk_probability") * 10), F.lit(9))
    counts = scored.groupBy(day.alias("arrival_date")).agg(
        F.array(*[F.count_if(tenth == i) for i in range(10)]).alias("counts"), F.count(F.lit(1)).alias("day_requests")
    )
    return counts.select("arrival_date", F.posexplode("counts").alias("tenth", "requests"), "day_requests").withColumn(
        "share", F.col("requests") / F.col("day_requests")
    )


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the served risk probabilities spread on each day of arrival, to notice a decaying model or label."""
    valid = request_ops.validate_requests(read_table(spark, tables_dir, "score_requests"))
    return daily_tenths(score_rows(served_model(spark, tables_dir), valid, ["request_id", "received_at"]))
