"""Jobs on what customers do over time, from the ``transactions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import dormancy, features
from riskframe.plans.sql_common import nan_null, valid_time
from riskframe.sources import workspace
from riskframe.sources.tables import transactions


def customer_dormancy(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tells customers unusually silent for their own rhythm from those who buy rarely; writes the curve behind it."""
    output_dir = output_dir or workspace.fresh_folder(spark, "customer_dormancy")
    rows = transactions(spark, tables_dir)
    dormancy.rhythms(rows).write.parquet(f"{output_dir}/rhythms")
    customers = spark.read.parquet(f"{output_dir}/rhythms")
    dormancy.survival_curve(dormancy.event_gaps(rows), customers).write.parquet(f"{output_dir}/curve")
    return dormancy.dormancy(customers, spark.read.parquet(f"{output_dir}/curve"))


def behaviour_training_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes a training table whose label is what customers did after past cut-offs, so that no feature contains it."""
    output_dir = output_dir or workspace.fresh_folder(spark, "behaviour_training_table")
    features.behaviour_labels(transactions(spark, tables_dir)).write.parquet(f"{output_dir}/training_rows")
    return spark.read.parquet(f"{output_dir}/training_rows")


BEHAVIOUR_TRAINING_TABLE_SQL = f"""
WITH timed AS (SELECT customer_id, transaction_id, {valid_time('transaction_start_time')} AS t, {nan_null('value')} AS v FROM transactions),
cutoffs AS (SELECT max(t) + INTERVAL 1 DAY - to_days(d) AS cutoff FROM timed, (VALUES (30), (60), (90)) days(d) GROUP BY d),
returned AS (SELECT DISTINCT cutoff, customer_id FROM timed JOIN cutoffs ON t >= cutoff AND t < cutoff + INTERVAL 30 DAY)
SELECT cutoff, b.customer_id, CAST(coalesce(sum(v), 0) AS DOUBLE) AS total_transaction_value, avg(v) AS avg_transaction_value,
       count(v) AS transaction_count, coalesce(stddev_samp(v), 0) AS std_dev_transaction_value,
       (epoch_us(cutoff) - max(epoch_us(t))) // 86400000000 AS recency, count(transaction_id) AS frequency,
       CAST(coalesce(sum(v), 0) AS DOUBLE) AS monetary,
       CASE WHEN (cutoff, b.customer_id) IN (SELECT (cutoff, customer_id) FROM returned) THEN 0 ELSE 1 END AS went_silent
FROM timed b JOIN cutoffs ON t < cutoff
WHERE b.customer_id IS NOT NULL GROUP BY cutoff, b.customer_id
"""
