"""Customer feature jobs over the ``transactions`` table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import features as ops
from riskframe.plans.sql_common import nan_null, valid_time
from riskframe.sources.tables import transactions

HEAVIEST_CUSTOMER = "CU00000000007"


def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid event time over all rows and the snapshot 24 hours later."""
    return ops.snapshot_date(transactions(spark, tables_dir))


def rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every customer."""
    return ops.rfm_features(transactions(spark, tables_dir))


def value_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, mean, count and sample standard deviation of transaction value per customer."""
    return ops.value_statistics(transactions(spark, tables_dir))


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven model features of every customer."""
    return ops.customer_features(transactions(spark, tables_dir))


def customer_lookup(spark: SparkSession, tables_dir: str, customer: str = HEAVIEST_CUSTOMER) -> DataFrame:
    """The seven features of one customer (snapshot still taken over all rows)."""
    return ops.customer_lookup(transactions(spark, tables_dir), customer)


def customer_features_window(spark: SparkSession, tables_dir: str, snapshot: datetime | None = None, days: int = 90) -> DataFrame:
    """The seven features over a trailing window, to describe customers anew for each period."""
    return ops.customer_features_window(transactions(spark, tables_dir), snapshot, days)


_CLEAN = f"""
clean AS (
  SELECT customer_id, transaction_id, {valid_time('transaction_start_time')} AS t,
         {nan_null('value')} AS v
  FROM transactions
),
snap AS (SELECT max(t) AS latest FROM clean),
per_customer AS (
  SELECT customer_id,
         max(t) AS last_t,
         count(transaction_id) AS frequency,
         coalesce(sum(v), 0) AS total_transaction_value,
         avg(v) AS avg_transaction_value,
         count(v) AS transaction_count,
         coalesce(stddev_samp(v), 0) AS std_dev_transaction_value
  FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

_RECENCY = "CAST(floor(epoch_us(s.latest - c.last_t)::DOUBLE / 86400000000) AS BIGINT) + 1"

SNAPSHOT_DATE_SQL = f"""
WITH {_CLEAN}
SELECT latest AS latest_event_time, latest + INTERVAL 1 DAY AS snapshot_time FROM snap
"""

RFM_FEATURES_SQL = f"""
WITH {_CLEAN}
SELECT c.customer_id, {_RECENCY} AS recency, c.frequency,
       CAST(c.total_transaction_value AS DOUBLE) AS monetary
FROM per_customer c CROSS JOIN snap s
"""

VALUE_STATISTICS_SQL = f"""
WITH {_CLEAN}
SELECT customer_id, CAST(total_transaction_value AS DOUBLE) AS total_transaction_value,
       avg_transaction_value, transaction_count, std_dev_transaction_value
FROM per_customer
"""

CUSTOMER_FEATURES_SQL = f"""
WITH {_CLEAN}
SELECT c.customer_id, CAST(c.total_transaction_value AS DOUBLE) AS total_transaction_value,
       c.avg_transaction_value, c.transaction_count, c.std_dev_transaction_value,
       {_RECENCY} AS recency, c.frequency, CAST(c.total_transaction_value AS DOUBLE) AS monetary
FROM per_customer c CROSS JOIN snap s
"""

CUSTOMER_LOOKUP_SQL = f"""
SELECT * FROM ({CUSTOMER_FEATURES_SQL}) WHERE customer_id = '{HEAVIEST_CUSTOMER}'
"""

CUSTOMER_FEATURES_WINDOW_SQL = f"""
WITH {_CLEAN},
timed AS (
  SELECT c.*, epoch_us(s.latest) + 86400000000 - epoch_us(c.t) AS age
  FROM clean c CROSS JOIN snap s WHERE customer_id IS NOT NULL AND t IS NOT NULL
),
recent AS (
  SELECT customer_id, sum(v) AS total, avg(v) AS mean, count(v) AS n, stddev_samp(v) AS deviation, count(transaction_id) AS frequency
  FROM timed WHERE age < 90 * 86400000000 GROUP BY customer_id
),
seen AS (SELECT customer_id, min(age) // 86400000000 AS recency FROM timed GROUP BY customer_id)
SELECT customer_id, CAST(coalesce(total, 0) AS DOUBLE) AS total_transaction_value, mean AS avg_transaction_value,
       coalesce(n, 0) AS transaction_count, coalesce(deviation, 0) AS std_dev_transaction_value,
       CAST(recency AS BIGINT) AS recency, coalesce(frequency, 0) AS frequency, CAST(coalesce(total, 0) AS DOUBLE) AS monetary
FROM seen LEFT JOIN recent USING (customer_id)
"""
