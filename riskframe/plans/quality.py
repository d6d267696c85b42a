"""Data-quality and ingest jobs over the ``transactions`` table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import quality as ops
from riskframe.plans.sql_common import nan_null, valid_time
from riskframe.sources import workspace
from riskframe.sources.tables import transactions


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, with deliveries and distinct versions."""
    return ops.duplicate_transactions(transactions(spark, tables_dir))


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that reached the platform more than 24 hours after their event time."""
    return ops.late_transactions(transactions(spark, tables_dir))


def quarantined_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose event-time text is present but not a valid time."""
    return ops.quarantined_transactions(transactions(spark, tables_dir))


def ingest(tx: DataFrame, output_dir: str) -> dict:
    """Write the clean table, the quarantine with reasons and the counts; return the counts.

    The clean table is written once and read back, so later steps start from
    the stored rows rather than re-running the de-duplication.
    """
    spark = tx.sparkSession
    ops.latest_versions(tx).write.mode("errorifexists").parquet(f"{output_dir}/clean")
    ops.quarantined_with_reason(tx).write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    counts = ops.ingest_counts(tx)
    workspace.write_text(spark, f"{output_dir}/report.json", json.dumps(counts))
    return counts


def transaction_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean per-transaction table: quarantine bad time text, collapse replays and corrections."""
    output_dir = output_dir or workspace.fresh_folder(spark, "transaction_ingest")
    ingest(transactions(spark, tables_dir), output_dir)
    return spark.read.parquet(f"{output_dir}/clean")


_SRC16 = (
    "transaction_id, batch_id, account_id, subscription_id, customer_id, currency_code, country_code, "
    "provider_id, product_id, product_category, channel_id, amount, value, transaction_start_time, "
    "pricing_strategy, fraud_result"
)

DUPLICATE_TRANSACTIONS_SQL = f"""
WITH v AS (
  SELECT {_SRC16}, count(*) AS n, min(received_at) AS f, max(received_at) AS l
  FROM transactions GROUP BY ALL
)
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS versions,
       min(f) AS first_received_at, max(l) AS last_received_at
FROM v GROUP BY transaction_id HAVING sum(n) > 1
"""

LATE_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT transaction_id, customer_id, {valid_time('transaction_start_time')} AS event_time, received_at
  FROM transactions
)
SELECT transaction_id, customer_id, event_time, received_at,
       CAST(floor(epoch_us(received_at - event_time) / 1000000) AS BIGINT) AS lag_seconds
FROM t WHERE event_time IS NOT NULL AND epoch_us(received_at - event_time) > 86400000000
"""

QUARANTINED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, transaction_start_time, received_at FROM transactions
WHERE transaction_start_time IS NOT NULL AND ({valid_time('transaction_start_time')}) IS NULL
"""

_TIE_BREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in ops.SOURCE_COLUMNS if c not in ("transaction_id", "value")
)

TRANSACTION_INGEST_SQL = f"""
WITH ok AS (
  SELECT * REPLACE ({nan_null('value')} AS value), {valid_time('transaction_start_time')} AS event_time
  FROM transactions
  WHERE transaction_start_time IS NULL OR ({valid_time('transaction_start_time')}) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY received_at DESC, value DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM ok
)
SELECT transaction_id, batch_id, account_id, subscription_id, customer_id, currency_code, country_code,
       provider_id, product_id, product_category, channel_id, amount, value, event_time,
       pricing_strategy, fraud_result, received_at
FROM ranked WHERE rn = 1
"""
