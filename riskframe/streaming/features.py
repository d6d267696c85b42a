"""Customer features kept current while transactions stream in.

The per-customer aggregates (latest valid time, counts, sum, mean, sample
std) are a stateful streaming aggregation: Spark keeps their exact buffers
in the checkpointed state store, combines each micro-batch map-side, and in
update mode emits only the customers a batch touched. Those rows are
upserted into a keyed table. Recency depends on the snapshot of all rows
seen, so it is computed when the table is read, from the NULL-customer
group included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import features as feature_ops
from riskframe.streaming import keyed
from riskframe.streaming.sources import run_available


ORDER = [keyed.BATCH_COLUMN]


def customer_state_query(stream: DataFrame, table: str, checkpoint: str, compact_every: int | None = 50):
    """A ready-to-start writer that keeps the per-customer aggregates of ``stream`` in ``table``."""
    aggregates = feature_ops.customer_aggregates(stream)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch, table, batch_id)
        if keyed.due(batch_id, compact_every):
            keyed.compact(batch.sparkSession, table, ["customer_id"], ORDER, batch_id)

    return (
        aggregates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )


def run_customer_state(stream: DataFrame, table: str, checkpoint: str, compact_every: int | None = 50) -> None:
    run_available(customer_state_query(stream, table, checkpoint, compact_every))


def current_aggregates(spark: SparkSession, table: str) -> DataFrame:
    cur = keyed.current(spark, table, ["customer_id"], ORDER)
    return cur.drop(keyed.BATCH_COLUMN)


def current_customer_features(spark: SparkSession, table: str) -> DataFrame:
    """The seven features of every customer as of the latest committed batch."""
    aggregates = current_aggregates(spark, table)
    return feature_ops.with_recency(aggregates).select(
        "customer_id", *feature_ops.VALUE_COLUMNS, *feature_ops.RFM_COLUMNS
    )


def current_rfm(spark: SparkSession, table: str) -> DataFrame:
    return current_customer_features(spark, table).select("customer_id", *feature_ops.RFM_COLUMNS)

