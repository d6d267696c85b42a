"""Transaction ingest as a stream.

Each micro-batch quarantines invalid time text (appended with its reason)
and reduces the rest to the best version per transaction id within the
batch; the clean table merges batches by the same order as batch ingest
(latest ``received_at``, then greatest value, then the other columns). That
merge is commutative and idempotent, so corrections arriving days later win
whenever they arrive and replayed batches change nothing; no per-id state
has to live in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import quality as quality_ops
from riskframe.streaming import keyed
from riskframe.streaming.sources import run_available

VERSION_ORDER = ["received_at", "value"] + [
    c for c in quality_ops.CLEAN_COLUMNS if c not in ("transaction_id", "received_at", "value")
]
"""Merge order of clean versions; the parsed event time sorts as its text does."""


def ingest_query(stream: DataFrame, clean_table: str, quarantine_table: str, checkpoint: str,
                 compact_every: int | None = 50):
    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(quality_ops.quarantined_with_reason(batch), quarantine_table, batch_id)
        keyed.write_batch(quality_ops.latest_versions(batch), clean_table, batch_id)
        if keyed.due(batch_id, compact_every):
            keyed.compact(batch.sparkSession, clean_table, ["transaction_id"], VERSION_ORDER, batch_id)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)


def run_ingest(stream: DataFrame, clean_table: str, quarantine_table: str, checkpoint: str,
               compact_every: int | None = 50) -> None:
    run_available(ingest_query(stream, clean_table, quarantine_table, checkpoint, compact_every))


def current_clean(spark: SparkSession, clean_table: str) -> DataFrame:
    """One row per transaction id: the winning version over every batch so far."""
    cur = keyed.current(spark, clean_table, ["transaction_id"], VERSION_ORDER)
    return cur.select(*quality_ops.CLEAN_COLUMNS)
