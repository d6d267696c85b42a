"""Validation and scoring of requests as they arrive.

Repeated deliveries are dropped by ``dropDuplicates(request_id)``, whose
seen-ids live in the checkpointed state store, so a copy arriving days later
adds nothing. That state grows with the distinct requests, since a watermark
would also drop requests that are late but new. Validation and scoring are
narrow; the model is loaded once on the driver and shipped with the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import requests as request_ops
from riskframe.plans.scoring import score_rows
from riskframe.streaming import keyed
from riskframe.streaming.sources import run_available


def distinct_requests(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["request_id"])


def validate_query(stream: DataFrame, accepted_table: str, rejected_table: str, checkpoint: str, model=None,
                   scores_table: str | None = None):
    checked = request_ops.checked(distinct_requests(stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            keyed.write_batch(request_ops.invalid(batch), rejected_table, batch_id)
            ok = request_ops.valid(batch)
            keyed.write_batch(ok, accepted_table, batch_id)
            if model is not None and scores_table:
                keyed.write_batch(score_rows(model, ok, ["request_id", "customer_id"]), scores_table, batch_id)
        finally:
            batch.unpersist()

    return checked.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def run_validate(stream: DataFrame, accepted_table: str, rejected_table: str, checkpoint: str) -> None:
    run_available(validate_query(stream, accepted_table, rejected_table, checkpoint))


def run_score(stream: DataFrame, model, scores_table: str, accepted_table: str, rejected_table: str,
              checkpoint: str) -> None:
    run_available(validate_query(stream, accepted_table, rejected_table, checkpoint, model, scores_table))


def appended(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """Every row appended to ``table`` so far (the micro-batch column dropped)."""
    rows = keyed.log_rows(spark, table)
    if rows is None:
        raise FileNotFoundError(f"no micro-batch has been written to {table}")
    return rows.select(*columns)
