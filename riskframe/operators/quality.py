"""Data-quality views of the raw transaction log and the ingest rules.

A transaction id may be delivered several times: identical replays, and
corrections that carry a different value and a later ``received_at``. Ingest
keeps one version per id, chosen by ``max`` over an ordered struct
``(received_at, value, every other column)``: an algebraic aggregate, so
replays of one hot id are folded map-side before the shuffle instead of
being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numbers import nan_to_null
from riskframe.functions.times import (
    EVENT_TIME_LAYOUT,
    MICROS_PER_DAY,
    is_invalid_event_time,
    micros_between,
    parse_event_time,
    whole_seconds,
)

SOURCE_COLUMNS = [
    "transaction_id", "batch_id", "account_id", "subscription_id", "customer_id",
    "currency_code", "country_code", "provider_id", "product_id", "product_category",
    "channel_id", "amount", "value", "transaction_start_time", "pricing_strategy",
    "fraud_result",
]
"""The 16 columns of a source record; ``received_at`` is added on arrival."""

CLEAN_COLUMNS = [c if c != "transaction_start_time" else "event_time" for c in SOURCE_COLUMNS] + ["received_at"]


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Ids delivered more than once, with deliveries and distinct versions.

    Versions compare all 16 source columns; grouping treats NULL as equal to
    NULL and normalises NaN, so both compare equal to themselves.
    """
    per_version = tx.groupBy(*SOURCE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    return (
        per_version.groupBy("transaction_id")
        .agg(
            F.sum("_n").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_received_at"),
            F.max("_last").alias("last_received_at"),
        )
        .where(F.col("deliveries") > 1)
    )


def late_transactions(tx: DataFrame, max_lag_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Rows that reached the platform more than ``max_lag_micros`` after their valid event time."""
    event = parse_event_time(F.col("transaction_start_time"))
    return (
        tx.select("transaction_id", "customer_id", event.alias("event_time"), "received_at")
        .where(F.col("event_time").isNotNull())
        .where(micros_between(F.col("event_time"), F.col("received_at")) > F.lit(max_lag_micros))
        .withColumn("lag_seconds", whole_seconds(F.col("event_time"), F.col("received_at")))
    )


def quarantine_reason(text):
    """Why present time text is not a valid event time."""
    return (
        F.when(F.trim(text) == "", F.lit("empty event time"))
        .when(~text.rlike(EVENT_TIME_LAYOUT), F.lit("event time not in YYYY-MM-DDTHH:MM:SSZ layout"))
        .otherwise(F.lit("event time is not a real calendar time"))
    )


def quarantined_transactions(tx: DataFrame) -> DataFrame:
    """Rows whose event-time text is present but invalid, text as stored."""
    return tx.where(is_invalid_event_time(F.col("transaction_start_time"))).select(
        "transaction_id", "customer_id", "transaction_start_time", "received_at"
    )


def quarantined_with_reason(tx: DataFrame) -> DataFrame:
    return tx.where(is_invalid_event_time(F.col("transaction_start_time"))).withColumn(
        "reason", quarantine_reason(F.col("transaction_start_time"))
    )


def latest_versions(tx: DataFrame) -> DataFrame:
    """One clean row per transaction id from rows that passed the time check.

    The kept version has the latest ``received_at``; among versions sharing
    it, the greatest value (NULL lowest, NaN read as NULL); remaining ties
    fall to the other columns so the choice never depends on row order.
    """
    rows = tx.where(~is_invalid_event_time(F.col("transaction_start_time"))).select(
        "transaction_id",
        F.struct(
            F.col("received_at").alias("received_at"),
            nan_to_null(F.col("value")).alias("value"),
            *[F.col(c) for c in SOURCE_COLUMNS if c not in ("transaction_id", "value")],
        ).alias("_v"),
    )
    best = rows.groupBy("transaction_id").agg(F.max("_v").alias("_v"))
    out = [
        F.col("transaction_id")
        if c == "transaction_id"
        else parse_event_time(F.col("_v.transaction_start_time")).alias("event_time")
        if c == "event_time"
        else F.col(f"_v.{c}").alias(c)
        for c in CLEAN_COLUMNS
    ]
    return best.select(*out)


def ingest_counts(tx: DataFrame) -> dict:
    """Input rows, quarantined rows, identical replays, corrections and clean ids.

    Two aggregates, each read once on the driver as a single row: a narrow
    count over the input, and replays and corrections from the versions per
    id (the grouping folds identical replays map-side).
    """
    bad = is_invalid_event_time(F.col("transaction_start_time"))
    totals = tx.agg(F.count(F.lit(1)).alias("input_rows"), F.count_if(bad).alias("quarantined")).collect()[0]
    versions = tx.where(~bad).groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_n").alias("_deliveries"), F.count(F.lit(1)).alias("_versions")
    )
    ids = per_id.agg(
        F.coalesce(F.sum(F.col("_deliveries") - F.col("_versions")), F.lit(0)).cast("long").alias("replays"),
        F.coalesce(F.sum(F.col("_versions") - 1), F.lit(0)).cast("long").alias("corrections"),
        F.count(F.lit(1)).alias("clean_rows"),
    ).collect()[0]
    return {**totals.asDict(), **ids.asDict()}
