"""Customer features from raw transactions.

Recency, frequency and monetary value (RFM) and the value statistics come
from ONE ``groupBy(customer_id)``: every aggregate is algebraic, so Spark
combines them map-side before the shuffle and a customer holding a third of
all rows costs no more than any other. The snapshot instant is the maximum
of the valid event times over every row (rows without a customer still
move the snapshot), a global aggregate that reaches every row as a scalar
subquery.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numbers import nan_to_null
from riskframe.functions.times import MICROS_PER_DAY, micros_between, parse_event_time, plus_one_day, whole_days

VALUE_COLUMNS = [
    "total_transaction_value",
    "avg_transaction_value",
    "transaction_count",
    "std_dev_transaction_value",
]
RFM_COLUMNS = ["recency", "frequency", "monetary"]


def _event_time(time_col: str, time_is_text: bool):
    return parse_event_time(F.col(time_col)) if time_is_text else F.col(time_col).cast("timestamp")


def customer_aggregates(
    transactions: DataFrame,
    customer_col: str = "customer_id",
    id_col: str = "transaction_id",
    time_col: str = "transaction_start_time",
    value_col: str = "value",
    time_is_text: bool = True,
) -> DataFrame:
    """Per-customer partial features, one row per distinct key including NULL.

    ``last_event_time`` is the latest valid event time; ``frequency`` counts
    non-null transaction ids (repeats included); the value statistics skip
    NULL and NaN values.
    """
    rows = transactions.select(
        F.col(customer_col).alias("customer_id"),
        F.col(id_col).alias("_id"),
        _event_time(time_col, time_is_text).alias("_t"),
        nan_to_null(F.col(value_col)).alias("_v"),
    )
    return rows.groupBy("customer_id").agg(
        F.max("_t").alias("last_event_time"),
        F.count("_id").alias("frequency"),
        F.coalesce(F.sum("_v"), F.lit(0.0)).alias("total_transaction_value"),
        F.avg("_v").alias("avg_transaction_value"),
        F.count("_v").alias("transaction_count"),
        F.coalesce(F.stddev_samp("_v"), F.lit(0.0)).alias("std_dev_transaction_value"),
    )


def latest_event_time(transactions: DataFrame, time_col: str = "transaction_start_time", time_is_text: bool = True) -> DataFrame:
    """One row, one column: the latest valid event time over every row (customer or not).

    A global ``max`` combined map-side: one narrow pass over one column.
    """
    return transactions.agg(F.max(_event_time(time_col, time_is_text)).alias("latest_event_time"))


def snapshot_of(latest: DataFrame) -> DataFrame:
    """The latest event time and the snapshot 24 hours later."""
    return latest.select("latest_event_time", plus_one_day(F.col("latest_event_time")).alias("snapshot_time"))


def with_recency(aggregates: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Attach ``recency`` (whole 24-hour periods to the snapshot, plus one) to non-null customers.

    ``latest`` is a one-row frame of the latest event time; by default it is
    taken from the aggregates themselves (the NULL-key group included). It
    enters as a scalar subquery: Spark runs it once and inlines the value, so
    no join is planned.
    """
    if latest is None:
        latest = aggregates.agg(F.max("last_event_time").alias("latest_event_time"))
    latest_value = latest.select("latest_event_time").scalar()
    customers = aggregates.where(F.col("customer_id").isNotNull())
    return customers.withColumn(
        "recency", whole_days(F.col("last_event_time"), latest_value) + F.lit(1)
    ).withColumn("monetary", F.col("total_transaction_value"))


def _time_args(cols: dict) -> dict:
    return {k: v for k, v in cols.items() if k in ("time_col", "time_is_text")}


def snapshot_date(transactions: DataFrame, **cols) -> DataFrame:
    return snapshot_of(latest_event_time(transactions, **_time_args(cols)))


def rfm_features(transactions: DataFrame, **cols) -> DataFrame:
    latest = latest_event_time(transactions, **_time_args(cols))
    return with_recency(customer_aggregates(transactions, **cols), latest).select("customer_id", *RFM_COLUMNS)


def value_statistics(transactions: DataFrame, **cols) -> DataFrame:
    return (
        customer_aggregates(transactions, **cols)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", *VALUE_COLUMNS)
    )


def customer_features(transactions: DataFrame, **cols) -> DataFrame:
    """The seven model features per customer (value statistics beside RFM, no join needed)."""
    latest = latest_event_time(transactions, **_time_args(cols))
    return with_recency(customer_aggregates(transactions, **cols), latest).select(
        "customer_id", *VALUE_COLUMNS, *RFM_COLUMNS
    )


def customer_lookup(transactions: DataFrame, customer: str, **cols) -> DataFrame:
    """Features of one customer; the snapshot still comes from every row.

    The customer filter reaches the Parquet scan, so only that customer's
    rows are aggregated; the snapshot scan reads one column of every row.
    """
    return customer_features(transactions, **cols).where(F.col("customer_id") == F.lit(customer))


def customer_features_window(transactions: DataFrame, snapshot: datetime | None = None, days: int = 90) -> DataFrame:
    """The seven features of every customer over the last ``days`` 24-hour periods before ``snapshot``.

    Recency looks further back, so dormant customers stay, with zero activity
    and no mean value. Rows without a valid time or after the snapshot don't
    count. ``snapshot`` defaults to that of ``snapshot_date``.
    """
    at = F.lit(snapshot) if snapshot else snapshot_date(transactions).select("snapshot_time").scalar()
    rows = transactions.select(
        "customer_id", "transaction_id", parse_event_time(F.col("transaction_start_time")).alias("_t"),
        nan_to_null(F.col("value")).alias("_v"), at.alias("_at"),
    ).where(F.col("customer_id").isNotNull() & (F.col("_t") <= F.col("_at")))
    recent = micros_between(F.col("_t"), F.col("_at")) < F.lit(days * MICROS_PER_DAY)
    value = F.when(recent, F.col("_v"))
    return rows.groupBy("customer_id").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total_transaction_value"),
        F.avg(value).alias("avg_transaction_value"),
        F.count(value).alias("transaction_count"),
        F.coalesce(F.stddev_samp(value), F.lit(0.0)).alias("std_dev_transaction_value"),
        whole_days(F.max("_t"), F.max("_at")).alias("recency"),
        F.count(F.when(recent, F.col("transaction_id"))).alias("frequency"),
    ).withColumn("monetary", F.col("total_transaction_value"))


def behaviour_labels(transactions: DataFrame, days_back: tuple[int, ...] = (30, 60, 90), horizon: int = 30) -> DataFrame:
    """The seven features at past cut-offs, with ``went_silent``: 1 where no transaction follows within ``horizon`` days.

    Cut-offs lie ``days_back`` 24-hour periods before the snapshot. Only rows
    before a cut-off shape its features, only later ones its label. One
    ``groupBy`` serves all cut-offs; rows without a valid time or customer
    don't count.
    """
    snapshot = F.unix_micros(snapshot_date(transactions).select("snapshot_time").scalar())
    cutoffs = F.array(*[snapshot - F.lit(d * MICROS_PER_DAY) for d in days_back])
    rows = transactions.select(
        "customer_id", "transaction_id", F.unix_micros(parse_event_time(F.col("transaction_start_time"))).alias("_t"), nan_to_null(F.col("value")).alias("_v"),
    ).dropna(subset=["customer_id", "_t"]).select("*", F.explode(cutoffs).alias("_cutoff"))
    before, after = F.col("_t") < F.col("_cutoff"), F.col("_t") - F.col("_cutoff")
    value = F.when(before, F.col("_v"))
    last = F.max(F.when(before, F.col("_t")))
    found = rows.groupBy("_cutoff", "customer_id").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total_transaction_value"),
        F.avg(value).alias("avg_transaction_value"),
        F.count(value).alias("transaction_count"),
        F.coalesce(F.stddev_samp(value), F.lit(0.0)).alias("std_dev_transaction_value"),
        last.alias("_last"),
        F.count(F.when(before, F.col("transaction_id"))).alias("frequency"),
        F.min(F.when((after >= 0) & (after < horizon * MICROS_PER_DAY), 0).otherwise(1)).alias("went_silent"),
    ).where("_last IS NOT NULL")
    recency = F.floor((F.col("_cutoff") - F.col("_last")) / MICROS_PER_DAY).cast("long")
    return found.select(
        F.timestamp_micros("_cutoff").alias("cutoff"), "customer_id", *VALUE_COLUMNS, recency.alias("recency"), "frequency",
        F.col("total_transaction_value").alias("monetary"), "went_silent")
