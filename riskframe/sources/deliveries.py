"""Raw transaction files from several senders, each with its own text layout for times."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numbers import nan_to_null
from riskframe.functions.times import parse_time_in
from riskframe.sources.csv import TRANSACTION_REQUIRED, HeaderMismatch, present_text, read_text_columns


@dataclass(frozen=True)
class Delivery:
    """A headed CSV file or folder; ``time_layout`` is a pattern such as ``dd/MM/yyyy HH:mm:ss``, in UTC unless it ends in an offset (``xxx``)."""

    name: str
    path: str
    time_layout: str


class WrongTimeLayout(ValueError):
    pass


def read_delivery(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """``delivery, transaction_id, customer_id, event_time, value, unparsed``, one row per row of the file.

    Columns bind by header name, others are ignored. Text stays as it is.
    ``unparsed`` marks time texts that name no time in the delivery's layout.
    """
    rows = read_text_columns(spark, delivery.path)
    missing = [c for c in TRANSACTION_REQUIRED if c not in rows.columns]
    if missing:
        raise HeaderMismatch(f"delivery {delivery.name} lacks columns {missing}")
    text = present_text("transaction_start_time")
    time = parse_time_in(text, delivery.time_layout)
    return rows.select(
        F.lit(delivery.name).alias("delivery"), present_text("transaction_id").alias("transaction_id"), present_text("customer_id").alias("customer_id"),
        time.alias("event_time"), nan_to_null(F.col("value").try_cast("double")).alias("value"), (text.isNotNull() & time.isNull()).alias("unparsed"))


def load_deliveries(spark: SparkSession, deliveries: list[Delivery], output_dir: str) -> DataFrame:
    """All deliveries as one table of ``transaction_id, customer_id, event_time, value``.

    Writes the rows and a report per delivery (``rows``, ``time_texts``,
    ``unparsed``) under ``output_dir``. A delivery that has time texts, none
    of them in its layout, was announced with the wrong one: that is an error.
    """
    reduce(DataFrame.unionByName, [read_delivery(spark, d) for d in deliveries]).write.partitionBy("delivery").parquet(f"{output_dir}/rows")
    rows = spark.read.parquet(f"{output_dir}/rows")
    report = rows.groupBy(F.col("delivery").cast("string").alias("delivery")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("event_time").isNotNull() | F.col("unparsed")).alias("time_texts"), F.count_if("unparsed").alias("unparsed"))
    report.write.parquet(f"{output_dir}/report")
    wrong = spark.read.parquet(f"{output_dir}/report").where("time_texts > 0 AND unparsed = time_texts").collect()
    if wrong:
        raise WrongTimeLayout("no time text fits the layout of " + ", ".join(sorted(r.delivery for r in wrong)))
    return rows.select("transaction_id", "customer_id", "event_time", "value")
