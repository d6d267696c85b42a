"""A keyed table kept current by micro-batches and merged on read.

Each micro-batch writes its rows to ``<table>/log/micro_batch=<n>``; readers
keep, per key, the row that wins the merge order. With the order
``micro_batch`` the newest write wins (an upsert); with a content order such
as ``(received_at, value, ...)`` the merge is commutative, so late or
replayed rows can never move a key backwards.

Every so many batches the job folds the table into ``base/micro_batch=<n>``.
Readers take the newest base and only the log partitions after it (partition
pruning on ``micro_batch``), so a read costs the number of keys plus the
recent batches, however long the stream has run. Nothing is deleted: older
partitions simply stop being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources import workspace

BATCH_COLUMN = "micro_batch"
"""Partition column naming the micro-batch that wrote a row."""


def write_batch(batch: DataFrame, table: str, batch_id: int, part: str = "log") -> None:
    batch.write.mode("overwrite").parquet(f"{table}/{part}/{BATCH_COLUMN}={batch_id}")


def _batch_ids(spark: SparkSession, table: str, part: str, complete: bool = False) -> list[int]:
    """Micro-batches that have a folder in ``part``, if asked only those written to the end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table}/{part}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith(f"{BATCH_COLUMN}=") and (not complete or fs.exists(done)):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def log_rows(spark: SparkSession, table: str, part: str = "log") -> DataFrame | None:
    path = f"{table}/{part}"
    if not workspace.exists(spark, path):
        return None
    return spark.read.parquet(path)


def latest(rows: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """Per key, the row greatest in ``order`` (a map-side-combined ``max`` over a struct).

    Columns that ``order`` gives by name travel once, others beside the row's own.
    """
    values = [c for c in rows.columns if c not in key]
    first = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*first, *[F.col(c) for c in values if not any(isinstance(o, str) and o == c for o in order)])
    best = rows.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in values])


def current(spark: SparkSession, table: str, key: list[str], order: list[Column | str]) -> DataFrame | None:
    """The merged table: the newest base snapshot and the batches logged after it."""
    base_id = max(_batch_ids(spark, table, "base", complete=True), default=None)
    if base_id is None:
        log = log_rows(spark, table, "log")
        return None if log is None else latest(log, key, order)
    base = spark.read.parquet(f"{table}/base/{BATCH_COLUMN}={base_id}").withColumn(BATCH_COLUMN, F.lit(base_id))
    if max(_batch_ids(spark, table, "log"), default=base_id) <= base_id:
        return base  # it has one row per key already
    return latest(base.unionByName(log_rows(spark, table, "log").where(F.col(BATCH_COLUMN) > F.lit(base_id))), key, order)


def compact(spark: SparkSession, table: str, key: list[str], order: list[Column | str], upto_batch: int) -> None:
    """Fold everything up to ``upto_batch`` into a base snapshot written at that batch id."""
    merged = current(spark, table, key, order)
    if merged is not None:
        merged.drop(BATCH_COLUMN).write.mode("overwrite").parquet(f"{table}/base/{BATCH_COLUMN}={upto_batch}")


def due(batch_id: int, every: int | None) -> bool:
    return bool(every) and batch_id % every == every - 1
