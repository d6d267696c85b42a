"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transactions")
