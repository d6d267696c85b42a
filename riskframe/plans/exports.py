"""CSV round trips of the raw transaction log and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import workspace
from riskframe.sources.csv import read_headed_csv, write_headed_csv
from riskframe.sources.tables import read_table


def roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV under ``path`` and read it back bound by header name."""
    write_headed_csv(df, path)
    return read_headed_csv(spark, path, df.schema)


def transactions_csv_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The raw transaction log written as headed CSV and read back, losing nothing."""
    output_dir = output_dir or workspace.fresh_folder(spark, "transactions_csv")
    return roundtrip(spark, read_table(spark, tables_dir, "transactions"), f"{output_dir}/transactions")


def training_csv_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The training table written as headed CSV and read back with its stored types."""
    output_dir = output_dir or workspace.fresh_folder(spark, "training_csv")
    return roundtrip(spark, read_table(spark, tables_dir, "training_rows"), f"{output_dir}/training_rows")


TRANSACTIONS_CSV_ROUNDTRIP_SQL = "SELECT * FROM transactions"
TRAINING_CSV_ROUNDTRIP_SQL = "SELECT * FROM training_rows"
