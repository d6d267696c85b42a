"""Jobs over the recorded model fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import runs as ops
from riskframe.sources.tables import read_table


def run_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per logged parameter of every recorded fit."""
    return ops.run_parameters(read_table(spark, tables_dir, "model_runs"))


RUN_PARAMETERS_SQL = """
SELECT run_id, model_type, p.name AS name, p.value AS value
FROM (SELECT run_id, model_type, unnest(params) AS p FROM model_runs)
"""
