"""Recorded model fits: their parameters, a comparison table and the winner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["accuracy", "precision", "recall", "f1_score", "auc"]


def run_parameters(runs: DataFrame) -> DataFrame:
    """One row per logged parameter; runs with an empty or NULL list give none."""
    return runs.select("run_id", "model_type", F.explode("params").alias("_p")).select(
        "run_id", "model_type", F.col("_p.name").alias("name"), F.col("_p.value").alias("value")
    )


def model_comparison(runs: DataFrame, computed: DataFrame) -> DataFrame:
    """All fits: logged metrics for earlier ones, metrics computed from hold-out scores otherwise.

    ``computed`` has ``run_id`` and the five metrics; it is one row per run
    (a handful), so the full outer join on ``run_id`` is small on one side
    and never fans out.
    """
    logged = runs.select("run_id", "experiment_id", "model_type", "status", *METRICS, "created_at")
    fresh = computed.select("run_id", *[F.col(m).alias(f"_c_{m}") for m in METRICS], F.lit(True).alias("_computed"))
    joined = logged.join(fresh, "run_id", "full_outer")
    is_computed = F.coalesce(F.col("_computed"), F.lit(False))
    return joined.select(
        "run_id",
        "experiment_id",
        "model_type",
        "status",
        *[F.when(is_computed, F.col(f"_c_{m}")).otherwise(F.col(m)).alias(m) for m in METRICS],
        "created_at",
        F.when(is_computed, F.lit("computed")).otherwise(F.lit("logged")).alias("source"),
    )


def best_of(comparison: DataFrame) -> DataFrame:
    """The fit with the highest AUC; ties to the latest ``created_at`` (NULL last), then smallest id."""
    return (
        comparison.where(F.col("auc").isNotNull())
        .orderBy(F.desc("auc"), F.desc_nulls_last("created_at"), F.asc("run_id"))
        .limit(1)
    )


def best_model(runs: DataFrame, comparison: DataFrame) -> DataFrame:
    best = best_of(comparison).select("run_id", "model_type", "auc", "created_at")
    uris = runs.select("run_id", "artifact_uri")
    return best.join(uris, "run_id", "left").select("run_id", "model_type", "auc", "created_at", "artifact_uri")
