"""Whether a complex model predicts enough better than the logistic regression to be worth its opacity."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import LABEL
from riskframe.operators import metrics, training
from riskframe.operators.folds import with_folds
from riskframe.plans.training import FOREST_ROWS, SEED
from riskframe.sources import workspace
from riskframe.sources.tables import read_table

FITS_AT_ONCE = 4


def cross_validate(rows: DataFrame, output_dir: str, folds: int = 5, seed: int = SEED, forest_rows: int = FOREST_ROWS) -> DataFrame:
    """``run_id`` (model type), ``fold``, ``label`` and ``score`` of every row, scored by a fit on the other folds.

    ``rows`` are usable training rows. The folds and the scores are written
    under ``output_dir``. All models see all rows of the other folds; each tree
    of a forest draws about ``forest_rows`` of them at most.
    """
    spark = rows.sparkSession
    workspace.ensure_checkpoint_dir(spark)
    with_folds(rows, folds, seed).write.parquet(f"{output_dir}/folds")
    folded = spark.read.parquet(f"{output_dir}/folds").persist()
    sizes = folded.groupBy("fold", LABEL).count().collect()

    def fit(model_type: str, fold: int) -> None:
        others, n = folded.where(F.col("fold") != fold), sum(r["count"] for r in sizes if r.fold != fold)
        scaler = scalers[fold]
        if model_type == "LogisticRegression":
            model = training.logistic_pipeline(scaler, n).fit(others)
        elif model_type == "RandomForestClassifier":
            model = training.forest_pipeline(scaler, seed=seed, tree_rows=forest_rows).fit(others)
        else:
            model = training.boosting_pipeline(scaler, seed=seed).fit(others)
        scored = training.probability_of_one(model.transform(folded.where(F.col("fold") == fold)))
        scored = scored.select("customer_id", F.col(LABEL).alias("label"), F.col("risk_probability").alias("score"))
        scored.write.parquet(f"{output_dir}/scores/model_type={model_type}/fold={fold}")

    try:
        used = sorted({r.fold for r in sizes})
        for fold in used:
            if len({r[LABEL] for r in sizes if r.fold != fold}) < 2:
                raise ValueError(f"without fold {fold}, the training rows don't hold both labels")
        scalers = {fold: training.fitted_scaler(folded.where(F.col("fold") != fold)) for fold in used}
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            # the slow forests first
            list(pool.map(lambda job: fit(*job), [(m, f) for m in ("RandomForestClassifier", "GradientBoosting", "LogisticRegression") for f in used]))
    finally:
        folded.unpersist()
    return spark.read.parquet(f"{output_dir}/scores")


def fold_aucs(scores: DataFrame) -> DataFrame:
    """ROC AUC of each model type on each fold, null for a fold with one label only."""
    runs = scores.withColumn("run_id", F.concat_ws("/", "model_type", "fold"))
    part = F.split("run_id", "/")
    return metrics.roc_auc(runs).select(
        part[0].alias("model_type"), part[1].cast("int").alias("fold"), (F.col("positives") + F.col("negatives")).alias("test_rows"), "auc")


def challenger_comparison(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean and spread of the AUC of three kinds of model over the same five folds; writes the AUC of every fold."""
    output_dir = output_dir or workspace.fresh_folder(spark, "challenger_comparison")
    scores = cross_validate(training.usable_rows(read_table(spark, tables_dir, "training_rows")), output_dir)
    fold_aucs(scores).write.parquet(f"{output_dir}/fold_aucs")
    return spark.read.parquet(f"{output_dir}/fold_aucs").groupBy("model_type").agg(
        F.avg("auc").alias("mean_auc"), F.stddev_samp("auc").alias("std_auc"), F.sum("test_rows").alias("test_rows"))
