"""Classification metrics per fit from (run_id, label, score) rows.

Confusion counts are ``count_if`` aggregates per run. The exact ROC AUC is

    AUC = sum over distinct scores s of pos(s) * (neg_below(s) + neg(s) / 2) / (P * N)

which needs, for every distinct score, the negatives below it. Scores are
first collapsed to (run, score, pos, neg); running totals over ranges of a
run's distinct scores then give the negatives below each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numbers import ratio_or_zero
from riskframe.operators.running import running_totals

AUC_BUCKETS = 256


def with_prediction(scores: DataFrame, threshold: float = 0.5, score_col: str = "score") -> DataFrame:
    """prediction = 1 above the threshold, 0 at or below it, NULL without a score."""
    s = F.col(score_col)
    return scores.withColumn("prediction", F.when(s > threshold, F.lit(1)).when(s.isNotNull(), F.lit(0)))


def confusion_counts(scores: DataFrame, threshold: float = 0.5, run_col: str = "run_id") -> DataFrame:
    s, y = F.col("score"), F.col("label")
    pred = s > threshold
    return scores.groupBy(run_col).agg(
        F.count_if(s.isNotNull() & (y == 1) & pred).alias("tp"),
        F.count_if(s.isNotNull() & (y == 0) & pred).alias("fp"),
        F.count_if(s.isNotNull() & (y == 0) & ~pred).alias("tn"),
        F.count_if(s.isNotNull() & (y == 1) & ~pred).alias("fn"),
        F.count_if(s.isNull()).alias("unscored"),
    )


def roc_auc(scores: DataFrame, run_col: str = "run_id", buckets: int = AUC_BUCKETS) -> DataFrame:
    """run, positives, negatives and exact AUC with ties counted as one half (NULL without both classes).

    Every run has a row, also one without any score.
    """
    scored = F.col("score").isNotNull()
    runs = scores.groupBy(run_col).agg(
        F.count_if(scored & (F.col("label") == 1)).alias("positives"), F.count_if(scored & (F.col("label") == 0)).alias("negatives")
    )
    per_score = scores.where(scored).groupBy(run_col, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    pairs = F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)
    contrib = running_totals(per_score, [run_col], "score", ["neg"], buckets).groupBy(run_col).agg(F.sum(pairs).alias("_pairs"))
    out = runs.join(contrib, run_col, "left")
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return out.select(
        run_col, "positives", "negatives",
        F.when(both, F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
    )


def classification_metrics(scores: DataFrame, threshold: float = 0.5, run_col: str = "run_id") -> DataFrame:
    cm = confusion_counts(scores, threshold, run_col)
    auc = roc_auc(scores, run_col).select(run_col, "auc")
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    return cm.join(auc, run_col, "left").select(
        run_col,
        n.alias("rows"),
        F.try_divide((tp + tn).cast("double"), n).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        "auc",
    )
