"""What hold-out scores are worth: calibrated probabilities, and whether one fit really beats another."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.running import running_totals, with_ranges


def _usable(scores: DataFrame) -> DataFrame:
    return scores.where("score IS NOT NULL AND NOT isnan(score)").withColumn("score", F.col("score") + 0.0)


def pooled(rows: list[int], highs: list[int]) -> list[int]:
    """For each of some neighbours, the first member of its pool: neighbours join while their rates would fall."""
    pools: list[list[int]] = []  # first member, rows, high-risk rows
    for i, (n, high) in enumerate(zip(rows, highs)):
        pools.append([i, n, high])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            _, n, high = pools.pop()
            pools[-1][1] += n
            pools[-1][2] += high
    ends = [p[0] for p in pools[1:]] + [len(rows)]
    return [p[0] for p, end in zip(pools, ends) for _ in range(p[0], end)]


def _pool(part: pd.DataFrame, order: list[str]) -> pd.DataFrame:
    part = part.sort_values(order, ignore_index=True)
    return part.assign(pool=pooled(part["rows"].tolist(), part["high_risk_rows"].tolist()))


def calibrated_probabilities(scores: DataFrame) -> DataFrame:
    """``run_id, score, rows, high_risk_rows, calibrated_probability`` from ``run_id, label, score``.

    The never-decreasing function of score that is nearest to the labels. Scores
    are pooled within ranges first; pooling the pools gives the same result. A
    run of n rows leaves at most about 3 * n^(2/3) pools to the last step, as
    many as a convex line on a grid of that length can have corners.
    """
    counts = _usable(scores).groupBy("run_id", "score").agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("high_risk_rows"))
    ranged = with_ranges(counts, ["run_id"], "score")
    kinds = "run_id string, score double, rows long, high_risk_rows long, value_range int, pool long"
    local = ranged.select("run_id", "score", "rows", "high_risk_rows", "value_range").groupBy("run_id", "value_range").applyInPandas(
        lambda part: _pool(part, ["score"])[["run_id", "score", "rows", "high_risk_rows", "value_range", "pool"]], kinds)
    pools = local.groupBy("run_id", "value_range", "pool").agg(F.sum("rows").alias("rows"), F.sum("high_risk_rows").alias("high_risk_rows"))

    def last(part: pd.DataFrame) -> pd.DataFrame:
        part = _pool(part.rename(columns={"pool": "local"}), ["value_range", "local"])
        sums = part.groupby("pool")[["rows", "high_risk_rows"]].transform("sum")
        return part.assign(calibrated_probability=sums["high_risk_rows"] / sums["rows"]).rename(columns={"pool": "whole", "local": "pool"})[
            ["run_id", "value_range", "pool", "calibrated_probability"]]

    values = pools.groupBy("run_id").applyInPandas(last, "run_id string, value_range int, pool long, calibrated_probability double")
    return local.join(values, ["run_id", "value_range", "pool"]).select("run_id", "score", "rows", "high_risk_rows", "calibrated_probability")


def auc_variances(scores: DataFrame) -> DataFrame:
    """``run_id, auc, variance`` of every run with two or more rows of each label (DeLong's estimate).

    A row's win share is how much of the other label it is on the right side of,
    ties counting half. The mean win share of either label is the AUC.
    """
    counts = _usable(scores).groupBy("run_id", "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    runs = counts.groupBy("run_id").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).where("p > 1 AND n > 1")
    ranked = running_totals(counts, ["run_id"], "score", ["pos", "neg"]).join(runs, "run_id")
    wins = ranked.withColumns({
        "pos_wins": (F.col("neg_before") + F.col("neg") / 2) / F.col("n"),
        "neg_wins": (F.col("p") - F.col("pos_before") - F.col("pos") / 2) / F.col("p")})
    aucs = wins.groupBy("run_id").agg((F.sum(F.col("pos") * F.col("pos_wins")) / F.first("p")).alias("auc"))

    def spread(label: str, total: str):
        return F.sum(F.col(label) * (F.col(f"{label}_wins") - F.col("auc")) ** 2) / (F.first(total) - 1) / F.first(total)

    return wins.join(aucs, "run_id").groupBy("run_id").agg(F.first("auc").alias("auc"), (spread("pos", "p") + spread("neg", "n")).alias("variance"))


def best_model_margin(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """The best run's lead in AUC over each other run, with its standard error and lower 95% bound.

    Equal AUCs rank by the later ``created_at`` in ``runs``, then by run_id. Runs
    must not share customers, so that their variances add up.
    """
    found = auc_variances(scores).join(runs.select("run_id", "created_at"), "run_id", "left")
    best = found.orderBy(F.desc("auc"), F.desc_nulls_last("created_at"), "run_id").limit(1).select(
        F.col("run_id").alias("best_run_id"), F.col("auc").alias("best_auc"), F.col("variance").alias("best_variance"))
    others = found.join(F.broadcast(best), F.col("run_id") != F.col("best_run_id"))  # the best is one row
    lead, error = F.col("best_auc") - F.col("auc"), F.sqrt(F.col("variance") + F.col("best_variance"))
    return others.select("run_id", "auc", "best_run_id", "best_auc", lead.alias("difference"), error.alias("standard_error"), (lead - 1.96 * error).alias("lower_bound"))
