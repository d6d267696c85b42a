"""An interpretable scorecard: binned features, their weight of evidence, and a regression on those weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import FEATURES, LABEL
from riskframe.operators.order_stats import order_statistics
from riskframe.operators.training import coefficients, logistic_pipeline

CARD = "feature string, bin int, upper_bound double, low_rows bigint, high_rows bigint, woe double, coefficient double, points double"


def evidence(low: Column, high: Column, all_low: Column, all_high: Column) -> Column:
    """Log of how much commoner low risk is here than overall; half a row on each side keeps it finite."""
    return F.log(((low + 0.5) / all_low) / ((high + 0.5) / all_high))


def cut_points(rows: DataFrame, features: list[str], bins: int) -> dict[str, list[float]]:
    """The distinct values at ranks ceil(k * n / bins), for k from 1 to bins - 1."""
    n = rows.count()
    ranks = sorted({-(-k * n // bins) - 1 for k in range(1, bins)})
    values = rows.select(*[F.col(f).cast("double").alias(f) for f in features])
    found = order_statistics(values, {f: ranks for f in features}, {f: n for f in features})
    return {f: sorted({found[f, r] for r in ranks}) for f in features}


def _bin(feature: str, cuts: list[float]) -> Column:
    return 1 + sum((F.when(F.col(feature) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))


def _by_bin(card: list, feature: str, column: str) -> Column:
    """A figure of the card, chosen by where the value of ``feature`` lies; bins are in order."""
    rows = sorted((r for r in card if r["feature"] == feature), key=lambda r: r["bin"])
    found = F.lit(rows[-1][column])  # also for values above all that the card was fitted on
    for row in reversed(rows[:-1]):
        found = F.when(F.col(feature) <= row["upper_bound"], F.lit(row[column])).otherwise(found)
    return found


def fit_scorecard(rows: DataFrame, features: list[str] = FEATURES, label: str = LABEL, bins: int = 10) -> DataFrame:
    """One row per feature and bin with its rows, weight of evidence and points, and one for the intercept.

    ``rows`` has no nulls among features and label, and both labels. The log-odds
    of high risk are the intercept plus the points of a customer's bins.
    """
    spark = rows.sparkSession
    totals = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not totals.get(0) or not totals.get(1):
        raise ValueError("a scorecard needs rows of both labels")
    cuts = cut_points(rows, features, bins)
    binned = F.array(*[F.struct(F.lit(f).alias("feature"), _bin(f, cuts[f]).cast("int").alias("bin")) for f in features])
    counts = rows.select(label, F.inline(binned)).groupBy("feature", "bin").agg(
        F.count_if(F.col(label) == 0).alias("low_rows"), F.count_if(F.col(label) == 1).alias("high_rows"))
    counts = counts.withColumn("woe", evidence(F.col("low_rows"), F.col("high_rows"), F.lit(totals[0]), F.lit(totals[1]))).collect()
    card = [r.asDict() | {"upper_bound": cuts[r.feature][r.bin - 1] if r.bin <= len(cuts[r.feature]) else None} for r in counts]
    weighed = rows.select(label, *[_by_bin(card, f, "woe").alias(f) for f in features])
    fitted = dict(coefficients(logistic_pipeline({f: (0.0, 1.0) for f in features}, sum(totals.values()), features=features, label=label).fit(weighed), features))
    found = [(r["feature"], r["bin"], r["upper_bound"], r["low_rows"], r["high_rows"], r["woe"], fitted[r["feature"]], fitted[r["feature"]] * r["woe"]) for r in card]
    return spark.createDataFrame([*found, ("intercept", 0, None, None, None, None, None, fitted["intercept"])], CARD)


def information_values(card: DataFrame) -> DataFrame:
    """``feature, information_value``: how well each feature alone tells the two labels apart."""
    rows = card.where("bin > 0")
    totals = rows.groupBy("feature").agg(F.sum("low_rows").alias("low"), F.sum("high_rows").alias("high"))
    gap = F.col("low_rows") / F.col("low") - F.col("high_rows") / F.col("high")
    return rows.join(totals, "feature").groupBy("feature").agg(F.sum(gap * F.col("woe")).alias("information_value"))


def apply_scorecard(card: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``log_odds`` and ``risk_probability``. The card is a few rows a feature, whatever it was fitted on."""
    parts = [r.asDict() for r in card.collect()]
    intercept = next(r["points"] for r in parts if r["feature"] == "intercept")
    points = [_by_bin(parts, f, "points") for f in sorted({r["feature"] for r in parts if r["bin"] > 0})]
    return rows.withColumn("log_odds", sum(points, F.lit(intercept))).withColumn("risk_probability", 1 / (1 + F.exp(-F.col("log_odds"))))
