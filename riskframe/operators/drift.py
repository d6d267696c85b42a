"""How far a day's feature values have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import FEATURES
from riskframe.functions.times import MICROS_PER_DAY
from riskframe.operators.running import running_totals


def _values(rows: DataFrame, keys: list[str | Column], features: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), (F.col(f).cast("double") + 0.0).alias("value")) for f in features])
    return rows.select(*keys, F.inline(pairs))


def feature_drift(requests: DataFrame, training: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``arrival_date, feature, requests, distance`` for every day with requests.

    ``distance`` is the largest gap between the two cumulative distributions
    (Kolmogorov-Smirnov), null without training rows. Between two values of a
    day its own share stands still and the training share only grows, so the
    largest gap lies at a value of the day or just below one. That spares a join
    of every day with all training values. ``requests`` has one row per request,
    with ``received_at``; no feature may be null on either side.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_DAY)).cast("int")).alias("arrival_date")
    daily = _values(requests, [day], features).groupBy("arrival_date", "feature", "value").agg(F.count("*").alias("n"))
    trained = _values(training, [], features).groupBy("feature", "value").agg(F.count("*").alias("trained"))
    both = trained.unionByName(daily.select("feature", "value", F.lit(0).cast("long").alias("trained")))
    both = both.groupBy("feature", "value").agg(F.sum("trained").alias("trained"))
    known = running_totals(both, ["feature"], "value", ["trained"])
    ranked = running_totals(daily, ["arrival_date", "feature"], "value", ["n"]).join(known, ["feature", "value"])
    days = daily.groupBy("arrival_date", "feature").agg(F.sum("n").alias("requests"))
    rows = training.agg(F.count("*")).scalar()

    def gap(of_day: Column, of_training: Column) -> Column:
        return F.abs(of_day / F.col("requests") - F.try_divide(of_training, rows))

    below, up_to = gap(F.col("n_before"), F.col("trained_before")), gap(F.col("n_before") + F.col("n"), F.col("trained_before") + F.col("trained"))
    return ranked.join(days, ["arrival_date", "feature"]).groupBy("arrival_date", "feature").agg(
        F.first("requests").alias("requests"), F.max(F.greatest(below, up_to)).alias("distance"))
