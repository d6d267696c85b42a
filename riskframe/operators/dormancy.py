"""How unusual a customer's silence is for its own rhythm.

Gaps between a customer's transactions are found week by week. As times are
whole seconds, a week of one customer holds 604,800 distinct times at most,
so even the busiest customer is spread over many tasks. Gaps that span weeks
come from the first and last time of each week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.times import parse_event_time
from riskframe.operators.running import running_totals

DAY = 86_400
WEEK = 7 * DAY


def event_gaps(transactions: DataFrame) -> DataFrame:
    """``customer_id, seconds`` between consecutive distinct valid times of each customer."""
    at = F.unix_seconds(parse_event_time(F.col("transaction_start_time")))
    events = transactions.select("customer_id", at.alias("at")).dropna().distinct().withColumn("week", F.floor(F.col("at") / WEEK))
    before = F.lag("at").over(Window.partitionBy("customer_id", "week").orderBy("at"))
    within = events.select("customer_id", (F.col("at") - before).alias("seconds"))
    weeks = events.groupBy("customer_id", "week").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    before = F.lag("last").over(Window.partitionBy("customer_id").orderBy("week"))
    between = weeks.select("customer_id", (F.col("first") - before).alias("seconds"))
    return within.unionByName(between).dropna()


def rhythms(transactions: DataFrame) -> DataFrame:
    """``customer_id, gaps, span, silence``: its gaps, and seconds from its first to its last time and on to the latest of all."""
    rows = transactions.select("customer_id", F.unix_seconds(parse_event_time(F.col("transaction_start_time"))).alias("at")).where("at IS NOT NULL")
    latest = rows.agg(F.max("at")).scalar()
    events = rows.where("customer_id IS NOT NULL").groupBy("customer_id", "at").agg(F.lit(1).alias("one"))
    return events.groupBy("customer_id").agg(
        (F.count("one") - 1).alias("gaps"), (F.max("at") - F.min("at")).alias("span"), (latest - F.max("at")).alias("silence"))


def _times_usual(seconds: str):
    """A length in units of the customer's mean gap; whole numbers are divided once, so that equal lengths stay equal."""
    return F.col(seconds) * F.col("gaps") / F.col("span")


def survival_curve(gaps: DataFrame, customers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate over all customers of the share of gaps longer than each ``length``.

    Lengths are in units of the customer's mean gap. The silences of
    ``customers`` are gaps still open: they count as at risk up to their own
    length and never as ended. Returns ``length, ended, still_open, at_risk,
    longer_share``.
    """
    rhythm = customers.where("gaps > 0")
    ended = gaps.join(rhythm, "customer_id").select(_times_usual("seconds").alias("length"), F.lit(1).alias("ended"), F.lit(0).alias("still_open"))
    still_open = rhythm.select(_times_usual("silence").alias("length"), F.lit(0).alias("ended"), F.lit(1).alias("still_open"))
    lengths = ended.unionByName(still_open).groupBy("length").agg(F.sum("ended").alias("ended"), F.sum("still_open").alias("still_open"))
    lengths = lengths.select(F.lit(0).alias("curve"), "*", (F.col("ended") + F.col("still_open")).alias("n"))
    total = lengths.agg(F.sum("n")).scalar()
    at_risk = running_totals(lengths, ["curve"], "length", ["n"]).withColumn("at_risk", total - F.col("n_before"))
    # all that are left can only end at the greatest length, where nothing is longer
    steps = at_risk.withColumn("step", F.when(F.col("ended") < F.col("at_risk"), F.log1p(-F.col("ended") / F.col("at_risk"))))
    share = F.when(F.col("step").isNull(), F.lit(0.0)).otherwise(F.exp(F.col("step_before") + F.col("step")))
    return running_totals(steps, ["curve"], "length", ["step"]).select("length", "ended", "still_open", "at_risk", share.alias("longer_share"))


def dormancy(customers: DataFrame, curve: DataFrame) -> DataFrame:
    """Each customer's rhythm and silence in days, and the share of gaps that outlast such a silence."""
    placed = customers.withColumn("length", F.when(F.col("gaps") > 0, _times_usual("silence"))).join(curve.select("length", "longer_share"), "length", "left")
    return placed.select(
        "customer_id", "gaps", F.when(F.col("gaps") > 0, F.col("span") / F.col("gaps") / DAY).alias("rhythm_days"),
        (F.col("silence") / DAY).alias("silent_days"), "longer_share")
