"""Categories as numbers: the weight of evidence of what a customer buys, from whom and how."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.scorecard import evidence


def plain_category(column: str) -> Column:
    """Lower case without surrounding white space, no-break space included."""
    return F.lower(F.regexp_replace(column, r"(?U)^[\s ]+|[\s ]+$", ""))


def category_shares(transactions: DataFrame, flags: DataFrame, encoded: dict[str, Column]) -> DataFrame:
    """``customer_id, is_high_risk, encoding, category, share``: how a flagged customer's rows spread over categories."""
    pairs = F.array(*[F.struct(F.lit(name).alias("encoding"), category.alias("category")) for name, category in encoded.items()])
    counts = transactions.where("customer_id IS NOT NULL").select("customer_id", F.inline(pairs)).groupBy("customer_id", "encoding", "category").agg(F.count("*").alias("n"))
    totals = counts.groupBy("customer_id", "encoding").agg(F.sum("n").alias("total"))
    return counts.join(totals, ["customer_id", "encoding"]).join(flags.select("customer_id", "is_high_risk"), "customer_id").select(
        "customer_id", "is_high_risk", "encoding", "category", (F.col("n") / F.col("total")).alias("share"))


def category_weights(shares: DataFrame) -> DataFrame:
    """``encoding, category, weight``; every customer weighs the same. All weights are 0 unless both flags occur."""
    customers = shares.groupBy("encoding", "customer_id").agg(F.first("is_high_risk").alias("flag")).groupBy("encoding").agg(
        F.count_if(F.col("flag") == 0).alias("all_low"), F.count_if(F.col("flag") == 1).alias("all_high"))
    sums = shares.groupBy("encoding", "category").agg(*[
        F.sum(F.when(F.col("is_high_risk") == flag, F.col("share")).otherwise(0.0)).alias(name) for name, flag in (("low", 0), ("high", 1))])
    weight = evidence(F.col("low"), F.col("high"), F.nullif("all_low", F.lit(0)), F.nullif("all_high", F.lit(0)))
    return sums.join(customers, "encoding").select("encoding", "category", F.coalesce(weight, F.lit(0.0)).alias("weight"))


def encode_customers(shares: DataFrame, weights: DataFrame, names: list[str]) -> DataFrame:
    """One row per customer with the mean weight of its rows for each encoding; unknown categories weigh 0."""
    known = weights.withColumnRenamed("category", "_category").withColumnRenamed("encoding", "_encoding")
    same = (F.col("encoding") == F.col("_encoding")) & F.col("category").eqNullSafe(F.col("_category"))
    part = F.col("share") * F.coalesce("weight", F.lit(0.0))
    return shares.join(known, same, "left").groupBy("customer_id").agg(*[F.sum(F.when(F.col("encoding") == n, part)).alias(n) for n in names])
