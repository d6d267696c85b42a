"""Cross-validation folds that keep a customer's rows together and the share of each label level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe import LABEL
from riskframe.operators.running import running_totals


def with_folds(rows: DataFrame, folds: int = 5, seed: int = 42, key: str = "customer_id", label: str = LABEL) -> DataFrame:
    """``rows`` with ``fold``, from 0 to ``folds`` - 1.

    Customers are dealt out like cards, those with the same numbers of rows of
    each label in turn, most high-risk rows first. The order among equals is a
    seeded hash, so the folds depend on nothing but the rows and the seed.
    Without repeated customers, the folds' rows of a label differ by one at
    most. Rows without a customer go by their own values.
    """
    own = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    hashed = rows.withColumn("_customer", F.when(F.col(key).isNull(), own).otherwise(F.xxhash64(F.lit(seed), F.col(key))))
    customers = hashed.groupBy("_customer").agg(
        F.count_if(F.col(label) == 1).alias("_high"), F.count_if(F.col(label) != 1).alias("_low"), F.lit(1).alias("_one"))
    kinds = customers.groupBy("_high", "_low").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(F.desc("_high"), F.desc("_low")).rowsBetween(Window.unboundedPreceding, -1)
    kinds = kinds.select("_high", "_low", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_kinds_before"))
    dealt = running_totals(customers, ["_high", "_low"], "_customer", ["_one"]).join(kinds, ["_high", "_low"])
    fold = ((F.col("_one_before") + F.col("_kinds_before")) % folds).cast("int")
    return hashed.join(dealt.select("_customer", fold.alias("fold")), "_customer").select(*rows.columns, "fold")
