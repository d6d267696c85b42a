"""Ranges of values behind the running totals."""

from pyspark.sql import functions as F

from riskframe.operators.running import RANGES, running_totals, with_ranges


def test_ranges_count_the_cuts_below_a_value(spark):
    for n in (5, 40, 3000):
        rows = spark.range(n).select(F.lit("g").alias("g"), (F.col("id") * F.col("id")).alias("v"), F.lit(1).alias("one"))
        cuts = rows.agg(F.percentile_approx("v", [i / RANGES for i in range(RANGES)]).alias("c")).first().c
        assert all(r.value_range == sum(c < r.v for c in cuts) for r in with_ranges(rows, ["g"], "v").collect())
        assert all(r.one_before ** 2 == r.v for r in running_totals(rows, ["g"], "v", ["one"]).collect())
