"""Running totals over ordered values, without sending a whole group through one task.

The distinct values of a group are cut into ranges at approximate quantiles.
Totals of the ranges, a few hundred rows a group, say what lies before each
range; a window within the range gives the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256
STEP = 16


def with_ranges(rows: DataFrame, groups: list[str], value: str, ranges: int = RANGES) -> DataFrame:
    """``rows`` with ``value_range``, which grows with ``value`` within each group."""
    cuts = rows.groupBy(*groups).agg(F.percentile_approx(value, [i / ranges for i in range(ranges)]).alias("_cuts"))
    # every STEP-th cut leads to the few that a value has to be compared with
    cuts = cuts.withColumn("_steps", F.filter("_cuts", lambda cut, i: i % STEP == STEP - 1))
    passed = F.size(F.filter("_steps", lambda cut: cut < F.col(value))) * STEP
    below = passed + F.size(F.filter(F.slice("_cuts", passed + 1, STEP), lambda cut: cut < F.col(value)))
    return rows.join(cuts, groups).withColumn("value_range", below).drop("_cuts", "_steps")


def running_totals(rows: DataFrame, groups: list[str], value: str, columns: list[str], ranges: int = RANGES) -> DataFrame:
    """``rows`` with ``<column>_before``: the sum of each of ``columns`` over the group's smaller values.

    Expects one row per group and distinct ``value``, neither of them null.
    """
    ranged = with_ranges(rows, groups, value, ranges)
    earlier = Window.partitionBy(*groups).orderBy("value_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*groups, "value_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    offsets = totals.select(*groups, "value_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}_earlier") for c in columns])
    within = Window.partitionBy(*groups, "value_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    found = ranged.join(offsets, [*groups, "value_range"])
    return found.select(*rows.columns, *[(F.col(f"_{c}_earlier") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_before") for c in columns])
