"""Exact order statistics without sorting a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which one task must then hold. Here approximate percentiles bracket
each wanted rank with values of the column, an exact count around them tells
which bracket holds it, and the same happens again inside that bracket. A
bracket has about ``4 / accuracy`` of the values before it, and once it has
fewer than ``accuracy`` the percentile is exact. So three or four rounds of
two scans suffice for any table, whatever the values: repeated, tiny or
infinite ones need no special case.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ACCURACY = 10_000


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, x) pairs of the non-null, non-NaN values of ``columns``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("x").isNotNull() & ~F.isnan("x"))


def ranks_for(n: int, probs: list[float]) -> dict[float, tuple[int, int, float]]:
    """For each p: lower rank, upper rank and interpolation weight at position (n - 1) * p."""
    out = {}
    for p in probs:
        pos = (n - 1) * p
        k = math.floor(pos)
        frac = pos - k
        out[p] = (k, min(k + 1, n - 1), frac)
    return out


def order_statistics(df: DataFrame, wanted: dict[str, list[int]], counts: dict[str, int], accuracy: int = ACCURACY) -> dict[tuple[str, int], float]:
    """The value at each 0-based rank of ``wanted[column]``; ``counts`` holds the usable values per column."""
    done: dict[tuple[str, int], float] = {}
    # open interval around each value not yet known, values below it, values in it
    todo = {(c, r): (None, None, 0, counts[c]) for c, ranks in wanted.items() for r in ranks if 0 <= r < counts[c]}
    while todo:
        shares: dict[tuple, set[float]] = {}
        for (c, r), (low, high, below, inside) in todo.items():
            at = (r - below + 0.5) / inside
            shares.setdefault((c, low, high), set()).update((max(0.0, at - 2 / accuracy), at, min(1.0, at + 2 / accuracy)))
        row = df.agg(*[
            F.percentile_approx(_between(c, low, high), sorted(ps), accuracy).alias(f"p{i}")
            for i, ((c, low, high), ps) in enumerate(shares.items())
        ]).first()
        pivots: dict[str, list[float]] = {}
        for (c, _, _), found in zip(shares, row):
            pivots[c] = sorted({*pivots.get(c, []), *found})
        places = _places(df, pivots)
        for (c, r), (low, high, _, _) in list(todo.items()):
            below = 0
            for place, n in sorted(places[c].items()):
                if below + n > r:
                    break
                below += n
            i = place // 2
            if place % 2:
                done[c, r] = pivots[c][i]
                del todo[c, r]
            else:
                todo[c, r] = (pivots[c][i - 1] if i else low, pivots[c][i] if i < len(pivots[c]) else high, below, n)
    return done


def _usable(column: str) -> Column:
    x = F.col(column).cast("double")
    return F.when(~F.isnan(x), x)


def _between(column: str, low: float | None, high: float | None) -> Column:
    x = _usable(column)
    x = x if low is None else F.when(x > F.lit(low), x)
    return x if high is None else F.when(x < F.lit(high), x)


def _places(df: DataFrame, pivots: dict[str, list[float]]) -> dict[str, dict[int, int]]:
    """Exact numbers of values per column: at place 2i + 1 equal to pivot i, at 2i between it and the one before."""
    pairs = []
    for c, values in pivots.items():
        x = _usable(c)
        place = sum(((x >= F.lit(p)).cast("int") + (x > F.lit(p)).cast("int") for p in values), F.lit(0))
        pairs.append(F.struct(F.lit(c).alias("column_name"), place.alias("place")))
    rows = df.select(F.inline(F.array(*pairs))).where("place IS NOT NULL").groupBy("column_name", "place").count().collect()
    out: dict[str, dict[int, int]] = {c: {} for c in pivots}
    for r in rows:
        out[r.column_name][r.place] = r["count"]
    return out


def quantiles(
    spark: SparkSession,
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    accuracy: int = ACCURACY,
) -> tuple[dict[str, dict], dict[str, dict[float, float | None]]]:
    """Exact linear-interpolation quantiles of each column (NULL and NaN skipped).

    Returns (moments, quantiles): moments[column] has count, mean, std
    (sample), min and max; quantiles[column][p] is the p-quantile, or None
    for a column without values.
    """
    values = long_values(df, columns)
    moments = {
        r.column_name: r.asDict()
        for r in values.groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("x").alias("mean"),
            F.stddev_samp("x").alias("std"),
            F.min("x").alias("min"),
            F.max("x").alias("max"),
        )
        .collect()
    }
    wanted, plan = {}, {}
    for c in columns:
        m = moments.get(c)
        if not m:
            continue
        plan[c] = ranks_for(m["count"], probs)
        wanted[c] = [k for k, k1, _ in plan[c].values()] + [k1 for k, k1, f in plan[c].values() if f > 0]
    at = order_statistics(df, wanted, {c: moments[c]["count"] for c in wanted}, accuracy)
    result: dict[str, dict[float, float | None]] = {}
    for c in columns:
        if c not in plan:
            result[c] = {p: None for p in probs}
            continue
        result[c] = {}
        for p, (k, k1, frac) in plan[c].items():
            lo = at[(c, k)]
            result[c][p] = lo if frac == 0 else lo + (at[(c, k1)] - lo) * frac
    return moments, result
