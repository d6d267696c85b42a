"""Profiling of a transaction table: the numbers behind the usual charts.

Every statistic is an aggregate that Spark combines map-side. Exact
quartiles come from ``order_stats`` (interval narrowing, never one task per
column); the approximate variants use ``percentile_approx`` with a rank
error of at most 1 / accuracy. Scalars that later steps need (range, fences,
bandwidth) are one-row aggregates, read once on the driver and folded in as
literals.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.numbers import is_missing
from riskframe.operators.order_stats import quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
QUARTILES = [0.25, 0.5, 0.75]
APPROX_ACCURACY = 10_000

SUMMARY_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def floating_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING_TYPES)}


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def column_overview(df: DataFrame) -> DataFrame:
    """Position, stored type and non-missing count of every column, from one aggregate."""
    floating = floating_columns(df)
    counts = df.agg(
        *[F.count_if(~is_missing(F.col(c), c in floating)).alias(f"_{i}") for i, c in enumerate(df.columns)]
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(t).alias("data_type"),
            F.col(f"_{i}").alias("non_missing"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ]
    return counts.select(F.inline(F.array(*entries)))


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with at least one NULL (or NaN in a floating column), with the count."""
    floating = floating_columns(df)
    counts = df.agg(*[F.count_if(is_missing(F.col(c), c in floating)).alias(f"_{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("missing")) for i, c in enumerate(df.columns)]
    return counts.select(F.inline(F.array(*entries))).where(F.col("missing") > 0)


def numeric_summary(spark: SparkSession, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    columns = columns or numeric_columns(df)
    moments, qs = quantiles(spark, df, columns, QUARTILES)
    rows = []
    for c in columns:
        m = moments.get(c)
        if m is None:
            rows.append((c, 0, None, None, None, None, None, None, None))
            continue
        rows.append((c, m["count"], m["mean"], m["std"], m["min"], qs[c][0.25], qs[c][0.5], qs[c][0.75], m["max"]))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def approx_numeric_summary(df: DataFrame, columns: list[str] | None = None, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``numeric_summary`` but with ``percentile_approx`` quartiles, in one pass."""
    from riskframe.operators.order_stats import long_values

    columns = columns or numeric_columns(df)
    values = long_values(df, columns)
    agg = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.percentile_approx("x", QUARTILES, accuracy).alias("_q"),
        F.max("x").alias("max"),
    )
    names = F.broadcast(df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string"))
    joined = names.join(agg, "column_name", "left")
    return joined.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).alias("count"),
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def _clean(df: DataFrame, col: str) -> DataFrame:
    x = F.col(col).cast("double")
    return df.select(x.alias("x")).where(x.isNotNull() & ~F.isnan(x))


def histogram(spark: SparkSession, df: DataFrame, col: str = "amount", bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; empty bins kept.

    Bin i covers [lo + i*w, lo + (i+1)*w); the last bin is closed. The index
    from ``floor`` is moved by one where floating-point rounding put a value
    on the wrong side of an edge computed the same way.
    """
    x = _clean(df, col)
    r = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()[0]
    schema = "bin int, lower double, upper double, count bigint"
    if r.lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(r.lo), float(r.hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    lo_c, w_c, last = F.lit(lo), F.lit(w), F.lit(bins - 1)
    i0 = F.least(F.greatest(F.floor((F.col("x") - lo_c) / w_c).cast("int"), F.lit(0)), last)

    def edge(i):
        return lo_c + i.cast("double") * w_c

    i1 = (
        F.when(F.col("x") < edge(i0), i0 - 1)
        .when((i0 < last) & (F.col("x") >= edge(i0 + 1)), i0 + 1)
        .otherwise(i0)
    )
    counts = x.select(i1.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (lo_c + F.col("bin").cast("double") * w_c).alias("lower"),
            F.when(F.col("bin") == last, F.lit(hi)).otherwise(lo_c + (F.col("bin") + 1).cast("double") * w_c).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def density(spark: SparkSession, df: DataFrame, col: str = "amount", points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on ``points`` evenly spaced points.

    Amounts are first collapsed to (value, multiplicity). Each distinct value
    then contributes one kernel term per grid point; the terms are generated
    and summed by point inside the same task (map-side partial aggregation),
    so only ``points`` partial sums per task are shuffled. The work is linear
    in the distinct values: the grid has a fixed size.
    """
    x = _clean(df, col)
    r = x.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).collect()[0]
    schema = "point int, x double, density double, bandwidth double"
    if r.n < 2 or r.s is None or r.s == 0:
        return spark.createDataFrame([], schema)
    n, lo, hi = int(r.n), float(r.lo), float(r.hi)
    h = float(r.s) * n ** (-1 / 5)
    grid = [lo + j * (hi - lo) / (points - 1) for j in range(points)]
    grid[-1] = hi
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    distinct = x.groupBy("x").agg(F.count(F.lit(1)).cast("double").alias("m"))
    terms = distinct.select("x", "m", F.posexplode(F.array(*[F.lit(g) for g in grid])).alias("point", "gx"))
    kernel = F.col("m") * F.exp(-F.pow((F.col("gx") - F.col("x")) / F.lit(h), 2) / 2)
    sums = terms.groupBy("point").agg(F.first("gx").alias("x"), F.sum(kernel).alias("_s"))
    return sums.select(
        F.col("point").cast("int").alias("point"),
        "x",
        (F.col("_s") * F.lit(norm)).alias("density"),
        F.lit(h).alias("bandwidth"),
    )


def category_counts(df: DataFrame, col: str = "product_category") -> DataFrame:
    """Rows per distinct category text, ranked by count then code-point order.

    The rank window runs over the aggregated categories (one row each), not
    over transactions.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.desc("count"), F.asc(col))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).select(
        F.col(col).alias("product_category"), "count", "rank"
    )


def box_figures(spark: SparkSession, df: DataFrame, col: str = "amount", approx: bool = False, accuracy: int = APPROX_ACCURACY):
    """(q1, median, q3) of the column, exact or approximate; None when it has no values."""
    if approx:
        x = _clean(df, col)
        r = x.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("x", QUARTILES, accuracy).alias("q")).collect()[0]
        if r.n == 0:
            return None
        return tuple(float(v) for v in r.q)
    _, qs = quantiles(spark, df.select(col), [col], QUARTILES)
    if qs[col][0.25] is None:
        return None
    return qs[col][0.25], qs[col][0.5], qs[col][0.75]


def box_statistics(spark: SparkSession, df: DataFrame, col: str = "amount", approx: bool = False) -> DataFrame:
    """Quartiles, 1.5 IQR fences, whiskers (extreme values inside the fences) and outlier count."""
    schema = (
        "q1 double, median double, q3 double, iqr double, lower_fence double, upper_fence double, "
        "lower_whisker double, upper_whisker double, outliers bigint"
    )
    q = box_figures(spark, df, col, approx)
    if q is None:
        return spark.createDataFrame([], schema)
    q1, med, q3 = q
    iqr = q3 - q1
    lf, uf = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = _clean(df, col)
    r = x.agg(
        F.min(F.when(F.col("x") >= lf, F.col("x"))).alias("lw"),
        F.max(F.when(F.col("x") <= uf, F.col("x"))).alias("uw"),
        F.count_if((F.col("x") < lf) | (F.col("x") > uf)).alias("out"),
    ).collect()[0]
    out = spark.createDataFrame([(q1, med, q3, iqr, lf, uf, r.lw, r.uw, r.out)], schema)
    if approx:
        out = out.drop("median")
    return out


def outlier_rows(spark: SparkSession, df: DataFrame, col: str = "amount") -> DataFrame:
    """Rows whose value lies outside the box-plot fences; fences are literals in the filter."""
    q = box_figures(spark, df, col)
    if q is None:
        # No amount is present, so no row can lie outside the fences.
        return df.select("transaction_id", "customer_id", col, "transaction_start_time", "received_at").where(F.lit(False))
    q1, _, q3 = q
    iqr = q3 - q1
    lf, uf = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col(col)
    return df.where(x.isNotNull() & ~F.isnan(x) & ((x < lf) | (x > uf))).select(
        "transaction_id", "customer_id", col, "transaction_start_time", "received_at"
    )


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """The earliest-arriving rows; ties by transaction id, then value with NULL first."""
    return df.orderBy(F.asc("received_at"), F.asc("transaction_id"), F.asc_nulls_first("value")).limit(rows)


def approx_distinct_customers(df: DataFrame, col: str = "customer_id", rsd: float = 0.005) -> DataFrame:
    return df.agg(
        F.approx_count_distinct(col, rsd).alias("customers"), F.count(F.lit(1)).alias("transactions")
    )
