"""Profiling jobs over the ``transactions`` table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import profiling as ops
from riskframe.sources.tables import transactions

NUMERIC = ["country_code", "amount", "value", "pricing_strategy", "fraud_result"]


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the transaction table."""
    return ops.table_shape(transactions(spark, tables_dir))


def column_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, stored type and non-missing count of every column."""
    return ops.column_overview(transactions(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column."""
    return ops.numeric_summary(spark, transactions(spark, tables_dir))


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric summary with approximate quartiles (rank error at most 1e-4 of the count)."""
    return ops.approx_numeric_summary(transactions(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount counts in 50 equal-width bins from its minimum to its maximum."""
    return ops.histogram(spark, transactions(spark, tables_dir), "amount", 50)


def amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of amount on 200 evenly spaced points."""
    return ops.density(spark, transactions(spark, tables_dir), "amount", 200)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per product category text, ranked by count."""
    return ops.category_counts(transactions(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with NULL (or NaN) values and how many."""
    return ops.missing_values(transactions(spark, tables_dir))


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR fences, whiskers and outlier count of amount."""
    return ops.box_statistics(spark, transactions(spark, tables_dir), "amount")


def approx_box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot fences, whiskers and outlier count from approximate quartiles."""
    return ops.box_statistics(spark, transactions(spark, tables_dir), "amount", approx=True)


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose amount lies outside the box-plot fences."""
    return ops.outlier_rows(spark, transactions(spark, tables_dir), "amount")


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five earliest-arriving transaction records."""
    return ops.preview(transactions(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and the exact row count."""
    return ops.approx_distinct_customers(transactions(spark, tables_dir))


REPORT_SCHEMA = "section string, item string, metric string, value double"


def _long(df: DataFrame, section: str, item: str, metrics: list[str]) -> DataFrame:
    entries = [
        F.struct(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                 F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics
    ]
    return df.select(F.inline(F.array(*entries)))


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile of the transaction table as one long (section, item, metric, value) table."""
    tx = transactions(spark, tables_dir)
    parts = [
        _long(ops.table_shape(tx).withColumn("item", F.lit("transactions")), "shape", "item", ["rows", "columns"]),
        _long(ops.column_overview(tx), "column_overview", "column_name", ["position", "non_missing"]),
        _long(ops.numeric_summary(spark, tx), "numeric_summary", "column_name",
              ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _long(ops.histogram(spark, tx, "amount", 50), "amount_histogram", "bin", ["lower", "upper", "count"]),
        _long(ops.density(spark, tx, "amount", 200), "amount_density", "point", ["x", "density", "bandwidth"]),
        _long(ops.category_counts(tx), "category_counts", "product_category", ["count", "rank"]),
        _long(ops.missing_values(tx), "missing_values", "column_name", ["missing"]),
        _long(ops.box_statistics(spark, tx, "amount").withColumn("item", F.lit("amount")), "box_statistics", "item",
              ["q1", "median", "q3", "iqr", "lower_fence", "upper_fence", "lower_whisker", "upper_whisker", "outliers"]),
    ]
    return reduce(DataFrame.unionByName, parts)


_NUM_LONG = """
WITH v AS (
  SELECT column_name, x FROM (
    UNPIVOT (SELECT CAST(country_code AS DOUBLE) AS country_code, amount, value,
                    CAST(pricing_strategy AS DOUBLE) AS pricing_strategy,
                    CAST(fraud_result AS DOUBLE) AS fraud_result FROM transactions)
    ON country_code, amount, value, pricing_strategy, fraud_result INTO NAME column_name VALUE x)
  WHERE x IS NOT NULL AND NOT isnan(x)
)"""

NUMERIC_SUMMARY_SQL = f"""
{_NUM_LONG}
SELECT c.column_name, count(v.x) AS count, avg(v.x) AS mean, stddev_samp(v.x) AS std, min(v.x) AS min,
       quantile_cont(v.x, 0.25) AS q25, quantile_cont(v.x, 0.5) AS q50, quantile_cont(v.x, 0.75) AS q75,
       max(v.x) AS max
FROM (VALUES ('country_code'), ('amount'), ('value'), ('pricing_strategy'), ('fraud_result')) c(column_name)
LEFT JOIN v USING (column_name) GROUP BY c.column_name
"""

TABLE_SHAPE_SQL = "SELECT count(*) AS rows, 17 AS columns FROM transactions"

_SPARK_TYPES = [
    ("transaction_id", "string"), ("batch_id", "string"), ("account_id", "string"), ("subscription_id", "string"),
    ("customer_id", "string"), ("currency_code", "string"), ("country_code", "int"), ("provider_id", "string"),
    ("product_id", "string"), ("product_category", "string"), ("channel_id", "string"), ("amount", "double"),
    ("value", "double"), ("transaction_start_time", "string"), ("pricing_strategy", "int"),
    ("fraud_result", "int"), ("received_at", "timestamp"),
]


def _present(c: str, t: str) -> str:
    return f"count(*) FILTER (WHERE {c} IS NOT NULL" + (f" AND NOT isnan({c}))" if t == "double" else ")")


COLUMN_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, {_present(c, t)} AS non_missing FROM transactions"
    for i, (c, t) in enumerate(_SPARK_TYPES)
)

MISSING_VALUES_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - {_present(c, t)} AS missing FROM transactions"
    for c, t in _SPARK_TYPES
) + ") WHERE missing > 0"

_AMOUNTS = "SELECT amount AS x FROM transactions WHERE amount IS NOT NULL AND NOT isnan(amount)"

AMOUNT_HISTOGRAM_SQL = f"""
WITH a AS ({_AMOUNTS}),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM a),
w AS (SELECT lo, hi, (hi - lo) / 50 AS w FROM r),
b0 AS (SELECT x, least(greatest(CAST(floor((x - lo) / w) AS INTEGER), 0), 49) AS i, lo, w FROM a, w),
b AS (SELECT CASE WHEN x < lo + i * w THEN i - 1
                  WHEN i < 49 AND x >= lo + (i + 1) * w THEN i + 1 ELSE i END AS bin FROM b0),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, w.lo + g.bin * w.w AS lower,
       CASE WHEN g.bin = 49 THEN w.hi ELSE w.lo + (g.bin + 1) * w.w END AS upper,
       coalesce(c.n, 0) AS count
FROM range(50) g(bin) CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
WHERE w.lo IS NOT NULL
"""

AMOUNT_DENSITY_SQL = f"""
WITH a AS ({_AMOUNTS}),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM a),
h AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
p AS (SELECT CAST(j AS INTEGER) AS point,
             CASE WHEN j = 199 THEN hi ELSE lo + j * (hi - lo) / 199 END AS px, n, h FROM range(200) t(j), h)
SELECT point, px AS x,
       sum(exp(-pow((px - a.x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density, h AS bandwidth
FROM p, a GROUP BY point, px, n, h
"""

CATEGORY_COUNTS_SQL = """
SELECT product_category, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product_category COLLATE "binary") AS INTEGER) AS rank
FROM transactions WHERE product_category IS NOT NULL GROUP BY product_category
"""

_BOX = f"""
WITH a AS ({_AMOUNTS}),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM a),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
"""

BOX_STATISTICS_SQL = _BOX + """
SELECT q1, median, q3, iqr, lower_fence, upper_fence,
       (SELECT min(x) FROM a WHERE x >= lower_fence) AS lower_whisker,
       (SELECT max(x) FROM a WHERE x <= upper_fence) AS upper_whisker,
       (SELECT count(*) FROM a WHERE x < lower_fence OR x > upper_fence) AS outliers
FROM f WHERE q1 IS NOT NULL
"""

OUTLIER_ROWS_SQL = _BOX + """
SELECT t.transaction_id, t.customer_id, t.amount, t.transaction_start_time, t.received_at
FROM transactions t, f
WHERE t.amount IS NOT NULL AND NOT isnan(t.amount) AND (t.amount < f.lower_fence OR t.amount > f.upper_fence)
"""

PREVIEW_SQL = """
SELECT * FROM transactions ORDER BY received_at, transaction_id, value NULLS FIRST LIMIT 5
"""
