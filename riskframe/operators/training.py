"""Training rows, the stratified split and the two classifiers.

The split is exact and repeatable without sorting a whole class in one task.
Each row gets a seeded 64-bit hash; its top 12 bits are an order-preserving
bucket. Counting rows per (label, bucket) — at most 4096 rows per label —
tells which buckets fall wholly in the test share, which wholly in the train
share, and which single bucket per label straddles the quota; only the
distinct rows of that bucket are ranked.

Classifiers are ``pyspark.ml`` pipelines: a ``SQLTransformer`` that
standardises with constants fitted on the training rows (it survives save,
load and streaming), a ``VectorAssembler`` and the estimator.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe import FEATURES, LABEL
from riskframe.operators.forest import FOREST_ROWS, ForestClassifier

SPLIT_BUCKET_BITS = 12
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class MissingColumns(ValueError):
    pass


def check_columns(df: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> None:
    """Fail naming every required column that is absent or not numeric."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in [*features, label] if c not in types]
    wrong = [c for c in [*features, label] if c in types and not isinstance(types[c], NUMERIC)]
    if missing or wrong:
        parts = []
        if missing:
            parts.append("missing columns: " + ", ".join(missing))
        if wrong:
            parts.append("non-numeric columns: " + ", ".join(wrong))
        raise MissingColumns("training table " + "; ".join(parts))


def complete_rows(df: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> Column:
    cond = F.col(label).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return cond


def usable_rows(df: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    check_columns(df, features, label)
    return df.where(complete_rows(df, features, label))


def left_out_rows(df: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    check_columns(df, features, label)
    return df.where(~complete_rows(df, features, label))


def scaler_table(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Mean, population std, scale and row count per feature, from one aggregate."""
    agg = rows.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)],
        F.count(F.lit(1)).alias("rows"),
    )
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
            F.col("rows").alias("rows"),
        )
        for i, c in enumerate(features)
    ]
    return agg.select(F.inline(F.array(*entries)))


def fitted_scaler(rows: DataFrame, features: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    return {r.feature: (float(r.mean or 0.0), float(r.scale or 1.0)) for r in scaler_table(rows, features).collect()}


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).select(
        label, "rows", (F.col("rows") / total).alias("share")
    )


def split_quotas(class_counts: dict[int, int], test_share: float = 0.2) -> dict[int, tuple[int, int]]:
    """(train, test) rows per label: test size ceil(share * n), train places by largest remainder."""
    n = sum(class_counts.values())
    for label, cnt in class_counts.items():
        if cnt < 2:
            raise ValueError(f"label {label} has {cnt} row(s); a stratified split needs at least 2")
    n_test = math.ceil(test_share * n)
    n_train = n - n_test
    exact = {k: v * n_train / n for k, v in class_counts.items()}
    train = {k: math.floor(e) for k, e in exact.items()}
    left = n_train - sum(train.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - train[k]), k))[:left]:
        train[k] += 1
    return {k: (train[k], class_counts[k] - train[k]) for k in class_counts}


def split_hash(df: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


SPLIT_CHUNK_ROWS = 100_000


def stratified_split(df: DataFrame, label: str = LABEL, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Every row with ``split`` = 'train' or 'test'; per-label sizes are exact.

    Within a label the rows with the lowest (hash, row) order form the test
    set, so the result depends only on the seed and the rows. Rows outside
    the one boundary bucket per label are assigned by a narrow projection.
    Rows of the boundary bucket are collapsed map-side into (distinct row,
    copies), the distinct rows are ranked by a window partitioned by
    (label, bucket), and each distinct row's test and train copies are
    regenerated in chunks of at most ``SPLIT_CHUNK_ROWS``; so even a row
    repeated across a third of the table never lands in one task.
    """
    bits = SPLIT_BUCKET_BITS
    cols = df.columns
    hashed = df.withColumn("_h", split_hash(df, seed)).withColumn(
        "_b", (F.shiftright(F.col("_h"), 64 - bits) + F.lit(1 << (bits - 1))).cast("int")
    )
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("n")).collect()
    per_label: dict[int, dict[int, int]] = {}
    for r in counts:
        per_label.setdefault(r[label], {})[r["_b"]] = r["n"]
    quotas = split_quotas({k: sum(v.values()) for k, v in per_label.items()}, test_share)
    boundary: dict[int, tuple[int, int]] = {}
    for k, buckets in per_label.items():
        need, seen = quotas[k][1], 0
        cut, rest = -1, 0
        for b in sorted(buckets):
            if seen + buckets[b] >= need:
                cut, rest = b, need - seen
                break
            seen += buckets[b]
        boundary[k] = (cut, rest)
    lab, b = F.col(label), F.col("_b")
    below, at_cut = F.lit(False), F.lit(False)
    for k, (cut, _) in boundary.items():
        below = below | ((lab == F.lit(k)) & (b < F.lit(cut)))
        at_cut = at_cut | ((lab == F.lit(k)) & (b == F.lit(cut)))
    settled = hashed.where(~at_cut).select(*cols, F.when(below, F.lit("test")).otherwise(F.lit("train")).alias("split"))

    rest_by_label = F.create_map(*[x for k, (_, rest) in boundary.items() for x in (F.lit(k), F.lit(rest))])
    items = hashed.where(at_cut).groupBy(*cols, "_h", "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(label, "_b").orderBy("_h", *cols).rowsBetween(Window.unboundedPreceding, -1)
    ranked = items.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    tests = F.least(F.greatest(rest_by_label[lab] - F.col("_before"), F.lit(0)), F.col("_c"))
    sides = ranked.select(
        *cols,
        F.inline(F.array(
            F.struct(F.lit("test").alias("split"), tests.alias("_k")),
            F.struct(F.lit("train").alias("split"), (F.col("_c") - tests).alias("_k")),
        )),
    ).where(F.col("_k") > 0)
    chunk = F.lit(SPLIT_CHUNK_ROWS)
    chunks = sides.select(
        *cols, "split", "_k", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_k") / chunk).cast("long") - 1)).alias("_i")
    ).withColumn("_len", F.least(chunk, F.col("_k") - F.col("_i") * chunk))
    copies = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], "split", "_i")).select(
        *cols, "split", F.explode(F.array_repeat(F.lit(0), F.col("_len").cast("int"))).alias("_x")
    ).drop("_x")
    return settled.unionByName(copies)


def standardizer(scaler: dict[str, tuple[float, float]], features: list[str] = FEATURES) -> SQLTransformer:
    z = ", ".join(f"(CAST({c} AS DOUBLE) - {m!r}) / {s!r} AS z_{c}" for c, (m, s) in ((c, scaler[c]) for c in features))
    return SQLTransformer(statement=f"SELECT *, {z} FROM __THIS__")


def assembler(features: list[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"z_{c}" for c in features], outputCol="features", handleInvalid="error")


def logistic_pipeline(scaler, n_rows: int, c: float = 1.0, features: list[str] = FEATURES, label: str = LABEL) -> Pipeline:
    """L2 logistic regression minimising 0.5 |w|^2 + C * total log-loss.

    Spark minimises mean log-loss + regParam / 2 * |w|^2, so regParam is
    1 / (C * n); standardisation is done by the pipeline, not the solver.
    """
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, regParam=1.0 / (c * n_rows), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12, family="binomial",
    )
    return Pipeline(stages=[standardizer(scaler, features), assembler(features), lr])


def forest_pipeline(scaler, trees: int = 100, seed: int = 42, features: list[str] = FEATURES, label: str = LABEL,
                    max_depth: int = 30, bins: int = 128, tree_rows: int = FOREST_ROWS) -> Pipeline:
    """Random forest with deep trees (depth up to ``max_depth``) and floor(sqrt(d)) features per split.

    Each tree draws about ``tree_rows`` of the rows at most, or as many as there are.
    """
    per_split = max(1, math.isqrt(len(features)))
    forest = ForestClassifier(label, trees, per_split, max_depth, bins, seed, tree_rows)
    return Pipeline(stages=[standardizer(scaler, features), assembler(features), forest])


def boosting_pipeline(scaler, rounds: int = 40, depth: int = 3, seed: int = 42, features: list[str] = FEATURES, label: str = LABEL) -> Pipeline:
    """Gradient-boosted trees: ``rounds`` shallow trees, each fitted to what the ones before it got wrong."""
    trees = GBTClassifier(
        featuresCol="features", labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=0.1, maxBins=128, seed=seed,
        cacheNodeIds=True, checkpointInterval=10,
    )
    return Pipeline(stages=[standardizer(scaler, features), assembler(features), trees])


def probability_of_one(scored: DataFrame) -> DataFrame:
    """Add ``risk_probability`` (class-1 probability) and an integer ``prediction`` (> 0.5)."""
    from pyspark.ml.functions import vector_to_array

    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("risk_probability", p).withColumn(
        "prediction", F.when(F.col("risk_probability") > 0.5, F.lit(1)).otherwise(F.lit(0))
    )


def coefficients(model: PipelineModel, features: list[str] = FEATURES) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [*zip(features, (float(v) for v in lr.coefficients)), ("intercept", float(lr.intercept))]


def importances(model: PipelineModel, features: list[str] = FEATURES) -> list[tuple[str, float]]:
    return list(zip(features, (float(v) for v in model.stages[-1].importances(len(features)))))
