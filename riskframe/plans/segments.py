"""Segmentation jobs: scaler, given-centroid assignment, k-means and the proxy label."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import FEATURES, LABEL
from riskframe.functions.numbers import nan_to_null
from riskframe.functions.times import MICROS_PER_DAY, micros_between, parse_event_time, whole_days
from riskframe.operators import features as feature_ops
from riskframe.operators import segments as ops
from riskframe.sources import registry, workspace
from riskframe.sources.tables import read_table, transactions

K, STARTS, SEED, MAX_ITER = 3, 10, 42, 300


def _rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_ops.rfm_features(transactions(spark, tables_dir))


def _centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_centroids")


def given_segmentation(spark: SparkSession, tables_dir: str, model: str | None = None) -> ops.Segmentation:
    """The stored segmentation ``model``, by default the most recently fitted one."""
    cents = _centroids(spark, tables_dir)
    model = model or ops.latest_model_id(cents)
    segs = ops.load_segmentations(cents.where(F.col("model_id") == F.lit(model)))
    if model not in segs:
        raise ValueError(f"no stored segmentation {model!r}")
    return segs[model]


def scaler_constants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, population std and scale of recency, frequency and monetary over customers."""
    return ops.scaler_constants(_rfm(spark, tables_dir))


def standardized_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's recency, frequency and monetary value in standard units."""
    return ops.standardized_rfm(_rfm(spark, tables_dir))


def segment_assignment(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Each customer's nearest centre of a stored segmentation and the distance to it."""
    seg = given_segmentation(spark, tables_dir, model)
    return ops.assign(_rfm(spark, tables_dir), seg).select("customer_id", "cluster_id", "distance")


def segmentation_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored segmentation: total squared distance, customers and clusters in use."""
    return ops.segmentation_cost(_rfm(spark, tables_dir), _centroids(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Size and rounded mean unscaled features of each segment of a stored segmentation."""
    seg = given_segmentation(spark, tables_dir, model)
    return ops.segment_summary(ops.assign(_rfm(spark, tables_dir), seg))


def riskiest_segment(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """The segment inactive longest (highest rounded mean recency) of a stored segmentation."""
    seg = given_segmentation(spark, tables_dir, model)
    summary = ops.segment_summary(ops.assign(_rfm(spark, tables_dir), seg))
    return ops.riskiest(summary).select(F.lit(seg.model_id).alias("model_id"), "cluster_id", "mean_recency")


def risk_flag(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Each customer's segment and proxy high-risk flag under a stored segmentation."""
    seg = given_segmentation(spark, tables_dir, model)
    assigned = ops.assign(_rfm(spark, tables_dir), seg)
    risky = ops.riskiest_cluster(ops.segment_summary(assigned))
    return ops.flag(assigned, risky).select("customer_id", "cluster_id", "is_high_risk")


def proxy_label_backtest(spark: SparkSession, tables_dir: str, days_back: tuple[int, ...] = (30, 60, 90), horizon: int = 30) -> DataFrame:
    """How many flagged and unflagged customers transact again within ``horizon`` days of past cut-offs.

    The cut-offs lie ``days_back`` 24-hour periods before the snapshot. Labels
    rest on what was known then: earlier rows alone give a customer's recency,
    frequency and monetary value, and the riskiest segment is chosen anew.
    """
    seg = given_segmentation(spark, tables_dir)
    log = transactions(spark, tables_dir)
    snapshot = feature_ops.snapshot_date(log).select(F.unix_micros("snapshot_time")).first()[0]
    if snapshot is None:
        return spark.createDataFrame([], "cutoff timestamp, is_high_risk int, customers bigint, returned bigint, return_rate double")
    rows = log.select("customer_id", parse_event_time(F.col("transaction_start_time")).alias("t"), nan_to_null(F.col("value")).alias("v"))
    rows = rows.where("customer_id IS NOT NULL AND t IS NOT NULL")
    parts = []
    for days in days_back:
        cutoff = F.timestamp_micros(F.lit(snapshot - days * MICROS_PER_DAY))
        before, after = F.col("t") < cutoff, micros_between(cutoff, F.col("t"))
        customers = rows.groupBy("customer_id").agg(
            whole_days(F.max(F.when(before, F.col("t"))), cutoff).alias("recency"),
            F.count_if(before).alias("frequency"),
            F.coalesce(F.sum(F.when(before, F.col("v"))), F.lit(0.0)).alias("monetary"),
            F.max((after >= 0) & (after < horizon * MICROS_PER_DAY)).alias("returned"),
        )
        assigned = ops.assign(customers, seg)
        flagged = ops.flag(assigned, ops.riskiest_cluster(ops.segment_summary(assigned)))
        parts.append(flagged.groupBy(cutoff.alias("cutoff"), "is_high_risk").agg(
            F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("returned")))
    return reduce(DataFrame.unionByName, parts).withColumn("return_rate", F.col("returned") / F.col("customers"))


def fit_segmentation(spark: SparkSession, rfm: DataFrame, k: int = K, starts: int = STARTS, seed: int = SEED,
                     max_iter: int = MAX_ITER) -> ops.Segmentation:
    """Standardise over usable customers and fit k-means; centres are the exact member means."""
    means, scales, _ = ops.fitted_scaler(rfm)
    z = ops.standardized(rfm, means, scales)
    centers, _ = ops.fit_kmeans(spark, z, k=k, starts=starts, seed=seed, max_iter=max_iter)
    seg = ops.Segmentation(f"seg-{uuid.uuid4().hex[:8]}", means, scales, centers)
    refit = ops.refit_means(ops.assign(rfm, seg), len(centers))
    if len(refit) == len(centers):
        seg = ops.Segmentation(seg.model_id, means, scales, refit)
    return seg


def stored_segmentation(spark: SparkSession, tables_dir: str) -> tuple[ops.Segmentation, str]:
    """The k-means segmentation of this transaction table, fitted once and reused.

    Writes the centres with the scaler constants in the layout of
    ``segment_centroids`` and returns them with their folder.
    """
    tx_path = f"{tables_dir.rstrip('/')}/transactions.parquet"
    key = registry.key_for(workspace.input_fingerprint(spark, tx_path), k=K, starts=STARTS, seed=SEED, max_iter=MAX_ITER)
    folder = registry.lookup(spark, "segmentations", key)
    if folder is None:
        workspace.ensure_checkpoint_dir(spark)
        rfm = _rfm(spark, tables_dir).checkpoint()
        seg = fit_segmentation(spark, rfm)
        folder = registry.new_folder(spark, "segmentations", key)
        rows = ops.centroid_rows(seg, dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
        spark.createDataFrame(rows, ops.CENTROID_SCHEMA).write.mode("errorifexists").parquet(f"{folder}/centroids")
        registry.publish(spark, "segmentations", key, folder)
    cents = spark.read.parquet(f"{folder}/centroids")
    seg = next(iter(ops.load_segmentations(cents).values()))
    return seg, folder


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with their fitted k-means cluster and its centre."""
    seg, _ = stored_segmentation(spark, tables_dir)
    assigned = ops.assign(_rfm(spark, tables_dir), seg)
    centers = F.array(*[F.array(*[F.lit(v) for v in c]) for c in seg.centers])
    return assigned.select(
        "customer_id",
        "cluster_id",
        *[centers[F.col("cluster_id")][i].alias(f"center_{c}") for i, c in enumerate(ops.RFM)],
    )


def labelled_customers(spark: SparkSession, tables_dir: str, rfm: DataFrame | None = None):
    """(assigned customers with is_high_risk, segment summary, segmentation) under the fitted k-means."""
    seg, _ = stored_segmentation(spark, tables_dir)
    assigned = ops.assign(rfm if rfm is not None else _rfm(spark, tables_dir), seg)
    summary = ops.segment_summary(assigned)
    risky = ops.riskiest_cluster(summary)
    return ops.flag(assigned, risky), summary, seg


def proxy_risk_label(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """RFM per customer with its k-means cluster and the proxy high-risk flag; writes the segment summary."""
    output_dir = output_dir or workspace.fresh_folder(spark, "proxy_risk_label")
    labelled, summary, _ = labelled_customers(spark, tables_dir)
    summary.write.mode("errorifexists").parquet(f"{output_dir}/segment_summary")
    return labelled.select("customer_id", *ops.RFM, "cluster_id", "is_high_risk")


def training_table_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Features and proxy label per customer, written as the training table.

    Writes ``training_table`` (Parquet, with customer_id), ``export`` (headed
    CSV of the seven features and label, no key), ``segment_summary``,
    ``left_out`` (customers without a valid time) and a JSON ``report``. A
    rebuild into the same folder replaces these outputs as one set.
    """
    output_dir = output_dir or workspace.fresh_folder(spark, "training_table_build")
    workspace.ensure_checkpoint_dir(spark)
    feats = feature_ops.customer_features(transactions(spark, tables_dir)).checkpoint()
    labelled, summary, seg = labelled_customers(spark, tables_dir, feats)
    table = labelled.select("customer_id", *FEATURES, LABEL)
    table.write.mode("overwrite").parquet(f"{output_dir}/training_table")
    stored = spark.read.parquet(f"{output_dir}/training_table")
    stored.select(*FEATURES, LABEL).write.mode("overwrite").option("header", True).csv(f"{output_dir}/export")
    summary.write.mode("overwrite").parquet(f"{output_dir}/segment_summary")
    left_out = feats.where(F.col("recency").isNull()).select("customer_id")
    left_out.write.mode("overwrite").parquet(f"{output_dir}/left_out")
    report = {
        "customers": stored.count(),
        "left_out_without_valid_time": spark.read.parquet(f"{output_dir}/left_out").count(),
        "segmentation": seg.model_id,
    }
    workspace.write_text(spark, f"{output_dir}/report.json", json.dumps(report))
    return stored


_RFM_SQL = """
WITH clean AS (
  SELECT customer_id, transaction_id,
         CASE WHEN regexp_full_match(transaction_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(transaction_start_time, '%Y-%m-%dT%H:%M:%SZ') END AS t,
         CASE WHEN NOT isnan(value) THEN value END AS v
  FROM transactions
),
snap AS (SELECT max(t) AS latest FROM clean),
rfm AS (
  SELECT customer_id,
         CAST(floor(epoch_us(max(snap.latest) - max(t))::DOUBLE / 86400000000) AS BIGINT) + 1 AS recency,
         count(transaction_id) AS frequency, CAST(coalesce(sum(v), 0) AS DOUBLE) AS monetary
  FROM clean, snap WHERE customer_id IS NOT NULL GROUP BY customer_id
),
usable AS (SELECT * FROM rfm WHERE recency IS NOT NULL)"""

_CONSTANTS_SQL = """,
consts AS (
  SELECT avg(recency) AS mr, avg(frequency) AS mf, avg(monetary) AS mm,
         stddev_pop(recency) AS sr, stddev_pop(frequency) AS sf, stddev_pop(monetary) AS sm,
         count(*) AS n FROM usable
)"""

SCALER_CONSTANTS_SQL = _RFM_SQL + _CONSTANTS_SQL + """
SELECT 'recency' AS feature, mr AS mean, sr AS std, CASE WHEN sr = 0 THEN 1 ELSE sr END AS scale, n AS customers FROM consts
UNION ALL SELECT 'frequency', mf, sf, CASE WHEN sf = 0 THEN 1 ELSE sf END, n FROM consts
UNION ALL SELECT 'monetary', mm, sm, CASE WHEN sm = 0 THEN 1 ELSE sm END, n FROM consts
"""

STANDARDIZED_RFM_SQL = _RFM_SQL + _CONSTANTS_SQL + """
SELECT customer_id,
       (recency - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS z_recency,
       (frequency - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS z_frequency,
       (monetary - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS z_monetary
FROM usable, consts
"""

_DIST_SQL = """,
models AS (
  SELECT *, CASE WHEN std_recency = 0 THEN 1 ELSE std_recency END AS s_r,
            CASE WHEN std_frequency = 0 THEN 1 ELSE std_frequency END AS s_f,
            CASE WHEN std_monetary = 0 THEN 1 ELSE std_monetary END AS s_m
  FROM segment_centroids
),
dist AS (
  SELECT u.customer_id, u.recency, u.frequency, u.monetary, m.model_id, m.cluster_id, m.fitted_at,
         pow((u.recency - m.mean_recency) / m.s_r - m.center_recency, 2)
       + pow((u.frequency - m.mean_frequency) / m.s_f - m.center_frequency, 2)
       + pow((u.monetary - m.mean_monetary) / m.s_m - m.center_monetary, 2) AS d2
  FROM usable u, models m
),
nearest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, customer_id ORDER BY d2, cluster_id) AS rn FROM dist
  ) WHERE rn = 1
),
latest AS (SELECT model_id FROM segment_centroids ORDER BY fitted_at DESC, model_id DESC LIMIT 1),
chosen AS (SELECT n.* FROM nearest n JOIN latest USING (model_id)),
summary AS (
  SELECT cluster_id, count(*) AS customers,
         round_even(avg(recency) * 100, 0) / 100 AS mean_recency,
         round_even(avg(frequency) * 100, 0) / 100 AS mean_frequency,
         round_even(avg(monetary) * 100, 0) / 100 AS mean_monetary
  FROM chosen GROUP BY cluster_id
),
risky AS (SELECT cluster_id, mean_recency FROM summary ORDER BY mean_recency DESC, cluster_id LIMIT 1)"""

SEGMENT_ASSIGNMENT_SQL = _RFM_SQL + _DIST_SQL + """
SELECT customer_id, cluster_id, sqrt(d2) AS distance FROM chosen
"""

SEGMENTATION_COST_SQL = _RFM_SQL + _DIST_SQL + """
SELECT model_id, sum(d2) AS cost, count(*) AS customers, count(DISTINCT cluster_id) AS clusters_used
FROM nearest GROUP BY model_id
"""

SEGMENT_SUMMARY_SQL = _RFM_SQL + _DIST_SQL + """
SELECT * FROM summary
"""

RISKIEST_SEGMENT_SQL = _RFM_SQL + _DIST_SQL + """
SELECT (SELECT model_id FROM latest) AS model_id, cluster_id, mean_recency FROM risky
"""

RISK_FLAG_SQL = _RFM_SQL + _DIST_SQL + """
SELECT customer_id, c.cluster_id, CASE WHEN c.cluster_id = r.cluster_id THEN 1 ELSE 0 END AS is_high_risk
FROM chosen c, risky r
"""
