"""Customer segmentation on standardised recency, frequency and monetary value.

Scaler constants and centroids are tiny (three features, k centres), so they
are read on the driver once and folded into column expressions: assigning a
customer to its nearest centre is then a narrow projection,
``array_min`` over ``(squared distance, cluster id)`` structs, which also
sends ties to the lowest id. Nothing joins customers to centres.

The k-means fit uses Spark ML: ``starts`` seeded fits on the cached feature
vectors, keeping the lowest total squared distance. ``tol = 0`` lets each fit
run until its assignment stops changing (or ``max_iter``), so centres are
the means of their members. Clusters are renumbered by ascending centre
(recency, then frequency, then monetary) so an id means the same thing on
every run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numbers import round_cents

RFM = ["recency", "frequency", "monetary"]
Z = [f"z_{c}" for c in RFM]
CENTROID_SCHEMA = (
    "model_id string, cluster_id int, fitted_at timestamp, center_recency double, center_frequency double, "
    "center_monetary double, mean_recency double, mean_frequency double, mean_monetary double, "
    "std_recency double, std_frequency double, std_monetary double"
)


@dataclass(frozen=True)
class Segmentation:
    """Scaler constants and ordered centres of one fitted segmentation."""

    model_id: str
    means: tuple[float, float, float]
    scales: tuple[float, float, float]
    centers: tuple[tuple[float, float, float], ...]
    ids: tuple[int, ...] | None = None
    """Stored id of each centre; their positions if None."""

    def z(self, prefix: str = "") -> list[Column]:
        return [
            ((F.col(f"{prefix}{c}").cast("double") - F.lit(m)) / F.lit(s)).alias(f"z_{c}")
            for c, m, s in zip(RFM, self.means, self.scales)
        ]

    def nearest(self, z_cols: list[Column]) -> Column:
        """Struct (d2, cluster_id) of the nearest centre; ties to the lowest id."""
        cands = []
        for j, center in zip(self.ids or range(len(self.centers)), self.centers):
            d2 = sum((z - F.lit(c)) * (z - F.lit(c)) for z, c in zip(z_cols, center))
            cands.append(F.struct(d2.alias("d2"), F.lit(j).alias("cluster_id")))
        return F.array_min(F.array(*cands))


def usable(rfm: DataFrame) -> DataFrame:
    """Customers whose three features are all present (those with a valid time)."""
    return rfm.where(F.col("recency").isNotNull() & F.col("frequency").isNotNull() & F.col("monetary").isNotNull())


def scaler_constants(rfm: DataFrame) -> DataFrame:
    """Mean, population std and scale (std, or 1 when 0) of each feature over usable customers."""
    agg = usable(rfm).agg(
        *[F.avg(c).alias(f"mean_{c}") for c in RFM],
        *[F.stddev_pop(c).alias(f"std_{c}") for c in RFM],
        F.count(F.lit(1)).alias("customers"),
    )
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"mean_{c}").alias("mean"),
            F.col(f"std_{c}").alias("std"),
            F.when(F.col(f"std_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"std_{c}")).alias("scale"),
            F.col("customers").alias("customers"),
        )
        for c in RFM
    ]
    return agg.select(F.inline(F.array(*entries)))


def fitted_scaler(rfm: DataFrame) -> tuple[tuple[float, ...], tuple[float, ...], int]:
    rows = {r.feature: r for r in scaler_constants(rfm).collect()}
    means = tuple(float(rows[c].mean) if rows[c].mean is not None else 0.0 for c in RFM)
    scales = tuple(float(rows[c].scale) if rows[c].scale is not None else 1.0 for c in RFM)
    return means, scales, int(rows[RFM[0]].customers)


def standardized(rfm: DataFrame, means, scales) -> DataFrame:
    seg = Segmentation("", tuple(means), tuple(scales), ())
    return usable(rfm).select("customer_id", *seg.z())


def standardized_rfm(rfm: DataFrame) -> DataFrame:
    means, scales, _ = fitted_scaler(rfm)
    return standardized(rfm, means, scales)


def load_segmentations(centroids: DataFrame) -> dict[str, Segmentation]:
    """Every stored segmentation (a handful of rows each) keyed by model id."""
    out: dict[str, list] = {}
    for r in centroids.orderBy("model_id", "cluster_id").collect():
        out.setdefault(r.model_id, []).append(r)
    segs = {}
    for model_id, rows in out.items():
        first = rows[0]
        scales = tuple(1.0 if s == 0 else float(s) for s in (first.std_recency, first.std_frequency, first.std_monetary))
        segs[model_id] = Segmentation(
            model_id,
            (float(first.mean_recency), float(first.mean_frequency), float(first.mean_monetary)),
            scales,
            tuple((r.center_recency, r.center_frequency, r.center_monetary) for r in rows),
            tuple(r.cluster_id for r in rows),
        )
    return segs


def latest_model_id(centroids: DataFrame) -> str | None:
    r = centroids.orderBy(F.desc("fitted_at"), F.desc("model_id")).select("model_id").limit(1).collect()
    return r[0].model_id if r else None


def assign(rfm: DataFrame, seg: Segmentation) -> DataFrame:
    """Usable customers with their z columns, ``cluster_id`` and ``distance`` (Euclidean, standard units).

    Every input column is kept, so callers never join the result back.
    """
    best = seg.nearest([F.col(z) for z in Z])
    return (
        usable(rfm)
        .select("*", *seg.z())
        .withColumn("_best", best)
        .withColumn("cluster_id", F.col("_best.cluster_id"))
        .withColumn("distance", F.sqrt(F.col("_best.d2")))
        .drop("_best")
    )


def segment_summary(assigned: DataFrame) -> DataFrame:
    """Size and rounded mean unscaled features per assigned cluster."""
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("customers"),
        *[round_cents(F.avg(c)).alias(f"mean_{c}") for c in RFM],
    )


def riskiest(summary: DataFrame) -> DataFrame:
    """The cluster with the highest rounded mean recency; ties to the lowest id."""
    return summary.orderBy(F.desc("mean_recency"), F.asc("cluster_id")).limit(1)


def riskiest_cluster(summary: DataFrame) -> int | None:
    r = riskiest(summary).select("cluster_id").collect()
    return r[0].cluster_id if r else None


def flag(assigned: DataFrame, risky: int | None) -> DataFrame:
    hit = F.col("cluster_id") == F.lit(risky) if risky is not None else F.lit(False)
    return assigned.withColumn("is_high_risk", F.when(hit, F.lit(1)).otherwise(F.lit(0)))


def segmentation_cost(rfm: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per stored segmentation: total squared distance, customers and clusters in use, in one pass.

    All segmentations travel as one array, a few hundred bytes each, so the
    plan is the same for any number of them. Customers meet them row by row
    and are summed up before anything is shuffled.
    """
    scales = [F.when(F.col(f"std_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"std_{c}")).alias(f"scale_{c}") for c in RFM]
    center = F.struct("cluster_id", *[f"center_{c}" for c in RFM], *[f"mean_{c}" for c in RFM], *scales)
    models = centroids.groupBy("model_id").agg(F.collect_list(center).alias("centers"))

    def to_center(m: Column) -> Column:
        gaps = [(F.col(c).cast("double") - m[f"mean_{c}"]) / m[f"scale_{c}"] - m[f"center_{c}"] for c in RFM]
        return F.struct(sum(g * g for g in gaps).alias("d2"), m["cluster_id"].alias("cluster_id"))

    stored = models.agg(F.collect_list(F.struct("model_id", "centers"))).scalar()
    each = usable(rfm).select(*RFM, F.explode(stored).alias("model"))
    nearest = each.select("model.model_id", F.array_min(F.transform("model.centers", to_center)).alias("best"))
    clusters = nearest.groupBy("model_id", F.col("best.cluster_id").alias("cluster_id")).agg(F.sum("best.d2").alias("cost"), F.count(F.lit(1)).alias("customers"))
    totals = clusters.groupBy("model_id").agg(F.sum("cost").alias("cost"), F.sum("customers").alias("customers"), F.count(F.lit(1)).alias("clusters_used"))
    return models.select("model_id").join(totals, "model_id", "left").fillna(0, ["cost", "customers", "clusters_used"])


def fit_kmeans(
    spark: SparkSession,
    z: DataFrame,
    k: int = 3,
    starts: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    parallel: int = 4,
) -> tuple[tuple[tuple[float, float, float], ...], float]:
    """Best of ``starts`` seeded k-means fits on (z_recency, z_frequency, z_monetary).

    The starts are independent, so up to ``parallel`` of them are submitted
    at once from driver threads over the same cached vectors; the winner is
    the lowest cost, ties to the earliest seed, so the result does not depend
    on which fit finishes first. Returns the centres ordered ascending by
    (recency, frequency, monetary) and the lowest total squared distance.
    """
    from concurrent.futures import ThreadPoolExecutor

    vectors = VectorAssembler(inputCols=Z, outputCol="features").transform(z).select("features")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)

    def one(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=0.0, featuresCol="features").fit(vectors)
        return model.summary.trainingCost, i, [tuple(float(v) for v in c) for c in model.clusterCenters()]

    try:
        vectors.count()
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, starts))) as pool:
            fits = list(pool.map(one, range(starts)))
    finally:
        vectors.unpersist()
    cost, _, centers = min(fits, key=lambda f: (f[0], f[1]))
    return tuple(sorted(centers)), cost


def refit_means(assigned: DataFrame, k: int) -> tuple[tuple[float, float, float], ...]:
    """Centres recomputed as the exact means of their assigned members."""
    rows = {r.cluster_id: r for r in assigned.groupBy("cluster_id").agg(*[F.avg(z).alias(z) for z in Z]).collect()}
    return tuple(tuple(float(rows[j][z]) for z in Z) for j in range(k) if j in rows)


def centroid_rows(seg: Segmentation, fitted_at) -> list[tuple]:
    return [
        (seg.model_id, j, fitted_at, *c, *seg.means, *seg.scales)
        for j, c in enumerate(seg.centers)
    ]
