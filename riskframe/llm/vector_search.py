"""Exact top-k search by inner product, through histograms of the scores.

Every candidate is scored against every query. A first pass counts scores in
coarse bins, the next ones look only into the bin that holds a query's k-th
highest score, until that score is known. A last pass keeps what reaches it.
Scores are recomputed in each pass and never stored. A task reports a query's
highest bins only, down to its own k-th score: lower ones can't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.workspace import ensure_checkpoint_dir

#: Queries that meet all candidates in one go; they travel to every task.
BLOCK = 2_048
#: Candidates scored at a time.
CHUNK = 4_096
BINS = 1_024
#: Doubles hold whole numbers up to here exactly.
EXACT = 2.0**53


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, v`` with v = floor(``scale`` * x) of each component, as doubles.

    Leaves out vectors that are null, empty, or hold null or non-finite components.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, in chunks of equal length."""
    ids, lists = batch["vec_id"].to_numpy(), batch["v"]
    sizes, flat, starts = np.diff(lists.offsets.to_numpy()), lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()[:-1]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for at in range(0, len(rows), CHUNK):
            part = rows[at : at + CHUNK]
            yield ids[part], flat[starts[part][:, None] + np.arange(size)]


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products; products too large for doubles are added up as 64-bit integers."""
    if np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1] < EXACT:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.T.astype(np.int64)


class _Queries:
    """A block of queries by length, each with the range from ``low`` to under ``high`` that its k-th score is in."""

    def __init__(self, rows: list):
        self.ids = np.array([r.vec_id for r in rows], np.int64)
        sizes = np.array([len(r.v) for r in rows])
        self.by_size = {int(s): (at := np.flatnonzero(sizes == s), np.array([rows[i].v for i in at], np.float64)) for s in np.unique(sizes)}
        self.low, self.high, self.width, self.above = np.zeros((4, len(rows)), np.int64)  # bin width; scores at or over high

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Places of queries, ids of candidates, scores, and where the two are not the same vector."""
        for batch in batches:
            for ids, vectors in _matrices(batch):
                if vectors.shape[1] in self.by_size:
                    at, queries = self.by_size[vectors.shape[1]]
                    yield at, ids, _scores(queries, vectors), self.ids[at][:, None] != ids[None, :]


def _highest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest of each row, or the lowest where there are fewer."""
    k = min(k, values.shape[1])
    return np.partition(values, values.shape[1] - k, axis=1)[:, values.shape[1] - k]


def _counted(candidates: DataFrame, queries: _Queries, k: int) -> dict[int, list[tuple[int, int]]]:
    """Filled bins of each query's range, highest first, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.iinfo(np.int64).min
        for at, _, scores, other in queries.scored(batches):
            low, high, width = (x[at][:, None] for x in (queries.low, queries.high, queries.width))
            bins = np.where(other & (scores >= low) & (scores < high), (scores - low) // width, none)
            worth = (bins >= _highest(bins, k)[:, None]) & (bins != none)
            rows, columns = np.nonzero(worth)
            pairs, n = np.unique(np.stack([at[rows], bins[rows, columns]]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(n)], ["query", "bin", "n"])

    found: dict[int, list[tuple[int, int]]] = {}
    counts = candidates.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
    best = counts.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bin")))).where(F.col("place") <= k)
    for r in best.orderBy("query", "place").collect():  # at most k bins for each query of the block
        found.setdefault(r["query"], []).append((r.bin, r.n))
    return found


def _narrowed(candidates: DataFrame, queries: _Queries, k: int) -> None:
    """Refines the ranges until ``low`` is each query's k-th highest score (its lowest, if it has fewer)."""
    extent = candidates.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
    norms = np.zeros(len(queries.ids))
    for at, vectors in queries.by_size.values():
        norms[at] = np.sqrt((vectors**2).sum(1))
    most = np.minimum(np.ceil(norms * extent * (1 + 1e-9)) + 1, 2.0**62).astype(np.int64)
    queries.low, queries.high = -most, most + 1
    while (queries.high - queries.low > 1).any():
        queries.width = -(-(queries.high - queries.low) // BINS)
        counted = _counted(candidates, queries, k)
        for i, bins in counted.items():
            for bin_, n in bins:
                if queries.above[i] + n >= k or bin_ == bins[-1][0]:
                    break
                queries.above[i] += n
            queries.low[i] += bin_ * queries.width[i]
            queries.high[i] = min(queries.high[i], queries.low[i] + queries.width[i])
        for i in set(range(len(queries.ids))) - counted.keys():  # no candidate at all
            queries.high[i] = queries.low[i]


def _reached(candidates: DataFrame, queries: _Queries, k: int) -> DataFrame:
    """Candidates at or above each query's k-th score; of ties at it, a chunk's k smallest ids."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, ids, scores, other in queries.scored(batches):
            order = np.argsort(ids, kind="stable")
            ids, scores, other = ids[order], scores[:, order], other[:, order]
            low = queries.low[at][:, None]
            tied = other & (scores == low)
            rows, columns = np.nonzero((other & (scores > low)) | (tied & (np.cumsum(tied, axis=1) <= k)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries.ids[at[rows]]), pa.array(ids[columns]), pa.array(scores[rows, columns])], ["query_id", "vec_id", "score"])

    return candidates.mapInArrow(keep, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query, over all of ``vectors``.

    Both tables have ``vec_id`` and ``embedding``; components count as
    floor(``scale`` * x). A row is no candidate for a query with its own id.
    Ties go to the smaller vec_id, and a query with fewer candidates gets them
    all. Vectors with null or non-finite components, without any, or without an
    id take no part; only vectors of equal length are compared. Scores must fit
    a long. Queries meet the candidates in blocks of ``BLOCK``; rows that repeat
    an id and vector count once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    candidates = whole_numbers(vectors, scale).distinct().checkpoint()
    asked = whole_numbers(queries, scale).dropDuplicates(["vec_id"]).checkpoint()
    blocks = -(-asked.count() // BLOCK)
    results = None
    for block in range(blocks):
        # blocks by hash, so none is collected that is much larger than meant
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        held = _Queries(rows)
        _narrowed(candidates, held, k)
        part = _reached(candidates, held, k)
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        part = part.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").checkpoint()
        results = part if results is None else results.union(part)
    return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long") if results is None else results
