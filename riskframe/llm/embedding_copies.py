"""Near copies among embeddings: a small-world graph per shard, every shard queried, cosines verified.

Vectors are compared within their label. A label is cut into shards of bounded
size, each with a graph of its own, and each pair of shards is one task that
looks up the vectors of one in the graph of the other. Tasks return counts and
local groups, never the links themselves, so a large group of copies costs no
more rows than its members.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import hnsw
from riskframe.llm.components import connected_components
from riskframe.sources.workspace import ensure_checkpoint_dir

#: Vectors in a shard, about.
SHARD_ROWS = 8_192
#: Beams start with the first of these widths; the next one follows where an audit finds too few links.
BEAMS = (32, 64, 128)
#: The audit compares so many vectors with all others, and wants this share of each one's links, on average.
AUDITED, RECALL = 256, 0.99


def search(graph: hnsw.Graph, queries: np.ndarray, least: float) -> np.ndarray:
    """``hnsw.within``, with beams widened until a brute-force audit of some queries passes.

    Where no beam is wide enough, all queries are compared with all vectors of the graph.
    """
    step = -(-len(queries) // AUDITED)
    truth = queries[::step] @ graph.vectors.T >= least
    links = truth.sum(1)
    for beam in BEAMS:
        found = hnsw.within(graph, queries, least, beam)
        recall = (found[::step] & truth).sum(1)[links > 0] / links[links > 0]
        if not len(recall) or recall.mean() >= RECALL:
            return found
    return np.concatenate([queries[at : at + 1024] @ graph.vectors.T >= least for at in range(0, len(queries), 1024)])


def _groups(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that links can reach, for the rows (ids ``left``) and columns (``right``) of a mask."""
    most = np.iinfo(np.int64).max
    left, right = left.copy(), right.copy()
    while True:
        before = left.copy(), right.copy()
        for at in range(0, len(left), 1024):
            part = linked[at : at + 1024]
            left[at : at + 1024] = np.minimum(left[at : at + 1024], np.where(part, right[None, :], most).min(1, initial=most))
            right = np.minimum(right, np.where(part, left[at : at + 1024, None], most).min(0, initial=most))
        if np.array_equal(before[0], left) and np.array_equal(before[1], right):
            return left, right


def _counts(linked: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Copies of the columns that each row of a mask is linked with, a few rows at a time."""
    return np.concatenate([linked[at : at + 256].astype(np.int64) @ copies for at in range(0, len(linked), 256)])


def _shard(rows: pa.Table) -> pa.Table:
    """One row with a shard's ids, numbers of copies and graph."""
    rows = rows.sort_by("node")
    flat = rows["unit"].combine_chunks().values.to_numpy(zero_copy_only=False)
    graph = hnsw.build(flat.reshape(rows.num_rows, -1))
    data = pickle.dumps((rows["node"].to_numpy(), rows["copies"].to_numpy(), graph), protocol=5)
    return pa.table({**{c: rows[c][:1] for c in ("label", "dims", "shard")}, "data": pa.array([data], pa.binary())})


def _pair(rows: pa.Table, least: float) -> pa.Table:
    """Links between two shards, or within one: ``node, n_links, root`` of every vector that has some."""
    left, right = (pickle.loads(rows[c][0].as_py()) if rows[c][0].is_valid else None for c in ("data", "other"))
    ids, copies, graph = left
    if right is None:
        linked = search(graph, graph.vectors, least)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        roots, _ = _groups(linked, ids, ids)
        found = [(ids, _counts(linked, copies), roots)]
    else:
        other_ids, other_copies, other = right
        linked = search(graph, other.vectors, least)
        other_roots, roots = _groups(linked, other_ids, ids)
        found = [(other_ids, _counts(linked, copies), other_roots), (ids, _counts(linked.T, other_copies), roots)]
    node, n, root = (np.concatenate(x) for x in zip(*found))
    return pa.table({"node": node[n > 0], "n_links": n[n > 0].astype(np.int64), "root": root[n > 0]})


def embedding_copies(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors are linked when their labels are equal and their cosine is at least
    ``least``. ``n_links`` counts the other rows linked directly, ``component_id``
    is the smallest vec_id that links can reach, and ``kept`` marks that row.
    Rows with a null label or id, and vectors that are null, empty or zero or
    hold null or non-finite components, link with nothing. Vectors of unequal
    length never link. Equal vectors are searched once. Rows that repeat an id
    count as vectors of their own.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    x = F.col("embedding").cast("array<double>")
    largest = F.array_max(F.transform(x, F.abs))  # dividing by it first keeps the squares in range
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite & (largest > 0))
    scaled = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.transform(x, lambda c: c / largest).alias("scaled"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, c: s + c * c))
    rows = scaled.select("vec_id", "label", F.transform("scaled", lambda c: c / norm + 0.0).alias("unit"), F.lit(1).alias("one"))
    nodes = rows.groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.xxhash64("label", "unit").alias("vector")).withColumn("dims", F.size("unit"))
    nodes = nodes.checkpoint()
    shards = nodes.groupBy("label", "dims").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = nodes.join(shards, ["label", "dims"]).withColumn("shard", F.pmod("vector", "shards"))
    graphs = dealt.select("label", "dims", "shard", "node", "copies", "unit").groupBy("label", "dims", "shard").applyInArrow(
        _shard, "label string, dims int, shard long, data binary").checkpoint()

    same = graphs.withColumns({"other_shard": F.col("shard"), "other": F.lit(None).cast("binary")})
    others = graphs.select("label", "dims", F.col("shard").alias("other_shard"), F.col("data").alias("other"))
    pairs = same.unionByName(graphs.join(others, ["label", "dims"]).where("shard < other_shard"))
    found = pairs.groupBy("label", "dims", "shard", "other_shard").applyInArrow(
        lambda group: _pair(group, least), "node long, n_links long, root long").checkpoint()

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = nodes.select("vector", "node", "copies").join(linked, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    named = rows.select("vec_id", F.xxhash64("label", "unit").alias("vector")).join(known, "vector").select("vec_id", "n_links", "component_id")
    rest = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).exceptAll(named.select("vec_id"))
    everything = named.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return everything.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
