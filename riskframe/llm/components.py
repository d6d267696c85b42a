"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import ensure_checkpoint_dir

LINKS_A_TASK = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node of ``links`` (columns ``a`` and ``b``, long).

    ``component_id`` is the smallest node that can be reached. Alternates two
    steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. The number of links never
    grows and a few steps suffice even for long chains. Links with a null end
    and links from a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def few(rows: DataFrame) -> DataFrame:
        """In as many tasks as there are links for; small graphs take many steps, and each task of a step leaves files."""
        return rows.coalesce(1 + state[0] // LINKS_A_TASK)

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while (now := _state(links)) != state:
        state = now
        both = few(links).select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = few(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        larger = few(few(both.where("b > a").join(least, "a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = few(larger.groupBy("a").agg(F.min("b").alias("least")))
        smaller = few(larger.join(least, "a")).select(F.inline(F.array(*[F.struct(F.col(n).alias("a"), F.col("least").alias("b")) for n in "ab"])))
        links = few(smaller.where("a <> b").distinct()).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
