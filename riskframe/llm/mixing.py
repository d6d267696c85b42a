"""Mixing the sources of a corpus to target weights, in words.

Documents of a source get hash-random keys and are taken in key order until
the source's budget is spent, starting over when it exceeds the source. The
running totals need no sort of a whole source: uniform keys cut it into even
ranges, whose totals give each range its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.workspace import ensure_checkpoint_dir

#: Documents in one range of keys, about.
RANGE_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, n_docs, target`` from one row of ``source, source_size, n_docs`` per source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source; what
    that cuts off goes to the others by weight. So every target is the lesser
    of its limit and weight * level, and sorting by limit / weight finds the level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    ranked = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = ranked.rowsBetween(Window.unboundedPreceding, -1), ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # the level if this source and all after it stay below their limits; true from some source on
    rows = rows.withColumn("level", level).withColumn("below", F.col("level") * F.col("weight") < F.col("limit"))
    common = F.min_by("level", F.when(F.col("below"), F.col("limit") / F.col("weight"))).over(everything)
    return rows.withColumn("target", F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))).select("source", "source_size", "n_docs", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``doc_id, text_id, size, source, source_size, target, taken`` for every row of ``docs``.

    ``size`` is a text's number of words and ``taken`` how many of them the mix
    takes, repeats counted. Each source's ``taken`` add up to its target, rounded
    down: the document on the edge gives only the words still missing. Null and
    empty texts have size 0. Null is a source of its own. ``text_id`` is a hash of the
    text; rows that repeat a doc_id are told apart by it. Reruns agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.xxhash64("doc_id", "text")
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_id"), word_count(F.col("text")).alias("size"), key.alias("key")).checkpoint()
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = source_targets(sources, weights, share, most).withColumnRenamed("source", "name").checkpoint()
    # keys are uniform over the 64-bit numbers, so equal steps hold about equal numbers of rows
    ranges = F.ceil(F.col("n_docs") / RANGE_ROWS)
    uniform = F.col("key") / F.lit(2.0**64) + 0.5
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("range", F.floor(uniform * ranges))
    totals = rows.groupBy("name", "range").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("name").alias("at_name"), F.col("range").alias("at_range"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    rows = rows.join(starts, F.col("name").eqNullSafe(F.col("at_name")) & (F.col("range") == F.col("at_range")))
    within = Window.partitionBy("name", "range").orderBy("key", "doc_id", "text_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return rows.select("doc_id", "text_id", "size", "source", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it.

    Texts stay whole: the document on the edge of a source's budget is taken
    once more if at least half its words fit. Documents without words go.
    """
    taken = mix_sources(docs, weights, share, most).where("taken > 0").groupBy(
        F.col("doc_id").alias("mix_id"), F.col("text_id").alias("mix_text"), F.col("source").alias("mix_source")
    ).agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("copies")).where("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("mix_id")) & (F.xxhash64("row.text") == F.col("mix_text")) & F.col("row.source").eqNullSafe(F.col("mix_source"))
    return rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(*[F.col("row")[c].alias(c) for c in docs.columns])
