"""A bounded sample of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import ensure_checkpoint_dir

#: A sample is small, so few tasks do.
TASKS = 8


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text, label`` of at most ``rows`` documents with a ``label`` of 0 or 1 in ``labels``.

    Documents are picked by a hash of their doc_id, so equal texts neither come
    nor go together. Only the ids picked are broadcast. A doc_id counts once,
    with its highest label and the first of its texts in order. Null text counts
    as empty; rows without a doc_id are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")).select("text", "label").coalesce(TASKS).checkpoint()
