"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then lines that many documents repeat, then near copies.
What is left is mixed by source and packed. Each stage reads what the one
before it wrote, so a lost run resumes from whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import jobs, lines, mixing, near_copies, toxicity
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import fresh_folder


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents with a toxicity of 0.5 or more, as learned from the labels of ``tables_dir``."""
    labels = read_table(spark, tables_dir, "labels").selectExpr("doc_id", "toxic AS label")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(read_table(spark, tables_dir, "documents"), labels))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines found in three documents or more, but for one; documents stay, even empty ones."""
    return lines.drop_repeated_lines(docs).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    gone = near_copies.near_copies(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source to its target weight; a document can come twice."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the mix into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each written as Parquet under a fresh folder of the workspace."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
