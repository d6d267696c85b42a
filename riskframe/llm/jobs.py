"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``embeddings`` and ``pages``.

Each job is ``(spark, tables_dir, ...) -> DataFrame`` and works on whole
tables. Tokenizer files default to the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import alignment, bpe, embedding_copies, lines, mixing, near_copies, packing, quality, tokens, toxicity, vector_search, warc
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import fresh_folder

#: Tokens in one training sequence.
SEQUENCE = 2_048
#: Token count above which a document needs a long context.
LONG_DOCUMENT = 1_024


def _tokenizer(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a CRC-32 of its ids.

    The ids themselves come from ``tokens.encode_pieces``; a sequence holds those
    of its pieces in order of ``offset``.
    """
    pieces = tokens.encode_pieces(docs, _tokenizer(tokenizer_file, "word_bpe_49k.json"), capacity)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all embeddings of a label, at a cosine of 0.93 or more."""
    return embedding_copies.embedding_copies(read_table(spark, tables_dir, "embeddings"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source", "source_size", "target", "taken")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth vec_id."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it needs a long context."""
    counts = tokens.count_tokens(read_table(spark, tables_dir, "documents"), _tokenizer(None, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What dropping repeated lines leaves of every document, as a digest."""
    kept = lines.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _labels(spark: SparkSession, tables_dir: str, label: str, learnt: Column) -> DataFrame:
    """``doc_id, label`` of the labels that a model may learn from."""
    return read_table(spark, tables_dir, "labels").where(learnt).select("doc_id", F.col(label).alias("label"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _scored(rows: DataFrame, held_out: Column, score: str) -> DataFrame:
    return rows.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _labels(spark, tables_dir, "toxic", _fold(5) != 0))
    return _scored(toxicity.score_toxicity(docs, model).drop("text"), _fold(5) == 0, "toxicity")


def page_archives(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every page written to web archives and read back, repeated payloads stored once."""
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), folder or fresh_folder(spark, "archives"))
    records = warc.read_records(index)
    read_back = F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", read_back.alias("payload_digest"), "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _labels(spark, tables_dir, "quality", _fold(3) != 1))
    return _scored(quality.score_quality(docs, model, "doc_id"), _fold(3) == 1, "quality")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids and back, with digests of both to compare corpora and tokenizers by."""
    file = _tokenizer(None, "byte_bpe_50k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(read_table(spark, tables_dir, "documents"), file), file)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tokens of a byte-level and a sentencepiece vocabulary match in every document, to carry models over."""
    files = [_tokenizer(None, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.link_counts(read_table(spark, tables_dir, "documents"), *files)
