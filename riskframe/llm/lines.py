"""Dropping lines that many documents share, such as menus, licences and footers."""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.sources.workspace import ensure_checkpoint_dir

#: ASCII white space: the space and the control characters from tab to carriage return.
SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes lines equal: no white space at the ends, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(SPACE)), string.ascii_uppercase, string.ascii_lowercase)


@F.pandas_udf(StringType())
def _without(text: pd.Series, positions: pd.Series) -> pd.Series:
    def kept(text, positions):
        if text is None:
            return None
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([kept(t, p) for t, p in zip(text, positions)], dtype=object)


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that at least ``least_docs`` documents have, plus ``n_lines`` and ``n_dropped``.

    Lines count as equal by ``line_key``; keys under ``least_chars`` code points
    always stay. The largest doc_id that holds a repeated line keeps all its
    copies. ``n_lines`` counts the lines before. Null text stays null and
    counts as one empty line. Rows without a doc_id don't count as documents,
    and lose repeated lines. Rows that repeat a doc_id count once. Columns
    named n_lines or n_dropped are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped")
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = lines.select("doc_id", "text_id", "position", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= least_chars)
    # two differently seeded hashes: 128 bits stand for the line from here on
    lines = lines.select("doc_id", "text_id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")).checkpoint()
    repeated = lines.where("doc_id IS NOT NULL").groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one")).groupBy("h1", "h2").agg(
        F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= least_docs)
    gone = lines.join(repeated, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    gone = gone.groupBy(F.col("doc_id").alias("gone_id"), F.col("text_id").alias("gone_text")).agg(F.collect_set("position").alias("gone"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    doc_id, text = F.col("row.doc_id"), F.col("row.text")
    rows = rows.join(gone, doc_id.eqNullSafe(F.col("gone_id")) & (F.xxhash64(text) == F.col("gone_text")), "left")
    touched = F.col("gone").isNotNull()
    kept = F.when(touched, _without(F.when(touched, text), "gone")).otherwise(text)
    breaks = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n")))
    return rows.select(
        *[(kept if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns],
        (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("n_lines"), F.when(touched, F.size("gone")).otherwise(0).cast("long").alias("n_dropped"))
