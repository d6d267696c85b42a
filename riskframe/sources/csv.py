"""Headed CSV files bound to a schema by column name.

Writing keeps text exactly: leading and trailing spaces are not trimmed,
quotes are doubled, an empty string is written as ``""`` and NULL as
nothing, so the two stay distinct. Timestamps carry microseconds and their
offset, doubles use Java's round-trip text (``NaN`` included).

Reading takes every column as text, checks the header against the schema
(a missing or unknown column is an error, not a silent shift of columns as
with a positional schema) and casts each column by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "encoding": "UTF-8",
}


EMPTY_TEXT_MARK = "\u0001empty\u0001"
"""Stand-in the reader gives a quoted empty field, so it is not taken for NULL."""


class HeaderMismatch(ValueError):
    pass


FILE_ROWS = 1_000_000
"""Rows per written file. A file whose text holds line breaks is read by one task."""


def has_line_breaks_in_text(spark: SparkSession, path: str) -> bool:
    """Whether a record may span lines: some line leaves a quote open, or holds a carriage return."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not lines.where((quotes % 2 == 1) | F.col("value").contains("\r")).isEmpty()


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text. A file with another header than the first is an error when it is read.

    Where every record is one line, large files are split among tasks.
    """
    reader = spark.read.options(**{k: v for k, v in _OPTIONS.items() if k != "emptyValue"}).options(
        emptyValue=EMPTY_TEXT_MARK, inferSchema="false", multiLine=has_line_breaks_in_text(spark, path))
    header = reader.csv(path).columns
    text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return reader.option("enforceSchema", "false").schema(text).csv(path) if header else reader.csv(path)


def write_headed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files in ``path``, replacing earlier output there."""
    out = df.select(
        *[
            F.date_format(F.col(f.name), TIMESTAMP_TEXT).alias(f.name)
            if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    out.write.mode("overwrite").options(**_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


def present_text(name: str) -> Column:
    """Column ``name`` as it was written, empty text included."""
    return F.when(F.col(name) == F.lit(EMPTY_TEXT_MARK), F.lit("")).otherwise(F.col(name))


def _cast(name: str, dtype: T.DataType):
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return present_text(name).alias(name)
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(c, TIMESTAMP_TEXT).alias(name)
    return c.cast(dtype).alias(name)


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV, binding columns by header name and casting to ``schema``."""
    raw = _read_text(spark, path)
    header = raw.columns
    wanted = [f.name for f in schema.fields]
    missing = [c for c in wanted if c not in header]
    unknown = [c for c in header if c not in wanted]
    if missing or unknown or len(set(header)) != len(header):
        raise HeaderMismatch(f"CSV header does not match: missing {missing}, unknown {unknown}")
    return raw.select(*[_cast(f.name, f.dataType) for f in schema.fields])


def snake_case(name: str) -> str:
    """``TransactionStartTime`` -> ``transaction_start_time``; snake-case names pass unchanged."""
    out = []
    for i, ch in enumerate(name.strip()):
        if ch.isupper() and i > 0 and (not name[i - 1].isupper() or (i + 1 < len(name) and name[i + 1].islower())):
            out.append("_")
        out.append(ch.lower())
    return "".join(out).replace("__", "_")


TRANSACTION_TYPES = {
    "country_code": T.IntegerType(),
    "amount": T.DoubleType(),
    "value": T.DoubleType(),
    "pricing_strategy": T.IntegerType(),
    "fraud_result": T.IntegerType(),
    "received_at": T.TimestampType(),
}
"""Typed columns of a raw transaction file; every other column stays text."""

TRANSACTION_REQUIRED = ["transaction_id", "customer_id", "transaction_start_time", "value"]


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        raise FileNotFoundError(f"no CSV input at {path}")
    raw = _read_text(spark, path)
    renamed = raw.toDF(*[snake_case(c) for c in raw.columns])
    if len(set(renamed.columns)) != len(renamed.columns):
        raise HeaderMismatch(f"CSV header names collide after normalising: {raw.columns}")
    return renamed


def read_transactions_csv(spark: SparkSession, path: str, time_pattern: str | None = None) -> DataFrame:
    """A raw transaction file with a header (CamelCase or snake_case names).

    Event times are ``2026-01-31T23:59:59Z``, or as ``time_pattern`` (a Spark
    datetime pattern) says.

    Columns bind by name; the four the features need must be present, known
    numeric columns are cast, and any other column is kept as text. Text
    ``NA``, ``None`` and ``null`` count as missing, as in common CSV readers.
    """
    df = read_text_columns(spark, path)
    missing = [c for c in TRANSACTION_REQUIRED if c not in df.columns]
    if missing:
        raise HeaderMismatch(f"transaction file lacks columns {missing}")
    cols = []
    for c in df.columns:
        text = present_text(c)
        text = F.when(text.isin("NA", "None", "null"), F.lit(None)).otherwise(text)
        dtype = TRANSACTION_TYPES.get(c)
        if dtype is None:
            cols.append(text.alias(c))
        elif isinstance(dtype, T.TimestampType):
            cols.append(F.to_timestamp(text, TIMESTAMP_TEXT).alias(c))
        else:
            cols.append(text.cast(dtype).alias(c))
    df = df.select(*cols)
    if time_pattern:
        time = F.try_to_timestamp("transaction_start_time", F.lit(time_pattern))
        df = df.withColumn("transaction_start_time", F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return df


def read_training_csv(spark: SparkSession, path: str, features: list[str], label: str) -> DataFrame:
    """An exported training table: the features and label (cast to double / int), key kept if present."""
    df = read_text_columns(spark, path)
    missing = [c for c in [*features, label] if c not in df.columns]
    if missing:
        raise HeaderMismatch(f"training file lacks columns {missing}")
    keep = ["customer_id"] if "customer_id" in df.columns else []
    whole = {"transaction_count", "recency", "frequency"}
    return df.select(
        *keep,
        *[F.col(c).cast("bigint" if c in whole else "double").alias(c) for c in features],
        F.col(label).cast("int").alias(label),
    )
