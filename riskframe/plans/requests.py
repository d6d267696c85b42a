"""Scoring-request validation jobs over the ``score_requests`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.requests import REQUEST_FIELDS
from riskframe.operators import requests as ops
from riskframe.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scoring requests whose seven features all pass, with the parsed values."""
    return ops.validate_requests(_requests(spark, tables_dir))


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scoring requests that fail, each with its list of reasons."""
    return ops.rejected_requests(_requests(spark, tables_dir))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct failing requests per reason and their share of all requests."""
    return ops.rejection_summary(_requests(spark, tables_dir))


def late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that arrived more than a minute after they were sent."""
    return ops.late_requests(_requests(spark, tables_dir))


def _int_sql(name: str) -> str:
    t = f"json_type(b, '$.{name}')"
    s = f"json_extract_string(b, '$.{name}')"
    trimmed = f"regexp_replace({s}, '^\\s+|\\s+$', '', 'g')"
    d = f"TRY_CAST({s} AS DOUBLE)"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN {t} = 'DOUBLE' THEN CASE WHEN isfinite({d}) AND {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END "
        f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({trimmed}, '-?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract({trimmed}, '^-?[0-9]+') AS BIGINT) END"
    )


def _float_sql(name: str) -> str:
    t = f"json_type(b, '$.{name}')"
    s = f"json_extract_string(b, '$.{name}')"
    trimmed = f"regexp_replace({s}, '^\\s+|\\s+$', '', 'g')"
    d = f"TRY_CAST({s} AS DOUBLE)"
    td = f"TRY_CAST({trimmed} AS DOUBLE)"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({d}) THEN {d} "
        f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1.0 ELSE 0.0 END "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({trimmed}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite({td}) THEN {td} END"
    )


_PARSED = (
    "parsed AS (SELECT DISTINCT request_id, customer_id, received_at, "
    "coalesce(json_type(b) = 'OBJECT', false) AS obj, "
    + ", ".join(
        f"({_int_sql(n) if k == 'int' else _float_sql(n)}) AS {c}, json_type(b, '$.{n}') IS NOT NULL AS has_{c}"
        for n, c, k in REQUEST_FIELDS
    )
    + " FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM score_requests))"
)

_ERRORS = (
    "CASE WHEN NOT obj THEN ['malformed'] ELSE list_filter(["
    + ", ".join(
        f"CASE WHEN NOT has_{c} THEN 'missing {n}' WHEN {c} IS NULL THEN 'invalid {n}' END"
        for n, c, _ in REQUEST_FIELDS
    )
    + "], lambda e: e IS NOT NULL) END"
)

_CHECKED = f"WITH {_PARSED}, checked AS (SELECT *, {_ERRORS} AS errors FROM parsed)"

VALIDATE_REQUESTS_SQL = f"""
{_CHECKED}
SELECT request_id, customer_id, received_at, {', '.join(c for _, c, _ in REQUEST_FIELDS)}
FROM checked WHERE len(errors) = 0
"""

REJECTED_REQUESTS_SQL = f"""
{_CHECKED}
SELECT request_id, customer_id, received_at, errors FROM checked WHERE len(errors) > 0
"""

REJECTION_SUMMARY_SQL = f"""
{_CHECKED}, e AS (SELECT DISTINCT request_id, unnest(errors) AS error FROM checked WHERE len(errors) > 0)
SELECT error, count(*) AS requests,
       count(*) / (SELECT count(DISTINCT request_id) FROM score_requests) AS share
FROM e GROUP BY error
"""

LATE_REQUESTS_SQL = """
SELECT DISTINCT request_id, customer_id, sent_at, received_at,
       CAST(floor(epoch_us(received_at - sent_at) / 1000000) AS BIGINT) AS delay_seconds
FROM score_requests WHERE epoch_us(received_at - sent_at) > 60000000
"""
