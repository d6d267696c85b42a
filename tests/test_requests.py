"""Scoring-request validation against a plain-Python reading of the rules and the expected-result SQL."""

from __future__ import annotations

import json
import math
import re

import pytest
from riskframe.plans import requests as plans
from tests.conftest import assert_matches_sql

INT_TEXT = re.compile(r"-?[0-9]+(\.0*)?")
FLOAT_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _reject_constant(token):
    raise ValueError(token)


def _int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v == math.floor(v) and abs(v) < 2**63 else None
    if isinstance(v, str):
        t = v.strip()
        if INT_TEXT.fullmatch(t):
            n = int(t.split(".")[0])
            return n if -2**63 <= n < 2**63 else None
    return None


def _float(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        f = float(v)
        return f if math.isfinite(f) else None
    if isinstance(v, str):
        t = v.strip()
        if FLOAT_TEXT.fullmatch(t):
            f = float(t)
            return f if math.isfinite(f) else None
    return None


def _requests(spark, bodies):
    # Made-up request bodies for the test.
    return spark.createDataFrame(
        [(i, f"CU{i}", None, None, b) for i, b in enumerate(bodies)],
        "request_id bigint, customer_id string, sent_at timestamp, received_at timestamp, body string",
    )


VALID = {"TotalTransactionValue": 300.0, "AvgTransactionValue": 150.0, "TransactionCount": 2,
         "StdDevTransactionValue": 70.71, "Recency": 5, "Frequency": 2, "Monetary": 300.0}


@pytest.mark.parametrize("name", ["validate_requests", "rejected_requests", "rejection_summary", "late_requests"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(plans, name)(spark, tables_dir)
    assert_matches_sql(df, tables_dir, getattr(plans, f"{name.upper()}_SQL"))
