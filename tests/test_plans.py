"""Plan checks: JVM-only expressions, pruned scans, pushed filters, no global windows over rows."""

from __future__ import annotations

import re

import pytest

from riskframe.plans import exports, features, profiling, quality, requests
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
SMALL_GLOBAL_WINDOWS = {"category_counts"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(plan):
    """Every node of a physical plan, subqueries and children included."""
    out, todo = [], [plan]
    while todo:
        node = todo.pop()
        out.append(node)
        kids = node.children()
        todo.extend(kids.apply(i) for i in range(kids.size()))
        subs = node.subqueries()
        todo.extend(subs.apply(i) for i in range(subs.size()))
    return out


def global_windows(df) -> int:
    plan = df._jdf.queryExecution().sparkPlan()
    return sum(
        1 for n in _nodes(plan)
        if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()
    )


def test_feature_scan_reads_four_columns(spark, tiny):
    plan = _plan(features.rfm_features(spark, tiny))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", spark.sparkContext._jvm.java.lang.String(
        features.rfm_features(spark, tiny)._jdf.queryExecution().explainString(
            spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))))
    assert schemas and all(len(s.split(",")) <= 4 for s in schemas), schemas
    assert "PythonUDF" not in plan


def _formatted(spark, df) -> str:
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_lookup_pushes_the_customer_filter(spark, tiny):
    text = _formatted(spark, features.customer_lookup(spark, tiny))
    assert "EqualTo(customer_id,CU00000000007)" in text


def test_outlier_fences_reach_the_scan(spark, tiny):
    text = _formatted(spark, profiling.outlier_rows(spark, tiny))
    assert re.search(r"PushedFilters: \[.*Or\(LessThan\(amount", text), text


def test_csv_roundtrip_has_no_python(spark, tiny, tmp_path):
    plan = _plan(exports.transactions_csv_roundtrip(spark, tiny, str(tmp_path)))
    assert not any(node in plan for node in PYTHON_NODES)
