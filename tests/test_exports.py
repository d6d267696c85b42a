"""CSV round trips lose nothing and bind columns by header name."""

from __future__ import annotations

import os

import pytest

from riskframe.plans import exports
from riskframe.sources.csv import HeaderMismatch, read_headed_csv, write_headed_csv
from tests.conftest import assert_matches_sql, spark_rows, assert_same_rows


def test_tricky_text_survives(spark, tmp_path):
    rows = [("", None, ' a "quoted", text ', float("nan")), (None, "", " x", 1e-7), ("x,y", "  ", "z", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, v double")
    back = exports.roundtrip(spark, df, str(tmp_path / "t"))
    assert_same_rows(spark_rows(back), spark_rows(df))
    nan_rows = back.where("isnan(v)").count()
    assert nan_rows == 1


def test_header_is_checked(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    write_headed_csv(df, str(tmp_path / "t"))
    with pytest.raises(HeaderMismatch):
        read_headed_csv(spark, str(tmp_path / "t"), spark.createDataFrame([], "a int, c string").schema)
    swapped = read_headed_csv(spark, str(tmp_path / "t"), spark.createDataFrame([], "b string, a int").schema)
    assert swapped.collect()[0].asDict() == {"b": "x", "a": 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_transactions_roundtrip(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    df = exports.transactions_csv_roundtrip(spark, tables_dir, str(tmp_path))
    assert_matches_sql(df, tables_dir, exports.TRANSACTIONS_CSV_ROUNDTRIP_SQL, rel=0, abs_=0)
    assert os.path.isdir(tmp_path / "transactions")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_training_roundtrip(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    df = exports.training_csv_roundtrip(spark, tables_dir, str(tmp_path))
    assert_matches_sql(df, tables_dir, exports.TRAINING_CSV_ROUNDTRIP_SQL, rel=0, abs_=0)


def test_line_breaks_survive_and_every_header_counts(spark, tmp_path):
    df = spark.createDataFrame([("a\nb", 1), ("c\r\n,d", 2)], "a string, b int")
    assert_same_rows(spark_rows(exports.roundtrip(spark, df, str(tmp_path / "t"))), spark_rows(df))
    folder = tmp_path / "two"
    folder.mkdir()
    (folder / "1.csv").write_text("a,b\nx,1\n")
    (folder / "2.csv").write_text("b,a\n2,y\n")
    with pytest.raises(Exception, match="header"):
        read_headed_csv(spark, str(folder), df.schema).collect()
