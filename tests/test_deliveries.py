"""Deliveries with different time layouts."""

from datetime import datetime, timezone

import pytest

from riskframe.sources import csv
from riskframe.sources.deliveries import Delivery, WrongTimeLayout, load_deliveries

HEADS = {"a": "transaction_id,customer_id,extra,transaction_start_time,value", "b": "Value,TransactionStartTime,CustomerId,TransactionId"}


def deliver(folder, a, b):
    for name, lines in (("a", a), ("b", b)):
        (folder / f"{name}.csv").write_text("\n".join([HEADS[name], *lines]) + "\n")
    return [Delivery("a", str(folder / "a.csv"), "dd/MM/yyyy HH:mm:ss"), Delivery("b", str(folder / "b.csv"), "yyyy-MM-dd HH:mm:ssxxx")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_are_read_in_their_own_layout(spark, tmp_path, zone):
    first = ['1, c ,x,31/12/2025 23:30:00,1.5', '2,"",x,31/02/2025 10:00:00,NaN', '3,,x,,', '3,,x,,', '4,c,x,2025-12-31T23:30:00Z,2', '5,c,x,1/12/2025 23:30:00,3', '6,c,x,"",4']
    second = ["1,2026-01-01 02:30:00+03:00,d,7", "1,2026-01-01 02:30:00,d,8", "1,2026-03-08 02:30:00+00:00,d,9"]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        loaded = load_deliveries(spark, deliver(tmp_path, first, second), str(tmp_path / "out"))
        got = {(r.transaction_id, r.customer_id, r.t, r.value) for r in loaded.selectExpr("*", "unix_seconds(event_time) AS t").collect()}
        report = {r.delivery: (r.rows, r.time_texts, r.unparsed) for r in spark.read.parquet(str(tmp_path / "out" / "report")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    new_year = int(datetime(2025, 12, 31, 23, 30, tzinfo=timezone.utc).timestamp())
    march = int(datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc).timestamp())
    assert got == {("1", " c ", new_year, 1.5), ("2", "", None, None), ("3", None, None, None), ("4", "c", None, 2.0), ("5", "c", None, 3.0), ("6", "c", None, 4.0),
                   ("7", "d", new_year, 1.0), ("8", "d", None, 1.0), ("9", "d", march, 1.0)}
    assert report == {"a": (7, 5, 4), "b": (3, 3, 1)}


def test_a_wrong_layout_is_named(spark, tmp_path):
    with pytest.raises(WrongTimeLayout, match="layout of b$"):
        load_deliveries(spark, deliver(tmp_path, ["1,c,x,,1"], ["1,31/12/2025 23:30:00,d,7"]), str(tmp_path / "out"))


def test_large_files_are_split_unless_text_holds_line_breaks(spark, tmp_path):
    rows = spark.range(20000).selectExpr("id", "concat('say \"', id, '\"') AS words")
    broken = rows.selectExpr("id", "if(id = 9, 'two\nlines', words) AS words")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        for table, tasks in ((rows, 4), (broken, 1)):
            path = str(tmp_path / str(tasks))
            csv.write_headed_csv(table.coalesce(1), path)
            back = csv.read_headed_csv(spark, path, table.schema)
            assert (back.rdd.getNumPartitions() >= 4) == (tasks == 4)
            assert back.exceptAll(table).isEmpty() and back.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
