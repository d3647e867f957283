"""Files read by header name and written without loss, absent items, and quarterly trends.

All names and amounts are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import ratios
from ledgerlens.operators.trends import period_trends
from ledgerlens.sources import tables


def test_line_items_are_found_by_header_name(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_bytes('amount,company,sortid,period,report\n1.5," Café, A ",3,2020-03-31,BalanceSheet\n,B,4,2020-03-31,CashFlow\n'.encode("latin-1"))
    rows = [tuple(r)[1:] for r in tables.read_line_items_csv(spark, str(path)).orderBy("record_no").collect()]
    assert rows == [(" Café, A ", "2020-03-31", "BalanceSheet", 3, 1.5), ("B", "2020-03-31", "CashFlow", 4, None)]


def test_any_feature_table_is_read(spark, tmp_path):
    path = tmp_path / "features.csv"
    path.write_text("Margin,Name\n0.5,x\nNaN,y\n")
    assert [tuple(r) for r in tables.read_feature_csv(spark, str(path)).collect()] == [(0.5, "x"), (None, "y")]


def test_csv_keeps_every_value(spark, tmp_path):
    at = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    df = spark.createDataFrame([(1, " Acme ", at, 0.1 + 0.2, 'a "b", c'), (2, None, None, float("inf"), "x"),
                                (3, "", at, 1.0, None), (4, "two\nlines", at, 2.0, "two\r\nmore"), (5, "\r", at, 3.0, " \n")],
                               "id long, ` company` string, at timestamp, v double, note string")
    tables.write_csv(df, str(tmp_path / "out"))
    assert sorted(tables.read_csv(spark, str(tmp_path / "out"), df.schema).collect(), key=lambda r: r.id) == df.collect()


def test_quick_ratio_needs_inventory(spark):
    columns = ["company", "period", "TotalCurrentAssets", "TotalCurrentLiabilities"]
    without = spark.createDataFrame([("A", "2020-03-31", 4.0, 2.0)], columns)
    assert ratios.add_ratios(without)[0].first()["QuickRatio"] is None
    some = without.withColumn("Inventory", F.lit(None).cast("double"))
    assert round(ratios.add_ratios(some)[0].first()["QuickRatio"], 6) == 2.0


def test_trends_do_not_bridge_gaps(spark):
    rows = [("A", "2019-12-31", 2.0), ("A", "2020-03-31", 3.0), ("A", "2020-09-30", 5.0), ("A", "Q4", 1.0), ("B", "2020-06-30", 9.0),
            ("C", "2020-03-31", 0.0), ("C", "2020-06-30", 4.0)]
    found = {(r.company, r.period): tuple(r)[3:] for r in period_trends(spark.createDataFrame(rows, "company string, period string, m double"), ["m"]).collect()}
    assert found[("A", "2020-03-31")] == (3.0, 2.0, 1.0, 1.5) and found[("A", "2020-09-30")] == (5.0, None, None, None)
    assert found[("C", "2020-06-30")] == (4.0, 0.0, 4.0, None) and found[("A", "Q4")][1] is None and len(found) == 7
