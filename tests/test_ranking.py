"""Ranks over a whole table are exact and spread over buckets, ties included."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.functions import ordering


def test_companies_with_one_count_spread_over_buckets(spark, monkeypatch):
    df = spark.createDataFrame([(f"c{i:04d}", 80) for i in range(500)] + [("a", 81), ("z", 3)], "company string, n long").repartition(4)
    seen = []
    inner = ordering.running_totals

    def watched(frame, bucket, *rest):
        seen.append([r["count"] for r in frame.groupBy(bucket.alias("b")).count().collect()])
        return inner(frame, bucket, *rest)

    monkeypatch.setattr(ordering, "running_totals", watched)
    ranked = ordering.global_rank(df, "n", "company", buckets=16)
    got = [r["company"] for r in ranked.orderBy("_pos").collect()]
    assert got == ["a"] + [f"c{i:04d}" for i in range(500)] + ["z"]
    assert len(seen[0]) == 16 and max(seen[0]) < 200


def test_empty_table_has_no_ranks(spark):
    df = spark.createDataFrame([], "company string, n long")
    assert ordering.global_rank(df, "n", "company").where(F.col("_pos").isNotNull()).count() == 0
