"""Jobs over generic metric sheets and uploaded feature tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import generic as gen
from ledgerlens.session import work_dir
from ledgerlens.sources import tables


def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_metric_sheets(spark, data_dir)


def generic_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets = _sheets(spark, data_dir)
    ratios = gen.generic_ratios(sheets)
    return sheets.select("sheet_id", *[ratios[c].alias(c) for c in gen.RATIO_COLUMNS])


def generic_altman_z(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets = _sheets(spark, data_dir)
    return sheets.select("sheet_id", gen.generic_altman_z(sheets).alias("altman_z"))


def generic_beneish_m(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets = _sheets(spark, data_dir)
    return sheets.select("sheet_id", gen.generic_beneish_m(sheets).alias("beneish_m"))


def write_scorecard(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the scorecard table (company and period kept for later grouping)."""
    card = gen.scorecard(_sheets(spark, data_dir), ["sheet_id", "company", "period"])
    card.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def generic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, f"scorecard-{uuid.uuid4().hex[:12]}")
    card = write_scorecard(spark, data_dir, out)
    return card.select("sheet_id", *gen.RATIO_COLUMNS, "altman_z", "beneish_m", "z_zone", "m_flag")


def generic_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    card = gen.scorecard(_sheets(spark, data_dir), ["sheet_id", "company"])
    return gen.zone_counts(card)


def read_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_feature_table(spark, data_dir)
