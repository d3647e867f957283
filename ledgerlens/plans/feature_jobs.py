"""Jobs that prepare features: selection, alignment, imputation, scaling, splits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import profile as prof
from ledgerlens.operators import split as spl
from ledgerlens.plans.labelling import build_labelled
from ledgerlens.session import work_dir
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import METRIC_AMOUNTS, METRIC_INDICES, REQUEST_FEATURES

KEYS = ["company", "period"]
ANOMALY_COLUMNS = ["AltmanZScore", "BeneishMScore", "AccrualsRatio", "DebtRatio"]
INTERACTION_PAIRS = [("Net_Income", "Total_Assets"), ("Total_Liabilities", "Total_Equity"),
                     ("Current_Assets", "Current_Liabilities")]


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = build_labelled(spark, data_dir, materialise=False)
    return feat.feature_list(spark, labelled.features())


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = build_labelled(spark, data_dir, materialise=False)
    requests = tables.read_scoring_requests(spark, data_dir)
    return feat.align_features(requests, labelled.features(), ["request_id"])


def impute(spark: SparkSession, data_dir: str, strategy: str = "median") -> DataFrame:
    sheets = tables.read_metric_sheets(spark, data_dir)
    return feat.impute(sheets, METRIC_AMOUNTS + METRIC_INDICES, strategy)


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets = tables.read_metric_sheets(spark, data_dir)
    return feat.interactions(sheets, INTERACTION_PAIRS, keep=["sheet_id"])


def _scaled_requests(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    requests = tables.read_scoring_requests(spark, data_dir)
    scaler = feat.fit_scaler(requests, REQUEST_FEATURES, method)
    return scaler.apply(requests, REQUEST_FEATURES).select("request_id", *REQUEST_FEATURES)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled_requests(spark, data_dir, "standard")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled_requests(spark, data_dir, "minmax")


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = build_labelled(spark, data_dir)
    return feat.zscore_anomalies(labelled.table, ANOMALY_COLUMNS, KEYS)


def ratio_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = build_labelled(spark, data_dir)
    return feat.ratio_anomaly_flags(labelled.table, prof.INDICATORS, KEYS)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, fill, mean and deviation of each model feature, as stored for later jobs."""
    return spark.read.parquet(save_statistics(spark, data_dir))


def save_statistics(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Fit the feature statistics of the labelled statements and write them to ``path`` or the work area."""
    labelled = build_labelled(spark, data_dir)
    path = path or work_dir(spark, f"feature-statistics-{uuid.uuid4().hex[:12]}")
    feat.fit_feature_stats(labelled.table, labelled.features()).to_frame(spark).coalesce(1).write.parquet(path)
    return path


def preprocess(spark: SparkSession, data_dir: str, statistics: str | None = None) -> DataFrame:
    """Dense, imputed, standardised feature vectors with the label.

    ``statistics`` is the folder an earlier job saved them in; without it they are fitted on all rows and saved first.
    """
    labelled = build_labelled(spark, data_dir)
    stats = feat.FeatureStats.from_rows(spark.read.parquet(statistics or save_statistics(spark, data_dir)).collect())
    return labelled.table.select(*KEYS, stats.scaled(labelled.table).alias("features"), "Fraud")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = build_labelled(spark, data_dir)
    return spl.stratified_split(labelled.table.select(*KEYS, "Fraud")).select(*KEYS, "Fraud", "split")


def class_weights(spark: SparkSession, data_dir: str, mode: str = "auto") -> DataFrame:
    labelled = build_labelled(spark, data_dir)
    return spl.class_weight_frame(labelled.table, "Fraud", mode).select("Fraud", "n", "weight")


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per split and class, all six pairs, with training-split class weights."""
    labelled = build_labelled(spark, data_dir)
    split = spl.stratified_split(labelled.table.select(*KEYS, "Fraud"))
    counts = split.groupBy("split", "Fraud").agg(F.count(F.lit(1)).alias("n"))
    found = {(r["split"], r["Fraud"]): r["n"] for r in counts.collect()}
    train = {c: found.get(("train", c), 0) for c in (0, 1)}
    weights = spl.class_weights(train, "auto")
    rows = [(s, c, int(found.get((s, c), 0)), float(weights[c])) for s in ("train", "validation", "test") for c in (0, 1)]
    return spark.createDataFrame(rows, "split string, Fraud int, n bigint, weight double")
