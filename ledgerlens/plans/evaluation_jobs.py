"""Jobs that evaluate the rule probability against the rule label, and band it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import evaluate as ev
from ledgerlens.operators import scoring as sc
from ledgerlens.plans.labelling import build_labelled

KEYS = ["company", "period"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.scored(build_labelled(spark, data_dir).table).persist()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scored(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(_scored(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.approx_roc_auc(_scored(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.average_precision(_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(_scored(spark, data_dir))


def evaluate_rule_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.evaluate(_scored(spark, data_dir))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = build_labelled(spark, data_dir).table
    return sc.add_risk_bands(labelled, "FraudProbability").select(*KEYS, "Prediction", "Risk_Level")


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.prediction_summary(build_labelled(spark, data_dir).table, "FraudProbability")


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.probability_histogram(build_labelled(spark, data_dir).table, "FraudProbability")
