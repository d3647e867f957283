"""Jobs that follow filings over time: what was known when, what restatements changed, and deliveries as files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import finite
from ledgerlens.operators import ratios as rat
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import statements as st
from ledgerlens.plans.explain_jobs import attributions, ranked_contributions
from ledgerlens.plans.labelling import Labelled, build_labelled, label_statements_frame, statements_from_items
from ledgerlens.plans.model_jobs import load_model, probability_column, statement_model, upload_model
from ledgerlens.session import ensure_checkpoint_dir, work_dir
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import REQUEST_FEATURES

KEYS = ["company", "period"]


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(out)
    return spark.read.schema(df.schema).parquet(out)


def filings_known_at(requests: DataFrame, items: DataFrame, labelled: Labelled) -> DataFrame:
    """Per request, its statement with all ratios and scores as known when it was made.

    Which items exist and the table-wide median of receivable days come from ``labelled``.
    """
    cells = st.cells_known_at(items, requests, "request_id", "requested_at")
    plain, computed = rat.add_ratios(st.wide_statements(cells, labelled.item_keys, by=["request_id"]))
    return rat.add_scores(plain, computed, labelled.dsr_median)


def complete_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests completed from the company's filing as known at the time, then scored on all features.

    A request's own finite values stay. Records loaded after a request don't count for it, so scoring old requests
    again gives what an analyst could have known.
    """
    model, labelled = statement_model(spark, data_dir), build_labelled(spark, data_dir)
    requests = tables.read_scoring_requests(spark, data_dir)
    filings = filings_known_at(requests, tables.raw_line_items(spark, data_dir), labelled)
    filed = {c: f"filed {c}" for c in filings.columns if c != "request_id"}
    both = requests.join(filings.withColumnsRenamed(filed), "request_id", "left")

    def completed(feature: str) -> F.Column:
        own = [finite(F.col(feature).cast("double"))] if feature in requests.columns else []
        return F.coalesce(*own, finite(F.col(f"`{filed[feature]}`")) if feature in filed else F.lit(None).cast("double"))

    from_filing = [(finite(F.col(f)).isNull() & completed(f).isNotNull()).cast("int") for f in REQUEST_FEATURES]
    wanted = dict.fromkeys([*REQUEST_FEATURES, *model.features])
    full = both.select("request_id", *[F.coalesce(completed(f), F.lit(0.0)).alias(f) for f in wanted], sum(from_filing, F.lit(0)).alias("n_filed"))
    return full.select("request_id", *REQUEST_FEATURES, "n_filed", probability_column(full, model).alias("Fraud_Probability"))


def score_filings(spark: SparkSession, model_path: str, data_dir: str) -> DataFrame:
    """Score and explain every filed statement with a model read from its saved files. Nothing is fitted."""
    model = load_model(spark, model_path)
    explained = attributions(build_labelled(spark, data_dir).table, model, "single", key=("company", "period"))
    scored = explained.select(
        *KEYS, F.col("p").alias("Fraud_Probability"), F.col("base").alias("base_value"),
        F.aggregate("shap", F.lit(0.0), lambda total, x: total + x).alias("shap_sum"),
        F.transform(ranked_contributions(explained, model, 5), lambda c: c["feature"]).alias("top_features"))
    banded = sc.add_risk_bands(scored, "Fraud_Probability")
    return _written(spark, banded.select(*KEYS, "Fraud_Probability", "Prediction", "Risk_Level", "base_value", "shap_sum", "top_features"), "scored-filings")


def score_filings_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on analysts' tables and save the model; a new session then scores the filings from its files alone."""
    ensure_checkpoint_dir(spark)
    path = work_dir(spark, f"model-{uuid.uuid4().hex[:12]}")
    upload_model(spark, data_dir, path=path)
    return score_filings(spark.newSession(), path, data_dir)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements labelled as first reported and as last restated, with the number of restated cells.

    Both versions of a cell come from one pass over the feed. Each labelling has its own table-wide medians.
    """
    ensure_checkpoint_dir(spark)
    cells = _written(spark, st.first_and_last_cells(tables.read_line_items(spark, data_dir)), "cell-versions")
    keys = st.distinct_item_keys(cells)
    out = cells.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_cells"), F.count_if(F.col("first") != F.col("last")).alias("n_restated"))
    for version in ("first", "last"):
        wide = _written(spark, st.wide_statements(cells.select(*KEYS, "item_key", F.col(version).alias("amount")), keys), f"statements-{version}")
        table = label_statements_frame(wide, keys).table
        out = out.join(table.select(*KEYS, F.col("score").alias(f"{version}_score"), F.col("Fraud").alias(f"{version}_fraud")), KEYS)
    return out


def label_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Build and label statements from folders of CSV files, in the order given.

    Columns are found by header name. Of a cell's amounts, the one on the earliest line counts: by folder, then
    file name, then place in the file. The labelled table is written.
    """
    ensure_checkpoint_dir(spark)
    statements, keys = statements_from_items(tables.read_deliveries(spark, paths))
    labelled = label_statements_frame(statements, keys)
    table = _written(spark, labelled.table, "labelled-deliveries")
    return table.select(*KEYS, "AltmanZScore", "BeneishMScore", "score", "FraudProbability", "Fraud")
