"""Training, scoring and explaining the neural fraud classifier.

``fit_model`` prepares the labelled rows (stratified split, training-only median
fill and standardisation, class weights), trains the network with the
data-parallel loop of ``operators.train`` and keeps a background sample of
scaled training rows. A fitted model is small (feature names, four statistics
per feature, about 100k weights, 100 background rows) and is broadcast to the
scoring and explanation tasks. Models are written as Parquet tables and can be
reloaded in another session.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import sqltext as sqlt
from ledgerlens.functions.numeric import seeded_hash60
from ledgerlens.operators import evaluate as ev
from ledgerlens.operators import network as nn
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import split as spl
from ledgerlens.operators.features import FeatureStats, fit_feature_stats, gather_features
from ledgerlens.operators.train import TrainConfig, prepare_shards, train
from ledgerlens.plans.labelling import _snapshot_key, build_labelled
from ledgerlens.session import ensure_checkpoint_dir, work_dir
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import DERIVED_COLUMNS, UPLOAD_ITEMS

BACKGROUND_SIZE = 100
SEED = 42


@dataclass
class Model:
    """A fitted classifier: ordered features, statistics, weights and background."""

    stats: FeatureStats
    params: dict[str, np.ndarray]
    history: list[dict] = field(default_factory=list)
    background_keys: list[tuple] = field(default_factory=list)
    background: np.ndarray | None = None
    test_metrics: list[tuple[str, float | None]] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return self.stats.features

    def scaling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fill = np.asarray(self.stats.fill, dtype=float)
        mean = np.asarray(self.stats.mean, dtype=float)
        std = np.asarray(self.stats.std, dtype=float)
        return fill, mean, std


def _scale_np(x: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    safe = np.where(std == 0, 1.0, std)
    return np.where(std == 0, 0.0, (x - mean) / safe)


# --- fitting ----------------------------------------------------------------

def prepared_rows(table: DataFrame, stats: FeatureStats, key: list[str], label: str, split: DataFrame | None,
                  weights: dict[int, float]) -> DataFrame:
    """Key, split, scaled feature array, label and class weight per row."""
    base = table if split is None else split
    return base.select(
        *key, "split", stats.scaled(base).alias("features"),
        F.col(label).cast("double").alias("label"),
        spl.weight_column(weights, label).alias("weight"),
    )


def background_rows(rows: DataFrame, key: list[str], size: int = BACKGROUND_SIZE) -> DataFrame:
    """The first rows in a seeded order of their keys, with their features.

    The hash that ends them is found from the keys alone. So only the chosen rows, not the first
    ones of every partition, carry their features to the driver.
    """
    h = seeded_hash60(SEED + 1, *key)
    last = rows.select(h.alias("h")).orderBy("h").limit(size).agg(F.max("h")).first()[0]
    near = rows.where(h.isNull() | (h <= F.lit(last)))
    return near.orderBy(h, *key).limit(size).select(*key, "features")


def fit_model(table: DataFrame, features: list[str], key: list[str], label: str = "Fraud", cfg: TrainConfig | None = None,
              test_size: float = spl.TEST_SIZE, validation_size: float = spl.VALIDATION_SIZE) -> tuple[Model, DataFrame]:
    """Split, fit statistics on the training rows, train, evaluate on the test rows.

    ``test_size`` 0 leaves all rows to training and validation, for tests on other tables.
    """
    cfg = cfg or TrainConfig()
    data = gather_features(table.where(F.col(label).isNotNull()), features, [*key, label])
    split = spl.stratified_split(data, label=label, key=key, seed=SEED, test_size=test_size, validation_size=validation_size).persist()
    train_rows = split.where(F.col("split") == "train")
    stats = fit_feature_stats(train_rows, features)
    counts = {int(r[label]): int(r["n"]) for r in
              train_rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = spl.class_weights(counts, cfg.class_weight)
    rows = prepared_rows(split, stats, key, label, split, weights)
    n_fit = split.where(F.col("split") != "test").count()
    shards = prepare_shards(rows, n_fit, cfg, key)
    result = train(shards, len(features), cfg)
    model = Model(stats, result.params, result.history)
    bg = background_rows(rows.where(F.col("split") == "train"), key).collect()
    model.background_keys = [tuple(r[k] for k in key) for r in bg]
    model.background = np.array([r["features"] for r in bg], dtype=float)
    if test_size:
        test = rows.where(F.col("split") == "test")
        scored = score_prepared(test, model).select(F.col("label").cast("int").alias("Fraud"), "p")
        metrics = ev.evaluate(ev.scored(scored, label="Fraud", prob="p")).collect()
        model.test_metrics = [(r["metric"], r["value"]) for r in metrics]
    shards.unpersist()
    split.unpersist()
    return model, rows


def score_prepared(rows: DataFrame, model: Model) -> DataFrame:
    """Add p for rows whose ``features`` are already scaled."""
    bc = rows.sparkSession.sparkContext.broadcast(nn.pack(model.params))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        params = nn.unpack(bc.value)
        for s in batches:
            x = np.stack([np.asarray(v, dtype=float) for v in s.values]) if len(s) else np.zeros((0, 1))
            yield pd.Series(nn.predict(params, x) if len(s) else np.zeros(0))

    udf = F.pandas_udf(run, "double")
    return rows.withColumn("p", udf(F.col("features")))


# --- the trained model of the labelled statements ---------------------------

_MODELS: dict[tuple, Model] = {}


def statement_model(spark: SparkSession, data_dir: str, cfg: TrainConfig | None = None, reuse: bool = True) -> Model:
    """The classifier trained on the labelled statements of ``data_dir``.

    Trained once per feed snapshot in an application and saved under the shared
    work area; later scoring and explanation jobs reuse it.
    """
    key = ("statements",) + _snapshot_key(spark, data_dir)
    if reuse and key in _MODELS and key[3] is not None:
        return _MODELS[key]
    labelled = build_labelled(spark, data_dir)
    model, _ = fit_model(labelled.table, labelled.features(), ["company", "period"], "Fraud", cfg)
    save_model(spark, model, work_dir(spark, f"model-{uuid.uuid4().hex[:12]}"))
    _MODELS[key] = model
    return model


def upload_model(spark: SparkSession, data_dir: str, cfg: TrainConfig | None = None, path: str | None = None) -> Model:
    """The classifier trained on analysts' feature tables, saved under ``path`` or in the work area."""
    uploads = tables.read_feature_table(spark, data_dir)
    features = UPLOAD_ITEMS + DERIVED_COLUMNS
    model, _ = fit_model(uploads, features, ["upload_row"], "Fraud", cfg)
    save_model(spark, model, path or work_dir(spark, f"model-{uuid.uuid4().hex[:12]}"))
    return model


# --- scoring -----------------------------------------------------------------

def probability_column(df: DataFrame, model: Model) -> F.Column:
    """The network's probability for each row of a table, conformed to the model.

    Model features the table lacks count as 0, and so do NULL, NaN and infinite
    values; then the stored statistics scale the row and the network scores it.
    """
    present = [f for f in model.features if f in df.columns]
    idx = np.array([model.features.index(f) for f in present], dtype=int)
    d = len(model.features)
    _, mean, std = model.scaling()
    bc = df.sparkSession.sparkContext.broadcast(nn.pack(model.params))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        params = nn.unpack(bc.value)
        for pdf in batches:
            x = np.zeros((len(pdf), d))
            if len(present):
                vals = pdf.to_numpy(dtype=float)
                vals[~np.isfinite(vals)] = 0.0
                x[:, idx] = vals
            yield pd.Series(nn.predict(params, _scale_np(x, mean, std)))

    udf = F.pandas_udf(run, "double")
    if not present:
        return udf(F.struct(F.lit(0.0).alias("_none")))
    return udf(F.struct(*[F.col(sqlt.ident(f)).cast("double").alias(f"c{i}") for i, f in enumerate(present)]))


def batch_predict_frame(requests: DataFrame, model: Model) -> DataFrame:
    """Every request column, then Fraud_Probability, Prediction and Risk_Level."""
    scored = requests.withColumn("Fraud_Probability", probability_column(requests, model))
    return sc.add_risk_bands(scored, "Fraud_Probability")


# --- persistence -------------------------------------------------------------

def history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    """Training and validation metrics, one row per epoch."""
    cols = ["epoch", "loss", "accuracy", "precision", "recall", "auc", "val_loss", "val_accuracy",
            "val_precision", "val_recall", "val_auc", "learning_rate"]
    schema = "epoch int, " + ", ".join(f"{c} double" for c in cols[1:])
    return spark.createDataFrame([tuple(h.get(c) for c in cols) for h in history], schema)


def save_model(spark: SparkSession, model: Model, path: str) -> str:
    """Write the model as Parquet tables: features, weights, history, background."""
    model.stats.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "features"))
    weights = [(k, [int(x) for x in v.shape], [float(x) for x in np.ravel(v)]) for k, v in sorted(model.params.items())]
    spark.createDataFrame(weights, "name string, shape array<int>, values array<double>").coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(path, "weights"))
    if model.history:
        history_frame(spark, model.history).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "history"))
    if model.background is not None:
        bg = [(i, list(map(str, k)), [float(x) for x in row])
              for i, (k, row) in enumerate(zip(model.background_keys, model.background))]
        spark.createDataFrame(bg, "position int, key array<string>, features array<double>").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(path, "background"))
    return path


def load_model(spark: SparkSession, path: str) -> Model:
    stats = FeatureStats.from_rows(spark.read.parquet(os.path.join(path, "features")).collect())
    params = {r["name"]: np.asarray(r["values"], dtype=float).reshape(r["shape"])
              for r in spark.read.parquet(os.path.join(path, "weights")).collect()}
    model = Model(stats, params)
    bg_path = os.path.join(path, "background")
    try:
        rows = sorted(spark.read.parquet(bg_path).collect(), key=lambda r: r["position"])
        model.background_keys = [tuple(r["key"]) for r in rows]
        model.background = np.array([r["features"] for r in rows], dtype=float)
    except Exception:
        model.background = None
    return model


# --- jobs ----------------------------------------------------------------------

def _metric_frame(spark: SparkSession, metrics: list[tuple[str, float | None]]) -> DataFrame:
    return spark.createDataFrame(metrics, "metric string, value double")


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split metrics of the classifier trained on the labelled statements."""
    model = statement_model(spark, data_dir)
    return _metric_frame(spark, model.test_metrics)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted network's weights and statistics, one row per parameter tensor."""
    model = statement_model(spark, data_dir)
    rows = [(k, [int(x) for x in v.shape], int(v.size), float(np.linalg.norm(v))) for k, v in sorted(model.params.items())]
    return spark.createDataFrame(rows, "name string, shape array<int>, size bigint, norm double")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_frame(spark, statement_model(spark, data_dir).history)


def train_on_uploaded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    model = upload_model(spark, data_dir)
    return _metric_frame(spark, model.test_metrics)


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    model = statement_model(spark, data_dir)
    requests = tables.read_scoring_requests(spark, data_dir)
    return requests.select("request_id", probability_column(requests, model).alias("Fraud_Probability"))


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model = statement_model(spark, data_dir)
    return batch_predict_frame(tables.read_scoring_requests(spark, data_dir), model)


def write_predictions_csv(predictions: DataFrame, path: str) -> None:
    """UTF-8 CSV files with one header line, no index, NULL as an empty field."""
    tables.write_csv(predictions, path)


def read_predictions_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return tables.read_csv(spark, path, schema)


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, write the predictions file and print the summary."""
    model = statement_model(spark, data_dir)
    preds = batch_predict_frame(tables.read_scoring_requests(spark, data_dir), model)
    out = work_dir(spark, f"predictions-{uuid.uuid4().hex[:12]}")
    write_predictions_csv(preds, out)
    back = read_predictions_csv(spark, out, preds.schema)
    s = sc.prediction_summary(back, "Fraud_Probability").first()
    print(f"predictions: {s['n_rows']} rows, {s['n_predicted_fraud']} predicted fraud, mean probability {s['mean_probability']}")
    return preds.select("request_id", "company", "period", "Fraud_Probability", "Prediction", "Risk_Level")


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = statement_model(spark, data_dir)
    preds = batch_predict_frame(tables.read_scoring_requests(spark, data_dir), model)
    out = work_dir(spark, f"predictions-{uuid.uuid4().hex[:12]}")
    write_predictions_csv(preds, out)
    back = read_predictions_csv(spark, out, preds.schema)
    return back.select("request_id", "Fraud_Probability", "Prediction", "Risk_Level")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the trained model and with its saved-and-reloaded copy."""
    model = statement_model(spark, data_dir)
    path = save_model(spark, model, work_dir(spark, f"model-{uuid.uuid4().hex[:12]}"))
    fresh = spark.newSession()
    reloaded = load_model(fresh, path)
    if reloaded.features != model.features:
        raise RuntimeError("reloaded feature order differs from the saved one")
    requests = tables.read_scoring_requests(spark, data_dir)
    return requests.select("request_id", probability_column(requests, model).alias("p_original"),
                           probability_column(requests, reloaded).alias("p_reloaded"))


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    model = statement_model(spark, data_dir)
    rows = [(k[0], k[1], [float(x) for x in row]) for k, row in zip(model.background_keys, model.background)]
    return spark.createDataFrame(rows, "company string, period string, features array<double>")
