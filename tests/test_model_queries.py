"""Queries on features, scores and attributions, against plain restatements in NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlens.functions.items import ITEM_NAMES
from ledgerlens.operators import network as nn
from ledgerlens.operators.features import FeatureStats
from ledgerlens.operators.train import TrainConfig
from ledgerlens.plans import feature_jobs, model_jobs, statement_jobs
from ledgerlens.plans.labelling import build_labelled
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import DERIVED_COLUMNS


@pytest.fixture(scope="module")
def model(spark, sf001):
    return model_jobs.statement_model(spark, sf001, TrainConfig(epochs=3))  # kept, and reused by every query below


@pytest.fixture(scope="module")
def requests(spark, sf001):
    return {r.request_id: r for r in tables.read_scoring_requests(spark, sf001).collect()}


def finite(x):
    return x is not None and math.isfinite(x)


def aligned(request, features):
    return [request[f] if f in request and finite(request[f]) else 0.0 for f in features]


def significant(x):
    return float(f"{x:.11e}")


def probabilities(model, requests):
    _, mean, std = model.scaling()
    x = np.array([aligned(r.asDict(), model.features) for r in requests.values()])
    z = np.where(std == 0, 0.0, (x - mean) / np.where(std == 0, 1.0, std))
    return dict(zip(requests, nn.predict(model.params, z)))


def test_features_in_table_order(spark, sf001):
    keys = sorted({r.item_key for r in statement_jobs.pivot_statements(spark, sf001).select("item_key").distinct().collect()})
    got = [(r.position, r.feature) for r in feature_jobs.select_features(spark, sf001).orderBy("position").collect()]
    assert got == list(enumerate([*[ITEM_NAMES.get(k, k) for k in keys], *DERIVED_COLUMNS], start=1))


def test_requests_are_aligned_to_the_features(spark, sf001, requests):
    features = build_labelled(spark, sf001).features()
    got = {r.request_id: r.features for r in feature_jobs.align_features(spark, sf001).collect()}
    assert got == {i: aligned(r.asDict(), features) for i, r in requests.items()}


def test_preview_leads_with_keys_and_label(spark, sf001):
    got = statement_jobs.preview(spark, sf001)
    table = sorted((r.company, r.period, r.Fraud) for r in build_labelled(spark, sf001).table.collect())
    assert got.columns[:4] == ["company", "period", "Fraud", "FraudProbability"] and len(got.columns) == 15
    assert [(r.company, r.period, r.Fraud) for r in got.collect()] == table[:10]


def test_correlations_with_the_label(spark, sf001):
    labelled = build_labelled(spark, sf001)
    rows, found = labelled.table.collect(), []
    for f in labelled.features():
        pairs = np.array([(r[f], r.Fraud) for r in rows if finite(r[f])], float).reshape(-1, 2)
        defined = len(pairs) > 1 and (pairs.std(axis=0) > 0).all()
        found.append((f, float(np.corrcoef(pairs.T)[0, 1]) if defined else None))
    want = sorted((r for r in found if r[1] is not None), key=lambda r: -abs(r[1]))[:20]
    got = statement_jobs.label_correlations(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert np.allclose([abs(r.r) for r in got], [abs(r) for _, r in want], rtol=1e-9)
    assert all(math.isclose(r.r, dict(found)[r.feature], rel_tol=1e-9) for r in got)


def test_scores_and_bands(spark, sf001, model, requests):
    want = probabilities(model, requests)
    assert all(math.isclose(r.Fraud_Probability, want[r.request_id], abs_tol=1e-9) for r in model_jobs.score(spark, sf001).collect())
    got = model_jobs.batch_predict(spark, sf001).collect()
    assert len(got) == len(requests)
    for r in got:
        p = r.Fraud_Probability
        assert r.Prediction == ("Fraud" if p > 0.5 else "Non-Fraud")
        assert r.Risk_Level == ("High" if p > 0.7 else "Medium-High" if p > 0.5 else "Low-Medium" if p > 0.3 else "Low")
        assert repr(tuple(r)[:len(requests[r.request_id])]) == repr(tuple(requests[r.request_id]))


def test_reloaded_models_score_alike(spark, sf001, model, requests):
    rows = model_jobs.model_roundtrip(spark, sf001).collect()
    assert {r.request_id for r in rows} == set(requests) and all(r.p_original == r.p_reloaded for r in rows)


def test_background_comes_from_training_rows(spark, sf001, model):
    train = {(r.company, r.period) for r in feature_jobs.stratified_split(spark, sf001).where("split = 'train'").collect()}
    rows = model_jobs.background_sample(spark, sf001).collect()
    keys = {(r.company, r.period) for r in rows}
    assert len(keys) == len(rows) == min(100, len(train)) and keys <= train
    table = {(r.company, r.period): r.asDict() for r in build_labelled(spark, sf001).table.collect()}
    fill, mean, std = model.scaling()
    for r in rows:
        raw = np.array([table[r.company, r.period][f] if finite(table[r.company, r.period][f]) else fill[i] for i, f in enumerate(model.features)])
        assert np.allclose(r.features, np.where(std == 0, 0.0, (raw - mean) / np.where(std == 0, 1.0, std)), atol=1e-9)
