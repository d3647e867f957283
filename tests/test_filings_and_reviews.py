"""Jobs on filings over time and on judging the classifier, against plain restatements of what they return."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import evaluate as ev
from ledgerlens.operators import labels as lab
from ledgerlens.operators import ratios as rat
from ledgerlens.operators import statements as st
from ledgerlens.operators.drift import population_stability
from ledgerlens.operators.train import TrainConfig
from ledgerlens.plans import feature_jobs, filing_jobs, model_jobs, statement_jobs
from ledgerlens.plans.labelling import build_labelled, label_statements_frame, statements_from_items
from ledgerlens.sources import tables

KEYS = ["company", "period"]
RESULT = [*KEYS, "AltmanZScore", "BeneishMScore", "score", "FraudProbability", "Fraud"]


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def same(a, b):
    return len(a) == len(b) and all(x == y or isinstance(x, float) and isinstance(y, float) and (math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) or x != x and y != y)
                                    for p, q in zip(a, b) for x, y in zip(p, q))


def labelled_from(items):
    return label_statements_frame(*statements_from_items(items)).table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filings_as_known_when_requested(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    requests, items, labelled = tables.read_scoring_requests(spark, data), tables.raw_line_items(spark, data), build_labelled(spark, data)
    got = filing_jobs.filings_known_at(requests, items, labelled)
    # Plainly: every request with every record loaded by then, and the first record of each cell.
    seen = requests.select("request_id", *KEYS, "requested_at").join(st.usable_rows(items), KEYS).where("loaded_at <= requested_at")
    cells = seen.groupBy("request_id", st.item_key_expr().alias("item_key")).agg(F.min_by("amount", "record_no").alias("amount"))
    plain, computed = rat.add_ratios(st.wide_statements(cells, labelled.item_keys, by=["request_id"]))
    want = rat.add_scores(plain, computed, labelled.dsr_median)
    columns = ["request_id", "ROA", "AltmanZScore", "BeneishMScore", "TotalOperatingRevenue"]
    assert same(rows_of(got, *columns), rows_of(want, *columns)) and got.count() > 0


def test_amounts_over_time_follow_record_numbers(spark):
    feed = [(5, 3, 50.0), (5, 3, 50.0), (2, 7, 20.0), (3, 4, 30.0), (1, 9, None), (6, 1, 60.0)]  # record, day of load, amount
    items = spark.createDataFrame([("a", "q", "R", 1, r, day, amount) for r, day, amount in feed],
                                  "company string, period string, report string, sortid int, record_no long, loaded_at int, amount double")
    assert rows_of(st.cells_over_time(items), "since", "until", "amount") == [(1, 3, 60.0), (3, 4, 50.0), (4, 7, 30.0), (7, None, 20.0)]


def test_completed_requests_keep_their_own_values(spark, odd, monkeypatch):
    labelled = build_labelled(spark, odd)
    model, _ = model_jobs.fit_model(labelled.table, labelled.features(), KEYS, cfg=TrainConfig(epochs=1))
    monkeypatch.setattr(filing_jobs, "statement_model", lambda *_: model)
    got = {r.request_id: r for r in filing_jobs.complete_and_score_requests(spark, odd).collect()}
    asked = tables.read_scoring_requests(spark, odd).collect()
    filed = {r.request_id: r for r in filing_jobs.filings_known_at(tables.read_scoring_requests(spark, odd), tables.raw_line_items(spark, odd), labelled).collect()}

    def usable(x):
        return x is not None and math.isfinite(x)
    for r in asked:
        n = 0
        for f in filing_jobs.REQUEST_FEATURES:
            other = filed[r.request_id][f] if r.request_id in filed else None
            assert got[r.request_id][f] == (r[f] if usable(r[f]) else other if usable(other) else 0.0)
            n += not usable(r[f]) and usable(other)
        assert got[r.request_id].n_filed == n and 0 <= got[r.request_id].Fraud_Probability <= 1
    assert len(got) == len(asked) and sum(r.n_filed for r in got.values()) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatements_label_both_versions(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    items = tables.read_line_items(spark, data)
    got = filing_jobs.restatement_impact(spark, data)
    for version, feed in (("first", items), ("last", items.withColumn("record_no", -F.col("record_no")))):
        assert same(rows_of(got, *KEYS, f"{version}_score", f"{version}_fraud"), rows_of(labelled_from(feed), *KEYS, "score", "Fraud"))
    amounts: dict[tuple, dict] = {}
    for r in st.usable_rows(items).collect():
        amounts.setdefault((r.company, r.period), {}).setdefault((r.report, r.sortid), []).append((r.record_no, r.amount))
    want = sorted((*k, len(cells), sum(min(c)[1] != max(c)[1] for c in cells.values())) for k, cells in amounts.items())
    assert rows_of(got, *KEYS, "n_cells", "n_restated") == sorted(want, key=repr)


def test_deliveries_keep_text_and_order(spark, odd, tmp_path):
    items = tables.raw_line_items(spark, odd)
    made = items.limit(1).select(*[F.lit(v).cast(items.schema[c].dataType).alias(c) for c, v in  # made up: text with signs that need care
                                   {"record_no": 10**12, "company": ' Bø, "é" ', "period": "2020-03-31", "report": "BalanceSheet", "sortid": 1,
                                    "amount": 0.1, "loaded_at": None, "memo": None}.items()])
    lost = made.withColumn("company", F.explode(F.array(F.lit("a\nb"), F.lit("Łódź")))).withColumn("record_no", F.lit(10**12 + 1))
    records = items.union(made).union(lost)
    early = F.coalesce(F.col("period") < "2015-01-01", F.lit(False))
    for name, chosen, columns in (("a", early, ["company", "period", "report", "sortid", "amount"]), ("b", ~early, ["amount", "sortid", "memo", "report", "company", "period"])):
        tables.write_delivery(records.where(chosen).repartition(3), columns[:], f"{tmp_path}/{name}", f"{tmp_path}/{name}-kept")
    kept = spark.read.parquet(f"{tmp_path}/a-kept", f"{tmp_path}/b-kept")
    assert {"a\nb", "Łódź"} <= {r.company for r in kept.collect()}
    delivered = records.join(kept.select("record_no").distinct(), "record_no", "left_anti")
    plain = delivered.select("record_no", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("company", "period", "report")], "sortid", "amount")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")  # many splits, read in any order
    try:
        got = filing_jobs.label_deliveries(spark, [f"{tmp_path}/a", f"{tmp_path}/b"])
        assert same(rows_of(got, *RESULT), rows_of(labelled_from(plain), *RESULT))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ' Bø, "é" ' in {r.company for r in got.collect()}


def test_metrics_by_group_match_all_pairs(spark):
    rng = random.Random(1)
    rows = [(g, rng.random() < 0.4, rng.choice([0.1, 0.3, 0.5, 0.7, 0.9])) for g in "aab" for _ in range(60)] + [("c", False, 0.9)]
    s = spark.createDataFrame([(g, int(y), p, int(p > 0.5)) for g, y, p in rows], "g string, y int, p double, yhat int")
    got = {r.g: r for r in ev.metrics_by_group(s, "g").collect()}
    for g in "ab":
        pos, neg = ([p for h, y, p in rows if h == g and y == want] for want in (True, False))
        area = sum((a > b) + (a == b) / 2 for a, b in itertools.product(pos, neg)) / len(pos) / len(neg)
        hits = sum(p > 0.5 for p in pos)
        assert math.isclose(got[g].roc_auc, area) and math.isclose(got[g].recall, hits / len(pos))
        assert (got[g].n_fraud, got[g].n_predicted) == (len(pos), hits + sum(p > 0.5 for p in neg))
    assert got["c"].roc_auc is None and got["c"].n_statements == 1


def test_calibration_bins_by_exact_position(spark):
    rng = random.Random(2)
    rows = sorted((rng.choice([0.2, 0.2, 0.6, rng.random()]), f"k{i:03d}", int(rng.random() < 0.3)) for i in range(137))
    got = ev.calibration(spark.createDataFrame(rows, "p double, k string, y int").repartition(4), ["k"], 10).orderBy("bin").collect()
    for r in got:
        held = [row for i, row in enumerate(rows) if 10 * i // 137 + 1 == r.bin]
        assert (r.n_statements, r.min_probability, r.max_probability, r.n_fraud) == (len(held), held[0][0], held[-1][0], sum(h[2] for h in held))
        assert math.isclose(r.fraud_rate, r.n_fraud / len(held)) and math.isclose(r.mean_probability, sum(h[0] for h in held) / len(held))
    assert len(got) == 10 and ev.calibration(spark.createDataFrame([], "p double, k string, y int"), ["k"]).count() == 0


def test_population_stability_matches_its_formula(spark):
    rng = np.random.default_rng(3)
    sides = [{"a": rng.normal(0, 1, 503).tolist(), "b": rng.integers(0, 4, 503).astype(float).tolist(), "c": [1.0] * 503},
             {"a": rng.normal(1, 1, 211).tolist(), "b": rng.integers(0, 5, 211).astype(float).tolist()}]
    sides[0]["a"][:3], sides[1]["a"][:3] = [None, float("nan"), float("inf")], [float("-inf"), None, float("nan")]
    frames = [spark.createDataFrame(list(zip(*s.values())), ", ".join(f"{c} double" for c in s)) for s in sides]
    got = {r.feature: r for r in population_stability(*frames, ["a", "b", "c"]).collect()}
    for name in "ab":
        t, r = (sorted(v for v in s[name] if v is not None and math.isfinite(v)) for s in sides)
        cuts = sorted({t[-(-k * len(t) // 10) - 1] for k in range(1, 10)})
        shares = [[max(c / len(side), 1e-4) for c in np.bincount([sum(cut < v for cut in cuts) for v in side], minlength=len(cuts) + 1)] for side in (t, r)]
        psi = sum((y - x) * math.log(y / x) for x, y in zip(*shares))
        assert (got[name].n_expected, got[name].n_actual) == (len(t), len(r)) and math.isclose(got[name].psi, psi, rel_tol=1e-9)
    assert (got["c"].n_expected, got["c"].n_actual, got["c"].psi) == (503, 0, None)


def test_rules_judged_by_other_labels(spark):
    rows = [(0.5, 10.0, 1), (1.5, float("nan"), 0), (1.5, None, 1), (5.0, -1.0, 1), (float("nan"), -1.0, 0), (0.1, 1.0, None)]
    df = spark.createDataFrame(rows, "AltmanZScore double, TotalEquity double, Fraud int")
    got = {r.rule: r for r in lab.rule_precision(df).collect()}
    assert [(got[r].n_hits, got[r].n_fraud_hits) for r in (1, 2, 11, 3)] == [(3, 2), (1, 1), (2, 1), (0, 0)] and len(got) == 16
    assert math.isclose(got[1].precision, 2 / 3) and math.isclose(got[1].recall, 2 / 3) and math.isclose(got[1].lift, 2 / 3 / (3 / 5))
    assert got[3].precision is None and got[3].lift is None and got[3].recall == 0


def test_saved_models_score_filings_in_a_new_session(spark, sf001, tmp_path):
    model_jobs.upload_model(spark, sf001, TrainConfig(epochs=3), f"{tmp_path}/model")
    columns = [*KEYS, "Fraud_Probability", "base_value", "shap_sum", "top_features"]
    first, again = (rows_of(filing_jobs.score_filings(spark.newSession(), f"{tmp_path}/model", sf001), *columns) for _ in range(2))
    assert same(first, again) and len(first) == build_labelled(spark, sf001).table.count()
    assert all(abs(r[3] + r[4] - r[2]) <= 1e-6 and len(r[5]) == 5 for r in first) and len({r[3] for r in first}) == 1


def test_saved_statistics_are_reused(spark, sf001, odd, tmp_path):
    path = feature_jobs.save_statistics(spark, sf001, f"{tmp_path}/statistics")
    saved = {r.feature: r for r in spark.read.parquet(path).collect()}
    table, features = build_labelled(spark, odd).table, [r.feature for r in sorted(saved.values(), key=lambda r: r.position)]
    got = feature_jobs.preprocess(spark, odd, path).orderBy(*KEYS).first()
    row = table.orderBy(*KEYS).first().asDict()
    for f, x in zip(features, got.features):
        s, raw = saved[f], row.get(f)
        value = raw if raw is not None and math.isfinite(raw) else s.fill
        assert math.isclose(x, (value - s.mean) / s.std if s.std else 0.0, rel_tol=1e-9, abs_tol=1e-12)


def test_jobs_report_and_keep_what_they_promise(spark, sf001, capsys, monkeypatch):
    written = []
    keep = statement_jobs._write_wide
    monkeypatch.setattr(statement_jobs, "_write_wide", lambda s, wide, name: written.append(wide.columns) or keep(s, wide, name))
    statement_jobs.financial_ratios(spark, sf001)
    assert {"TotalAssets", "AltmanZScore"} <= set(written[0])
    n = statement_jobs.label_statements(spark, sf001).count()
    assert f"labelled statements: {n} rows" in capsys.readouterr().out
