"""Operator laws on small tables built here, including odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import ieee_div
from ledgerlens.functions.stats import exact_medians
from ledgerlens.operators import evaluate as ev
from ledgerlens.operators import generic as gen
from ledgerlens.operators import features as ft
from ledgerlens.operators import network as nn
from ledgerlens.operators import split as spl
from ledgerlens.operators import statements as st


def test_ieee_division(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (float("nan"), 2.0), (6.0, 3.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(ieee_div("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] is None and got[4] is None and got[5] == 2.0


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    xs = np.concatenate([rng.normal(size=501), np.zeros(50)])
    df = spark.createDataFrame([(float(x), float(x) if i % 4 else None) for i, x in enumerate(xs)], "a double, b double")
    med = exact_medians(df, {"a": F.col("a"), "b": F.col("b")})
    assert med["a"] == pytest.approx(float(np.median(xs)), abs=0)
    assert med["b"] == pytest.approx(float(np.median([x for i, x in enumerate(xs) if i % 4])), abs=1e-15)


def test_first_amount_by_record_number(spark):
    rows = [
        (5, "A", "2020-03-31", "BalanceSheet", 3, None),     # null first value is skipped
        (7, "A", "2020-03-31", "BalanceSheet", 3, 10.0),
        (9, "A", "2020-03-31", "BalanceSheet", 3, 11.0),     # restatement loaded later
        (7, "A", "2020-03-31", "BalanceSheet", 3, 10.0),     # re-delivered copy
        (2, "A", "2020-03-31", "CashFlow ", 12, 4.0),        # miswritten report keeps its text
        (1, None, "2020-03-31", "BalanceSheet", 3, 99.0),    # null key is ignored
    ]
    items = spark.createDataFrame(rows, "record_no long, company string, period string, report string, "
                                        "sortid int, amount double")
    cells = {(r.item_key): r.amount for r in st.statement_cells(items).collect()}
    assert cells == {"BalanceSheet_3": 10.0, "CashFlow _12": 4.0}
    # Partitioning does not change the result.
    again = {(r.item_key): r.amount for r in st.statement_cells(items.repartition(5)).collect()}
    assert again == cells


def test_metrics_example(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.4), (0, 0.4), (0, 0.1)], "Fraud int, p double")
    s = ev.scored(df, prob="p")
    m = ev.classification_metrics(s).first()
    assert m["accuracy"] == pytest.approx(2 / 3) and m["mcc"] == pytest.approx(1 / 3)
    assert ev.roc_auc(s).first()[0] == pytest.approx(7 / 9)
    assert ev.average_precision(s).first()[0] == pytest.approx(34 / 45)
    curve = [x for pt in sorted((r.fpr, r.tpr) for r in ev.roc_curve(s).collect()) for x in pt]
    assert curve == pytest.approx([0, 0, 0, 1 / 3, 1 / 3, 2 / 3, 2 / 3, 1, 1, 1])


def test_split_counts_rule():
    plan = spl.split_counts({0: 819, 1: 180})
    assert sum(p["train"] for p in plan.values()) == 679
    assert sum(p["validation"] for p in plan.values()) == 120
    assert sum(p["test"] for p in plan.values()) == 200


def test_stratified_split_exact_and_stable(spark):
    rows = [(f"c{i % 7}", f"p{i}", int(i % 5 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "company string, period string, Fraud int")
    a = {(r.company, r.period): r.split for r in spl.stratified_split(df).collect()}
    b = {(r.company, r.period): r.split for r in spl.stratified_split(df.repartition(7)).collect()}
    assert a == b
    plan = spl.split_counts({0: 240, 1: 60})
    for c in (0, 1):
        for s in ("train", "validation", "test"):
            assert sum(1 for (k, v) in a.items() if v == s and rows[int(k[1][1:])][2] == c) == plan[c][s]


def test_generic_sentinels(spark):
    schema = "sheet_id long, Total_Assets double, Total_Liabilities double, Current_Assets double, " \
             "Current_Liabilities double, Retained_Earnings double, EBIT double, Market_Cap double, Revenue double"
    df = spark.createDataFrame([(1, 0.0, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0),
                                (2, None, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0)], schema)
    z = [r[0] for r in df.select(gen.generic_altman_z(df)).orderBy(F.col("sheet_id")).collect()]
    assert z == [5.0, 3.0]


def test_network_gradient_and_attribution_additivity():
    rng = np.random.default_rng(0)
    d = 6
    p = nn.init_params(d, 1)
    x = rng.normal(size=(12, d))
    y = (rng.random(12) < 0.4).astype(float)
    w = np.ones(12)
    loss, _, g, _ = nn.forward_backward(p, x, y, w, None, train=False)
    q = {k: v.copy() for k, v in p.items()}
    q["W1"][0, 0] += 1e-6
    l2 = nn.forward_backward(q, x, y, w, None, train=False)[0]
    assert (l2 - loss) / 1e-6 == pytest.approx(g["W1"][0, 0], rel=1e-3, abs=1e-8)
    bg = rng.normal(size=(9, d))
    phi = nn.deep_shap(p, x[:4], bg)
    gap = nn.predict(p, x[:4]) - nn.predict(p, bg).mean()
    assert np.abs(phi.sum(axis=1) - gap).max() < 1e-9
    k = nn.kernel_shap(lambda z: nn.predict(p, z), x[0], bg, 200, 7)
    assert k.sum() == pytest.approx(gap[0], abs=1e-9)


def test_single_precision_predictions_and_estimates_agree_with_double():
    rng = np.random.default_rng(4)
    p = {k: v + rng.random(v.shape) * 0.2 if k.startswith(("gamma", "beta", "rmean", "rvar")) else v
         for k, v in nn.init_params(9).items()}
    quick = nn.single_precision(p)
    x = rng.normal(size=(2500, 9))
    assert np.allclose(quick(x), nn.predict(p, x), atol=1e-5)
    exact = nn.kernel_shap(lambda z: nn.predict(p, z), x[0], x[1:50], 64, 3)
    fast = nn.kernel_shap(lambda z: nn.predict(p, z), x[0], x[1:50], 64, 3, quick=quick)
    assert np.allclose(exact, fast, atol=1e-5)
    assert abs(fast.sum() - (nn.predict(p, x[:1])[0] - nn.predict(p, x[1:50]).mean())) < 1e-12


def test_rows_that_share_coalitions_get_the_same_kernel_attributions():
    rng = np.random.default_rng(5)
    for d, n in ((20, 64), (4, 64), (1, 64)):
        p = nn.init_params(d, 1)
        x, background = rng.normal(size=(3, d)), rng.normal(size=(30, d))
        got = nn.kernel_shap_rows(p, x, background, n, 3)
        want = [nn.kernel_shap(lambda z: nn.predict(p, z), row, background, n, 3) for row in x]
        assert np.allclose(got, want, atol=1e-6)
        assert np.allclose(got.sum(axis=1), nn.predict(p, x) - nn.predict(p, background).mean(), atol=1e-12)


def test_attributions_use_the_usual_background_values():
    rng = np.random.default_rng(5)
    p = {k: v + rng.random(v.shape) * 0.2 for k, v in nn.init_params(7, 1).items()}
    background = np.where(rng.random((20, 7)) < 0.3, rng.normal(size=(20, 7)), 0.4)
    background[:, 6] = 1.5
    x = np.vstack([rng.normal(size=(200, 7)), background[:3]])
    x[:, 6] = 1.5
    phi = nn.deep_shap(p, x, background, chunk=64)
    pairs = np.mean([nn.deep_shap(p, x, row[None]) for row in background], axis=0)
    assert np.allclose(phi, pairs, atol=1e-12) and not phi[:, 6].any()
    assert np.allclose(phi.sum(axis=1), nn.predict(p, x) - nn.predict(p, background).mean(), atol=1e-12)


def test_single_precision_attributions_add_up_and_agree_with_double():
    rng = np.random.default_rng(6)
    p = {k: v + rng.random(v.shape) * 0.2 for k, v in nn.init_params(40, 1).items()}
    background = rng.normal(size=(30, 40))
    background[:, 39] = 0.5
    x = np.vstack([rng.normal(size=(300, 40)), background[:2], rng.normal(size=(2, 40)) * 1e5])
    x[:, 39] = 0.5
    single, double = nn.deep_shap_single(p, x, background), nn.deep_shap(p, x, background)
    assert np.allclose(single, double, atol=1e-6) and not single[:, 39].any()
    assert np.allclose(single.sum(axis=1), nn.predict(p, x) - nn.predict(p, background).mean(), atol=1e-12)


def test_gathered_features_give_the_same_statistics_and_scaling(spark):
    df = spark.createDataFrame([(1, 1.0, None, 2.0), (2, float("nan"), None, 4.0), (3, float("inf"), None, 9.0), (4, 5.0, None, 4.0)],
                               "k int, a double, b double, c double")
    names = ["a", "b", "c", "absent"]
    gathered = ft.gather_features(df, names, ["k"])
    assert len(gathered.columns) == 2
    stats = ft.fit_feature_stats(df, names)
    assert stats == ft.fit_feature_stats(gathered, names)
    assert stats.n_present == [2, 0, 4, 0] and stats.median == [3.0, None, 4.0, None]
    scaled = [sorted(map(tuple, t.select("k", stats.scaled(t)).collect())) for t in (df, gathered)]
    assert scaled[0] == scaled[1]


def test_wide_statements_shuffle_cells_once(spark):
    cells = spark.createDataFrame([("a", "q1", "R_1", 1.0), ("a", "q1", "r_1", 2.0), ("b", None, "R_1", 3.0), ("b", "q1", "odd.`key`", 4.0)],
                                  "company string, period string, item_key string, amount double")
    wide = st.wide_statements(cells, ["R_1", "r_1", "none_2"], named=False)
    assert wide.columns == ["company", "period", "R_1", "r_1", "none_2"]
    assert wide._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(") == 1
    assert sorted(map(str, map(tuple, wide.collect()))) == sorted(map(str, [("a", "q1", 1.0, 2.0, None), ("b", None, 3.0, None, None), ("b", "q1", None, None, None)]))
    assert st.wide_statements(cells, []).count() == 3
