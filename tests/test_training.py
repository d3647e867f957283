"""The sharded fit of the fraud network on small tables made up here."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import seeded_hash60
from ledgerlens.operators import network as nn
from ledgerlens.operators.train import TrainConfig, _blocks, _gathered, _merged, prepare_shards, train
from ledgerlens.plans.model_jobs import SEED, background_rows


def _rows(spark, n):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n, 3))
    return spark.createDataFrame(
        [(i, "validation" if i % 5 == 0 else "train", [float(v) for v in row], float(row[0] + row[1] > 0), 1.0) for i, row in enumerate(x)],
        "id long, split string, features array<double>, label double, weight double")


def test_several_shards_learn_and_ignore_partitioning(spark):
    cfg = TrainConfig(epochs=6, shards=3)
    fits = []
    for rows in (_rows(spark, 900), _rows(spark, 900).repartition(7)):
        shards = prepare_shards(rows, 900, cfg, ["id"])
        per_task = shards.groupBy(F.spark_partition_id()).agg(F.count_distinct("shard")).collect()
        assert len(per_task) == 3 and all(r[1] == 1 for r in per_task)
        fits.append(train(shards, 3, cfg))
        shards.unpersist()
    assert len(fits[0].history) == 6
    assert all(np.allclose(fits[0].params[k], fits[1].params[k]) for k in fits[0].params)
    held = np.random.default_rng(2).normal(size=(500, 3))
    right = (nn.predict(fits[0].params, held) > 0.5) == (held[:, 0] + held[:, 1] > 0)
    assert right.mean() > 0.9


def test_rows_of_a_fit_are_bounded_with_equal_shares(spark):
    cfg = TrainConfig(max_fit_rows=500)
    rows = _rows(spark, 4000)
    chosen = prepare_shards(rows, 4000, cfg, ["id"])
    n = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    chosen.unpersist()
    assert 430 < sum(n.values()) < 570
    assert 0.4 < n[1.0] / sum(n.values()) < 0.6


def test_one_averaged_state_leaves_an_epoch():
    states = [np.array([1.0, 2.0]), np.array([5.0, 6.0])]
    rows = pd.DataFrame({"kind": ["train", "validation", "train"], "shard": [1, -1, 0], "n": [3, 4, 1],
                         "state": [states[0].tobytes(), None, states[1].tobytes()]})
    out = pd.concat(_merged(iter([rows.head(1), rows.tail(2)])))
    assert out["state"].notna().sum() == 1 and sorted(out["kind"]) == ["merged", "train", "train", "validation"]
    assert np.frombuffer(out.loc[out["kind"] == "merged", "state"].item()).tolist() == [2.0, 3.0]


def test_blocks_leave_before_all_rows_are_read():
    read = []

    def batches():
        for i in range(3):
            read.append(i)
            yield pd.DataFrame({"shard": [0, 0], "split": ["train", "validation"], "h": [i, i], "features": [[float(i)], [9.0]],
                                "label": [1.0, 0.0], "weight": [1.0, 1.0]})

    blocks = _blocks(batches())
    first = next(blocks)
    assert read == [0] and np.frombuffer(first["x"][0]).tolist() == [0.0]
    parts = _gathered(iter([first, *blocks]), 1, ("train", "validation"))
    assert parts["train", 0][0].tolist() == [[0.0], [1.0], [2.0]] and parts["validation", -1][1].tolist() == [0.0] * 3


def test_background_rows_are_found_from_their_keys(spark):
    rows = _rows(spark, 2000).repartition(40)
    chosen = background_rows(rows, ["id"], 30)
    h = seeded_hash60(SEED + 1, "id")
    assert [r["id"] for r in chosen.collect()] == [r["id"] for r in rows.orderBy(h, "id").limit(30).collect()]
    sorted_rows = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in sorted_rows  # of each partition's rows, only chosen ones are sorted and sent
    assert background_rows(rows.where("id < 5"), ["id"], 30).count() == 5 and background_rows(rows.where("id < 0"), ["id"], 30).count() == 0
