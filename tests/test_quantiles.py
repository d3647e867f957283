"""Exact quantiles against NumPy: ties, even counts, tiny groups and coarse sketches."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.functions.stats import grouped_quantiles

QS = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_match_numpy_at_every_size(spark, accuracy):
    rng = np.random.default_rng(5)
    groups = {i: rng.normal(size=n) for i, n in enumerate([1, 2, 3, 4, 5, 19, 40, 41, 1000])}
    groups[20] = np.repeat([1.0, 2.0, 7.0], [500, 3, 500])
    groups[21] = np.round(rng.normal(size=2000), 1)
    groups[22] = np.zeros(300)
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(23, None), (1, None)]
    long = spark.createDataFrame(rows, "g int, v double").repartition(5)
    found = grouped_quantiles(long, "g", "v", QS, accuracy)
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert found[g] == pytest.approx(list(np.quantile(values, QS)), abs=1e-12), g


def test_no_values_give_no_quantiles(spark):
    assert grouped_quantiles(spark.createDataFrame([], "g int, v double"), "g", "v", QS) == {}
