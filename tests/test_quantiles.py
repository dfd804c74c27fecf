"""Quantiles by counting against numpy, and without a buffer for each group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from meterlens.operators.quantiles import exact_quantiles


def test_equals_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {None: [3.0], "a": [1.0, 2.0], "b": np.round(rng.normal(0, 3, 999), 1).tolist(), "c": [7.5] * 50 + [8.0], "none": [None, None]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("b", None)] * 3
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    wanted = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    found = exact_quantiles(df, ["g"], "v", wanted)
    assert "percentile" not in found._jdf.queryExecution().toString()
    for row in found.collect():
        values = [v for v in groups[row.g] if v is not None]
        assert row.n == len(values)
        assert np.allclose(row.q, np.quantile(values, wanted)) if values else row.q == [None] * len(wanted)
    assert found.count() == len(groups) and exact_quantiles(df.where(F.lit(False)), ["g"], "v", wanted).collect() == []
