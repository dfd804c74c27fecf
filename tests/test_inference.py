"""p-values against tables and integrals, and resampled bands against resampling in memory."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.operators import inference, stats
from meterlens.plans import queries as q


def student_tail(t: float, df: int) -> float:
    """Two-sided tail of Student's distribution, by Simpson's rule."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    x = np.linspace(0, t, 20_001)
    y = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return 1 - 2 * (x[1] / 3) * (y[0] + y[-1] + 4 * y[1:-1:2].sum() + 2 * y[2:-1:2].sum())


def test_p_values(spark):
    cases = [(r, n) for n in (3, 4, 5, 6, 7, 8, 31, 32, 500, 731) for r in (0.0, 0.05, -0.3, 0.8)]
    rows = [*cases, (1.0, 10), (-1.0, 3), (0.5, 2), (None, 9)]
    df = spark.createDataFrame(rows, "r double, n long").withColumn("p", inference.correlation_p_value(F.col("r"), F.col("n")))
    found = [row.p for row in df.collect()]
    for (r, n), p in zip(cases, found, strict=False):
        assert p == pytest.approx(student_tail(abs(r) * math.sqrt((n - 2) / (1 - r * r)), n - 2), abs=1e-7), (r, n)
    assert found[-4:] == [0.0, 0.0, None, None]
    t, n = 2.228138852, 12  # the tabulated 5% bound for ten degrees of freedom
    r = t / math.sqrt(n - 2 + t * t)
    assert spark.range(1).select(inference.correlation_p_value(F.lit(r), F.lit(n))).first()[0] == pytest.approx(0.05, abs=1e-8)


def test_holm(spark):
    tested = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", None), ("e", 0.005), ("f", 0.9)], "name string, p double")
    found = {r.name: r.p_ajustee for r in inference.holm(tested, "p", "name").select("name", "p_ajustee").collect()}
    assert found == {"e": pytest.approx(0.025), "a": pytest.approx(0.04), "c": pytest.approx(0.09), "b": pytest.approx(0.09), "f": pytest.approx(0.9), "d": None}


def test_band_equals_resampling_in_memory(spark):
    """Made-up points whose scatter grows with x, so the analytic band is wrong."""
    rng = np.random.default_rng(2)
    x = np.round(rng.uniform(-5, 25, 3000), 1)
    y = np.round(700 - 20 * x + rng.normal(0, 1, 3000) * np.exp(x / 8) * 20, 2)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y, strict=True))], "id long, x double, y double")
    line = stats.regression_band(df, "x", "y").select("point", "x", "ajuste")
    found = inference.bootstrap_band(df, line, "x", "y", ["id"]).orderBy("point").toPandas()
    assert found.equals(inference.bootstrap_band(df.repartition(7, "y"), line, "x", "y", ["id"]).orderBy("point").toPandas())
    refits = []
    for _ in range(3000):
        i = rng.integers(0, 3000, 3000)
        slope, start = np.polyfit(x[i], y[i], 1)
        refits.append(start + slope * found["x"].to_numpy())
    low, high = np.quantile(refits, [0.025, 0.975], axis=0)
    fitted = found["ajuste"].to_numpy()
    assert np.allclose(fitted - found["borne_basse"], fitted - low, rtol=0.2) and np.allclose(found["borne_haute"] - fitted, high - fitted, rtol=0.2)


def test_bands_of_few_points(spark):
    for rows, points in (([], 0), ([(1, 1.0, 2.0)], 100), ([(1, 1.0, 2.0), (2, 2.0, 2.0)], 100), ([(i, 5.0, 2.0 + i) for i in range(9)], 100)):
        df = spark.createDataFrame(rows, "id long, x double, y double")
        line = stats.regression_band(df, "x", "y").select("point", "x", "ajuste")
        found = inference.bootstrap_band(df, line, "x", "y", ["id"]).collect()
        assert len(found) == points and all(r.borne_basse is None and r.borne_haute is None for r in found)


def test_delay_is_recovered(spark):
    """Invented weather and a building that follows it five hours later, with a daily routine."""
    rng = np.random.default_rng(3)
    temps = np.round(rng.normal(10, 5, 1000), 1)
    hours = [np.datetime64("2024-01-01T00") + h for h in range(1000)]
    weather = [("C", h.astype("datetime64[us]").item(), float(t)) for h, t in zip(hours, temps, strict=True) if h != hours[500]]
    gas = [("B1", "C", "gaz", hours[h].astype("datetime64[us]").item(), float(300 - 10 * temps[h - 5] + 50 * (h % 24))) for h in range(20, 1000)]
    gas += [("B2", "C", "gaz", hours[h].astype("datetime64[us]").item(), 4.0) for h in range(20, 40)] + [("B3", None, "gaz", gas[0][3], 1.0)]
    clean = spark.createDataFrame(gas, "batiment_id string, commune string, type_energie string, timestamp_parsed timestamp, consommation_clean double")
    found = {r.batiment_id: r for r in inference.weather_response_lag(clean, spark.createDataFrame(weather, "commune string, timestamp timestamp, temperature_c double")).collect()}
    assert set(found) == {"B1", "B2"}
    assert found["B1"].nb_heures == 980 - 13 and found["B1"].decalage_h == 5 and found["B1"].correlation == pytest.approx(-1)
    assert abs(found["B1"].correlation_immediate) < 0.2
    assert found["B2"].decalage_h is None and found["B2"].correlation is None and found["B2"].nb_heures == 20


def test_significant_correlations(spark, sf0001):
    found = q.significant_correlations(spark, sf0001).toPandas()
    matrix = q.correlation_matrix(spark, sf0001).toPandas().set_index(["variable1", "variable2"])["correlation"]
    order = list(stats.CORRELATION_VARIABLES)
    assert len(found) == 28 and all(order.index(a) < order.index(b) for a, b in zip(found.variable1, found.variable2, strict=True))
    wanted = [matrix[a, b] for a, b in zip(found.variable1, found.variable2, strict=True)]
    assert np.allclose(found.correlation.astype(float), np.array(wanted, float), equal_nan=True)
    assert (found.p_ajustee.dropna() >= found.p_valeur.dropna()).all()
