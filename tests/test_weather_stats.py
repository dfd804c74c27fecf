"""Weather cleaning and statistics on hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterlens.operators import stats, weather
from tests import fixtures


def _paris(clean):
    return {r["timestamp"].hour: r for r in clean.where(F.col("commune") == "Paris").collect()}


def test_clean_weather_time_interpolation(spark):
    raw = fixtures.frames(spark)[2]
    clean = weather.clean_weather(raw)
    paris = _paris(clean)
    assert sorted(paris) == [7, 8, 9, 12, 13]
    assert [paris[h]["temperature_c"] for h in (7, 8, 9, 12, 13)] == [None, 4.0, 6.0, 12.0, 12.0]
    assert [paris[h]["humidite_pct"] for h in (7, 8, 9, 12, 13)] == [80.0, 100.0, 70.0, 60.0, 55.0]
    assert [paris[h]["rayonnement_solaire_wm2"] for h in (7, 8, 9, 12, 13)] == [10.0, 50.0, 0.0, 400.0, 420.0]
    assert [paris[h]["precipitation_mm"] for h in (7, 8, 9, 12, 13)] == [None, 1.5, 1.5, 0.0, 0.0]
    lyon = clean.where(F.col("commune") == "Lyon").collect()[0]
    assert lyon["temperature_c"] == 50.0
    # 4 March 2023 is a Saturday: weekday 5 with Monday 0, first quarter.
    assert (paris[8]["day"], paris[8]["month"], paris[8]["season"], paris[8]["weekday"]) == (4, 3, 1, 5)


def test_clean_weather_position_interpolation(spark):
    raw = fixtures.frames(spark)[2]
    paris = _paris(weather.clean_weather(raw, axis="position"))
    assert paris[9]["temperature_c"] == 8.0


def test_weather_dedup_keeps_lowest_texts_nulls_last(spark):
    rows = [
        ("X", "2023-01-01 00:00:00", None, "50", "0", "1", "0"),
        ("X", "2023-01-01T00:00:00", "9", "50", "0", "1", "0"),
        ("X", "2023-01-01 00:00:00", "7", "50", "0", "1", "0"),
    ]
    raw = spark.createDataFrame(rows, fixtures.schemas.RAW_WEATHER)
    got = weather.clean_weather(raw).collect()
    assert len(got) == 1 and got[0]["temperature_c"] == 7.0


def test_weather_reports(spark):
    raw = fixtures.frames(spark)[2]
    fill = {(r["commune"], r["variable"]): r for r in weather.weather_fill_report(raw).collect()}
    t = fill[("Paris", "temperature_c")]
    assert (t["nb_lignes"], t["nb_manquants"], t["nb_remplis"], t["nb_restants"]) == (5, 3, 2, 1)
    p = fill[("Paris", "precipitation_mm")]
    assert (p["nb_manquants"], p["nb_remplis"], p["nb_restants"]) == (3, 2, 1)
    v = {r["variable"]: r for r in weather.weather_range_violations(raw).collect()}
    assert (v["temperature_c"]["nb_sous"], v["temperature_c"]["nb_sur"]) == (0, 1)
    assert (v["humidite_pct"]["nb_sur"], v["rayonnement_solaire_wm2"]["nb_sous"]) == (1, 1)
    assert v["rayonnement_solaire_wm2"]["borne_max"] is None and v["rayonnement_solaire_wm2"]["nb_sur"] == 0
    rep = {(r["etape"], r["variable"]): r for r in weather.weather_report(raw, weather.clean_weather(raw)).collect()}
    assert len(rep) == 6
    assert rep[("brut", "temperature_c")]["nb_lignes"] == 6 and rep[("propre", "temperature_c")]["nb_lignes"] == 6
    assert rep[("brut", "temperature_c")]["valeur_max"] == 80.0


def _points(spark, pairs):
    return spark.createDataFrame([("gaz", *p) for p in pairs], "type_energie string, x double, y double")


def test_line_fit_and_correlation(spark):
    df = _points(spark, [(1.0, 2.0), (2.0, 1.0), (3.0, 7.0), (9.0, None), (None, 5.0)])
    fit = stats.fit_line(df, "x", "y").collect()[0]
    assert fit["n"] == 3
    assert fit["pente"] == pytest.approx(2.5)
    assert fit["ordonnee"] == pytest.approx(-1.666667, abs=1e-6)
    assert fit["r2"] == pytest.approx(0.604839, abs=1e-6)
    m = {(r["variable1"], r["variable2"]): r for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    assert m[("x", "y")]["correlation"] == pytest.approx(0.777714, abs=1e-6)
    assert m[("x", "y")]["correlation"] == m[("y", "x")]["correlation"]
    assert m[("x", "x")]["correlation"] == pytest.approx(1.0) and m[("x", "x")]["n"] == 4
    pairs = stats.correlation_pairs(stats.correlation_matrix(df, ["x", "y"]))
    assert stats.strong_correlations(pairs).count() == 2


def test_constant_x_gives_null_not_error(spark):
    df = _points(spark, [(1.0, 1.0), (1.0, 2.0), (1.0, 4.0)])
    fit = stats.fit_line(df, "x", "y").collect()[0]
    assert (fit["pente"], fit["ordonnee"], fit["r2"], fit["n"]) == (None, None, None, 3)
    m = {(r["variable1"], r["variable2"]): r["correlation"] for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    assert m[("x", "y")] is None and m[("x", "x")] is None


def test_regression_band(spark):
    df = _points(spark, [(1.0, 2.0), (2.0, 1.0), (3.0, 7.0), (4.0, 6.0)])
    band = {r["point"]: r for r in stats.regression_band(df, "x", "y", grid=4).collect()}
    assert band[0]["x"] == 1.0 and band[3]["x"] == 4.0
    # Brute force: s^2 = RSS / (n - 2), half width 1.96 s sqrt(1/n + (x - mx)^2 / Sxx).
    xs, ys = [1, 2, 3, 4], [2, 1, 7, 6]
    mx, my = sum(xs) / 4, sum(ys) / 4
    sxx = sum((x - mx) ** 2 for x in xs)
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sxx
    a = my - b * mx
    s = math.sqrt(sum((y - a - b * x) ** 2 for x, y in zip(xs, ys)) / 2)
    half = 1.96 * s * math.sqrt(1 / 4 + (1 - mx) ** 2 / sxx)
    assert band[0]["ajuste"] == pytest.approx(a + b)
    assert band[0]["borne_haute"] - band[0]["ajuste"] == pytest.approx(half)


def test_box_stats(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 5, 100)], "type string, consommation_clean double")
    r = stats.box_stats(df, by=["type"]).collect()[0]
    assert (r["q1"], r["mediane"], r["q3"]) == (2.25, 3.5, 4.75)
    assert (r["moustache_basse"], r["moustache_haute"], r["nb_aberrants"], r["n"]) == (1.0, 5.0, 1, 6)


def test_box_stats_keeps_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", 3.0)], "type string, consommation_clean double")
    got = {r["type"]: r["n"] for r in stats.box_stats(df, by=["type"]).collect()}
    assert got == {None: 2, "a": 1}


def test_density_profile(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 3.0)], "type string, consommation_clean double")
    got = {r["point"]: r for r in stats.density_profile(df, grid=3).collect()}
    assert [got[i]["x"] for i in range(3)] == [1.0, 2.0, 3.0]
    assert [round(got[i]["densite"], 6) for i in range(3)] == [0.249343, 0.318156, 0.249343]


def test_density_is_null_for_one_value(spark):
    df = spark.createDataFrame([("g", 1.0)], "type string, consommation_clean double")
    assert all(r["densite"] is None for r in stats.density_profile(df, grid=5).collect())


def test_scatter_bins_edges(spark):
    df = _points(spark, [(0.0, 0.0), (10.0, 10.0), (5.0, 5.0), (10.0, 0.0)])
    got = {(r["bin_x"], r["bin_y"]): r for r in stats.scatter_bins(df, "x", "y", bins=2).collect()}
    assert set(got) == {(1, 1), (2, 2), (2, 1)}
    assert got[(2, 2)]["nb"] == 2 and got[(2, 2)]["x_bas"] == 5.0 and got[(2, 2)]["x_haut"] == 10.0
    same = stats.scatter_bins(_points(spark, [(3.0, 1.0), (3.0, 2.0)]), "x", "y", bins=5).collect()
    assert {r["bin_x"] for r in same} == {1}


def test_expected_consumption_model_recovers_coefficients(spark):
    rows = []
    for day in range(14):
        for hour in range(24):
            t = dt.datetime(2023, 1, 2) + dt.timedelta(days=day, hours=hour)
            temp = 5.0 + (day * 24 + hour) % 17
            wd = t.weekday()
            work = 1.0 if wd < 5 and 8 <= hour <= 18 else 0.0
            rows.append(("B", "gaz", t, 100.0 - 2.0 * temp + 30.0 * work, temp, wd, hour))
    df = spark.createDataFrame(
        rows, "batiment_id string, type_energie string, timestamp_parsed timestamp, consommation_clean double, temperature_c double, weekday int, hour int"
    )
    from meterlens.operators import models

    m = models.expected_consumption_model(df).collect()[0]
    assert m["constante"] == pytest.approx(100.0) and m["coef_temperature"] == pytest.approx(-2.0)
    assert m["coef_ouvre"] == pytest.approx(30.0) and m["r2"] == pytest.approx(1.0)
    assert m["ecart_type_residu"] == pytest.approx(0.0, abs=1e-6)
    lonely = models.expected_consumption_model(df.limit(2)).collect()[0]
    assert lonely["constante"] is None and lonely["ecart_type_residu"] is None


def test_text_weather_join_matches_one_spelling(spark):
    from meterlens.operators import cleaning, enrich

    raw, buildings, raw_weather, _ = fixtures.frames(spark)
    clean = cleaning.clean_readings(raw, buildings)
    w = weather.clean_weather(raw_weather)
    by_hour = enrich.join_weather(clean, w).count()
    by_text = enrich.join_weather(clean, w, on="text").count()
    assert by_hour == 2
    assert by_text == 1


def test_interpolation_matches_pandas(spark):
    import pandas as pd

    times = pd.date_range("2023-01-01", periods=40, freq="h").delete([3, 4, 9, 20, 21, 22])
    vals = [float(i % 7) if i % 5 else None for i in range(len(times))]
    vals[0] = None
    pdf = pd.DataFrame({"commune": "X", "timestamp": times, "v": vals})
    rows = [("X", t.to_pydatetime(), v) for t, v in zip(times, vals)]
    df = spark.createDataFrame(rows, "commune string, timestamp timestamp, v double")
    from meterlens.operators.timeseries import fill_gaps

    got = fill_gaps(df, ["commune"], "timestamp", interpolate=["v"]).orderBy("timestamp").toPandas()["v"]
    want = pdf.set_index("timestamp")["v"].interpolate(method="time", limit_area=None)
    want = want.where(want.index >= pdf.loc[pdf["v"].notna(), "timestamp"].min())
    assert got.isna().tolist() == want.isna().tolist()
    assert got.fillna(-1).round(9).tolist() == want.fillna(-1).round(9).tolist()
