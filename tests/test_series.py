"""Rejected readings, repaired series, changes over time and forecasts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterlens import schemas
from meterlens.operators import cleaning, forecast, models, timeseries
from meterlens.plans import queries as q
from meterlens.plans import series_sql as ref
from tests.conftest import assert_frames_match, duck

METER = ["batiment_id", "type_energie"]
CASES = [
    ("rejected_readings", q.rejected_readings, ref.REJECTED_READINGS_SQL, None),
    ("complete_hourly_readings", q.complete_hourly_readings, ref.COMPLETE_HOURLY_READINGS_SQL, [*METER, "heure"]),
    ("stuck_meters", q.stuck_meters, ref.STUCK_METERS_SQL, [*METER, "debut"]),
    ("consumption_shifts", q.consumption_shifts, ref.CONSUMPTION_SHIFTS_SQL, METER),
    ("weather_adjusted_savings", q.weather_adjusted_savings, ref.WEATHER_ADJUSTED_SAVINGS_SQL, METER),
    ("corrective_actions", q.corrective_actions, ref.CORRECTIVE_ACTIONS_SQL, ["batiment_id", "action"]),
    ("weather_response_lag", q.weather_response_lag, ref.WEATHER_RESPONSE_LAG_SQL, ["batiment_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, fn, sql, key):
    path = os.path.join(data_root, folder)
    actual = fn(spark, path).toPandas()
    expected = duck(path).execute(sql).df()[list(actual.columns)]
    assert_frames_match(actual, expected, key, rtol=1e-6)


def _hours(*hours):
    return [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in hours]


def test_kept_and_rejected_rows_are_the_input(spark):
    """Invented readings: copies that differ in arrival only, or in nothing."""
    t = _hours(*range(5))
    row = ("B1", "2024-01-01 08:00:00", "gaz", "1,5", "kWh")
    raw = [(*row, t[2]), (*row, t[1]), (*row, t[1]), ("B1", "01/01/2024 08:00", "gaz", "1.5", "kWh", t[0])]
    raw += [("B1", None, "gaz", "x", "kWh", t[0])] * 3 + [("B1", "2024-01-01 08:00:00", "gaz", v, "kWh", t[0]) for v in ("x", "-1", "10000", None, "12\n")]
    df = spark.createDataFrame(raw, schemas.RAW_READINGS).repartition(3)
    judged = cleaning.judge_readings(df).collect()
    assert Counter(tuple(r)[:6] for r in judged) == Counter(raw)
    kept = [tuple(r)[:6] for r in judged if r.motif is None]
    assert kept == [("B1", "01/01/2024 08:00", "gaz", "1.5", "kWh", t[0])]
    assert Counter(r.motif for r in judged if r.motif) == {"horodatage_invalide": 3, "valeur_non_numerique": 3, "valeur_negative": 1, "valeur_aberrante": 1, "doublon": 3}
    alone = cleaning.judge_readings(df.where("timestamp = '2024-01-01 08:00:00' and consommation = '1,5'")).where("motif is null").collect()
    assert [r.recu_a for r in alone] == [t[1]]  # the first to arrive


def _series(spark, values):
    """Made-up readings of one meter: (hour, value)."""
    rows = [("B1", "gaz", _hours(h)[0], float(v)) for h, v in values]
    return spark.createDataFrame(rows, "batiment_id string, type_energie string, timestamp_parsed timestamp, consommation_clean double")


def test_missing_hours(spark):
    week = 168
    found = timeseries.complete_hours(_series(spark, [(0, 4), (0.5, 2), (3, 9), (week, 10), (week + 3, 1)])).orderBy("heure").collect()
    assert len(found) == week + 4
    by_hour = {round((r.heure - dt.datetime(2024, 1, 1)).total_seconds() / 3600): (r.consommation, r.origine) for r in found}
    assert by_hour[0] == (6.0, "mesure") and by_hour[1] == (7.0, "interpolation") and by_hour[2] == (8.0, "interpolation")
    both = timeseries.complete_hours(_series(spark, [(0, 4), (2 * week, 10), (3 * week, 2)])).where("origine = 'semblable'").collect()
    assert [r.consommation for r in both] == [7.0]
    assert timeseries.complete_hours(_series(spark, [(0, 1)]).where("false")).collect() == []


def test_stuck_runs_over_midnight(spark):
    values = [(22, 5), (23, 5), (24, 5), (25, 5), (26, 7), (27, 5), (28, 5), (29.5, 5), (30, 5), (31.5, 0)] + [(40 + h / 2, 0) for h in range(61)]
    found = timeseries.stuck_runs(_series(spark, values)).orderBy("debut").collect()
    assert [((r.debut - dt.datetime(2024, 1, 1)).total_seconds() / 3600, (r.fin - r.debut).total_seconds() / 3600, r.nb_lectures, r.valeur) for r in found] == [(22, 3, 4, 5.0), (40, 30, 61, 0.0)]


def test_shift_equals_trying_every_split(spark):
    rng = random.Random(1)
    meters = {f"B{i}": [rng.gauss(0, 1) + (3 if i % 2 and d >= 20 + i else 0) for d in range(13 + 4 * i)] for i in range(8)} | {"flat": [2.0] * 20}
    rows = [(b, "gaz", dt.datetime(2024, 1, 1 + 0) + dt.timedelta(days=d, hours=h), v + w) for b, vs in meters.items() for d, v in enumerate(vs) for h, w in ((1, -1.0), (2, 1.0))]
    residuals = spark.createDataFrame(rows, "batiment_id string, type_energie string, timestamp_parsed timestamp, residu double")
    found = {r.batiment_id: r for r in models.consumption_shifts(residuals).collect()}
    assert set(found) == {b for b, vs in meters.items() if len(vs) >= 14}
    for b, r in found.items():
        vs = meters[b]

        def explained(k, vs=vs):
            before, after = vs[:k], vs[k:]
            return len(before) * len(after) / len(vs) * (sum(after) / len(after) - sum(before) / len(before)) ** 2

        k = max(range(7, len(vs) - 6), key=explained)
        assert r.date_rupture == dt.date(2024, 1, 1) + dt.timedelta(days=k)
        assert r.niveau_avant == pytest.approx(sum(vs[:k]) / k) and r.niveau_apres == pytest.approx(sum(vs[k:]) / (len(vs) - k))
    assert found["flat"].part_expliquee is None


def test_forecast_chooses_by_held_back_days(spark):
    """Made-up daily totals: one meter follows the weekday, one is flat, one is new."""
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=d) for d in range(731)]
    rows = [("week", "gaz", d, 100.0 if d.weekday() < 5 else 20.0) for d in days] + [("flat", "gaz", d, 7.0) for d in days]
    rows += [("new", "gaz", d, 3.0) for d in days[-5:]] + [("old", "gaz", d, 9.0) for d in days[:5]] + [("none", "gaz", days[0], 0.0)]
    daily = spark.createDataFrame(rows, "batiment_id string, type_energie string, date date, consommation_totale double")
    found = forecast.forecast_month(daily, dt.date(2025, 1, 1)).collect()
    assert Counter(r.batiment_id for r in found) == dict.fromkeys(("week", "flat", "new", "old", "none"), 31)
    for r in found:
        wanted = {"week": 100.0 if r.date.weekday() < 5 else 20.0, "flat": 7.0, "new": 3.0, "old": 9.0, "none": 0.0}[r.batiment_id]
        assert r.prevision == pytest.approx(wanted)
        if r.batiment_id in ("new", "old", "none"):
            assert r.erreur is None and r.erreur_reference is None
    week = next(r for r in found if r.batiment_id == "week")
    before = [v for b, _, d, v in rows if b == "week" and d < dt.date(2024, 12, 1)]
    held = [v for b, _, d, v in rows if b == "week" and d >= dt.date(2024, 12, 1)]
    assert week.erreur == pytest.approx(0, abs=1e-9)
    assert week.erreur_reference == pytest.approx(sum(abs(v - sum(before) / len(before)) for v in held) / len(held))


def test_forecast_laws(spark, sf0001):
    found = q.consumption_forecast(spark, sf0001)
    bad = found.where(F.col("prevision").isNull() | F.isnan("prevision") | (F.col("prevision") < 0) | (F.col("erreur") > F.col("erreur_reference")))
    assert found.count() % 31 == 0 and bad.count() == 0


def test_savings_against_last_years_behaviour(spark):
    """Made-up readings: use follows temperature and working hours, then falls by 2 an hour."""
    rows = []
    for year in (2023, 2024):
        for i in range(60):
            t, hour = float(i % 13), i % 24
            use = 40 - 1.5 * t + (5 if 8 <= hour <= 18 else 0) - (2 if year == 2024 else 0)
            rows.append(("B1", "gaz", year, 0, hour, t, use, 0.5 if i < 10 else None))
    rows += [("B2", "gaz", 2024, 0, 9, 3.0, 7.0, None), ("B3", "gaz", 2023, 0, 9, 3.0, 7.0, 0.5), ("B2", "gaz", 2024, 0, 9, None, 7.0, 0.5)]
    schema = "batiment_id string, type_energie string, year int, weekday int, hour int, temperature_c double, consommation_clean double, tarif_unitaire double"
    got = {r.batiment_id: r for r in models.weather_adjusted_savings(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"B1", "B2"} and (got["B1"].n_2023, got["B1"].n_2024) == (60, 60)
    assert got["B1"].economie == pytest.approx(120) and got["B1"].economie_cout == pytest.approx(10)
    assert tuple(got["B2"])[2:] == (0, 1, 7.0, None, None, None, None)
