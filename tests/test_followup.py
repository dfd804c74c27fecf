"""Standby load, degree days, budgets and price changes on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from meterlens.operators import followup

CLEAN = "batiment_id string, type_energie string, commune string, date date, hour int, consommation_clean double"
D1, D2, D3 = dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 1, 3)


def test_baseload_sums_readings_of_an_hour_and_needs_a_night_hour(spark):
    rows = [("A", "gaz", "P", D1, h, v) for h, v in ((0, 1.0), (0, 1.0), (1, 4.0), (4, 6.0), (5, 20.0))]
    rows += [("B", "gaz", "P", D1, 5, 1.0), ("C", "eau", None, D1, 3, 0.0)]
    got = {r["batiment_id"]: r for r in followup.building_baseload(spark.createDataFrame(rows, CLEAN)).collect()}
    assert set(got) == {"A", "C"}
    a = got["A"]
    assert (a["nb_heures_nuit"], a["minimum_nuit"], a["moyenne_horaire"]) == (3, 2.0, 8.0)
    assert a["talon"] == pytest.approx(2.4) and a["part_talon_pct"] == pytest.approx(30.0)
    assert got["C"]["talon"] == 0.0 and got["C"]["part_talon_pct"] is None


def test_degree_days_count_each_day_once_and_only_with_both_sides(spark):
    rows = [("A", "gaz", "P", D1, 8, 30.0), ("A", "gaz", "P", D1, 9, 10.0), ("A", "gaz", "P", D2, 8, 5.0), ("A", "gaz", "P", D3, 8, 99.0)]
    rows += [("A", "eau", "P", D1, 8, 7.0), ("B", "gaz", None, D1, 8, 7.0), ("C", "gaz", "Q", D1, 8, 7.0)]
    at = [(c, dt.datetime(2023, 1, d, h), t) for c, d, h, t in (("P", 1, 0, 6.0), ("P", 1, 1, 10.0), ("P", 2, 0, 25.0), ("P", 3, 0, None), ("Q", 1, 0, 18.0))]
    weather = spark.createDataFrame(at, "commune string, timestamp timestamp, temperature_c double")
    got = {r["batiment_id"]: tuple(r)[1:] for r in followup.degree_day_normalised(spark.createDataFrame(rows, CLEAN), weather).collect()}
    assert got == {"A": ("P", 2023, 1, 2, 45.0, 10.0, 4.5), "C": ("Q", 2023, 1, 1, 7.0, 0.0, None)}


def test_commune_costs_keep_readings_without_tariff(spark):
    rows = [("P", "gaz", 2023, 1, 10.0, 1.0), ("P", "gaz", 2023, 1, 5.0, None), ("P", "eau", 2023, 1, 2.0, None)]
    schema = "commune string, type_energie string, year int, month int, consommation_clean double, cout_instantane double"
    got = {r["type_energie"]: tuple(r)[4:] for r in followup.cost_by_commune_month(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"gaz": (15.0, 1.0, 2, 1), "eau": (2.0, None, 1, 1)}


def test_price_change_uses_the_period_before_even_without_readings(spark):
    tariffs = spark.createDataFrame([(D1, D1, "gaz", 1.0), (D2, D2, "gaz", 2.0), (D3, D3, "gaz", 1.5)], "date_debut date, date_fin date, type_energie string, tarif_unitaire double")
    rows = [("A", "gaz", D1, D1, 1.0, 4.0), ("A", "gaz", D3, D3, 1.5, 4.0), ("A", "gaz", D3, D3, 1.5, 6.0), ("A", "gaz", None, None, None, 9.0), ("B", "gaz", D2, D2, 2.0, 0.0)]
    enriched = spark.createDataFrame(rows, "batiment_id string, type_energie string, date_debut date, date_fin date, tarif_unitaire double, consommation_clean double")
    got = {(r["batiment_id"], r["date_debut"]): tuple(r)[5:] for r in followup.tariff_change_impact(enriched, tariffs).collect()}
    assert got == {
        ("A", D1): (None, 4.0, 4.0, None, None, None),
        ("A", D3): (2.0, 10.0, 15.0, 20.0, -5.0, -25.0),
        ("B", D2): (1.0, 0.0, 0.0, 0.0, 0.0, None),
    }
