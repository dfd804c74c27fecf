"""Approximate queries stay within their error bounds; load-profile families
separate clearly different curves."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterlens.operators import cleaning, models
from meterlens.plans import queries as q


def _ranks_ok(values, estimate, p):
    """The estimate is a value of the group whose 1-based rank lies within
    0.01 * n of p * n, plus the one rank that whole ranks can be off by (for
    n = 35 and p = 0.5 no whole rank lies within 0.35 of 17.5)."""
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == estimate]
    return positions and min(abs(r - p * n) for r in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_box_stats_rank_error(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    approx = q.approx_box_stats(spark, base).collect()
    clean = q.clean_readings(spark, base).join(
        spark.read.parquet(os.path.join(base, "batiments.parquet")).select("batiment_id", "type"), "batiment_id", "left"
    )
    groups = {}
    for r in clean.select("type_energie", "type", "consommation_clean").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert len(approx) == len(groups)
    for r in approx:
        vals = groups[(r["type_energie"], r["type"])]
        assert r["n"] == len(vals)
        assert r["q1"] <= r["mediane"] <= r["q3"]
        for p, est in ((0.25, r["q1"]), (0.5, r["mediane"]), (0.75, r["q3"])):
            assert _ranks_ok(vals, est, p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_commune_monthly_counts(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    key = ["commune", "type_energie", "year", "month"]

    def rows(df):
        return {tuple(r[k] for k in key): r for r in df.collect()}

    approx, exact = rows(q.approx_commune_monthly(spark, base)), rows(q.commune_monthly(spark, base))
    assert set(approx) == set(exact)
    for k, e in exact.items():
        a = approx[k]
        assert (a["consommation_totale"], a["consommation_moyenne"]) == (e["consommation_totale"], e["consommation_moyenne"])
        n, est = e["nb_batiments_actifs"], a["nb_batiments_actifs"]
        assert abs(est - n) <= 0.05 * n and (est >= 1) == (n >= 1)


def test_load_profile_families_separate_shapes(spark):
    # Made-up weekly curves: office-like buildings peak in working hours,
    # pool-like buildings run flat with a night peak.
    rows = []
    start = dt.datetime(2023, 1, 2)
    for b in range(12):
        office = b < 6
        for h in range(24 * 14):
            t = start + dt.timedelta(hours=h)
            work = t.weekday() < 5 and 8 <= t.hour <= 18
            night = t.hour < 5
            v = (10.0 if work else 1.0) if office else (3.0 if night else 2.0)
            rows.append((f"B{b:02d}", "electricite", t, v * (1 + b / 10)))
    df = spark.createDataFrame(rows, "batiment_id string, type_energie string, timestamp_parsed timestamp, consommation_clean double")
    out = {r["batiment_id"]: r for r in models.load_profile_clusters(df, k=2).collect()}
    assert len(out) == 12
    offices = {out[f"B{b:02d}"]["famille"] for b in range(6)}
    pools = {out[f"B{b:02d}"]["famille"] for b in range(6, 12)}
    assert len(offices) == 1 and len(pools) == 1 and offices != pools
    assert all(out[f"B{b:02d}"]["taille_famille"] == 6 for b in range(12))
    assert all(8 <= out[f"B{b:02d}"]["heure_pic"] <= 18 for b in range(6))
