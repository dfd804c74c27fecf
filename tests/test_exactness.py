"""Constant columns, exact rounding and days that were not over when applied."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meterlens import schemas
from meterlens.operators import cleaning, kpis, models, stats
from meterlens.streaming.store import ReadingStore
from meterlens.streaming.upsert import upsert_by_arrival_day
from tests import fixtures

V = "consommation_clean"


@pytest.fixture(params=[1.0, 11.3])
def constant(spark, request):
    """Rows whose x is constant, in partitions of different sizes."""
    parts = [spark.range(i * 100, i * 100 + n).repartition(1) for i, n in enumerate((49, 21))]
    df = parts[0].union(parts[1]).withColumn("x", F.lit(request.param))
    return df.withColumn("y", (F.col("id") * 37 % 11).cast("double"))


def test_constant_columns_have_no_fit_or_correlation(constant):
    fit = stats.fit_line(constant, "x", "y").first()
    assert (fit["pente"], fit["ordonnee"], fit["r2"]) == (None, None, None)
    assert stats.fit_line(constant, "y", "x").first()["r2"] == 1.0
    assert {r["correlation"] for r in stats.correlation_matrix(constant, ["x", "y"]).collect() if "x" in (r[0], r[1])} == {None}


def test_constant_meter_has_no_anomalies(constant):
    clean = constant.select(F.lit("B").alias("batiment_id"), F.lit("gaz").alias("type_energie"), F.col("id").alias("timestamp_parsed"), F.col("x").alias(V))
    assert kpis.reading_anomalies(clean).count() == 0


def test_constant_temperature_has_no_model(constant):
    rows = constant.select(F.lit("B").alias("batiment_id"), F.lit("gaz").alias("type_energie"), F.col("x").alias("temperature_c"), F.col("y").alias(V), (F.col("id") % 7).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    m = models.expected_consumption_model(rows).first()
    assert all(m[c] is None for c in ("constante", "coef_temperature", "coef_ouvre", "r2", "ecart_type_residu"))


def test_constant_values_have_no_density(constant):
    rows = constant.select(F.lit("ecole").alias("type"), F.col("x").alias(V))
    assert {r["densite"] for r in stats.density_profile(rows).collect()} == {None}


def test_upsert_takes_rows_that_arrive_later_the_same_day(spark):
    buildings = fixtures.frames(spark)[1]
    rows = [("BAT0001", f"2023-03-04 {h:02}:00:00", "gaz", str(h), "kWh", dt.datetime(2023, 3, 4, h)) for h in (8, 9, 20, 21)]
    day = spark.createDataFrame(rows, schemas.RAW_READINGS)
    store = ReadingStore(spark, tempfile.mkdtemp(prefix="meterlens-store-"))
    upsert_by_arrival_day(store, spark.createDataFrame(rows[:2], schemas.RAW_READINGS), buildings)
    for _ in range(2):
        upsert_by_arrival_day(store, day, buildings)
        assert sorted(map(tuple, store.clean().collect())) == sorted(map(tuple, cleaning.clean_readings(day, buildings).collect()))


def test_equal_totals_tie_in_any_order(spark):
    """Invented readings: both buildings use 0.6, summed in opposite orders."""
    values = (0.1, 0.2, 0.3)
    assert 0.1 + 0.2 + 0.3 != 0.3 + 0.2 + 0.1
    rows = [("B2", "gaz", v, 2) for v in values] + [("B1", "gaz", v, 2) for v in reversed(values)]
    enriched = spark.createDataFrame(rows, "batiment_id string, type_energie string, consommation_clean double, surface_m2 int").coalesce(1)
    assert [r.batiment_id for r in kpis.top_intensity(enriched).orderBy("rang").collect()] == ["B1", "B2"]
    months = enriched.selectExpr("type_energie", "batiment_id commune", "2024 year", "1 month", "consommation_clean consommation_totale", "1 nb_batiments_actifs")
    found = kpis.top_commune_trends(months).select("rang", "commune").distinct().orderBy("rang").collect()
    assert [r.commune for r in found] == ["B1", "B2"]


def test_no_profiles_no_clusters(spark):
    empty = spark.createDataFrame([], "batiment_id string, type_energie string, timestamp_parsed timestamp, consommation_clean double")
    assert models.load_profile_clusters(empty).collect() == []
