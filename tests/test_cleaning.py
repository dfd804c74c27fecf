"""Cleaning, audit and rollups on hand-built readings with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlens.functions.parsing import parse_number, parse_timestamp, timestamp_format_label
from meterlens.operators import cleaning, enrich, kpis
from tests import fixtures


@pytest.fixture(scope="module")
def tables(spark):
    return fixtures.frames(spark)


def test_timestamp_spellings(spark):
    rows = [
        ("2023-03-04 08:00:00",), ("2023-03-04T08:00:00",), ("04/03/2023 08:00",), ("03/04/2023 08:00:00",),
        ("27/11/2023 21:08:30",), ("31/02/2024 08:00",), ("hier 14h",), (None,), (" 2023-03-04 08:00:00",),
        ("2023-3-4 8:0:0",), ("2023-02-29 08:00:00",),
    ]
    df = spark.createDataFrame(rows, "t string").select("t", parse_timestamp("t").alias("p"), timestamp_format_label("t").alias("f"))
    got = {r["t"]: (r["p"], r["f"]) for r in df.collect()}
    march4 = dt.datetime(2023, 3, 4, 8, 0)
    assert got["2023-03-04 08:00:00"] == (march4, "iso_espace")
    assert got["2023-03-04T08:00:00"] == (march4, "iso_t")
    assert got["04/03/2023 08:00"] == (march4, "jour_mois")
    # Month first with seconds wins over day first with seconds.
    assert got["03/04/2023 08:00:00"] == (march4, "mois_jour_secondes")
    assert got["27/11/2023 21:08:30"] == (dt.datetime(2023, 11, 27, 21, 8, 30), "jour_mois_secondes")
    assert got["2023-3-4 8:0:0"] == (march4, "iso_espace")
    for bad in ["31/02/2024 08:00", "hier 14h", None, " 2023-03-04 08:00:00", "2023-02-29 08:00:00"]:
        assert got[bad] == (None, "invalide")


def test_number_parsing(spark):
    rows = [("3745.05",), ("120,50",), ("-5,00",), ("1e3",), (".5",), ("5.",), ("12d",), ("NaN",), ("erreur",), (None,), (" 5",)]
    df = spark.createDataFrame(rows, "s string").select("s", parse_number("s").alias("v"))
    got = {r["s"]: r["v"] for r in df.collect()}
    assert got["3745.05"] == 3745.05 and got["120,50"] == 120.5 and got["-5,00"] == -5.0
    assert got["1e3"] == 1000.0 and got[".5"] == 0.5 and got["5."] == 5.0
    for junk in ["12d", "NaN", "erreur", None, " 5"]:
        assert got[junk] is None


def test_clean_readings_choice_and_commune(tables):
    raw, buildings = tables[0], tables[1]
    clean = cleaning.clean_readings(raw, buildings)
    rows = clean.collect()
    assert len(rows) == 8
    by_key = {(r["batiment_id"], r["timestamp_parsed"], r["type_energie"]): r for r in rows}
    first = by_key[("BAT0001", dt.datetime(2023, 3, 4, 8), "gaz")]
    # Three copies compete; the lowest timestamp text wins among equal values.
    assert first["timestamp"] == "2023-03-04 08:00:00"
    assert by_key[("BAT0001", dt.datetime(2023, 3, 4, 10), "gaz")]["consommation_clean"] == 79.5
    assert by_key[("BAT9999", dt.datetime(2025, 1, 1), "eau")]["commune"] is None
    assert first["date"] == dt.date(2023, 3, 4) and first["hour"] == 8 and first["year"] == 2023 and first["month"] == 3


def test_clean_readings_ignores_row_order_and_partitioning(tables):
    raw, buildings = tables[0], tables[1]
    a = cleaning.clean_readings(raw, buildings)
    b = cleaning.clean_readings(raw.orderBy(F.rand(3)).repartition(5), buildings)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_is_idempotent(tables):
    raw, buildings = tables[0], tables[1]
    once = cleaning.clean_readings(raw, buildings)
    again = cleaning.clean_readings(once.withColumn("recu_a", F.current_timestamp()).select(*raw.columns), buildings)
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_commune_monthly(tables):
    clean = cleaning.clean_readings(tables[0], tables[1])
    rows = kpis.commune_monthly(clean).collect()
    assert len(rows) == 6
    paris = [r for r in rows if r["commune"] == "Paris"][0]
    assert (paris["type_energie"], paris["year"], paris["month"]) == ("gaz", 2023, 3)
    assert (paris["consommation_totale"], paris["consommation_moyenne"], paris["nb_batiments_actifs"]) == (300.0, 100.0, 1)
    assert any(r["commune"] is None and r["type_energie"] == "eau" for r in rows)


def test_tariff_join_keeps_row_count_and_dates(tables):
    raw, buildings, _, tariffs = tables
    rows = cleaning.clean_reading_rows(raw)
    joined = enrich.join_tariffs(rows, tariffs)
    assert joined.count() == 8
    loose = enrich.join_tariffs(rows, tariffs, validity=False)
    assert loose.count() == 28
    costs = {
        r["batiment_id"]: r["c"]
        for r in enrich.reading_cost(joined).groupBy("batiment_id").agg(F.sum("cout_instantane").alias("c")).collect()
    }
    assert costs["BAT0001"] == pytest.approx(27.0)
    assert costs["BAT0002"] == pytest.approx(19.0)
    assert costs["BAT0003"] == pytest.approx(275.0)
    assert costs["BAT9999"] is None


def test_overlapping_tariffs_fail(spark, tables):
    raw, _, _, tariffs = tables
    extra = spark.createDataFrame([(dt.date(2023, 6, 1), dt.date(2023, 7, 15), "gaz", 0.5)], tariffs.schema)
    coverage = {r["type_energie"]: r for r in enrich.tariff_coverage(tariffs.unionByName(extra)).collect()}
    assert coverage["gaz"]["nb_chevauchements"] == 2
    assert coverage["electricite"]["nb_chevauchements"] == 0
    assert coverage["eau"]["nb_jours_non_couverts"] == 0
    with pytest.raises(Exception, match="overlapping tariff periods"):
        enrich.join_tariffs(cleaning.clean_reading_rows(raw), tariffs.unionByName(extra)).collect()


def test_tariff_coverage_gaps_and_invalid(spark):
    rows = [
        (dt.date(2023, 1, 1), dt.date(2023, 1, 10), "gaz", 0.1),
        (dt.date(2023, 1, 15), dt.date(2023, 1, 20), "gaz", 0.1),
        (dt.date(2023, 2, 1), dt.date(2023, 1, 1), "gaz", 0.1),
    ]
    df = spark.createDataFrame(rows, "date_debut date, date_fin date, type_energie string, tarif_unitaire double")
    r = enrich.tariff_coverage(df).collect()[0]
    assert r["nb_periodes"] == 3 and r["nb_invalides"] == 1
    assert r["premier_jour"] == dt.date(2023, 1, 1) and r["dernier_jour"] == dt.date(2023, 1, 20)
    assert r["nb_jours_non_couverts"] == 4 and r["nb_chevauchements"] == 0


def test_meter_gap_report(spark):
    from meterlens.operators.timeseries import hour_gaps

    ts = [dt.datetime(2023, 1, 1, h, m) for h, m in [(0, 0), (0, 30), (1, 0), (5, 0), (7, 0)]]
    df = spark.createDataFrame([("B", "gaz", t) for t in ts], "batiment_id string, type_energie string, timestamp_parsed timestamp")
    r = hour_gaps(df, ["batiment_id", "type_energie"], "timestamp_parsed").collect()[0]
    assert (r["nb_heures_attendues"], r["nb_heures_presentes"], r["nb_heures_manquantes"], r["plus_long_trou_h"]) == (8, 4, 4, 3)


def test_overlapping_tariffs_fail_even_when_only_the_price_is_read(spark, tables):
    raw, _, _, tariffs = tables
    extra = spark.createDataFrame([(dt.date(2023, 6, 1), dt.date(2023, 7, 15), "gaz", 0.5)], tariffs.schema)
    joined = enrich.join_tariffs(cleaning.clean_reading_rows(raw), tariffs.unionByName(extra))
    with pytest.raises(Exception, match="overlapping tariff periods"):
        enrich.reading_cost(joined).agg(F.sum("cout_instantane")).collect()


def test_lowest_copy_is_kept_with_and_without_texts(spark):
    from meterlens.operators import cleaning

    rows = [("A", "2024-01-01 00:00:00", "gaz", "7", "m3"), ("A", "2024-01-01T00:00:00", "gaz", "5,0", "m3"),
            ("A", "2024-01-01 00:00:00", "gaz", "5.0", "m3"), (None, "2024-01-01 00:00:00", None, "3", None),
            (None, "2024-01-01 00:00:00", None, "2", None), ("B", "2024-01-01 00:00:00", "gaz", "1", "m3")]
    raw = spark.createDataFrame(rows, "batiment_id string, timestamp string, type_energie string, consommation string, unite string")
    for parts in (None, 3):
        values = cleaning.clean_reading_values(raw, parts=parts).collect()
        assert {(r["batiment_id"], r["consommation_clean"]) for r in values} == {("A", 5.0), (None, 2.0), ("B", 1.0)} and len(values) == 3
    texts = cleaning.clean_reading_rows(raw).collect()
    assert {(r["batiment_id"], r["timestamp"], r["consommation"]) for r in texts} == {
        ("A", "2024-01-01 00:00:00", "5.0"), (None, "2024-01-01 00:00:00", "2"), ("B", "2024-01-01 00:00:00", "1")}
