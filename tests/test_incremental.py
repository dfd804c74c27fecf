"""The arrival-day upsert and the streaming merge give the batch result,
whatever the batch sizes, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from meterlens import schemas
from meterlens.operators import cleaning
from meterlens.streaming import readings_stream
from meterlens.streaming.store import ReadingStore, commune_monthly_from_store, daily_rollup_from_store
from meterlens.streaming.upsert import apply_arrival_day, upsert_by_arrival_day
from meterlens.operators import kpis
from tests import fixtures

D = dt.datetime


def _raw(spark):
    # Made-up readings arriving over four days; late resends compete with
    # earlier rows of the same key, and some rows are invalid.
    rows = [
        ("BAT0001", "2023-03-04 08:00:00", "gaz", "100.00", "kWh", D(2023, 3, 4, 9)),
        ("BAT0001", "2023-03-04 09:00:00", "gaz", "90.00", "kWh", D(2023, 3, 4, 10)),
        ("BAT0002", "2023-03-04 08:00:00", "electricite", "50,00", "kWh", D(2023, 3, 4, 9)),
        ("BAT0001", "04/03/2023 08:00", "gaz", "80.00", "kWh", D(2023, 3, 5, 9)),
        ("BAT0001", "2023-03-04 09:00:00", "gaz", "95.00", "kWh", D(2023, 3, 5, 11)),
        ("BAT0002", "2023-03-05 08:00:00", "electricite", "erreur", "kWh", D(2023, 3, 5, 9)),
        ("BAT0003", "2023-03-05 08:00:00", "eau", "1.5", "m3", D(2023, 3, 5, 9)),
        ("BAT0003", "2023-03-01 08:00:00", "eau", "2.5", "m3", D(2023, 3, 7, 9)),
        ("BAT0001", "2023-03-04T08:00:00", "gaz", "80.00", "kWh", D(2023, 3, 7, 12)),
        ("BAT9999", "2023-03-05 10:00:00", "gaz", "12.00", "kWh", D(2023, 3, 7, 12)),
        ("BAT0002", "2023-03-04 08:00:00", "electricite", "50.00", "kWh", D(2023, 3, 8, 1)),
        ("BAT0003", "2023-03-05 08:00:00", "eau", "10000", "m3", D(2023, 3, 8, 2)),
    ]
    return spark.createDataFrame(rows, schemas.RAW_READINGS)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def store(spark):
    return ReadingStore(spark, tempfile.mkdtemp(prefix="meterlens-store-"))


def test_upsert_day_by_day_equals_batch(spark, store):
    raw, buildings = _raw(spark), fixtures.frames(spark)[1]
    applied = upsert_by_arrival_day(store, raw, buildings, days_per_run=1)
    assert [d.isoformat() for d in applied] == ["2023-03-04", "2023-03-05", "2023-03-07", "2023-03-08"]
    assert _same(store.clean(), cleaning.clean_readings(raw, buildings))
    assert store.last_batch() == "2023-03-08"


def test_upsert_resumes_and_replays(spark, store):
    raw, buildings = _raw(spark), fixtures.frames(spark)[1]
    upsert_by_arrival_day(store, raw, buildings, days_per_run=1, max_runs=2)
    assert store.last_batch() == "2023-03-05"
    # Re-applying an old day leaves the table as it was.
    before = store.clean().collect()
    apply_arrival_day(store, raw, buildings, "2023-03-04")
    assert sorted(map(tuple, before)) == sorted(map(tuple, store.clean().collect()))
    assert store.last_batch() == "2023-03-05"
    rest = upsert_by_arrival_day(store, raw, buildings, days_per_run=None)
    assert [d.isoformat() for d in rest] == ["2023-03-07", "2023-03-08"]
    assert _same(store.clean(), cleaning.clean_readings(raw, buildings))
    assert upsert_by_arrival_day(store, raw, buildings) == []


def test_stream_with_restart_equals_batch(spark, store):
    raw, buildings = _raw(spark), fixtures.frames(spark)[1]
    landing = os.path.join(store.root, "landing")
    days = sorted({r["recu_a"].date() for r in raw.collect()})
    from pyspark.sql import functions as F

    for i, day in enumerate(days):
        raw.where(F.to_date("recu_a") == F.lit(day)).coalesce(1).write.parquet(os.path.join(landing, f"arrival={i}"))
        if i == 1:
            readings_stream.drain(store, readings_stream.raw_reading_stream(spark, landing, 1), buildings, rollups=True)
    readings_stream.drain(store, readings_stream.raw_reading_stream(spark, landing, 1), buildings, rollups=True)
    clean = cleaning.clean_readings(raw, buildings)
    assert _same(store.clean(), clean)
    assert _same(daily_rollup_from_store(store).drop("consommation_moyenne"), kpis.daily_rollup(clean).drop("consommation_moyenne"))
    assert _same(commune_monthly_from_store(store), kpis.commune_monthly(clean))
