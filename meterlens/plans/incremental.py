"""Incrementally maintained tables as named queries.

State lives under the session's ``spark.checkpoint.dir``; every call starts
a new store there, applies the raw table and returns the maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens import session as sess
from meterlens.sources.tables import Tables
from meterlens.streaming.store import ReadingStore
from meterlens.streaming.upsert import upsert_by_arrival_day


def upsert_clean_readings(spark: SparkSession, base: str, days_per_run: int | None = None) -> DataFrame:
    """Merge every arrival-day batch of the raw table, oldest first, into a
    new clean table and return it.  With ``days_per_run=None`` all pending
    days are merged in one catch-up run."""
    sess.prepare(spark)
    t = Tables(spark, base)
    store = ReadingStore(spark, sess.fresh_state_path(spark, "upsert_clean_readings"))
    upsert_by_arrival_day(store, t.readings, t.buildings, days_per_run=days_per_run)
    return store.clean()
