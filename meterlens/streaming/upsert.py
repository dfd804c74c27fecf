"""Keep the clean readings current by merging raw rows per arrival day.

Raw rows are grouped into batches by the UTC date they reached the platform
(``recu_a``), oldest first.  Each batch is merged by reading key with the
cleaning choice rule; the last applied batch is recorded after the merge, so
a stopped job resumes after it, and a batch applied twice leaves the table
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.streaming.store import ReadingStore, merge_run


def pending_days(raw: DataFrame, after=None, again: bool = False) -> list:
    """Arrival days not yet applied, oldest first; with ``again`` also the
    last applied one.  One value per calendar day, so the list stays small
    whatever the volume."""
    days = raw.select(F.to_date("recu_a").alias("_day")).distinct()
    if after is not None:
        last = F.lit(after).cast("date")
        days = days.where(F.col("_day") >= last if again else F.col("_day") > last)
    return sorted(r["_day"] for r in days.collect() if r["_day"] is not None)


def upsert_by_arrival_day(
    store: ReadingStore,
    raw: DataFrame,
    buildings: DataFrame,
    days_per_run: int | None = 1,
    max_runs: int | None = None,
    rollups: bool = False,
) -> list:
    """Apply pending arrival-day batches, oldest first, and return the days
    applied.

    Each run merges up to ``days_per_run`` consecutive days (``None``: all
    pending days) under one log label naming its first and last day.
    Because the merge rule is associative, commutative and idempotent, a
    catch-up run over several days leaves the same table as applying them
    one at a time, and a run replayed after a stop (same label, same rows, or
    a wider run whose candidates repeat the earlier ones) changes nothing.
    Progress is recorded after each run.

    The last recorded day may not have been over when it was applied, so each
    call first merges that day again; it is not among the days returned.
    """
    applied, seen = [], store.last_batch()
    runs = 0
    while max_runs is None or runs < max_runs:
        days = pending_days(raw, store.last_batch(), again=runs == 0)
        if not days:
            break
        chosen = days if days_per_run is None else days[:days_per_run]
        first, last = chosen[0].isoformat(), chosen[-1].isoformat()
        day = F.to_date("recu_a")
        rows = raw.where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        rows = rows.withColumn("batch", F.lit(first if first == last else f"{first}_{last}"))
        merge_run(store, rows, buildings, rollups)
        store.record_batch(chosen[-1].isoformat())
        applied.extend(d for d in chosen if d.isoformat() != seen)
        runs += 1
    return applied


def apply_arrival_day(store: ReadingStore, raw: DataFrame, buildings: DataFrame, day, rollups: bool = False) -> None:
    """Apply (or re-apply) one arrival day's batch without moving progress
    backwards."""
    d = F.to_date("recu_a")
    rows = raw.where(d == F.lit(str(day)).cast("date")).withColumn("batch", F.lit(str(day)))
    merge_run(store, rows, buildings, rollups)
    last = store.last_batch()
    if last is None or str(day) > last:
        store.record_batch(str(day))
