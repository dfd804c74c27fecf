"""Durable state of incrementally maintained readings.

Layout under one root folder (on the shared file system the cluster names in
``spark.checkpoint.dir``):

* ``log/``     candidate rows, one partition per batch and reading date: the
  valid rows of the batch reduced to one per reading key.  Rewriting a
  batch's partitions gives the same files, so a replayed batch changes
  nothing.
* ``clean/``   the published clean readings, partitioned by date and energy.
* ``daily/``   per building, energy and date: exact decimal total, count,
  min and max.
* ``progress/`` the last applied batch.

A batch is merged by writing its log partitions, then recomputing only the
published partitions whose dates it touched, from the log.  The choice rule
(lowest value, then lowest texts) is associative, commutative and
idempotent, so the published table never depends on batch sizes, order or
replays.  A failure while publishing leaves the log intact, and the replayed
batch republishes the same dates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from meterlens import schemas
from meterlens.functions.numeric import exact, round2
from meterlens.operators import cleaning
from meterlens.operators.enrich import attach_commune

CANDIDATE_COLUMNS = (
    "batiment_id",
    "timestamp",
    "type_energie",
    "consommation",
    "unite",
    "timestamp_parsed",
    "consommation_clean",
)


class ReadingStore:
    """Paths of one maintained set of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    # --- progress ------------------------------------------------------------

    def last_batch(self):
        """The last applied batch label, or None."""
        try:
            rows = self.spark.read.schema("last_batch string").json(self.path("progress")).collect()
        except AnalysisException:
            return None
        return rows[0]["last_batch"] if rows else None

    def record_batch(self, label) -> None:
        self.spark.createDataFrame([(str(label),)], "last_batch string").coalesce(1).write.mode(
            "overwrite"
        ).json(self.path("progress"))

    # --- tables ----------------------------------------------------------------

    def clean(self) -> DataFrame:
        """The published clean readings, in the clean table's column order."""
        df = self.spark.read.schema(CLEAN_SCHEMA).parquet(self.path("clean"))
        return df.select(*schemas.CLEAN_READING_COLUMNS)

    def daily(self) -> DataFrame:
        return self.spark.read.parquet(self.path("daily"))


LOG_SCHEMA = (
    "batiment_id string, timestamp string, type_energie string, consommation string, unite string, "
    "timestamp_parsed timestamp, consommation_clean double, batch string, date date"
)
CLEAN_SCHEMA = (
    "batiment_id string, timestamp string, consommation string, unite string, timestamp_parsed timestamp, "
    "consommation_clean double, hour int, year int, month int, commune string, date date, type_energie string"
)


def batch_candidates(raw_rows: DataFrame) -> DataFrame:
    """Valid rows reduced to one per batch and reading key by the choice
    rule.  ``raw_rows`` carries a ``batch`` label column."""
    valid = cleaning.valid_readings(raw_rows).withColumn("date", F.to_date("timestamp_parsed"))
    return _one_per_reading(valid.select(*CANDIDATE_COLUMNS, "batch", "date"), ["date"], ["batch"])


def _one_per_reading(rows: DataFrame, place, also=()) -> DataFrame:
    """One row per reading key, and per ``also``, by the choice rule.  Rows are
    shuffled by ``place``, columns that follow from the key, so that they can be
    written to their partitions from there."""
    hashed = rows.repartition(*place).withColumn("_key", F.xxhash64(*schemas.READING_KEY))
    keys = list(dict.fromkeys([*place, *also, "_key", *schemas.READING_KEY]))
    return cleaning.dedup_by_key(hashed, keys, ["consommation_clean", *cleaning.READING_TEXTS]).drop("_key")


def _overwrite_partitions(df: DataFrame, path: str, by, place=None) -> None:
    """Replace only the partitions present in ``df``.  Rows that lie together by
    ``place`` (by default ``by``) are not moved."""
    (
        df.repartition(*(place or by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def merge_run(store: ReadingStore, raw_rows: DataFrame, buildings: DataFrame, rollups: bool = False) -> None:
    """Merge raw rows labelled with their ``batch`` into the store.

    The batches' candidates are written to their log partitions; then every
    published partition of a reading date the batches touched is recomputed
    from the whole log.  Replaying a batch rewrites the same log files and
    republishes the same dates.  With ``rollups`` the daily table of those
    dates is refreshed too.
    """
    spark = store.spark
    labels = raw_rows.select("batch").distinct()
    cands = batch_candidates(raw_rows)
    _overwrite_partitions(cands.select(*CANDIDATE_COLUMNS, "batch", "date"), store.path("log"), ["batch", "date"], ["date"])
    log = spark.read.schema(LOG_SCHEMA).parquet(store.path("log"))
    # Touched reading dates: at most one per calendar day, a small list.
    touched = [
        r["date"] for r in log.join(F.broadcast(labels), "batch", "left_semi").select("date").distinct().collect()
    ]
    if not touched:
        return
    days = log.where(F.col("date").isin(touched)).select(*CANDIDATE_COLUMNS, "date")
    winners = cleaning.reading_calendar(_one_per_reading(days, ["date", "type_energie"]))
    published = attach_commune(winners, buildings).select(*schemas.CLEAN_READING_COLUMNS)
    _overwrite_partitions(published, store.path("clean"), ["date", "type_energie"])
    if rollups:
        fresh = spark.read.schema(CLEAN_SCHEMA).parquet(store.path("clean")).where(F.col("date").isin(touched))
        v = F.col("consommation_clean")
        daily = fresh.groupBy("batiment_id", "type_energie", "date").agg(
            F.sum(exact(v)).alias("total_exact"),
            F.count("*").alias("nb_lectures"),
            F.min(v).alias("consommation_min"),
            F.max(v).alias("consommation_max"),
            F.max("commune").alias("commune"),
        )
        _overwrite_partitions(daily, store.path("daily"), ["date"])


def daily_rollup_from_store(store: ReadingStore) -> DataFrame:
    """The daily rollup, as ``daily_rollup`` returns it, from the daily state."""
    d = store.daily()
    total = F.col("total_exact")
    return d.select(
        "batiment_id",
        "type_energie",
        "date",
        total.cast("double").alias("consommation_totale"),
        (total / F.col("nb_lectures")).cast("double").alias("consommation_moyenne"),
        "consommation_min",
        "consommation_max",
        "nb_lectures",
    )


def commune_monthly_from_store(store: ReadingStore) -> DataFrame:
    """Commune-month-energy totals from the daily state: exact sums and
    counts add up, and each building has one daily row per day it reported."""
    d = store.daily()
    total, n = F.sum("total_exact"), F.sum("nb_lectures")
    return (
        d.withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy("commune", "type_energie", "year", "month")
        .agg(
            round2(total).alias("consommation_totale"),
            round2(total / n.cast("decimal(20,0)")).alias("consommation_moyenne"),
            F.count_distinct("batiment_id").alias("nb_batiments_actifs"),
        )
    )
