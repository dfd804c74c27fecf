"""Table sources and sinks.

Raw feeds are read with declared schemas: no inference pass, and dirty text
stays text until the cleaning step parses it.  Parquet is the default format;
CSV is supported for feeds delivered as files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens import schemas

# Null tokens that weather stations write in place of a missing measure.
STATION_NULL_TOKENS = ("NA", "null")


# Stands for a missing value while a CSV file is read, so that an empty field
# is NULL and a quoted empty text stays one.  No delivered text holds it.
_MISSING = "\0missing\0"


def csv_options(sep: str = ",") -> dict:
    """How delivered CSV files are written: texts with separators, quotes or
    line breaks stand in quotes, inner quotes are doubled, and white space counts."""
    return {
        "header": True,
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def _csv_reader(spark: SparkSession, sep: str = ",", line_end: str | None = None):
    reader = spark.read.options(**csv_options(sep), multiLine=True, nullValue=_MISSING, emptyValue="")
    return reader.option("lineSep", line_end) if line_end else reader


def csv_scan(spark: SparkSession, path: str, schema=None, sep: str = ",", line_end: str | None = None) -> DataFrame:
    """Headered, quoted CSV.  With a schema, no inference pass is made.

    Quoted texts may hold line breaks, so a file is read by one task; large
    feeds should come as many files.  Each file's line end is detected; where
    it is two characters long, name it as ``line_end``, or line breaks inside
    texts are shortened to one.
    """
    reader = _csv_reader(spark, sep, line_end)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_intake(spark: SparkSession, path: str, schema=schemas.RAW_READINGS, malformed: str = "enregistrement", line_end: str | None = None) -> DataFrame:
    """Delivered CSV records, each either whole or set aside.

    A record that fits ``schema`` gives its values unchanged.  One with too
    many or too few fields, or with a field that its type cannot hold, gives
    NULLs and its text in ``malformed``, which is NULL otherwise.  Header lines
    are not records.  ``line_end`` is that of ``csv_scan``.
    """
    read = type(schema)([*schema.fields, schemas.StructField(malformed, schemas.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": malformed, "columnPruning": False, "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
    records = _csv_reader(spark, line_end=line_end).options(**options).schema(read).csv(path)
    whole = F.col(malformed).isNull()
    return records.select(*(F.when(whole, F.col(f.name)).alias(f.name) for f in schema.fields), malformed)


def parquet_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Parquet file or Hive-partitioned folder; partition columns are
    recovered from directory names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_sink(df: DataFrame, path: str, by=("date", "type_energie")) -> None:
    """Replace a Parquet dataset, partitioned by ``by``.

    Rows are first clustered by the partition columns so each directory gets
    few files; adaptive execution splits a directory that is too large for one
    task over several.
    """
    by = list(by or ())
    if by:
        df = df.hint("rebalance", *(F.col(c) for c in by))
    writer = df.write.mode("overwrite")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace a headered CSV export (a folder of part files)."""
    df.write.mode("overwrite").options(**csv_options(), timestampFormat="yyyy-MM-dd HH:mm:ss").csv(path)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    if path.endswith(".csv") or os.path.splitext(path)[1].lower() == ".csv":
        text_schema = type(schema)([type(f)(f.name, schemas.StringType()) for f in schema.fields])
        df = csv_scan(spark, path, text_schema)
        return df.select(
            *[
                F.col(f.name)
                if isinstance(f.dataType, schemas.StringType)
                else F.col(f.name).try_cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
    return parquet_scan(spark, path, schema)


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw meter readings: five text columns and the arrival time ``recu_a``."""
    return _read(spark, path, schemas.RAW_READINGS)


def read_buildings(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.BUILDINGS)


def read_raw_weather(spark: SparkSession, path: str) -> DataFrame:
    """Raw station weather, every measure as text."""
    return _read(spark, path, schemas.RAW_WEATHER)


def read_tariffs(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.TARIFFS)


# A task reads up to 128 MB of stored readings, some eight million rows.
PARTS_PER_SCAN = 16


@dataclass
class Tables:
    """The four tables of one data set, stored as ``<base>/<name>.parquet``.

    Each table is read lazily, once per ``Tables`` object.
    """

    spark: SparkSession
    base: str

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.parquet")

    @cached_property
    def readings(self) -> DataFrame:
        return read_raw_readings(self.spark, self.path("consommations_raw"))

    @cached_property
    def reading_parts(self) -> int | None:
        """Number of tasks that should share the readings once they are shuffled.

        Readings are stored in few bytes and grow in memory, so each task that
        reads them feeds several; what one task holds then stays the same as the
        table grows.  None for a table that a single task reads.
        """
        scans = self.readings.rdd.getNumPartitions()
        return PARTS_PER_SCAN * scans if scans > 1 else None

    @cached_property
    def buildings(self) -> DataFrame:
        return read_buildings(self.spark, self.path("batiments"))

    @cached_property
    def weather(self) -> DataFrame:
        return read_raw_weather(self.spark, self.path("meteo_raw"))

    @cached_property
    def tariffs(self) -> DataFrame:
        return read_tariffs(self.spark, self.path("tarifs_energie"))
