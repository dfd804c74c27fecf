"""Parsing, validation and deduplication of raw readings and weather.

Cleaning is a chain of projections and filters that Spark fuses into one
code-generated stage, followed by a single shuffle on the reading key for
deduplication.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from meterlens import schemas
from meterlens.functions.parsing import (
    READING_TIMESTAMP_FORMATS,
    parse_number,
    parse_timestamp,
)

# Validity range of a reading value: zero is kept, the upper bound is not.
VALUE_MIN = 0.0
VALUE_MAX = 10000.0

# Funnel steps of reading cleaning, in the order rules are applied.
STEP_BAD_TIMESTAMP = "horodatage_invalide"
STEP_NOT_NUMERIC = "valeur_non_numerique"
STEP_NEGATIVE = "valeur_negative"
STEP_OUTLIER = "valeur_aberrante"
STEP_DUPLICATE = "doublon"


def normalize_timestamps(df: DataFrame, col="timestamp", formats=READING_TIMESTAMP_FORMATS, out="timestamp_parsed") -> DataFrame:
    """Add ``out``: the first format in ``formats`` that parses the whole text."""
    return df.withColumn(out, parse_timestamp(col, formats))


def normalize_numbers(df: DataFrame, col="consommation", out="consommation_clean", strip_quotes=False) -> DataFrame:
    """Add ``out``: the number with a decimal comma turned into a point, or
    NULL for junk."""
    return df.withColumn(out, parse_number(col, strip_quotes))


def drop_unparsed(df: DataFrame, cols) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=list(cols))


def filter_range(df: DataFrame, col="consommation_clean", lo=VALUE_MIN, hi=VALUE_MAX) -> DataFrame:
    """Keep ``lo <= col < hi``."""
    c = F.col(col)
    return df.where((c >= lo) & (c < hi))


def dedup_by_key(df: DataFrame, keys, order_by, nulls_last=False) -> DataFrame:
    """Keep one row per ``keys``: the one with the smallest ``order_by`` tuple
    (texts compare by code point).

    Rows are shuffled on the full key and ranked within it; a key holds only
    the few copies of one reading, so no group grows with the data.  With
    ``nulls_last`` a NULL order value sorts after every value.
    """
    order = [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def mask_out_of_range(df: DataFrame, col, lo, hi) -> DataFrame:
    """Values outside the closed range [lo, hi] become NULL; the row stays."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.between(lo, hi), c))


def clip_values(df: DataFrame, col, lo=None, hi=None) -> DataFrame:
    """Clamp into [lo, hi]; NULL stays NULL (unlike ``least``/``greatest``)."""
    c = F.col(col)
    expr = None
    if lo is not None:
        expr = F.when(c < lo, F.lit(float(lo)))
    if hi is not None:
        expr = F.when(c > hi, F.lit(float(hi))) if expr is None else expr.when(c > hi, F.lit(float(hi)))
    return df if expr is None else df.withColumn(col, expr.otherwise(c))


def reading_calendar(df: DataFrame, ts="timestamp_parsed") -> DataFrame:
    """Add ``date, hour, year, month`` of the reading time; a ``date`` that is
    there stays, and with it how the rows are distributed."""
    t = F.col(ts)
    date = {} if "date" in df.columns else {"date": F.to_date(t)}
    return df.withColumns({**date, "hour": F.hour(t), "year": F.year(t), "month": F.month(t)})


def weather_calendar(df: DataFrame, ts="timestamp") -> DataFrame:
    """Add ``day, month, season, weekday``; season is the calendar quarter and
    Monday is weekday 0."""
    t = F.col(ts)
    return df.withColumns(
        {"day": F.dayofmonth(t), "month": F.month(t), "season": F.quarter(t), "weekday": F.weekday(t)}
    )


def filter_energy(df: DataFrame, energy: str) -> DataFrame:
    """Keep one energy type; gas stands for heating."""
    return df.where(F.col("type_energie") == energy)


def select_features(df: DataFrame, cols=None) -> DataFrame:
    """Project named columns, or every numeric column."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.select(*cols)


def parse_readings(raw: DataFrame, formats=READING_TIMESTAMP_FORMATS) -> DataFrame:
    """Raw readings with ``timestamp_parsed`` and ``consommation_clean`` added;
    no row is removed."""
    return normalize_numbers(normalize_timestamps(raw, formats=formats))


def failure_step(ts="timestamp_parsed", value="consommation_clean", lo=VALUE_MIN, hi=VALUE_MAX):
    """The first cleaning rule a parsed reading fails, or NULL when valid."""
    v = F.col(value)
    return (
        F.when(F.col(ts).isNull(), F.lit(STEP_BAD_TIMESTAMP))
        .when(v.isNull(), F.lit(STEP_NOT_NUMERIC))
        .when(v < lo, F.lit(STEP_NEGATIVE))
        .when(v >= hi, F.lit(STEP_OUTLIER))
    )


def valid_readings(raw: DataFrame, formats=READING_TIMESTAMP_FORMATS) -> DataFrame:
    """Parsed readings that pass every rule, duplicates included.

    The parsed values come from a generator of one row, so each text is parsed
    once; filters on a projection would parse it again for every rule.
    """
    parsed = F.struct(parse_timestamp("timestamp", formats).alias("timestamp_parsed"), parse_number("consommation").alias("consommation_clean"))
    once = raw.select("*", F.inline(F.array(parsed)))
    return filter_range(drop_unparsed(once, ["timestamp_parsed", "consommation_clean"]))


READING_TEXTS = ("timestamp", "consommation", "unite")


def dedup_readings(valid: DataFrame, place=("batiment_id", "type_energie", "date"), texts: bool = True, parts: int | None = None) -> DataFrame:
    """One reading per building, time and energy, compared exactly: the lowest
    value, then the lowest timestamp text, value text and unit.

    Rows are shuffled by ``place``, columns that follow from the reading's
    key: what is grouped or joined by them next needs no further shuffle.
    ``parts`` is the number of tasks that share them, by default the session's.
    Without ``texts`` only the value is kept, which is the lowest one, and no
    row is sorted.
    """
    keys = list(dict.fromkeys([*place, "timestamp_parsed", *schemas.READING_KEY]))
    dated = valid.withColumn("date", F.to_date("timestamp_parsed")) if "date" in place else valid
    rows = dated.select(*keys, "consommation_clean", *(READING_TEXTS if texts else ()))
    rows = rows.repartition(parts, *place) if parts else rows.repartition(*place)
    if not texts:
        return rows.groupBy(*keys).agg(F.min("consommation_clean").alias("consommation_clean"))
    # Sorted by a number that few keys share, rows seldom have their texts compared.
    hashed = rows.withColumn("_key", F.xxhash64(*schemas.READING_KEY))
    return dedup_by_key(hashed, ["_key", *keys], ["consommation_clean", *READING_TEXTS]).drop("_key")


def judge_readings(raw: DataFrame, formats=READING_TIMESTAMP_FORMATS) -> DataFrame:
    """Every raw reading, unchanged, with ``motif``: the first rule that
    removes it, or NULL when it is kept.

    Of the valid copies of one reading, the one that ``dedup_readings``
    chooses is kept; among equal copies it is the first to have arrived.  So
    kept and removed rows together are the input, row for row.
    """
    parsed = parse_readings(raw, formats).withColumn("motif", failure_step())
    # Many invalid rows share an empty time; their place in the input spreads them over the tasks.
    parsed = parsed.withColumn("_apart", F.when(F.col("motif").isNotNull(), F.monotonically_increasing_id()))
    copies = Window.partitionBy(*schemas.READING_KEY, "_apart").orderBy("consommation_clean", "timestamp", "consommation", "unite", "recu_a")
    again = parsed.withColumn("_copy", F.row_number().over(copies))
    motif = F.when(F.col("motif").isNull() & (F.col("_copy") > 1), STEP_DUPLICATE).otherwise(F.col("motif"))
    return again.select(*raw.columns, motif.alias("motif"))


def rejected_readings(raw: DataFrame, formats=READING_TIMESTAMP_FORMATS) -> DataFrame:
    """The raw readings that cleaning removes, each with its reason."""
    return judge_readings(raw, formats).where(F.col("motif").isNotNull())


def clean_reading_rows(raw: DataFrame, formats=READING_TIMESTAMP_FORMATS) -> DataFrame:
    """Deduplicated valid readings with calendar parts, without the commune."""
    rows = reading_calendar(dedup_readings(valid_readings(raw, formats)))
    return rows.select(*(c for c in schemas.CLEAN_READING_COLUMNS if c != "commune"))


def clean_reading_values(raw: DataFrame, formats=READING_TIMESTAMP_FORMATS, parts: int | None = None) -> DataFrame:
    """``clean_reading_rows`` without the texts that were received, for
    analyses that only read times and values."""
    return reading_calendar(dedup_readings(valid_readings(raw, formats), texts=False, parts=parts))


def clean_readings(raw: DataFrame, buildings: DataFrame, formats=READING_TIMESTAMP_FORMATS) -> DataFrame:
    """Typed, validated, deduplicated readings with calendar parts and the
    building's commune (NULL for an unknown building)."""
    from meterlens.operators.enrich import attach_commune

    return attach_commune(clean_reading_rows(raw, formats), buildings).select(*schemas.CLEAN_READING_COLUMNS)
