"""Cleaning and reporting of raw station weather.

Parsing and range checks are projections; deduplication is one grouped
``min``; gap filling runs windows that share one shuffle on the commune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens import schemas
from meterlens.functions.parsing import WEATHER_TIMESTAMP_FORMATS, parse_number, parse_timestamp
from meterlens.operators import cleaning, timeseries
from meterlens.functions.reshape import sql_literal, stack_expr
from meterlens.operators.quality import column_profile, describe_columns, range_violations
from meterlens.sources.tables import STATION_NULL_TOKENS

# Plausible ranges of weather measures: temperature in degrees C, humidity in %.
TEMPERATURE_RANGE = (-40.0, 50.0)
HUMIDITY_RANGE = (0.0, 100.0)
RADIATION_MIN = 0.0

# Measures that gap filling repairs and that the reports follow.
FILLED_MEASURES = ("temperature_c", "humidite_pct", "precipitation_mm")

WEATHER_COLUMNS = ("commune", "timestamp", *schemas.WEATHER_MEASURES, "day", "month", "season", "weekday")


def parse_weather(raw: DataFrame, formats=WEATHER_TIMESTAMP_FORMATS) -> DataFrame:
    """Raw weather with ``_ts`` and each measure parsed into ``_<measure>``;
    raw texts are kept.  Station values are trimmed and unquoted first;
    'NA', 'null' and other junk become NULL."""
    return raw.withColumns(
        {"_ts": parse_timestamp("timestamp", formats), **{f"_{m}": parse_number(m, strip_quotes=True) for m in schemas.WEATHER_MEASURES}}
    )


def weather_before_fill(raw: DataFrame, formats=WEATHER_TIMESTAMP_FORMATS) -> DataFrame:
    """One row per commune and hour, parsed and range-checked, before gaps are
    filled.

    Rows whose time does not parse are dropped.  Among rows of one commune
    and time, the lowest by raw texts (time, then each measure, NULL last) is
    kept.  Temperatures outside [-40, 50] become NULL, humidity is clamped to
    [0, 100] and negative radiation becomes 0.
    """
    parsed = parse_weather(raw, formats).where(F.col("_ts").isNotNull())
    keyed = parsed.select(
        "commune",
        F.col("_ts").alias("_key_ts"),
        "timestamp",
        *schemas.WEATHER_MEASURES,
        *[f"_{m}" for m in schemas.WEATHER_MEASURES],
    )
    best = cleaning.dedup_by_key(keyed, ["commune", "_key_ts"], ["timestamp", *schemas.WEATHER_MEASURES], nulls_last=True)
    typed = best.select(
        "commune", F.col("_key_ts").alias("timestamp"), *[F.col(f"_{m}").alias(m) for m in schemas.WEATHER_MEASURES]
    )
    typed = cleaning.mask_out_of_range(typed, "temperature_c", *TEMPERATURE_RANGE)
    typed = cleaning.clip_values(typed, "humidite_pct", *HUMIDITY_RANGE)
    return cleaning.clip_values(typed, "rayonnement_solaire_wm2", lo=RADIATION_MIN)


def fill_weather(df: DataFrame, axis: str = "time") -> DataFrame:
    """Per commune in time order: interpolate temperature and humidity,
    carry precipitation forward."""
    return timeseries.fill_gaps(
        df,
        ["commune"],
        "timestamp",
        interpolate=["temperature_c", "humidite_pct"],
        carry=["precipitation_mm"],
        axis=axis,
    )


def clean_weather(raw: DataFrame, formats=WEATHER_TIMESTAMP_FORMATS, axis: str = "time") -> DataFrame:
    """Typed, range-checked, gap-filled weather: one row per commune and hour,
    with day, month, season (calendar quarter) and weekday (Monday 0)."""
    filled = fill_weather(weather_before_fill(raw, formats), axis)
    return cleaning.weather_calendar(filled, "timestamp").select(*WEATHER_COLUMNS)


def weather_fill_report(raw: DataFrame, formats=WEATHER_TIMESTAMP_FORMATS) -> DataFrame:
    """Per commune and filled measure: rows, values missing before filling,
    values filling restored and values still missing."""
    before = weather_before_fill(raw, formats)
    kept = before.select(
        "commune", "timestamp", *[F.col(m).isNull().alias(f"_was_{m}") for m in FILLED_MEASURES], *FILLED_MEASURES
    )
    filled = fill_weather(kept)
    aggs = [F.count("*").alias("_rows")]
    for i, m in enumerate(FILLED_MEASURES):
        aggs += [F.count_if(f"_was_{m}").alias(f"_m{i}"), F.count_if(F.col(m).isNull()).alias(f"_r{i}")]
    per_commune = filled.groupBy("commune").agg(*aggs)
    rows = [(sql_literal(m), f"_m{i}", f"_r{i}") for i, m in enumerate(FILLED_MEASURES)]
    long = per_commune.selectExpr("commune", "_rows", stack_expr(rows, ["variable", "nb_manquants", "nb_restants"]))
    return long.select(
        "commune",
        "variable",
        F.col("_rows").alias("nb_lignes"),
        "nb_manquants",
        (F.col("nb_manquants") - F.col("nb_restants")).alias("nb_remplis"),
        "nb_restants",
    )


def _missing_and_range(df: DataFrame, etape: str) -> DataFrame:
    aggs = [F.count("*").alias("_rows")]
    rows = []
    for i, m in enumerate(FILLED_MEASURES):
        c = F.col(m)
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
        rows.append((sql_literal(m), f"_n{i}", f"_lo{i}", f"_hi{i}"))
    one = df.agg(*aggs)
    long = one.selectExpr("_rows", stack_expr(rows, ["variable", "nb_manquants", "valeur_min", "valeur_max"]))
    return long.select(
        F.lit(etape).alias("etape"), "variable", F.col("_rows").alias("nb_lignes"), "nb_manquants", "valeur_min", "valeur_max"
    )


def weather_report(raw: DataFrame, clean: DataFrame, formats=WEATHER_TIMESTAMP_FORMATS) -> DataFrame:
    """Missing counts and ranges of the filled measures, raw ('brut', parsed
    only) against clean ('propre')."""
    parsed = parse_weather(raw, formats).select(*[F.col(f"_{m}").alias(m) for m in FILLED_MEASURES])
    return _missing_and_range(parsed, "brut").unionByName(_missing_and_range(clean, "propre"))


def weather_range_violations(raw: DataFrame, formats=WEATHER_TIMESTAMP_FORMATS) -> DataFrame:
    """Raw values strictly outside plausible ranges, before any cleaning."""
    parsed = parse_weather(raw, formats).select(*[F.col(f"_{m}").alias(m) for m in schemas.WEATHER_MEASURES])
    return range_violations(
        parsed,
        {
            "temperature_c": TEMPERATURE_RANGE,
            "humidite_pct": HUMIDITY_RANGE,
            "rayonnement_solaire_wm2": (RADIATION_MIN, None),
        },
    )


def describe_weather(clean: DataFrame) -> DataFrame:
    """Distribution of each clean weather measure."""
    return describe_columns(clean, schemas.WEATHER_MEASURES)


def weather_column_profile(raw: DataFrame) -> DataFrame:
    """Column profile of the raw feed, counting station null tokens as
    missing."""
    return column_profile(raw, null_tokens=STATION_NULL_TOKENS)


def weather_gap_report(clean: DataFrame) -> DataFrame:
    """Station outages per commune: hours without a weather row."""
    return timeseries.hour_gaps(clean, ["commune"], "timestamp")
