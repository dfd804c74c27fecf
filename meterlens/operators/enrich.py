"""Joins of readings with buildings, weather and tariffs, and the indicators
derived from them.

Join strategy is left to Spark: the building register and the group
statistics are small and are broadcast when their measured size allows it,
otherwise the join shuffles on its key and adaptive execution splits skewed
partitions.  Group statistics are aggregated first and joined back, instead of
a window over all rows of a group, so a building with a third of all readings
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens import schemas, session
from meterlens.functions.numeric import pct_gap, ratio
from meterlens.operators import cleaning

ENRICHED_COLUMNS = (
    *schemas.CLEAN_READING_COLUMNS,
    *schemas.WEATHER_MEASURES,
    "day",
    "season",
    "weekday",
    *schemas.BUILDING_ATTRIBUTES,
    "date_debut",
    "date_fin",
    "tarif_unitaire",
    "consommation_par_occupant",
    "consommation_par_m2",
    "cout_instantane",
    "IPE",
    "moyenne_type",
    "ecart_moyenne_categorie_pct",
)


def attach_commune(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Left join on ``batiment_id``; an unknown building gets a NULL commune."""
    return readings.join(buildings.select("batiment_id", "commune"), "batiment_id", "left")


def join_buildings(df: DataFrame, buildings: DataFrame, attributes=schemas.BUILDING_ATTRIBUTES) -> DataFrame:
    """Left join on ``batiment_id`` adding building attributes; keeps the row
    count because ``batiment_id`` is unique in the register."""
    return df.join(buildings.select("batiment_id", *attributes), "batiment_id", "left")


def join_weather(readings: DataFrame, weather: DataFrame, how: str = "inner", on: str = "hour") -> DataFrame:
    """Join each reading to the clean weather of its commune and hour.

    ``weather`` is clean weather: unique per (commune, timestamp) on whole
    hours.  Its calendar ``month`` and ``timestamp`` are not carried over.

    ``on="text"`` instead compares the reading's raw timestamp text with the
    weather time written as ``yyyy-MM-dd HH:mm:ss`` (and the month), which
    only matches readings sent in that one spelling.
    """
    if on == "text":
        w = weather.select(
            "commune",
            F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
            F.col("month").alias("_weather_month"),
            *schemas.WEATHER_MEASURES,
            "day",
            "season",
            "weekday",
        )
        joined = readings.join(
            w, (readings["commune"] == w["commune"]) & (readings["timestamp"] == w["timestamp"])
            & (readings["month"] == w["_weather_month"]), how
        )
        return joined.drop(w["commune"], w["timestamp"], "_weather_month")
    if on != "hour":
        raise ValueError("on must be 'hour' or 'text'")
    w = weather.select(
        "commune",
        F.col("timestamp").alias("_weather_hour"),
        *schemas.WEATHER_MEASURES,
        "day",
        "season",
        "weekday",
    )
    r = readings
    if "_weather_hour" not in r.columns:
        r = r.withColumn("_weather_hour", F.date_trunc("hour", F.col("timestamp_parsed")))
    return r.join(w, ["commune", "_weather_hour"], how).drop("_weather_hour")


def tariff_days(tariffs: DataFrame) -> DataFrame:
    """One row per energy and day of validity, with the period's bounds and
    price.

    Expanding date ranges to days turns the interval join into an equi-join
    on (type_energie, date), which distributes by day instead of piling each
    energy into one partition.  Its size is bounded by energies times days of
    the covered span.  A day that two periods of one energy share makes the
    job fail.
    """
    days = tariffs.select(
        "type_energie",
        F.explode(F.sequence("date_debut", "date_fin", F.expr("interval 1 day"))).alias("date"),
        "date_debut",
        "date_fin",
        "tarif_unitaire",
    ).where(F.col("date_fin") >= F.col("date_debut"))
    checked = days.groupBy("type_energie", "date").agg(
        F.count("*").alias("_n"),
        F.first("date_debut").alias("date_debut"),
        F.first("date_fin").alias("date_fin"),
        F.first("tarif_unitaire").alias("tarif_unitaire"),
    )

    def single(c):
        # A day covered by two periods fails whichever tariff column is read.
        message = F.concat(F.lit("overlapping tariff periods for "), F.col("type_energie"))
        return F.when(F.col("_n") == 1, F.col(c)).otherwise(F.raise_error(message)).alias(c)

    return checked.select("type_energie", "date", single("date_debut"), single("date_fin"), single("tarif_unitaire"))


def join_tariffs(df: DataFrame, tariffs: DataFrame, validity: bool = True) -> DataFrame:
    """Attach the tariff of the reading's energy whose inclusive date range
    contains the reading's date; NULL when no period covers it.

    ``validity=False`` joins on the energy alone, repeating a reading once per
    period of its energy.
    """
    if not validity:
        t = tariffs.select("type_energie", "date_debut", "date_fin", "tarif_unitaire")
        return df.join(t, "type_energie", "left")
    return df.join(tariff_days(tariffs), ["type_energie", "date"], "left")


def per_occupant(df: DataFrame) -> DataFrame:
    return df.withColumn("consommation_par_occupant", ratio("consommation_clean", "nb_occupants_moyen"))


def per_area(df: DataFrame) -> DataFrame:
    return df.withColumn("consommation_par_m2", ratio("consommation_clean", "surface_m2"))


def reading_cost(df: DataFrame) -> DataFrame:
    return df.withColumn("cout_instantane", F.col("consommation_clean") * F.col("tarif_unitaire"))


def performance_index(df: DataFrame, by=("batiment_id", "year", "type_energie")) -> DataFrame:
    """``IPE``: the group's total consumption divided by the building's
    surface, on every row of the group."""
    by = list(by)
    totals = df.groupBy(*by).agg(F.sum("consommation_clean").alias("_ipe_total"))
    return df.join(totals, by, "left").withColumn("IPE", ratio("_ipe_total", "surface_m2")).drop("_ipe_total")


def category_deviation(df: DataFrame, by=("type", "type_energie")) -> DataFrame:
    """``moyenne_type``: row-weighted mean of ``consommation_par_m2`` per
    category; ``ecart_moyenne_categorie_pct``: the row's gap to it in %."""
    by = list(by)
    means = df.groupBy(*by).agg(F.avg("consommation_par_m2").alias("moyenne_type"))
    joined = df.join(means, [df[c].eqNullSafe(means[c]) for c in by], "left").drop(*[means[c] for c in by])
    return joined.withColumn("ecart_moyenne_categorie_pct", pct_gap("consommation_par_m2", "moyenne_type"))


def group_indicators(df: DataFrame) -> DataFrame:
    """Per building, year and energy: ``IPE`` and the building type's
    ``moyenne_type``, from one aggregation of the rows.

    The type mean of ``consommation_par_m2`` is a row-weighted mean, so it
    is rebuilt from per-building sums and counts: the readings are reduced
    once, and the type level only sees one row per building, year and energy.
    """
    keys = ["batiment_id", "year", "type_energie"]
    # Type and surface depend on the building alone: grouping by them keeps
    # the aggregation buffers fixed-width (a hash aggregate).
    per_building = (
        df.groupBy(*keys, F.col("type").alias("_type"), F.col("surface_m2").alias("_surface"))
        .agg(
            F.sum("consommation_clean").alias("_total"),
            F.sum("consommation_par_m2").alias("_sum_m2"),
            F.count("consommation_par_m2").alias("_n_m2"),
        )
    )
    per_type = per_building.groupBy("_type", "type_energie").agg(
        (F.sum("_sum_m2") / F.sum("_n_m2")).alias("moyenne_type")
    )
    return per_building.join(F.broadcast(per_type), ["_type", "type_energie"], "left").select(
        *keys, ratio("_total", "_surface").alias("IPE"), "moyenne_type"
    )


ENRICHED_ROW_COLUMNS = ENRICHED_COLUMNS[: ENRICHED_COLUMNS.index("IPE")]


def enrich_rows(clean_rows: DataFrame, weather: DataFrame, buildings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Readings joined with their hour's weather, building attributes and the
    valid tariff, with the per-row cost and intensity columns.

    ``clean_rows`` are clean readings; their commune is taken from the
    register together with the other attributes, in one join.  Every column
    here depends on the reading alone, so analyses that need no group
    indicator read these rows in a single pass.
    """
    rows = clean_rows.drop("commune") if "commune" in clean_rows.columns else clean_rows
    with_buildings = join_buildings(rows, buildings, ("commune", *schemas.BUILDING_ATTRIBUTES))
    with_weather = join_weather(with_buildings, weather, "inner")
    with_tariff = join_tariffs(with_weather, tariffs)
    return reading_cost(per_area(per_occupant(with_tariff))).select(*ENRICHED_ROW_COLUMNS)


def enrich_raw(
    raw: DataFrame, weather: DataFrame, buildings: DataFrame, tariffs: DataFrame, texts: bool = False, parts: int | None = None
) -> DataFrame:
    """``enrich_rows`` of the clean readings in ``raw``, with one shuffle of the
    readings instead of one for cleaning and one for the weather.

    Copies of a reading share its commune and hour, so readings are shuffled
    by these, reduced to one per key there, and meet their weather in place.
    The texts that were received are only carried along with ``texts``;
    ``parts`` is the number of tasks that share the readings.
    """
    places = buildings.where(F.col("commune").isNotNull()).select("batiment_id", "commune").distinct()
    valid = cleaning.valid_readings(raw).join(places, "batiment_id")
    valid = valid.withColumn("_weather_hour", F.date_trunc("hour", "timestamp_parsed"))
    rows = cleaning.dedup_readings(valid, ("_weather_hour", "commune"), texts, parts)
    # An hour of a commune has one weather row, so its share of a task is small.
    with_weather = join_weather(rows, weather.hint("shuffle_hash"), "inner")
    register = buildings.select("batiment_id", "commune", *schemas.BUILDING_ATTRIBUTES)
    with_buildings = cleaning.reading_calendar(with_weather).join(register, ["batiment_id", "commune"], "left")
    priced = reading_cost(per_area(per_occupant(join_tariffs(with_buildings, tariffs))))
    return priced.select(*(c for c in ENRICHED_ROW_COLUMNS if texts or c not in cleaning.READING_TEXTS))


def add_group_indicators(rows: DataFrame, materialize: bool = False) -> DataFrame:
    """Add ``IPE``, ``moyenne_type`` and ``ecart_moyenne_categorie_pct``.

    Group indicators are aggregated once and joined back on the building
    key, where adaptive execution splits a building that holds a large share
    of all rows.  The rows feed both the output and the indicators; with
    ``materialize`` they are kept once under the session's checkpoint folder,
    so their upstream work runs once instead of once per branch, and so are
    the indicators: while they are few, the rows meet them without a shuffle
    (this makes the call run jobs).
    """
    if materialize:
        rows = session.materialize(rows)
    indicators = group_indicators(rows)
    if materialize:
        indicators = session.materialize(indicators)
    out = rows.join(indicators, ["batiment_id", "year", "type_energie"], "left").withColumn(
        "ecart_moyenne_categorie_pct", pct_gap("consommation_par_m2", "moyenne_type")
    )
    return out.select(*ENRICHED_COLUMNS)


def enrich_readings(
    clean_rows: DataFrame, weather: DataFrame, buildings: DataFrame, tariffs: DataFrame, materialize: bool = False
) -> DataFrame:
    """Enriched readings: ``enrich_rows`` plus the group indicators."""
    return add_group_indicators(enrich_rows(clean_rows, weather, buildings, tariffs), materialize)


def tariff_coverage(tariffs: DataFrame) -> DataFrame:
    """Validate a tariff table per energy: periods, covered span, uncovered
    days, overlapping pairs of periods and periods ending before they start.

    Overlapping pairs are counted with a sweep over period starts and ends
    (each start meets the periods still open), not by pairing periods.
    """
    valid = tariffs.where(F.col("date_fin") >= F.col("date_debut"))
    summary = tariffs.groupBy("type_energie").agg(
        F.count("*").alias("nb_periodes"),
        F.min("date_debut").alias("premier_jour"),
        F.max("date_fin").alias("dernier_jour"),
        F.count_if(F.col("date_fin") < F.col("date_debut")).alias("nb_invalides"),
    )
    covered = (
        valid.select("type_energie", F.explode(F.sequence("date_debut", "date_fin", F.expr("interval 1 day"))).alias("_d"))
        .groupBy("type_energie")
        .agg(F.count_distinct("_d").alias("_covered"))
    )
    events = valid.select(
        "type_energie", F.col("date_debut").alias("_at"), F.lit(1).alias("_step"), F.lit(1).alias("_kind")
    ).unionByName(
        valid.select("type_energie", F.date_add("date_fin", 1).alias("_at"), F.lit(-1).alias("_step"), F.lit(0).alias("_kind"))
    )
    w = Window.partitionBy("type_energie").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    open_before = events.withColumn("_open", F.coalesce(F.sum("_step").over(w), F.lit(0)))
    overlaps = open_before.where(F.col("_kind") == 1).groupBy("type_energie").agg(F.sum("_open").alias("_pairs"))
    span = F.datediff("dernier_jour", "premier_jour") + 1
    return (
        summary.join(covered, "type_energie", "left")
        .join(overlaps, "type_energie", "left")
        .select(
            "type_energie",
            "nb_periodes",
            "premier_jour",
            "dernier_jour",
            F.greatest(F.lit(0), span - F.coalesce(F.col("_covered"), F.lit(0))).cast("bigint").alias("nb_jours_non_couverts"),
            F.coalesce(F.col("_pairs"), F.lit(0)).cast("bigint").alias("nb_chevauchements"),
            "nb_invalides",
        )
    )


def weather_match_rate(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Share of clean readings per commune that find a weather row for their
    hour.  Readings are counted per commune and hour first, so the join sees
    one row per commune-hour."""
    per_hour = clean.groupBy("commune", F.date_trunc("hour", "timestamp_parsed").alias("_h")).agg(F.count("*").alias("_n"))
    hours = weather.select("commune", F.col("timestamp").alias("_h"), F.lit(True).alias("_m")).distinct()
    joined = per_hour.join(hours, ["commune", "_h"], "left")
    return joined.groupBy("commune").agg(
        F.sum("_n").alias("nb_lectures"),
        F.coalesce(F.sum(F.when(F.col("_m"), F.col("_n"))), F.lit(0)).alias("nb_avec_meteo"),
    ).withColumn("taux_pct", ratio("nb_avec_meteo", "nb_lectures") * 100.0)
