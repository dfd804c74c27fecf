"""Consumption and cost rollups, rankings and efficiency indicators.

Every rollup is a grouped aggregation, which Spark runs as a partial
aggregation before the shuffle and a final one after it.  Where a result
needs the building register, readings are aggregated first and the much
smaller result is joined.  Rankings use ``row_number`` over an aggregated
table, which Spark limits per partition before the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.numeric import exact, pct_gap, ratio, rounded, rounded_avg, rounded_sum
from meterlens.functions.stats import varies
from meterlens.operators.quantiles import exact_quantiles

V = "consommation_clean"

# Weekday column names of the hour-by-weekday matrix, Monday first.
WEEKDAY_NAMES = ("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche")


def _rounded_stats(suffix_count: str):
    return [
        rounded_avg(V).alias("consommation_mean"),
        rounded(F.min(V)).alias("consommation_min"),
        rounded(F.max(V)).alias("consommation_max"),
        F.count("*").alias(suffix_count),
    ]


def hourly_rollup(clean: DataFrame) -> DataFrame:
    """Per building, energy, date and clock hour: mean, min, max (rounded
    half-up to 2 decimals on exact decimals) and the reading count."""
    return clean.groupBy("batiment_id", "type_energie", "date", "hour", "year", "month").agg(
        *_rounded_stats("consommation_par_jour")
    )


def monthly_rollup(clean: DataFrame) -> DataFrame:
    """Per building, energy and calendar month: mean, min, max (rounded
    half-up on exact decimals) and the reading count."""
    return clean.groupBy("batiment_id", "type_energie", "year", "month").agg(*_rounded_stats("consommation_par_mois"))


def commune_monthly(clean: DataFrame, approx: bool = False) -> DataFrame:
    """Per commune, energy and month: exact total and mean (rounded half-up)
    and the number of distinct active buildings.

    Unknown buildings form a NULL-commune group.  ``approx`` counts buildings
    with HyperLogLog++ (1% relative standard error) instead of an exact
    distinct count, for very large fleets.
    """
    buildings = (
        F.approx_count_distinct("batiment_id", 0.01) if approx else F.count_distinct("batiment_id")
    ).alias("nb_batiments_actifs")
    return clean.groupBy("commune", "type_energie", "year", "month").agg(
        rounded_sum(V).alias("consommation_totale"),
        rounded_avg(V).alias("consommation_moyenne"),
        buildings,
    )


def daily_rollup(clean: DataFrame) -> DataFrame:
    """Per building, energy and date: total, mean, min, max and count.  A day
    with missing hours is still one row; nothing is filled."""
    return clean.groupBy("batiment_id", "type_energie", "date").agg(
        F.sum(V).alias("consommation_totale"),
        F.avg(V).alias("consommation_moyenne"),
        F.min(V).alias("consommation_min"),
        F.max(V).alias("consommation_max"),
        F.count("*").alias("nb_lectures"),
    )


def hourly_profile(clean: DataFrame) -> DataFrame:
    """Typical load curve: mean per building, energy and hour of day."""
    return clean.groupBy("batiment_id", "type_energie", "hour").agg(
        F.avg(V).alias("consommation_moyenne"), F.count("*").alias("nb_lectures")
    )


def energy_intensity(clean: DataFrame, buildings: DataFrame) -> DataFrame:
    """Yearly kWh per square metre per building; water (m3) is excluded."""
    totals = (
        clean.where(F.col("unite") == "kWh")
        .groupBy("batiment_id", "year")
        .agg(F.sum(V).alias("consommation_kwh"))
    )
    return (
        totals.join(buildings.select("batiment_id", "type", "surface_m2"), "batiment_id", "left")
        .withColumn("intensite_kwh_m2", ratio("consommation_kwh", "surface_m2"))
        .select("batiment_id", "year", "type", "surface_m2", "consommation_kwh", "intensite_kwh_m2")
    )


def peer_outliers(intensity: DataFrame, factor: float = 3.0) -> DataFrame:
    """Buildings whose yearly intensity exceeds ``factor`` times the median of
    their building type that year."""
    rated = intensity.where(F.col("type").isNotNull() & F.col("intensite_kwh_m2").isNotNull())
    medians = exact_quantiles(rated, ["type", "year"], "intensite_kwh_m2", [0.5]).select("type", "year", F.col("q")[0].alias("mediane_categorie"))
    return (
        rated.join(medians, ["type", "year"])
        .where(F.col("intensite_kwh_m2") > factor * F.col("mediane_categorie"))
        .withColumn("ratio", ratio("intensite_kwh_m2", "mediane_categorie"))
        .select("batiment_id", "year", "type", "intensite_kwh_m2", "mediane_categorie", "ratio")
    )


def commune_type_totals(clean: DataFrame, buildings: DataFrame) -> DataFrame:
    """Totals per energy by commune and, separately, by building type.

    Readings are first reduced to one row per building and energy; the two
    families are then grouping sets over that small table, so the readings
    are scanned once.  Counting building rows gives the distinct buildings.
    """
    per_building = (
        clean.groupBy("type_energie", "batiment_id")
        .agg(F.sum(V).alias("_total"), F.count("*").alias("_n"))
        .join(buildings.select("batiment_id", "commune", "type"), "batiment_id", "left")
    )
    sets = per_building.groupingSets(
        [["type_energie", "commune"], ["type_energie", "type"]], "type_energie", "commune", "type"
    ).agg(
        F.sum("_total").alias("consommation_totale"),
        F.sum("_n").alias("nb_lectures"),
        F.count("*").alias("nb_batiments"),
        F.grouping_id().alias("_gid"),
    )
    return sets.select(
        F.when(F.col("_gid") == 1, F.lit("commune")).otherwise(F.lit("type")).alias("niveau"),
        "type_energie",
        "commune",
        "type",
        "consommation_totale",
        "nb_lectures",
        "nb_batiments",
    )


def reading_anomalies(clean: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` sample standard deviations from their
    building and energy mean.

    Group statistics are aggregated and joined back rather than computed in
    a window, so a very large building is split across tasks.
    """
    keys = ["batiment_id", "type_energie"]
    stats = clean.groupBy(*keys).agg(F.avg(V).alias("moyenne"), F.when(varies(V), F.stddev_samp(V)).alias("ecart_type"))
    stats = stats.where(F.col("ecart_type") > 0)
    scored = clean.select(*keys, "timestamp_parsed", V).join(stats, keys).withColumn(
        "score", (F.col(V) - F.col("moyenne")) / F.col("ecart_type")
    )
    return scored.where(F.abs("score") > z).select(
        "batiment_id", "timestamp_parsed", "type_energie", V, "moyenne", "ecart_type", "score"
    )


def _exact_total(value: str):
    """A sum that does not depend on the order of the rows, so that equal totals tie."""
    return F.coalesce(F.try_sum(exact(value)).cast("double"), F.sum(value))


def top_commune_trends(monthly: DataFrame, k: int = 6) -> DataFrame:
    """Monthly series of the ``k`` highest-consuming communes per energy."""
    named = monthly.where(F.col("commune").isNotNull())
    totals = named.groupBy("type_energie", "commune").agg(_exact_total("consommation_totale").alias("_t"))
    w = Window.partitionBy("type_energie").orderBy(F.desc("_t"), F.asc("commune"))
    top = totals.withColumn("rang", F.row_number().over(w)).where(F.col("rang") <= k)
    return named.join(top.select("type_energie", "commune", "rang"), ["type_energie", "commune"]).select(
        "type_energie", "rang", "commune", "year", "month", "consommation_totale", "nb_batiments_actifs"
    )


def inactive_buildings(clean: DataFrame, buildings: DataFrame, energies=("electricite", "gaz", "eau")) -> DataFrame:
    """Registered buildings with no valid reading of an energy."""
    expected = buildings.select(
        "batiment_id", F.explode(F.array(*[F.lit(e) for e in energies])).alias("type_energie"), "commune", "type"
    )
    seen = clean.select("batiment_id", "type_energie").distinct()
    return expected.join(seen, ["batiment_id", "type_energie"], "left_anti").select(
        "batiment_id", "type_energie", "commune", "type"
    )


def yearly_change(clean: DataFrame, first: int = 2023, second: int = 2024) -> DataFrame:
    """Month-by-month change of each building's consumption between two
    years, per energy."""
    y = F.col("year")
    return (
        clean.where(y.isin(first, second))
        .groupBy("batiment_id", "type_energie", "month")
        .agg(
            F.sum(F.when(y == first, F.col(V))).alias(f"total_{first}"),
            F.sum(F.when(y == second, F.col(V))).alias(f"total_{second}"),
        )
        .withColumn("evolution_pct", pct_gap(f"total_{second}", f"total_{first}"))
    )


def building_costs(enriched: DataFrame) -> DataFrame:
    """Total and mean cost per building, with readings lacking a tariff."""
    cost = F.col("cout_instantane")
    return enriched.groupBy("batiment_id").agg(
        F.sum(cost).alias("cout_total"),
        F.avg(cost).alias("cout_moyen"),
        F.count("*").alias("nb_lectures"),
        F.count_if(cost.isNull()).alias("nb_sans_tarif"),
    )


def segment_stats(enriched: DataFrame) -> DataFrame:
    """Consumption and cost per energy, building type and commune."""
    return enriched.groupBy("type_energie", "type", "commune").agg(
        F.sum(V).alias("consommation_totale"),
        F.avg(V).alias("consommation_moyenne"),
        F.sum("cout_instantane").alias("cout_total"),
        F.count("*").alias("nb_enregistrements"),
    )


def rating_share(enriched: DataFrame, per_energy: bool = True) -> DataFrame:
    """Each energy rating's share of the energy's total consumption.

    With ``per_energy=False`` all energies are pooled, mixing kWh and m3.
    """
    keys = ["type_energie", "classe_energetique"] if per_energy else ["classe_energetique"]
    totals = enriched.groupBy(*keys).agg(F.sum(V).alias("consommation_totale"))
    whole = Window.partitionBy(*keys[:-1]) if per_energy else Window.partitionBy()
    return totals.withColumn(
        "part_pct", ratio("consommation_totale", F.sum("consommation_totale").over(whole)) * 100.0
    )


def rating_mean(enriched: DataFrame, per_energy: bool = True) -> DataFrame:
    """Mean reading per energy rating (and energy)."""
    keys = ["type_energie", "classe_energetique"] if per_energy else ["classe_energetique"]
    return enriched.groupBy(*keys).agg(
        F.avg(V).alias("consommation_moyenne"),
        F.count("*").alias("nb_lectures"),
        F.count_distinct("batiment_id").alias("nb_batiments"),
    )


def rating_by_type(enriched: DataFrame) -> DataFrame:
    """Count, mean and median reading by energy, rating and building type."""
    return enriched.groupBy("type_energie", "classe_energetique", "type").agg(
        F.count("*").alias("nb"), F.avg(V).alias("moyenne"), F.median(V).alias("mediane")
    )


def monthly_mean(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("year", "month", "type_energie").agg(
        F.avg(V).alias("consommation_moyenne"), F.count("*").alias("nb_lectures")
    )


def monthly_total(enriched: DataFrame) -> DataFrame:
    """Total per calendar month and energy, dated on the first of the month."""
    return (
        enriched.groupBy("year", "month", "type_energie")
        .agg(F.sum(V).alias("consommation_totale"))
        .select("year", "month", "type_energie", F.make_date("year", "month", F.lit(1)).alias("date"), "consommation_totale")
    )


def seasonal_profile(monthly_means: DataFrame) -> DataFrame:
    """Per month of year and energy: unweighted mean, lowest and highest of
    the yearly monthly means."""
    m = F.col("consommation_moyenne")
    return monthly_means.groupBy("month", "type_energie").agg(
        F.avg(m).alias("moyenne"), F.min(m).alias("minimum"), F.max(m).alias("maximum"), F.count("*").alias("nb_annees")
    )


def energy_pivot(enriched: DataFrame, index="timestamp_parsed", energies=("eau", "electricite", "gaz")) -> DataFrame:
    """One row per hour, one summed column per energy; NULL where the hour
    has no reading of that energy.  Pivot values are fixed, so no extra job
    discovers them."""
    hour = F.date_trunc("hour", F.col(index)).alias("timestamp")
    return enriched.groupBy(hour).pivot("type_energie", list(energies)).agg(F.sum(V))


def hour_weekday_matrix(enriched: DataFrame, per_energy: bool = True) -> DataFrame:
    """Mean reading by hour (24 rows per energy, always) and weekday.

    Hours without readings are filled in from the aggregated means, so the
    readings are read once.
    """
    keys = ["type_energie"] if per_energy else []
    means = (
        enriched.withColumn("_wd", F.weekday("timestamp_parsed"))
        .groupBy(*keys, "hour")
        .pivot("_wd", list(range(7)))
        .agg(F.avg(V))
    )
    for i, name in enumerate(WEEKDAY_NAMES):
        means = means.withColumnRenamed(str(i), name)
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", F.struct(*WEEKDAY_NAMES))))
    found = means.groupBy(*keys).agg(by_hour.alias("_by_hour"), F.count("*").alias("_n")).where(F.col("_n") > 0)
    grid = found.select(*keys, "_by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    week = F.try_element_at("_by_hour", F.col("hour"))
    return grid.select(*keys, "hour", *[week[name].alias(name) for name in WEEKDAY_NAMES])


def _top_k(totals: DataFrame, value: str, k: int, descending: bool, partition=("type_energie",)) -> DataFrame:
    order = F.desc(value) if descending else F.asc(value)
    w = Window.partitionBy(*partition).orderBy(order, F.asc("batiment_id"))
    return totals.withColumn("rang", F.row_number().over(w)).where(F.col("rang") <= k)


def top_consumers(enriched: DataFrame, k: int = 5, largest: bool = True, per_energy: bool = True) -> DataFrame:
    """The ``k`` buildings with the largest (or smallest) total per energy;
    ties go to the lower ``batiment_id``."""
    keys = ["type_energie"] if per_energy else []
    totals = enriched.groupBy(*keys, "batiment_id").agg(_exact_total(V).alias("consommation_totale"))
    return _top_k(totals, "consommation_totale", k, largest, keys).select(
        *keys, "rang", "batiment_id", "consommation_totale"
    )


def bottom_consumers(enriched: DataFrame, k: int = 5, per_energy: bool = True) -> DataFrame:
    return top_consumers(enriched, k, largest=False, per_energy=per_energy)


def top_intensity(enriched: DataFrame, k: int = 5, per_energy: bool = True) -> DataFrame:
    """The ``k`` buildings with the highest total per square metre."""
    keys = ["type_energie"] if per_energy else []
    totals = (
        enriched.where(F.col("surface_m2") != 0)
        .groupBy(*keys, "batiment_id")
        .agg(ratio(_exact_total(V), F.max("surface_m2")).alias("intensite"))
    )
    return _top_k(totals, "intensite", k, True, keys).select(*keys, "rang", "batiment_id", "intensite")


def performance_index_table(enriched: DataFrame) -> DataFrame:
    """Yearly consumption per square metre per building and energy."""
    return (
        enriched.groupBy("batiment_id", "year", "type_energie")
        .agg(F.sum(V).alias("consommation_totale"), F.max("surface_m2").alias("surface_m2"))
        .withColumn("IPE", ratio("consommation_totale", "surface_m2"))
    )


def _against_type(enriched: DataFrame, keys, actual: str, expected: str) -> DataFrame:
    """Mean consumption per m2 of each group and of all readings of its
    building type and energy, with the gap in %.

    The type's mean follows from the groups' sums and counts, so the readings
    are aggregated once and no mean is joined back to them.
    """
    groups = enriched.groupBy(*keys).agg(
        F.sum("consommation_par_m2").alias("_sum"), F.count("consommation_par_m2").alias("_n")
    )
    peers = Window.partitionBy("type", "type_energie")
    of_type = ratio(F.sum("_sum").over(peers), F.sum("_n").over(peers))
    return groups.select(
        *keys, ratio("_sum", "_n").alias(actual), F.when(F.col("type").isNotNull(), of_type).alias(expected)
    ).withColumn("ecart_pct", pct_gap(actual, expected))


def category_deviation_table(enriched: DataFrame) -> DataFrame:
    """Each building's mean consumption per m2 against its type's mean."""
    return _against_type(enriched, ["batiment_id", "type_energie", "type"], "par_m2_moyen", "moyenne_type")


def actual_vs_expected(enriched: DataFrame) -> DataFrame:
    """Per energy, building type and rating: actual per-m2 consumption
    against the type's mean, as a percentage gap."""
    return _against_type(enriched, ["type_energie", "type", "classe_energetique"], "reel", "attendu")


def period_costs(enriched: DataFrame) -> DataFrame:
    """Cost per building by day, month, year and overall in one rollup.

    Costs are summed per day first; the rollup then runs over that daily
    table, so the expansion into levels touches few rows.
    """
    daily = (
        enriched.where(F.col("cout_instantane").isNotNull())
        .groupBy("batiment_id", "year", "month", "date")
        .agg(F.sum("cout_instantane").alias("_cout"), F.count("*").alias("_n"))
    )
    levels = daily.rollup("batiment_id", "year", "month", "date").agg(
        F.sum("_cout").alias("cout"), F.sum("_n").alias("nb_lectures"), F.grouping_id().alias("_gid")
    )
    niveau = (
        F.when(F.col("_gid") == 0, "jour")
        .when(F.col("_gid") == 1, "mois")
        .when(F.col("_gid") == 3, "annee")
        .when(F.col("_gid") == 7, "batiment")
    )
    return levels.where(F.col("_gid") != 15).select(
        niveau.alias("niveau"), "batiment_id", "year", "month", "date", "cout", "nb_lectures"
    )
