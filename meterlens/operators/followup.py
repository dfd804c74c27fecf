"""Figures for energy managers: standby load, weather-normalised heating,
monthly budgets and the effect of price changes.

Readings are summed per hour, day or period before they meet weather or
tariffs, so the joins see far fewer rows than there are readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.numeric import ratio

V = "consommation_clean"

#: Night hours are those before this one.
NIGHT_END = 5
#: Outdoor temperature in °C below which buildings are heated.
HEATING_BASE = 18.0
#: Degree days below this are rounding noise of the daily mean.
LEAST_DEGREES = 1e-6


def building_baseload(clean: DataFrame) -> DataFrame:
    """What each building still uses at night, per energy.

    ``talon`` is the 0.1 quantile of hourly consumption between midnight and
    five, which a few faulty low hours do not move.  Hours without readings
    are left out; a meter without any night hour has no row.
    """
    hourly = clean.groupBy("batiment_id", "type_energie", "date", "hour").agg(F.sum(V).alias("_v"))
    night = F.when(F.col("hour") < NIGHT_END, F.col("_v"))
    loads = hourly.groupBy("batiment_id", "type_energie").agg(
        F.count(night).alias("nb_heures_nuit"),
        F.min(night).alias("minimum_nuit"),
        F.greatest(F.min(night), F.percentile(night, 0.1)).alias("talon"),
        F.avg("_v").alias("moyenne_horaire"),
    )
    return loads.where("nb_heures_nuit > 0").withColumn("part_talon_pct", ratio("talon", "moyenne_horaire") * 100.0)


def degree_day_normalised(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Monthly gas consumption per heating degree day of each building.

    Only days with both a gas reading and a temperature in the building's
    commune count, so gaps on either side do not distort the ratio.
    """
    gas = clean.where((F.col("type_energie") == "gaz") & F.col("commune").isNotNull())
    daily = gas.groupBy("batiment_id", "commune", "date").agg(F.sum(V).alias("_gas"))
    missing = F.lit(HEATING_BASE) - F.avg("temperature_c")
    degrees = (
        weather.where(F.col("temperature_c").isNotNull())
        .groupBy("commune", F.to_date("timestamp").alias("date"))
        .agg(F.when(missing < LEAST_DEGREES, 0.0).otherwise(missing).alias("_degrees"))
    )
    months = daily.join(degrees, ["commune", "date"]).groupBy(
        "batiment_id", "commune", F.year("date").alias("year"), F.month("date").alias("month")
    )
    return months.agg(
        F.count("*").alias("nb_jours"),
        F.sum("_gas").alias("consommation_gaz"),
        F.sum("_degrees").alias("degres_jours"),
    ).withColumn("gaz_par_degre_jour", ratio("consommation_gaz", "degres_jours"))


def cost_by_commune_month(enriched: DataFrame) -> DataFrame:
    """Consumption and cost per commune, energy and month, with the number of
    readings that no tariff covers."""
    cost = F.col("cout_instantane")
    return enriched.groupBy("commune", "type_energie", "year", "month").agg(
        F.sum(V).alias("consommation_totale"),
        F.sum(cost).alias("cout_total"),
        F.count("*").alias("nb_lectures"),
        F.count_if(cost.isNull()).alias("nb_sans_tarif"),
    )


def tariff_change_impact(enriched: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each tariff period's consumption at its own price and at the price of
    the period before, per building and energy.

    The earlier price comes from the tariff table, whether or not the building
    has readings in that period; an energy's first period has none.
    """
    periods = enriched.where(F.col("date_debut").isNotNull()).groupBy(
        "batiment_id", "type_energie", "date_debut", "date_fin", "tarif_unitaire"
    )
    totals = periods.agg(F.sum(V).alias("consommation_totale"))
    prices = tariffs.select("type_energie", "date_debut", "tarif_unitaire").dropDuplicates(["type_energie", "date_debut"])
    before = F.lag("tarif_unitaire").over(Window.partitionBy("type_energie").orderBy("date_debut"))
    earlier = prices.select("type_energie", "date_debut", before.alias("tarif_precedent"))
    used, new, old = F.col("consommation_totale"), F.col("tarif_unitaire"), F.col("tarif_precedent")
    return totals.join(earlier, ["type_energie", "date_debut"], "left").select(
        "batiment_id",
        "type_energie",
        "date_debut",
        "date_fin",
        "tarif_unitaire",
        "tarif_precedent",
        "consommation_totale",
        (used * new).alias("cout"),
        (used * old).alias("cout_ancien_tarif"),
        (used * (new - old)).alias("surcout"),
        (ratio(used * (new - old), used * old) * 100.0).alias("surcout_pct"),
    )


def corrective_actions(buildings: DataFrame, silent: DataFrame, outsized: DataFrame, unexplained: DataFrame, costs: DataFrame) -> DataFrame:
    """One work list for building managers, costliest buildings first.

    ``silent`` holds meters without readings (action ``compteur``),
    ``outsized`` buildings far above their peers (``audit``) and
    ``unexplained`` readings that weather does not explain (``releves``).
    ``mesure`` says how many there are, or how many times the peers' median is
    reached.  All actions of a building share its rank; buildings without a
    known cost come last.

    Buildings are ranked within ranges of cost, whose sizes are then added up,
    so no task sorts all of them.
    """
    found = [
        silent.groupBy("batiment_id").agg(F.lit("compteur").alias("action"), F.count("*").cast("double").alias("mesure")),
        outsized.groupBy("batiment_id").agg(F.lit("audit").alias("action"), F.max("ratio").alias("mesure")),
        unexplained.groupBy("batiment_id").agg(F.lit("releves").alias("action"), F.count("*").cast("double").alias("mesure")),
    ]
    actions = found[0].unionByName(found[1]).unionByName(found[2])
    listed = buildings.select("batiment_id", "nom", "commune").join(actions, "batiment_id")
    listed = listed.groupBy("batiment_id", "nom", "commune").agg(F.collect_list(F.struct("action", "mesure")).alias("_actions"))
    listed = listed.join(costs.select("batiment_id", "cout_total"), "batiment_id", "left")

    order = [F.col("cout_total").desc_nulls_last(), F.col("batiment_id")]
    ranges = listed.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    ranked = ranges.join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranked.withColumn("rang", (F.col("_before") + place).cast("int")).withColumn("_action", F.explode("_actions"))
    return ranked.select("rang", "batiment_id", "nom", "commune", "_action.action", "_action.mesure", "cout_total")
