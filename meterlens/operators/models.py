"""Per-building consumption models and load-profile families.

The expected-consumption model is an ordinary least-squares fit of three
coefficients per building and energy, solved in closed form from centred
co-moments.  Those are single-pass, mergeable aggregates, so millions of
per-building models train in one grouped aggregation.  Load-profile families
cluster normalised hour-by-weekday curves with Spark ML's k-means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.numeric import ratio
from meterlens.functions.stats import varies

V = "consommation_clean"

# Working hours of the schedule regressor: Monday to Friday, 08:00 to 18:59.
WORKDAYS = (0, 1, 2, 3, 4)
WORK_HOURS = (8, 18)

# Relative size under which the regressors count as linearly dependent.
SINGULAR_TOLERANCE = 1e-9


def working_hours(weekday="weekday", hour="hour"):
    """1 during working hours, else 0."""
    wd, h = F.col(weekday), F.col(hour)
    return F.when(wd.isin(*WORKDAYS) & h.between(*WORK_HOURS), F.lit(1.0)).otherwise(F.lit(0.0))


def _squares(c):
    """Sum of squares about the mean, exactly 0 for a constant."""
    return F.when(varies(c), F.var_pop(c) * F.count("*")).otherwise(F.lit(0.0))


def expected_consumption_model(enriched: DataFrame, keys=("batiment_id", "type_energie")) -> DataFrame:
    """Per building and energy: consumption = constante + coef_temperature *
    temperature + coef_ouvre * working hours, by least squares.

    Coefficients are NULL when not unique (fewer than three rows or dependent
    regressors); r2 and the residual standard deviation follow from the same
    sums.
    """
    keys = list(keys)
    rows = enriched.where(F.col("temperature_c").isNotNull()).select(
        *keys, F.col("temperature_c").alias("_t"), working_hours().alias("_o"), F.col(V).alias("_y")
    )
    n = F.count("*")
    m = rows.groupBy(*keys).agg(
        n.alias("n"),
        F.avg("_t").alias("_mt"),
        F.avg("_o").alias("_mo"),
        F.avg("_y").alias("_my"),
        _squares("_t").alias("_stt"),
        _squares("_o").alias("_soo"),
        _squares("_y").alias("_syy"),
        (F.covar_pop("_t", "_o") * n).alias("_sto"),
        (F.covar_pop("_t", "_y") * n).alias("_sty"),
        (F.covar_pop("_o", "_y") * n).alias("_soy"),
    )
    stt, soo, sto, sty, soy, syy = (F.col(c) for c in ("_stt", "_soo", "_sto", "_sty", "_soy", "_syy"))
    det = stt * soo - sto * sto
    unique = (F.col("n") >= 3) & (stt > 0) & (soo > 0) & (det > SINGULAR_TOLERANCE * stt * soo)
    b = F.when(unique, (sty * soo - soy * sto) / det)
    c = F.when(unique, (soy * stt - sty * sto) / det)
    m = m.withColumns({"coef_temperature": b, "coef_ouvre": c})
    bt, co = F.col("coef_temperature"), F.col("coef_ouvre")
    rss = F.when(bt.isNotNull(), F.greatest(F.lit(0.0), syy - bt * sty - co * soy))
    return m.select(
        *keys,
        "n",
        (F.col("_my") - bt * F.col("_mt") - co * F.col("_mo")).alias("constante"),
        "coef_temperature",
        "coef_ouvre",
        F.when(syy > 0, 1 - rss / syy).alias("r2"),
        F.when(F.col("n") > 3, F.sqrt(rss / (F.col("n") - 3))).alias("ecart_type_residu"),
    )


def model_residuals(enriched: DataFrame, model: DataFrame) -> DataFrame:
    """Readings with what their building's model expects (``attendu``), the
    rest (``residu``) and that in residual standard deviations (``score``).

    Readings without a temperature or a usable model are left out.  The
    per-building model table is joined back on its key; adaptive execution
    splits a very large building."""
    keys = ["batiment_id", "type_energie"]
    good = model.where(
        F.col("coef_temperature").isNotNull() & (F.col("ecart_type_residu") > 0)
    ).select(*keys, "constante", "coef_temperature", "coef_ouvre", "ecart_type_residu")
    rows = enriched.where(F.col("temperature_c").isNotNull()).select(
        *keys, "timestamp_parsed", V, "temperature_c", working_hours().alias("_o")
    )
    scored = rows.join(good, keys).withColumn(
        "attendu", F.col("constante") + F.col("coef_temperature") * F.col("temperature_c") + F.col("coef_ouvre") * F.col("_o")
    ).withColumn("residu", F.col(V) - F.col("attendu")).withColumn("score", F.col("residu") / F.col("ecart_type_residu"))
    return scored.select("batiment_id", "timestamp_parsed", "type_energie", V, "attendu", "residu", "score")


def weather_adjusted_anomalies(enriched: DataFrame, model: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` residual standard deviations away from what
    their building's model expects."""
    return model_residuals(enriched, model).where(F.abs("score") > z)


def weather_adjusted_savings(enriched: DataFrame, first: int = 2023, second: int = 2024) -> DataFrame:
    """What each building saved in the second year against what its behaviour
    of the first year predicts for the second year's weather and hours.

    The model is linear, so its prediction for a year follows from the sums of
    the regressors; readings are reduced to one row per series before the
    coefficients are joined.  Savings in money value each reading's saving at
    its own tariff.  Series without a usable model have NULL savings.
    """
    keys = ["batiment_id", "type_energie"]
    rows = enriched.where(F.col("temperature_c").isNotNull())
    model = expected_consumption_model(rows.where(F.col("year") == first)).withColumnRenamed("n", "_n")
    price = F.col("tarif_unitaire")
    parts = {"one": F.when(F.col(V).isNotNull(), 1.0), "t": F.col("temperature_c"), "o": working_hours(), "y": F.col(V)}
    sums = [F.sum(part).alias(f"_{name}") for name, part in parts.items()]
    sums += [F.sum(part * price).alias(f"_cost_{name}") for name, part in parts.items()]
    totals = rows.where(F.col("year") == second).groupBy(*keys).agg(F.count("*").alias(f"n_{second}"), *sums)

    def predicted(prefix: str) -> Column:
        terms = {"constante": "one", "coef_temperature": "t", "coef_ouvre": "o"}
        return sum((F.col(c) * F.col(prefix + part) for c, part in terms.items()), F.lit(0.0))

    expected = predicted("_")
    saved = expected - F.col("_y")
    return totals.join(model, keys, "left").select(
        *keys,
        F.coalesce("_n", F.lit(0)).cast("long").alias(f"n_{first}"),
        f"n_{second}",
        F.col("_y").alias(f"consommation_{second}"),
        expected.alias(f"attendue_{second}"),
        saved.alias("economie"),
        F.when(expected > 0, saved / expected * 100.0).alias("economie_pct"),
        (predicted("_cost_") - F.col("_cost_y")).alias("economie_cout"),
    )


def consumption_shifts(residuals: DataFrame, least_days: int = 7) -> DataFrame:
    """The date on which each series changed its level most, weather set aside.

    The daily means of ``residu`` are split in two at every date that leaves
    ``least_days`` on both sides; running sums give both levels of every split
    in one pass.  The split that explains most of the days' variation is
    returned, the earliest if tied, and none for shorter series.  A series has
    one row for each day, however many readings a day holds.
    """
    keys = ["batiment_id", "type_energie"]
    daily = residuals.groupBy(*keys, F.to_date("timestamp_parsed").alias("_day")).agg(F.avg("residu").alias("_v"))
    series = Window.partitionBy(*keys)
    in_time, mean = series.orderBy("_day"), F.avg("_v").over(series)
    # Values are taken about the series' mean, so that large levels lose no digits.
    days = daily.withColumns({"_m": F.count("*").over(series), "_mean": mean}).withColumn("_d", F.col("_v") - F.col("_mean"))
    days = days.withColumns({"_k": F.row_number().over(in_time), "_sum": F.sum("_d").over(in_time), "_first": F.lead("_day").over(in_time)})
    days = days.withColumns({"_total": F.sum("_d").over(series), "_squares": F.sum(F.col("_d") * F.col("_d")).over(series)})
    k, m = F.col("_k"), F.col("_m")
    before, after = F.col("_sum") / k, (F.col("_total") - F.col("_sum")) / (m - k)
    splits = days.where((k >= least_days) & (m - k >= least_days)).withColumns({"_before": before, "_after": after})
    explained = k * (m - k) / m * (F.col("_after") - F.col("_before")) ** 2
    best = F.struct(explained.alias("explained"), (-k).alias("k"), "_first", "_before", "_after", "_mean", "_squares")
    best = splits.groupBy(*keys).agg(F.max(best).alias("_s"))
    return best.select(
        *keys,
        F.col("_s._first").alias("date_rupture"),
        (F.col("_s._mean") + F.col("_s._before")).alias("niveau_avant"),
        (F.col("_s._mean") + F.col("_s._after")).alias("niveau_apres"),
        (F.col("_s._after") - F.col("_s._before")).alias("ecart"),
        ratio("_s.explained", "_s._squares").alias("part_expliquee"),
    )


def load_profiles(clean: DataFrame) -> DataFrame:
    """Per building and energy, the 168-slot hour-by-weekday mean curve
    divided by its own mean (shape, not level), as a vector.

    Slots with no reading take the curve's mean, 1.0 after normalising.
    """
    from pyspark.ml.functions import array_to_vector

    slot = F.weekday("timestamp_parsed") * 24 + F.hour("timestamp_parsed")
    means = clean.groupBy("batiment_id", "type_energie", slot.alias("_slot")).agg(F.avg(V).alias("_m"))
    curves = means.groupBy("batiment_id", "type_energie").agg(
        F.map_from_entries(F.collect_list(F.struct("_slot", "_m"))).alias("_curve"),
        F.avg("_m").alias("_level"),
        F.count("*").alias("nb_creneaux"),
    )
    shape = F.transform(
        F.sequence(F.lit(0), F.lit(167)),
        lambda s: F.coalesce(F.try_divide(F.col("_curve")[s], F.col("_level")), F.lit(1.0)),
    )
    return curves.select("batiment_id", "type_energie", "nb_creneaux", array_to_vector(shape).alias("features"))


def load_profile_clusters(clean: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Families of typical load profiles: k-means over normalised 168-hour
    weekly curves of every building and energy.

    Output: the family of each curve, its distance to the family centre, the
    family size, and the curve's peak hour and working-hours share.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import vector_to_array

    # The fit and its results read the curves several times; they are few.
    profiles = load_profiles(clean).checkpoint(eager=True)
    if not profiles.head(1):  # k-means cannot be fitted on nothing
        columns = "batiment_id string, type_energie string, famille int, taille_famille long, distance_centre double, heure_pic int, part_heures_ouvrees double, nb_creneaux long"
        return clean.sparkSession.createDataFrame([], columns)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="famille").fit(profiles)
    centres = model.clusterCenters()
    centre_cols = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    assigned = model.transform(profiles).withColumn("_a", vector_to_array("features"))
    centre = centre_cols[F.col("famille")]
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(F.col("_a"), centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    peak = F.array_position(F.col("_a"), F.array_max(F.col("_a"))) - 1
    work = F.aggregate(
        F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(167)), lambda s: F.when(
                (F.floor(s / 24) < 5) & ((s % 24) >= WORK_HOURS[0]) & ((s % 24) <= WORK_HOURS[1]), F.col("_a")[s]
            )),
            lambda x: x.isNotNull(),
        ),
        F.lit(0.0),
        lambda acc, x: acc + x,
    ) / F.aggregate(F.col("_a"), F.lit(0.0), lambda acc, x: acc + x)
    out = assigned.select(
        "batiment_id",
        "type_energie",
        F.col("famille").cast("int").alias("famille"),
        dist.alias("distance_centre"),
        (peak % 24).cast("int").alias("heure_pic"),
        work.alias("part_heures_ouvrees"),
        "nb_creneaux",
    )
    sizes = out.groupBy("famille").agg(F.count("*").alias("taille_famille"))
    return out.join(F.broadcast(sizes), "famille").select(
        "batiment_id", "type_energie", "famille", "taille_famille", "distance_centre", "heure_pic", "part_heures_ouvrees", "nb_creneaux"
    )
