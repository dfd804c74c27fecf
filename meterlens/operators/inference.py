"""How far relations between consumption and weather can be trusted: p-values,
resampled confidence bands, and the delay with which buildings respond."""

from __future__ import annotations

from math import exp, factorial, pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.stats import varies
from meterlens.operators.stats import CORRELATION_VARIABLES

V = "consommation_clean"

#: Groups of rows that are redrawn together.
RESAMPLE_GROUPS = 4096
#: Readings and temperatures are resampled in units of 1 / SCALE.
SCALE = 10_000


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation ``r`` over ``n`` independent points.

    t = r * sqrt((n - 2) / (1 - r^2)) follows Student's distribution with n - 2
    degrees of freedom, whose integral is a finite series in 1 - r^2.  NULL
    below three points.
    """
    size, df = F.least(F.abs(r), F.lit(1.0)), (n - 2).cast("int")
    rest = 1 - size * size  # the squared cosine of the angle whose sine is |r|
    odd = df % 2
    # Each term is the one before times rest * (j - 1) / j, for j of the same parity as df.
    steps = F.when(df >= 4 + odd, F.sequence(odd + 2, df - 2, F.lit(2))).otherwise(F.array().cast("array<int>"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] * rest * (j - 1) / j
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    series = F.aggregate(steps, start, add)["sum"]
    angle = F.asin(size)
    inside = F.when(odd == 0, size * series).otherwise(2 / pi * (angle + F.when(df > 1, size * F.sqrt(rest) * series).otherwise(0.0)))
    return F.when((n >= 3) & r.isNotNull(), F.when(size == 1, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - inside)))


def holm(tested: DataFrame, p: str, *order: str) -> DataFrame:
    """Add ``p_ajustee``, ``p`` corrected for the number of tests by Holm's rule.

    Rows whose ``p`` is NULL do not count as tests.  All rows are ranked in one
    task, so ``tested`` should hold one row for each pair of variables, not data.
    """
    whole = Window.partitionBy(F.lit(0))
    ranked = whole.orderBy(F.asc_nulls_last(p), *order)
    left = F.count(p).over(whole) - F.row_number().over(ranked) + 1
    scaled = tested.withColumn("_scaled", F.least(F.lit(1.0), left * F.col(p)))
    return scaled.withColumn("p_ajustee", F.when(F.col(p).isNotNull(), F.max("_scaled").over(ranked))).drop("_scaled")


def significant_correlations(features: DataFrame, matrix: DataFrame, variables=CORRELATION_VARIABLES[:8], level: float = 0.05) -> DataFrame:
    """Which correlations of ``matrix`` are more than chance.

    Hours and communes of one date are too alike to count one by one, so a
    pair has as many points as ``features`` has dates on which both variables
    are known.  The p-values are corrected for testing all pairs.
    """
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1 :]]
    known = [F.max(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"_{i}") for i, (a, b) in enumerate(pairs)]
    dates = features.groupBy(F.to_date("timestamp").alias("_date")).agg(*known)
    names = [F.struct(F.lit(i).alias("_i"), F.lit(a).alias("variable1"), F.lit(b).alias("variable2"), F.count_if(f"_{i}").alias("nb_jours")) for i, (a, b) in enumerate(pairs)]
    counts = dates.agg(F.array(*names).alias("_pairs")).select(F.inline("_pairs"))
    tested = counts.join(matrix.select("variable1", "variable2", "correlation"), ["variable1", "variable2"])
    tested = tested.withColumn("p_valeur", correlation_p_value(F.col("correlation"), F.col("nb_jours")))
    return holm(tested, "p_valeur", "_i").select(
        "variable1", "variable2", "correlation", "nb_jours", "p_valeur", "p_ajustee", (F.col("p_ajustee") < level).alias("significatif")
    )


def _poisson(uniform: Column) -> Column:
    """How often a row is drawn, with mean 1, from a number between 0 and 1."""
    reached = [exp(-1) * sum(1 / factorial(i) for i in range(k + 1)) for k in range(12)]
    return sum((uniform > bound).cast("int") for bound in reached)


def bootstrap_band(rows: DataFrame, line: DataFrame, x: str, y: str, key: list[str], redraws: int = 1000, level: float = 0.95) -> DataFrame:
    """The band in which the line ``y`` on ``x`` lies when its rows are redrawn.

    ``line`` holds the ``point``, ``x`` and ``ajuste`` of the line fitted on
    ``rows``.  The rows are dealt at random into ``RESAMPLE_GROUPS`` groups by a
    hash of their ``key``.  Each redraw takes every group as often as a Poisson
    number with mean 1 says and fits the line again; the band is made of the
    quantiles of the fitted values.  Rows of a group have nothing in common, so
    the line varies as if each row were drawn by itself, also where the scatter
    is uneven.  The data are read once, whatever the number of redraws.

    The sums are exact, so the same rows give the same band in any order.
    Redraws without a unique line are left out.  Both bounds are NULL without a
    line or below three rows.
    """
    xi, yi = (F.round(F.col(c).cast("double") * SCALE).cast("decimal(19,0)") for c in (x, y))
    group = F.pmod(F.xxhash64(*key), F.lit(RESAMPLE_GROUPS)).alias("group")
    known = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(group, xi.alias("x"), yi.alias("y"))
    sums = {"n": F.lit(1), "x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y")}
    groups = known.groupBy("group").agg(*(F.sum(c.cast("decimal(38,0)")).alias(name) for name, c in sums.items()))

    drawn = groups.withColumn("redraw", F.explode(F.sequence(F.lit(1), F.lit(redraws))))
    uniform = F.shiftrightunsigned(F.xxhash64("group", "redraw"), 11) / float(2**53)
    drawn = drawn.withColumn("times", _poisson(uniform)).where("times > 0")
    fits = drawn.groupBy("redraw").agg(*(F.sum(F.col(name) * F.col("times")).cast("double").alias(name) for name in sums))
    n, sx, sy, sxx, sxy = (F.col(name) for name in sums)
    spread = n * sxx - sx * sx
    fits = fits.where(spread > 1e-9 * n * sxx).withColumn("slope", (n * sxy - sx * sy) / spread)
    fits = fits.select("slope", ((sy - F.col("slope") * sx) / n / SCALE).alias("start"))

    # All points, refits and group sizes meet in one row; none of them grows with the data.
    parts = line.select(F.struct("point", "x", "ajuste").alias("p"))
    parts = parts.unionByName(fits.select(F.struct("slope", "start").alias("fit")), allowMissingColumns=True)
    parts = parts.unionByName(groups.select(F.col("n").alias("size")), allowMissingColumns=True)
    one = parts.agg(F.collect_list("p").alias("p"), F.collect_list("fit").alias("fits"), F.sum("size").alias("rows"))
    points = one.select("fits", "rows", F.inline("p"))
    tails = [(1 - level) / 2, (1 + level) / 2]
    values = F.array_sort(F.transform("fits", lambda f: f["start"] + f["slope"] * F.col("x")))

    def quantile(q: float) -> Column:
        at = (F.size("values") - 1) * q
        low, high = (F.try_element_at("values", f(at).cast("int") + 1) for f in (F.floor, F.ceil))
        return F.when((F.col("rows") >= 3) & F.col("ajuste").isNotNull(), low + (high - low) * (at - F.floor(at)))

    return points.withColumn("values", values).select("point", "x", "ajuste", quantile(tails[0]).alias("borne_basse"), quantile(tails[1]).alias("borne_haute"))


def weather_response_lag(clean: DataFrame, weather: DataFrame, most_hours: int = 12) -> DataFrame:
    """By how many hours each building's gas use trails the temperature.

    Hourly gas is correlated with the temperature of 0 to ``most_hours`` hours
    before, over the hours for which all of these are known.  What a building
    uses on average at that hour of day is taken off first, and so is the mean
    temperature, so that daily routine plays no part.  ``decalage_h`` is the
    shortest delay with the most negative correlation.
    """
    used = clean.where((F.col("type_energie") == "gaz") & F.col("commune").isNotNull())
    gas = used.groupBy("batiment_id", "commune", F.date_trunc("hour", "timestamp_parsed").alias("timestamp")).agg(F.sum(V).alias("_gas"))

    hours = weather.where(F.col("timestamp") == F.date_trunc("hour", "timestamp")).select("commune", "timestamp", "temperature_c")
    station = Window.partitionBy("commune").orderBy("timestamp")
    earlier = [F.lag("temperature_c", k).over(station) for k in range(most_hours + 1)]
    first = F.lag("timestamp", most_hours).over(station)
    unbroken = F.unix_seconds("timestamp") - F.unix_seconds(first) == most_hours * 3600
    hours = hours.select("commune", "timestamp", unbroken.alias("_whole"), F.array(*earlier).alias("_earlier"))
    hours = hours.where(F.col("_whole") & ~F.exists("_earlier", lambda t: t.isNull())).drop("_whole")

    lagged = gas.join(hours, ["commune", "timestamp"]).select("batiment_id", F.hour("timestamp").alias("_hour"), "_gas", F.posexplode("_earlier").alias("_lag", "_temp"))
    count = F.count("*")
    by_hour = lagged.groupBy("batiment_id", "_lag", "_hour").agg(
        count.alias("_n"),
        F.when(varies("_gas"), F.var_pop("_gas") * count).otherwise(0.0).alias("_gg"),
        F.when(varies("_temp"), F.var_pop("_temp") * count).otherwise(0.0).alias("_tt"),
        (F.covar_pop("_gas", "_temp") * count).alias("_gt"),
    )
    lags = by_hour.groupBy("batiment_id", "_lag").agg(*(F.sum(c).alias(c) for c in ("_n", "_gg", "_tt", "_gt")))
    r = F.when((F.col("_gg") > 0) & (F.col("_tt") > 0), F.col("_gt") / F.sqrt(F.col("_gg") * F.col("_tt")))
    found = lags.groupBy("batiment_id").agg(F.max("_n").alias("nb_heures"), F.sort_array(F.collect_list(F.struct("_lag", r.alias("_r")))).alias("_rs"))
    lowest = F.array_min("_rs._r")
    best = F.filter("_rs", lambda one: one["_r"] <= lowest + 1e-9)
    found = found.withColumn("_best", F.try_element_at(best, F.lit(1)))
    return found.select("batiment_id", "nb_heures", F.col("_best._lag").alias("decalage_h"), F.col("_best._r").alias("correlation"), F.col("_rs")[0]["_r"].alias("correlation_immediate"))
