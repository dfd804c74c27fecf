"""Correlations, regressions and the distributions behind dashboard charts.

Every statistic is reduced to mergeable aggregates (counts, co-moments,
extremes) computed in one pass, so no chart ever pulls raw readings to the
driver.  Per-group constants such as bin edges or bandwidths are aggregated
to one row per group and joined back; those tables hold one row per energy or
building type, a fixed small vocabulary, so they are broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.reshape import sql_literal, stack_expr
from meterlens.functions.stats import line_fit, varies
from meterlens.operators.quantiles import exact_quantiles

V = "consommation_clean"

# Variables of the correlation analysis, in matrix order.
CORRELATION_VARIABLES = (
    "eau",
    "electricite",
    "gaz",
    "temperature_c",
    "humidite_pct",
    "rayonnement_solaire_wm2",
    "vitesse_vent_kmh",
    "precipitation_mm",
    "surface_m2",
    "annee_construction",
    "nb_occupants_moyen",
)

# Meteorological seasons by month.
SEASONS = (("hiver", (12, 1, 2)), ("printemps", (3, 4, 5)), ("ete", (6, 7, 8)), ("automne", (9, 10, 11)))

ENERGY_PAIRS = (("eau", "electricite"), ("eau", "gaz"), ("electricite", "gaz"))


def correlation_features(enriched: DataFrame, by=("commune",)) -> DataFrame:
    """One row per commune and hour: the total of each energy (NULL when the
    hour has none), that hour's weather and the mean building attributes of
    the readings.

    With ``by=()`` the energy totals and building means are taken over all
    communes per hour and paired with each commune's weather of that hour.
    """
    e = F.col("type_energie")
    hour = F.date_trunc("hour", "timestamp_parsed").alias("timestamp")
    energy = [F.sum(F.when(e == name, F.col(V))).alias(name) for name in ("eau", "electricite", "gaz")]
    attrs = [F.avg(F.col(a).cast("double")).alias(a) for a in CORRELATION_VARIABLES[8:]]
    measures = [F.max(m).alias(m) for m in CORRELATION_VARIABLES[3:8]]
    if by:
        return enriched.groupBy(*by, hour).agg(*energy, *measures, *attrs)
    totals = enriched.groupBy(hour).agg(*energy, *attrs)
    weather = enriched.groupBy("commune", hour).agg(*measures)
    return weather.join(totals, "timestamp").select("commune", "timestamp", *CORRELATION_VARIABLES)


def _comoments(x, y, prefix):
    """Pairwise-complete count and centred sums of x and y."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return [
        F.regr_count(yd, xd).alias(f"{prefix}n"),
        F.when(varies(xd, yd), F.regr_sxx(yd, xd)).alias(f"{prefix}xx"),
        F.when(varies(yd, xd), F.regr_syy(yd, xd)).alias(f"{prefix}yy"),
        F.regr_sxy(yd, xd).alias(f"{prefix}xy"),
    ]


def _r_sql(prefix):
    return (
        f"case when {prefix}n >= 2 and {prefix}xx > 0 and {prefix}yy > 0 "
        f"then {prefix}xy / sqrt({prefix}xx * {prefix}yy) end"
    )


def _pair_correlations(features: DataFrame, pairs) -> DataFrame:
    """One row with ``_found``, the Pearson r and the row count of each pair
    by its number; ``pairs`` holds (number, x, y) columns.

    Each row of ``features`` gives one short row per pair.  Grouping these runs
    compiled code, which one aggregation with columns for every pair is too wide for.
    """
    each = [F.struct(k.alias("_pair"), x.cast("double").alias("_x"), y.cast("double").alias("_y")) for k, x, y in pairs]
    sums = features.select(F.inline(F.array(*each))).groupBy("_pair").agg(*_comoments("_x", "_y", "_"))
    found = F.struct(F.expr(_r_sql("_")).alias("r"), F.col("_n").cast("bigint").alias("n"))
    return sums.agg(F.map_from_entries(F.collect_list(F.struct("_pair", found))).alias("_found"))


def _found_sql(k: int) -> tuple[str, str]:
    """Correlation and row count of pair ``k``; a pair without rows has 0."""
    return f"try_element_at(_found, {k}).r", f"coalesce(try_element_at(_found, {k}).n, 0L)"


def correlation_matrix(features: DataFrame, variables=CORRELATION_VARIABLES) -> DataFrame:
    """Pearson matrix over pairwise-complete rows, diagonal included; NULL
    when fewer than two rows pair up or a variable is constant."""
    variables = list(variables)
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i:]]
    index = {frozenset(pair): k for k, pair in enumerate(pairs)}
    one = _pair_correlations(features, [(F.lit(k), F.col(a), F.col(b)) for k, (a, b) in enumerate(pairs)])
    rows = [(sql_literal(a), sql_literal(b), *_found_sql(index[frozenset((a, b))])) for a in variables for b in variables]
    return one.selectExpr(stack_expr(rows, ["variable1", "variable2", "correlation", "n"]))


def correlation_pairs(matrix: DataFrame) -> DataFrame:
    """The matrix without its diagonal; both orders of each pair remain."""
    return matrix.where(F.col("variable1") != F.col("variable2"))


def strong_correlations(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs with |r| strictly above ``threshold``.  Not a significance test."""
    return pairs.where(F.abs("correlation") > threshold).orderBy(F.desc("correlation"), "variable1", "variable2")


def seasonal_energy_pairs(features: DataFrame) -> DataFrame:
    """Pearson r of each pair of energies per meteorological season; all 12
    rows are always present."""
    month, n = F.month("timestamp"), len(ENERGY_PAIRS)
    season = F.coalesce(*[F.when(month.isin(*months), F.lit(s * n)) for s, (_, months) in enumerate(SEASONS)])
    dated = features.where(season.isNotNull())
    one = _pair_correlations(dated, [(season + k, F.col(a), F.col(b)) for k, (a, b) in enumerate(ENERGY_PAIRS)])
    rows = [
        (sql_literal(name), sql_literal(a), sql_literal(b), *_found_sql(s * n + k))
        for s, (name, _) in enumerate(SEASONS)
        for k, (a, b) in enumerate(ENERGY_PAIRS)
    ]
    return one.selectExpr(stack_expr(rows, ["saison", "variable1", "variable2", "correlation", "n"]))


def fit_line(df: DataFrame, x: str, y: str = V, by=()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` (slope ``pente``, intercept
    ``ordonnee``, ``r2``, ``n``), overall or per ``by``."""
    fit = line_fit(x, y)
    cols = [fit[k].alias(k) for k in ("pente", "ordonnee", "r2", "n")]
    return df.groupBy(*by).agg(*cols) if by else df.agg(*cols)


def temperature_gas_fit(enriched: DataFrame, by=()) -> DataFrame:
    gas = enriched.where((F.col("type_energie") == "gaz") & F.col("temperature_c").isNotNull())
    return fit_line(gas, "temperature_c", V, by)


def solar_electricity_fit(enriched: DataFrame, by=()) -> DataFrame:
    elec = enriched.where((F.col("type_energie") == "electricite") & F.col("rayonnement_solaire_wm2").isNotNull())
    return fit_line(elec, "rayonnement_solaire_wm2", V, by)


def regression_band(df: DataFrame, x: str, y: str = V, grid: int = 100, z: float = 1.96) -> DataFrame:
    """The fitted line and its analytic 95% confidence band on ``grid``
    evenly spaced x values between the data's extremes."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    fit = line_fit(x, y)
    one = df.agg(
        fit["pente"].alias("b"),
        fit["ordonnee"].alias("a"),
        F.regr_count(yd, xd).alias("n"),
        F.regr_avgx(yd, xd).alias("mx"),
        F.regr_sxx(yd, xd).alias("sxx"),
        F.regr_sxy(yd, xd).alias("sxy"),
        F.regr_syy(yd, xd).alias("syy"),
        F.min(F.when(yd.isNotNull(), xd)).alias("lo"),
        F.max(F.when(yd.isNotNull(), xd)).alias("hi"),
    ).where(F.col("n") > 0)
    pts = one.select("*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
    xg = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (grid - 1)
    pts = pts.withColumn("x", xg).withColumn("ajuste", F.col("a") + F.col("b") * F.col("x"))
    s2 = F.greatest(F.lit(0.0), (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2))
    half = z * F.sqrt(s2) * F.sqrt(1.0 / F.col("n") + (F.col("x") - F.col("mx")) ** 2 / F.col("sxx"))
    half = F.when((F.col("n") >= 3) & F.col("ajuste").isNotNull(), half)
    return pts.select(
        "point",
        "x",
        "ajuste",
        (F.col("ajuste") - half).alias("borne_basse"),
        (F.col("ajuste") + half).alias("borne_haute"),
    )


def box_stats(df: DataFrame, by=("type_energie", "type"), value: str = V, whis: float = 1.5) -> DataFrame:
    """Box-plot numbers per group: interpolated quartiles, whiskers at the
    furthest values within ``whis`` IQR of the box, and the outlier count.

    Two passes: exact quartiles per group by counting, then the fences are
    joined back to the values.  A value
    lies outside the whiskers exactly when it lies outside the fences, so
    whiskers and outliers come from one aggregation.  NULL group values form
    groups of their own.
    """
    by = list(by)
    keys = [f"_k{i}" for i in range(len(by))]
    keyed = df.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(value).cast("double").alias("_v"))
    v = F.col("_v")
    quart = exact_quantiles(keyed, keys, "_v", (0.25, 0.5, 0.75)).select(
        *keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("mediane"), F.col("q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        *[F.col(k).alias(f"_f{k}") for k in keys], "n", "q1", "mediane", "q3",
        (F.col("q1") - whis * iqr).alias("_lo"), (F.col("q3") + whis * iqr).alias("_hi"),
    )
    joined = keyed.join(F.broadcast(fences), [F.col(k).eqNullSafe(F.col(f"_f{k}")) for k in keys])
    lo, hi = F.col("_lo"), F.col("_hi")
    out = joined.groupBy(*[f"_f{k}" for k in keys], "n", "q1", "mediane", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("_wl"),
        F.max(F.when(v <= hi, v)).alias("_wh"),
        F.count_if((v < lo) | (v > hi)).alias("nb_aberrants"),
    )
    return out.select(
        *[F.col(f"_f{k}").alias(c) for c, k in zip(by, keys)],
        "n",
        "q1",
        "mediane",
        "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("moustache_basse"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("moustache_haute"),
        "nb_aberrants",
    )


def approx_box_stats(df: DataFrame, by=("type_energie", "type"), value: str = V, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group with ``percentile_approx``: each is a
    value of the group whose rank is within n / ``accuracy`` of the exact
    one.  Memory per group is bounded, for the full fleet."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(*by).agg(F.count(value).alias("n"), q.alias("_q")).select(
        *by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("mediane"), F.col("_q")[2].alias("q3")
    )


def density_profile(df: DataFrame, by: str = "type", value: str = V, grid: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``grid`` points between the
    group's extremes, with Scott's bandwidth h = s * n^(-1/5).

    Values are first collapsed to (group, value, count), then each distinct
    value contributes to every grid point of its group: the work is distinct
    values times grid points, never pairs of readings.
    """
    rows = df.where(F.col(by).isNotNull()).select(by, F.col(value).cast("double").alias("_v"))
    stats = rows.groupBy(by).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.stddev_samp("_v").alias("_s")
    ).withColumn("_h", F.when(F.col("_lo") < F.col("_hi"), F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)))
    weights = rows.groupBy(by, "_v").agg(F.count("*").alias("_w"))
    points = stats.select(by, "_n", "_lo", "_hi", "_h", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
    points = points.withColumn("x", F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / (grid - 1))
    contrib = weights.join(F.broadcast(points), by).withColumn(
        "_k", F.col("_w") * F.exp(-0.5 * ((F.col("x") - F.col("_v")) / F.col("_h")) ** 2)
    )
    sums = contrib.groupBy(by, "point").agg(F.sum("_k").alias("_sum"))
    norm = F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)
    ok = (F.col("_n") >= 2) & (F.col("_h") > 0)
    return points.join(sums, [by, "point"], "left").select(
        by, "point", "x", F.when(ok, F.coalesce(F.col("_sum"), F.lit(0.0)) / norm).alias("densite")
    )


def _bin(v, lo, hi, bins):
    """1 + floor((v - lo) / width), the maximum in the last bin, all in bin 1
    when lo = hi."""
    width = (hi - lo) / bins
    b = (F.floor((v - lo) / width) + 1).cast("int")
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(b, F.lit(bins)))


def scatter_bins(df: DataFrame, x: str, y: str = V, bins: int = 50, by=("type_energie",)) -> DataFrame:
    """Counts of (x, y) points on a ``bins`` by ``bins`` grid of equal-width
    cells between each axis's extremes, with the cell edges, per group of
    ``by`` (the energy, whose vocabulary is fixed and small).

    The extremes are aggregated per group and broadcast back on the group
    key: one row per group, so the join never pairs readings."""
    by = list(by)
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    ext = pts.groupBy(*by).agg(
        F.min("_x").alias("_xlo"), F.max("_x").alias("_xhi"), F.min("_y").alias("_ylo"), F.max("_y").alias("_yhi")
    )
    binned = pts.join(F.broadcast(ext), by).select(
        *by,
        _bin(F.col("_x"), F.col("_xlo"), F.col("_xhi"), bins).alias("bin_x"),
        _bin(F.col("_y"), F.col("_ylo"), F.col("_yhi"), bins).alias("bin_y"),
        "_xlo",
        "_xhi",
        "_ylo",
        "_yhi",
    )
    counts = binned.groupBy(*by, "bin_x", "bin_y", "_xlo", "_xhi", "_ylo", "_yhi").agg(F.count("*").alias("nb"))
    wx = (F.col("_xhi") - F.col("_xlo")) / bins
    wy = (F.col("_yhi") - F.col("_ylo")) / bins
    return counts.select(
        *by,
        "bin_x",
        "bin_y",
        (F.col("_xlo") + (F.col("bin_x") - 1) * wx).alias("x_bas"),
        (F.col("_xlo") + F.col("bin_x") * wx).alias("x_haut"),
        (F.col("_ylo") + (F.col("bin_y") - 1) * wy).alias("y_bas"),
        (F.col("_ylo") + F.col("bin_y") * wy).alias("y_haut"),
        "nb",
    )


def surface_vs_consumption(clean: DataFrame, buildings: DataFrame, bins: int = 10) -> DataFrame:
    """Per energy, building surface against total consumption as joint and
    marginal counts of buildings on a ``bins`` by ``bins`` grid."""
    totals = clean.groupBy("type_energie", "batiment_id").agg(F.sum(V).alias("_t"))
    pts = totals.join(buildings.select("batiment_id", F.col("surface_m2").cast("double").alias("_s")), "batiment_id")
    ext = pts.groupBy("type_energie").agg(
        F.min("_s").alias("_slo"), F.max("_s").alias("_shi"), F.min("_t").alias("_tlo"), F.max("_t").alias("_thi")
    )
    binned = pts.join(F.broadcast(ext), "type_energie").select(
        "type_energie",
        _bin(F.col("_s"), F.col("_slo"), F.col("_shi"), bins).alias("bin_surface"),
        _bin(F.col("_t"), F.col("_tlo"), F.col("_thi"), bins).alias("bin_conso"),
    )
    sets = binned.groupingSets(
        [["type_energie", "bin_surface", "bin_conso"], ["type_energie", "bin_surface"], ["type_energie", "bin_conso"]],
        "type_energie",
        "bin_surface",
        "bin_conso",
    ).agg(F.count("*").alias("nb"), F.grouping_id().alias("_gid"))
    niveau = F.when(F.col("_gid") == 0, "joint").when(F.col("_gid") == 1, "surface").otherwise("conso")
    return sets.select("type_energie", niveau.alias("niveau"), "bin_surface", "bin_conso", "nb")
