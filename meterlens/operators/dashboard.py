"""The numbers behind the six dashboard panels, as one long table.

Each panel is computed by its own operator and reshaped to
``(panel, series, x, y, metric, value)`` so one result feeds every chart.
The panels share the enriched readings; Spark reuses the identical exchanges
of that common input within the single query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.reshape import sql_literal, stack_expr
from meterlens.operators import kpis, stats

DASHBOARD_COLUMNS = ("panel", "series", "x", "y", "metric", "value")

# The columns of the enriched readings that the panels read.
INPUT_COLUMNS = (
    "batiment_id",
    "type_energie",
    "timestamp_parsed",
    "year",
    "month",
    "hour",
    "type",
    "classe_energetique",
    "temperature_c",
    "consommation_clean",
)


def _long(df: DataFrame, panel: str, series, x, y, metrics) -> DataFrame:
    """Melt ``metrics`` columns of ``df`` into rows of the long layout, in one
    pass (a ``stack`` generator, not a union that would recompute ``df``)."""

    def text(c):
        if c is None:
            return F.lit(None).cast("string")
        return (F.col(c) if isinstance(c, str) else c).cast("string")

    keyed = df.select(
        F.lit(panel).alias("panel"),
        text(series).alias("series"),
        text(x).alias("x"),
        text(y).alias("y"),
        *[F.col(m).cast("double").alias(f"_m{i}") for i, m in enumerate(metrics)],
    )
    rows = [(sql_literal(m), f"_m{i}") for i, m in enumerate(metrics)]
    return keyed.selectExpr("panel", "series", "x", "y", stack_expr(rows, ["metric", "value"]))


def dashboard_tables(enriched: DataFrame) -> DataFrame:
    """Monthly totals, box stats, hour-by-weekday means, the gas-temperature
    fit and its scatter bins, rating means and electricity densities."""
    monthly = _long(kpis.monthly_total(enriched), "consommation_mensuelle", "type_energie", "date", None, ["consommation_totale"])
    boxes = _long(
        stats.box_stats(enriched),
        "boites_par_type",
        "type_energie",
        "type",
        None,
        ["n", "q1", "mediane", "q3", "moustache_basse", "moustache_haute", "nb_aberrants"],
    )
    heat = _long(kpis.hour_weekday_matrix(enriched), "heure_jour", "type_energie", "hour", None, list(kpis.WEEKDAY_NAMES))
    heat = heat.select("panel", "series", "x", F.col("metric").alias("y"), F.lit("moyenne").alias("metric"), "value")
    fit = _long(stats.temperature_gas_fit(enriched), "gaz_temperature", None, None, None, ["pente", "ordonnee", "r2", "n"])
    bins = _long(
        stats.scatter_bins(enriched.where(F.col("type_energie") == "gaz"), "temperature_c"),
        "gaz_temperature_nuage",
        "type_energie",
        "bin_x",
        "bin_y",
        ["nb"],
    )
    ratings = _long(kpis.rating_mean(enriched), "moyenne_par_classe", "type_energie", "classe_energetique", None, ["consommation_moyenne"])
    density = _long(
        stats.density_profile(enriched.where(F.col("type_energie") == "electricite")),
        "densite_electricite",
        "type",
        "x",
        None,
        ["densite"],
    )
    return reduce(DataFrame.unionByName, [monthly, boxes, heat, fit, bins, ratings, density]).select(*DASHBOARD_COLUMNS)
