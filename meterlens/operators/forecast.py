"""Daily forecasts with an error that was measured on held-back days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.numeric import ratio

KEYS = ["batiment_id", "type_energie"]

#: Days before a forecast that count as recent.
RECENT_DAYS = 56


def _sums(which: Column, name: str) -> list[Column]:
    return [F.sum(F.when(which, F.col("y"))).alias(f"{name}_sum"), F.count(F.when(which, F.col("y"))).alias(f"{name}_n")]


def _history(daily: DataFrame, months: list[dt.date]) -> DataFrame:
    """What is known of each series on the first day of each month; for the
    last month that is everything.

    Returns the mean of all days, of the recent ones and of the same month a
    year before, and the mean of each weekday in a map.  Each day is read once
    for every month; what leaves the aggregation has seven rows for each
    series and month.
    """
    origin = F.explode(F.array(*map(F.lit, months))).alias("mois")
    past = daily.select(*KEYS, "date", F.col("consommation_totale").alias("y"), origin).where((F.col("date") < F.col("mois")) | (F.col("mois") == F.lit(months[-1])))
    date, month = F.col("date"), F.col("mois")
    recent = date >= F.date_sub(month, RECENT_DAYS)
    year_ago = (date >= F.add_months(month, -12)) & (date < F.add_months(month, -11))
    groups = past.groupBy(*KEYS, "mois", F.weekday("date").alias("jour")).agg(*_sums(F.lit(True), "all"), *_sums(recent, "recent"), *_sums(year_ago, "year_ago"))
    means = [ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name) for name in ("all", "recent", "year_ago")]
    weekdays = F.map_from_entries(F.collect_list(F.struct("jour", ratio("all_sum", "all_n")))).alias("weekdays")
    return groups.groupBy(*KEYS, "mois").agg(*means, weekdays)


def _methods(date: Column) -> list[Column]:
    """What each method expects on ``date``; the first is the plain mean.

    The others are the weekday's mean, the recent level, the level of the same
    month a year before, and these two levels shaped by the weekday.  A method
    without days of its kind falls back on the mean.
    """
    mean = F.col("all")
    weekday = F.coalesce(F.try_element_at("weekdays", F.weekday(date)), mean)
    shape = F.coalesce(ratio(weekday, mean), F.lit(1.0))
    levels = [F.coalesce("recent", mean), F.coalesce("year_ago", mean)]
    return [mean, weekday, *levels, *(level * shape for level in levels)]


def forecast_month(daily: DataFrame, month: dt.date) -> DataFrame:
    """Forecast ``consommation_totale`` for each day of ``month``, given by its first day.

    The days of the month before are held back, every method forecasts them
    from the days before those, and each series takes the method with the
    smallest mean absolute error, the plain mean if tied.  That method then
    forecasts ``month`` from all days.

    ``erreur`` is the method's error and ``erreur_reference`` that of the
    plain mean; both are NULL, and the mean is used, for a series without held
    back days or without days before them.
    """
    held_back = (month - dt.timedelta(days=1)).replace(day=1)
    history = _history(daily, [held_back, month])

    past = history.where(F.col("mois") == F.lit(held_back))
    truth = daily.where((F.col("date") >= F.lit(held_back)) & (F.col("date") < F.lit(month))).select(*KEYS, "date", "consommation_totale")
    found = truth.join(past, KEYS).select(*KEYS, "consommation_totale", F.array(*_methods(F.col("date"))).alias("found"))
    count = len(_methods(F.col("date")))
    errors = found.groupBy(*KEYS).agg(F.array(*(F.avg(F.abs(F.col("found")[i] - F.col("consommation_totale"))) for i in range(count))).alias("errors"))
    chosen = errors.select(*KEYS, F.array_min("errors").alias("erreur"), F.col("errors")[0].alias("erreur_reference"), (F.array_position("errors", F.array_min("errors")) - 1).cast("int").alias("method"))

    days = F.sequence(F.lit(month), F.date_sub(F.add_months(F.lit(month), 1), 1))
    ahead = history.where(F.col("mois") == F.lit(month)).join(chosen, KEYS, "left").withColumn("date", F.explode(days))
    forecast = F.array(*_methods(F.col("date")))[F.coalesce("method", F.lit(0))]
    return ahead.select(*KEYS, "date", forecast.alias("prevision"), "erreur", "erreur_reference")
