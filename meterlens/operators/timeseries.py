"""Time-ordered operators: gap filling and outage detection.

Each works per series (a commune, or a building and energy) in time order,
with windows partitioned by the series key.  A series holds at most one row
per hour of the covered span, so its size is bounded by the calendar, not by
the volume of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(df: DataFrame, by, order: str, interpolate=(), carry=(), axis: str = "time") -> DataFrame:
    """Fill NULLs per series in time order, in one pass per direction.

    Columns in ``interpolate`` are filled linearly between the nearest
    earlier and later known values of the same series: before the first
    known value they stay NULL, after the last one they take it.  Columns in
    ``carry`` take the latest earlier known value.  ``axis="time"`` weights
    by elapsed time, ``axis="position"`` spaces rows equally.  No row is
    added.

    All columns share one ascending and one descending running window, so a
    series is sorted twice whatever the number of columns.  The next known
    value comes from a running ``last`` over descending time rather than a
    frame that looks ahead to the end of the series.
    """
    by = list(by)
    if axis == "time":
        x = F.unix_micros(F.col(order).cast("timestamp")).cast("double")
    elif axis == "position":
        x = F.row_number().over(Window.partitionBy(*by).orderBy(order)).cast("double")
    else:
        raise ValueError("axis must be 'time' or 'position'")
    out = df.withColumn("_x", x)
    up = Window.partitionBy(*by).orderBy(F.asc("_x")).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*by).orderBy(F.desc("_x")).rowsBetween(Window.unboundedPreceding, 0)
    before, after = {}, {}
    for i, c in enumerate(interpolate):
        known_x = F.when(F.col(c).isNotNull(), F.col("_x"))
        before[f"_y0_{i}"] = F.last(c, ignorenulls=True).over(up)
        before[f"_x0_{i}"] = F.last(known_x, ignorenulls=True).over(up)
        after[f"_y1_{i}"] = F.last(c, ignorenulls=True).over(down)
        after[f"_x1_{i}"] = F.last(known_x, ignorenulls=True).over(down)
    for c in carry:
        before[f"_carry_{c}"] = F.last(c, ignorenulls=True).over(up)
    out = out.withColumns(before)
    if after:
        out = out.withColumns(after)
    filled = {}
    for i, c in enumerate(interpolate):
        y0, y1, x0, x1 = (F.col(f"{p}_{i}") for p in ("_y0", "_y1", "_x0", "_x1"))
        between = y0 + (y1 - y0) * F.try_divide(F.col("_x") - x0, x1 - x0)
        filled[c] = F.coalesce(F.col(c), between, y0)
    for c in carry:
        filled[c] = F.col(f"_carry_{c}")
    temp = ["_x", *before, *after]
    return out.withColumns(filled).drop(*temp)


def interpolate_linear(df: DataFrame, col: str, by, order: str, axis: str = "time") -> DataFrame:
    """Fill NULLs of one column linearly in time; see ``fill_gaps``."""
    return fill_gaps(df, by, order, interpolate=[col], axis=axis)


def forward_fill(df: DataFrame, col: str, by, order: str) -> DataFrame:
    """Carry the last known value of ``col`` forward within each series."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(col, F.last(F.col(col), ignorenulls=True).over(w))


def hour_gaps(df: DataFrame, by, ts: str) -> DataFrame:
    """Outage report per series of hourly observations.

    Rows are first reduced to distinct (series, hour); the longest run of
    missing hours is the largest step between consecutive present hours
    minus one.
    """
    by = list(by)
    hours = df.select(*by, F.date_trunc("hour", F.col(ts)).alias("_h")).distinct()
    w = Window.partitionBy(*by).orderBy("_h")
    steps = hours.withColumn(
        "_gap", (F.unix_seconds("_h") - F.unix_seconds(F.lag("_h").over(w))) / 3600 - 1
    )
    return steps.groupBy(*by).agg(
        F.min("_h").alias("premiere_heure"),
        F.max("_h").alias("derniere_heure"),
        ((F.unix_seconds(F.max("_h")) - F.unix_seconds(F.min("_h"))) / 3600 + 1).cast("bigint").alias("nb_heures_attendues"),
        F.count("*").alias("nb_heures_presentes"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("plus_long_trou_h"),
    ).withColumn(
        "nb_heures_manquantes", F.col("nb_heures_attendues") - F.col("nb_heures_presentes")
    ).select(
        *by,
        "premiere_heure",
        "derniere_heure",
        "nb_heures_attendues",
        "nb_heures_presentes",
        "nb_heures_manquantes",
        "plus_long_trou_h",
    )


METER = ("batiment_id", "type_energie")


def _day(clean: DataFrame, ts: str):
    """The reading's day.  Clean readings lie together by their ``date``, so
    grouping by it moves no rows."""
    return (F.col("date") if "date" in clean.columns else F.to_date(ts)).alias("_day")


def complete_hours(
    clean: DataFrame, by=METER, ts: str = "timestamp_parsed", value: str = "consommation_clean", parts: int | None = None
) -> DataFrame:
    """One row per series and hour, from its first reading to its last.

    An hour with readings has their sum (``origine`` "mesure").  A missing one
    takes the mean of the nearest earlier and later measured hours of the same
    weekday and hour of day, or the one that exists ("semblable"); a series
    without any is joined by a straight line ("interpolation").

    ``parts`` is the number of tasks that share the series, by default the
    session's; more of them need less memory each.
    """
    by, hour = list(by), F.expr("INTERVAL 1 HOUR")
    measured = clean.groupBy(*by, _day(clean, ts), F.date_trunc("hour", ts).alias("_from")).agg(F.sum(value).alias("_v")).drop("_day")
    measured = measured.repartition(parts, *by) if parts else measured
    series = Window.partitionBy(*by).orderBy("_from")
    measured = measured.withColumns({"_to": F.lead("_from").over(series), "_to_v": F.lead("_v").over(series)})
    # Each measured hour brings the missing ones after it.
    hours = measured.withColumn("heure", F.explode(F.sequence("_from", F.coalesce(F.col("_to") - hour, "_from"), hour)))
    hours = hours.withColumn("_known", F.when(F.col("heure") == F.col("_from"), F.col("_v")))
    hours = hours.withColumns({"_weekday": F.weekday("heure"), "_hour": F.hour("heure")})
    # Both neighbours come from one order of the rows, so they are sorted once.
    alike = f"over (partition by {', '.join(f'`{c}`' for c in by)}, _weekday, _hour order by heure)"
    hours = hours.withColumns({"_before": F.expr(f"lag(_known) ignore nulls {alike}"), "_after": F.expr(f"lead(_known) ignore nulls {alike}")})
    passed = (F.unix_seconds("heure") - F.unix_seconds("_from")) / (F.unix_seconds("_to") - F.unix_seconds("_from"))
    known, before, after = F.col("_known"), F.col("_before"), F.col("_after")
    similar = F.coalesce((before + after) / 2, before, after)
    line = F.col("_v") + (F.col("_to_v") - F.col("_v")) * passed
    origin = F.when(known.isNotNull(), "mesure").when(similar.isNotNull(), "semblable").otherwise("interpolation")
    return hours.select(*by, "heure", F.coalesce(known, similar, line).alias("consommation"), origin.alias("origine"))


def stuck_runs(
    clean: DataFrame,
    least_hours: float = 2,
    most_apart_hours: float = 1,
    by=METER,
    ts: str = "timestamp_parsed",
    value: str = "consommation_clean",
) -> DataFrame:
    """Periods of at least ``least_hours`` in which a series repeats one value.

    Successive readings belong to one run while their values are equal and
    they are at most ``most_apart_hours`` apart.  Runs are first found within
    each day.  Then the last run of a day is joined with the first one of the
    next where it goes on over midnight.  So a series of any number of readings
    is split into its days, and what meets in one task is bounded by the
    calendar.
    """
    by = list(by)
    least, apart = (F.make_dt_interval(secs=F.lit(h * 3600)) for h in (least_hours, most_apart_hours))
    rows = clean.select(*by, _day(clean, ts), F.col(ts).alias("_t"), F.col(value).alias("_v"))
    day = Window.partitionBy(*by, "_day")
    in_time = day.orderBy("_t", "_v")

    def goes_on(time, worth, order, last_time, last_worth):
        return (F.lag(last_worth).over(order) == F.col(worth)) & (F.col(time) <= F.lag(last_time).over(order) + apart)

    rows = rows.withColumn("_new", F.when(goes_on("_t", "_v", in_time, "_t", "_v"), 0).otherwise(1))
    rows = rows.withColumns({"_piece": F.sum("_new").over(in_time), "_next": F.lead("_new").over(in_time)})
    if least_hours > 0:  # most readings are runs of their own, which only count at midnight
        rows = rows.where((F.col("_piece") == 1) | F.col("_next").isNull() | (F.col("_new") == 0) | (F.col("_next") == 0))
    pieces = rows.groupBy(*by, "_day", "_piece").agg(
        F.min("_t").alias("debut"), F.max("_t").alias("fin"), F.count("*").alias("n"), F.min("_v").alias("valeur"), F.max(F.col("_next").isNull()).alias("_last")
    )
    pieces = pieces.where((F.col("_piece") == 1) | F.col("_last") | (F.col("fin") >= F.col("debut") + least))
    series = Window.partitionBy(*by).orderBy("_day", "_piece")
    joined = (F.col("_piece") == 1) & goes_on("debut", "valeur", series, "fin", "valeur")
    runs = pieces.withColumn("_new", F.when(joined, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(series))
    runs = runs.groupBy(*by, "_run").agg(
        F.min("debut").alias("debut"), F.max("fin").alias("fin"), F.sum("n").alias("nb_lectures"), F.min("valeur").alias("valeur")
    )
    return runs.where(F.col("fin") >= F.col("debut") + least).drop("_run")
