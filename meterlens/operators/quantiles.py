"""Exact quantiles in bounded memory, by counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, by, value: str, probabilities) -> DataFrame:
    """The number of values (``n``) and their interpolated quantiles (``q``, an
    array in the order of ``probabilities``) per group.

    Equal values are counted first, which all tasks share.  Running counts over
    the distinct values then tell which of them hold the wanted ranks.  They
    are sorted and spilled like any window, so no group has to fit in memory.
    NULL values do not count; a group without others has NULL quantiles.
    """
    by = list(by)
    counts = df.groupBy(*by, F.col(value).alias("_value")).agg(F.count(value).alias("_n"))
    group = Window.partitionBy(*by)
    counts = counts.withColumns({"_upto": F.sum("_n").over(group.orderBy("_value")), "n": F.sum("_n").over(group)})

    def ranked(rank: Column) -> Column:
        holds = (F.col("_upto") > rank) & (F.col("_upto") - F.col("_n") <= rank)
        return F.max(F.when(holds, F.col("_value")))

    picked = []
    for i, p in enumerate(probabilities):
        at = (F.col("n") - 1) * p
        picked += [ranked(F.floor(at)).alias(f"_low{i}"), ranked(F.ceil(at)).alias(f"_high{i}")]
    found = counts.groupBy(*by, "n").agg(*picked)

    def between(i: int, p: float) -> Column:
        at, low, high = (F.col("n") - 1) * p, F.col(f"_low{i}"), F.col(f"_high{i}")
        return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)

    return found.select(*by, "n", F.array(*(between(i, p) for i, p in enumerate(probabilities))).alias("q"))
