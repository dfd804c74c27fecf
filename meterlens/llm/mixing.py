"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.scratch import Scratch

#: No document is taken more often than this.
MAX_PASSES = 3
#: Slices of a source's shuffled order, whose sizes are added up on their own.
SLICES = 4096

WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Target words of each ``source`` of rows with a ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, ...  Together
    they get as many words as there are.  A target stops at ``MAX_PASSES``
    times the source's size; what lies above goes to the others by weight,
    until no target is above.  That leaves one level, the words for each unit
    of weight of all sources below their limit, which follows from running
    sums over sources by the level at which each reaches its limit.  Of the
    levels that fit, the largest shares out all words; sources that reach their
    limit together give others that are too low.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    weighed = sources.withColumn("weight", (F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    by_limit = everything.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * MAX_PASSES
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / weights).withColumn("fits", F.col("level") * F.col("weight") <= limit)
    level = F.max(F.when(F.col("fits"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(limit.cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Decide how often each document is taken so that sources meet their targets.

    The size of a document is its number of words.  Each source's documents
    are shuffled by a hash, and each copy of a document gets a virtual finish
    time: the words of its source up to its end, divided by the target of
    ``source_targets``.  A source whose target exceeds its size is gone
    through again, up to ``MAX_PASSES`` times.  All copies in the order of
    their finish times are the mix, which ends where the words of all
    documents are reached.

    Returns one row for each row of ``docs``: ``doc_id``, ``row`` (a hash of
    the text, for joining), ``source``, ``size``, ``source_size``, ``target``,
    ``taken`` (words of all copies), ``copies``, ``finish`` of the first copy
    and ``step``, the time until the next.  Null and empty texts have size 0
    and add no words; a source without words has target 0 and gives no copies.
    The result depends on the rows only, not on their order.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    row = F.xxhash64("text").alias("row")
    sized = scratch.save(docs.select("doc_id", row, "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("at")))
    targets = scratch.save(source_targets(sized))

    # Running sums in two steps, so that a large source is no single task.
    part = F.shiftrightunsigned("at", 64 - SLICES.bit_length() + 1)
    sliced = sized.withColumn("slice", part)
    sums = sliced.groupBy(F.col("source").alias("s"), F.col("slice").alias("p")).agg(F.sum("size").alias("words"))
    offsets = sums.select("s", "p", (F.sum("words").over(Window.partitionBy("s").orderBy("p")) - F.col("words")).alias("before"))
    within = Window.partitionBy("source", "slice").orderBy("at", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = sliced.withColumn("upto", F.sum("size").over(within))
    summed = summed.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("p")))
    known = targets.withColumnRenamed("source", "s2")
    timed = summed.join(known, F.col("source").eqNullSafe(F.col("s2")))
    timed = timed.withColumn("finish", F.try_divide(F.col("before") + F.col("upto"), "target")).withColumn("step", F.try_divide("source_size", "target"))
    timed = scratch.save(timed.select("doc_id", "row", "source", "size", "source_size", "target", "finish", "step"))

    # The mix ends where its words reach the budget.
    passes = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)), lambda n: F.col("finish") + n * F.col("step"))).alias("n", "time")
    copies = timed.where("size > 0 and finish is not null").select("size", passes).withColumn("bin", F.floor(F.col("time") * SLICES))
    bins = copies.groupBy("bin").agg(F.sum("size").alias("words"))
    running = bins.withColumn("upto", F.sum("words").over(Window.partitionBy(F.lit(0)).orderBy("bin")))
    budget = timed.agg(F.sum("size").alias("budget"))
    last_bin = running.join(F.broadcast(budget), F.col("upto") >= F.col("budget")).agg(F.min(F.struct("bin", (F.col("upto") - F.col("words")).alias("before"), "budget")).alias("last"))
    in_bin = copies.join(F.broadcast(last_bin), F.col("bin") == F.col("last.bin"))
    upto = F.sum("size").over(Window.partitionBy("bin").orderBy("time", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ending = in_bin.select("time", (F.col("last.before") + upto - F.col("size") / 2 <= F.col("last.budget")).alias("taken"))
    bounds = ending.agg(F.max(F.when(F.col("taken"), F.col("time"))).alias("end")).crossJoin(last_bin.select("last.bin"))
    end = bounds.select(F.coalesce("end", F.col("bin") / SLICES).alias("end")).first()
    end = end["end"] if end and end["end"] is not None else 0.0

    count = sum((F.col("finish") + n * F.col("step") <= end).cast("int") for n in range(MAX_PASSES))
    timed = timed.withColumn("copies", F.coalesce(count, F.lit(0)))
    return timed.select("doc_id", "row", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "finish", "step")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, in
    the order of their finish times.  Documents of no words are left out."""
    plan = mix_sources(docs).where("size > 0 and copies > 0").groupBy(F.col("doc_id").alias("__doc"), F.col("row").alias("__row"), F.col("source").alias("__source"))
    plan = plan.agg(F.min("finish").alias("__finish"), F.first("step").alias("__step"), F.max("copies").alias("__copies"))
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__row")) & F.col("source").eqNullSafe(F.col("__source"))
    copies = docs.join(plan, same).withColumn("__n", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    return copies.orderBy(F.col("__finish") + F.col("__n") * F.col("__step"), "doc_id").select(*(F.col(f"`{c}`") for c in docs.columns))
