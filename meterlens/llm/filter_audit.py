"""What each filter of a chain removes, in every order in which the chain can run."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.scratch import Scratch

BLANKS = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Orders grow with the factorial of the filters.
MAX_FILTERS = 7


def text_failures(text: Column) -> dict[str, Column]:
    """Common quality filters as conditions under which a text fails."""
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def mark_failures(docs: DataFrame, repeated: str = "E") -> DataFrame:
    """Mark which filters each row of ``docs`` fails, one boolean column each.

    ``A``: under 200 words.  ``B``: fewer than half of the words are distinct.
    ``C``: over 2% capitals.  ``D``: holds one of ``#$%&*|``.  ``repeated``:
    equal to the text of a smaller doc_id.  A null text counts as empty.
    Returns ``doc_id``, ``source`` and the marks, a row for each row.
    """
    text = F.coalesce("text", F.lit(""))
    failures = [failed.alias(name) for name, failed in text_failures(text).items()]
    marked = Scratch(docs.sparkSession, "filter-audit").save(docs.select("doc_id", "source", F.sha2(text, 256).alias("same"), *failures))
    # The earliest row of each text is found by its text and id together, so copies spread over all tasks.
    first = marked.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return marked.join(first, ["same", "doc_id"], "left").withColumn(repeated, F.col("first").isNull() & F.col("doc_id").isNotNull()).drop("same", "first")


def orders_through(filters: int) -> list[int]:
    """How many orders of all filters apply filter f right after exactly the set s.

    A set is a number with a bit for each filter, and the entry of s and f is at
    s * filters + f.  Counting goes forward over the orders that reach each set
    and backward over those that lead from it to the full one.
    """
    reaching, leaving = [0] * 2**filters, [0] * 2**filters
    reaching[0] = leaving[-1] = 1
    steps = [(s, s | 1 << f) for s in range(2**filters) for f in range(filters) if not s >> f & 1]
    for s, larger in steps:
        reaching[larger] += reaching[s]
    for s, larger in reversed(steps):
        leaving[s] += leaving[larger]
    return [0 if s >> f & 1 else reaching[s] * leaving[s | 1 << f] for s in range(2**filters) for f in range(filters)]


def filter_interactions(marked: DataFrame, filters: list[str], losses: list[str]) -> DataFrame:
    """Count what every filter removes at every place of every order.

    ``marked`` has a column ``part``, a boolean column for each of ``filters``,
    true where a row fails it, and one for each of ``losses``, kinds of rows
    whose removal is counted apart; null counts as false.  The filters' names
    are single letters, at most ``MAX_FILTERS`` of them.

    Returns for each ``part``, ``filter_order`` (the names in order) and ``step``
    (from 1): ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    the step's filter but removed before), ``unique_fails`` (failing only that
    filter), a ``<loss>_lost`` for each loss, and ``shapley``, what the filter
    removes summed over all orders.  An empty table gives no rows.
    """
    n = len(filters)
    if n > MAX_FILTERS:
        raise ValueError(f"at most {MAX_FILTERS} filters, got {n}")
    failed = sum(F.coalesce(F.col(f"`{name}`"), F.lit(False)).cast("int") * 2**i for i, name in enumerate(filters))
    totals = [F.count(F.when(F.col(f"`{loss}`"), 1)).alias(loss) for loss in losses]
    counts = marked.groupBy("part", failed.alias("failed")).agg(F.count("*").alias("rows"), *totals)

    # Every edge of the lattice of applied sets: ``applied`` before, ``bit`` next.
    edge, applied, bit = F.col("edge"), F.col("applied"), F.col("bit")
    edges = counts.withColumn("edge", F.explode(F.sequence(F.lit(0), F.lit(n * 2**n - 1))))
    edges = edges.withColumn("applied", F.floor(edge / n).cast("int")).withColumn("bit", F.expr(f"shiftleft(1, edge % {n})")).where(applied.bitwiseAND(bit) == 0)
    fails, before = F.col("failed").bitwiseAND(bit) != 0, F.col("failed").bitwiseAND(applied) != 0

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    edges = edges.groupBy("part", "edge").agg(
        total("rows", ~fails & ~before).alias("kept"),
        total("rows", fails & ~before).alias("removed"),
        total("rows", fails & before).alias("redundant"),
        total("rows", F.col("failed") == bit).alias("unique_fails"),
        *(total(loss, fails & ~before).alias(f"{loss}_lost") for loss in losses),
    )
    through = F.array(*map(F.lit, orders_through(n)))[edge]
    edges = edges.withColumn("shapley", F.sum(F.col("removed") * through).over(Window.partitionBy("part", edge % n)))

    steps = []
    for order in permutations(range(n)):
        done = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, done * n + f))
            done |= 1 << f
    steps = marked.sparkSession.createDataFrame(steps, "filter_order string, step int, edge int")
    return edges.join(F.broadcast(steps), "edge").select("part", "filter_order", "step", *edges.columns[2:])
