"""A Merkle manifest of a table: one hash that pins every row, and proofs of single rows.

Rows are the leaves of one tree for each group, and the roots of these trees
are the leaves of a last one.  Only every second level of nodes is stored.  A
proof needs the levels between as well; they are computed again for each
stored subtree when its proofs are drawn up, and never written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.scratch import Scratch

#: Nodes that are hashed into one.
FANOUT = 8
#: Levels from one stored level to the next.
STEP = 2
SPAN = FANOUT**STEP


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in front, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _placed(scratch: Scratch, leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree from 0 (``place``) and count them (``size``).

    The rows are sorted over all tasks and numbered in each; what earlier
    tasks hold of a tree is added.  So a tree may hold any share of the rows.
    """
    saved = scratch.save(leaves)
    ordered = scratch.save(saved.orderBy("tree", "key", "leaf").withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)))
    whole = Window.partitionBy("tree")
    runs = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(whole.orderBy("task")) - F.col("n")
    runs = runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return ordered.join(runs, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _parents(nodes: Column) -> Column:
    """The level above an array of hashes that starts at a multiple of the fan-out."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), ""), 256))


def _with_levels(subtrees: DataFrame) -> DataFrame:
    """Compute the levels of each stored subtree: ``level0`` to its top, and how
    many there are to climb (``climb``), which is less where the tree ends."""
    df = subtrees.withColumn("level0", F.col("nodes.leaf"))
    for k in range(STEP):
        df = df.withColumn(f"level{k + 1}", _parents(F.col(f"level{k}")))
    return df.withColumn("climb", sum((F.col("size") > FANOUT**k).cast("int") for k in range(STEP)))


def _grow(scratch: Scratch, leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Store the trees of ``leaves`` (``tree``, ``key``, ``leaf`` and others).

    Returns the stored levels from the bottom up, in subtrees of at most
    ``SPAN`` nodes, and the ``root`` of each ``tree``.
    """
    carried = [c for c in leaves.columns if c != "tree"]
    nodes, stored, roots = _placed(scratch, leaves), [], None
    while True:
        part = F.floor(F.col("place") / SPAN).alias("part")
        subtrees = nodes.groupBy("tree", "size", part).agg(F.sort_array(F.collect_list(F.struct("place", *carried))).alias("nodes"))
        stored.append(scratch.save(subtrees))
        top = F.element_at(F.array(*(F.col(f"level{k}")[0] for k in range(STEP + 1))), F.col("climb") + 1)
        tops = scratch.save(_with_levels(stored[-1]).select("tree", "size", F.col("part").alias("place"), top.alias("leaf")))
        done = tops.where(F.col("size") <= SPAN).select("tree", F.col("leaf").alias("root"))
        roots = done if roots is None else roots.union(done)
        nodes = tops.where(F.col("size") > SPAN).withColumn("size", F.ceil(F.col("size") / SPAN))
        carried = ["leaf"]
        if not nodes.head(1):
            return stored, roots


def _siblings(level: Column, index: Column) -> Column:
    """The other nodes of the run that holds the node at ``index``."""
    place = index % FANOUT
    before = F.slice(level, index - place + 1, place)
    after = F.slice(level, index + 2, F.lit(FANOUT - 1) - place)
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _prove(stored: list[DataFrame], above: DataFrame) -> DataFrame:
    """Draw up the proof of every leaf, from the top level down.

    ``above`` holds for each ``tree`` the ``proof`` of its root and columns to
    hand on.  Returns ``tree``, ``node`` (a leaf with what it carries),
    ``proof`` and those columns.
    """
    handed = [c for c in above.columns if c not in ("tree", "proof")]
    upper = None
    for subtrees in reversed(stored):
        ending = subtrees.where(F.col("size") <= SPAN).select("tree", "part").join(above, "tree")
        upper = ending if upper is None else upper.select("tree", F.col("node.place").alias("part"), "proof", *handed).unionByName(ending)

        def proven(node: Column, i: Column) -> Column:
            levels = [_siblings(F.col(f"level{k}"), F.floor(i / FANOUT**k).cast("int")) for k in range(STEP)]
            return F.struct(node.alias("node"), F.slice(F.array(*levels), 1, F.col("climb")).alias("own"))

        leaves = _with_levels(subtrees).join(upper, ["tree", "part"]).withColumn("leaf", F.explode(F.transform("nodes", proven)))
        upper = leaves.select("tree", "leaf.node", F.concat("leaf.own", "proof").alias("proof"), *handed)
    return upper


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Prove for every row of ``leaves`` that it belongs to the manifest.

    ``leaves`` has the columns ``tree`` (the group of a row), ``key`` (its order
    there), ``leaf`` (its hash, such as ``row_hash``) and any others, which are
    returned unchanged, but for ``place``.  In each tree every ``FANOUT``
    consecutive nodes become one, the SHA-256 of their hexadecimal digests,
    until one remains: the ``subroot``.  The subroots in the order of ``tree``,
    null first, give the ``root`` in the same way.

    Returns the columns of ``leaves`` with ``subroot``, ``root`` and ``proof``,
    the siblings ``before`` and ``after`` the row's node at each level, from the
    leaf to the root; ``fold_proof`` turns a hash and a proof into a root.  Rows
    of equal keys stand in the order of their hashes.  A single row is its own
    root and has an empty proof; an empty table gives no rows.
    """
    scratch = Scratch(leaves.sparkSession, "merkle")
    name = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))  # null sorts before all texts
    carried = [c for c in leaves.columns if c != "tree"]
    stored, subroots = _grow(scratch, leaves.withColumn("group", F.struct("tree")).withColumn("tree", name))
    tops, root = _grow(scratch, subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf")))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    groups = _prove(tops, root.withColumn("proof", nothing))
    groups = scratch.save(groups.select(F.col("node.key").alias("tree"), F.col("node.leaf").alias("subroot"), "root", "proof"))
    proven = _prove(stored, groups)
    return proven.select(F.col("node.group.tree"), *(F.col(f"node.`{c}`") for c in carried), "subroot", "root", "proof")
