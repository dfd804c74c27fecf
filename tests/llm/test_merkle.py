"""Merkle manifests against trees built in memory."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from meterlens.llm.merkle import fold_proof, merkle_proofs, row_hash

SCHEMA = "tree string, key long, leaf string, place string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def build(leaves):
    """The root, and for each leaf the siblings at every level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 8 * 8
            proofs[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
            at[leaf] = i // 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def brute(rows):
    trees = defaultdict(list)
    for tree, key, leaf, _ in rows:
        trees[tree].append((key is not None, key or 0, leaf))
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    subtrees = {t: build([leaf for _, _, leaf in sorted(trees[t])]) for t in order}
    root, tops = build([subtrees[t][0] for t in order])
    out = []
    for tree, top in zip(order, tops, strict=True):
        subroot, proofs = subtrees[tree]
        out += [(str(tree), str(k if known else None), leaf, subroot, root, proof + top) for (known, k, leaf), proof in zip(sorted(trees[tree]), proofs, strict=True)]
    return sorted(out)


def test_equals_trees_in_memory(spark):
    sizes = {None: 1, "": 2, "a": 8, "b": 9, "c": 64, "d": 65, "é": 513, **{f"x{i}": 1 for i in range(70)}}
    rows = [(tree, i, digest(f"{tree}{i}"), "kept") for tree, n in sizes.items() for i in range(n)]
    rows += [("b", 3, digest("b3"), None), ("b", 3, digest("other"), None), ("b", None, digest("no key"), None)]
    df = spark.createDataFrame(rows, SCHEMA).drop("place").repartition(5)
    found = merkle_proofs(df).withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((str(r.tree), str(r.key), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == brute(rows)
    assert {r.folded for r in found} == {found[0].root}


def test_single_row_and_empty_table(spark):
    one = merkle_proofs(spark.createDataFrame([(None, 1, "ab", None)], SCHEMA).drop("place")).collect()
    assert [(r.subroot, r.root, r.proof) for r in one] == [("ab", "ab", [])]
    assert merkle_proofs(spark.createDataFrame([], SCHEMA).drop("place")).collect() == []


def test_hashes_tell_rows_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "abc"), ("-", "abc"), ("", "abc"), ("é", None)]
    hashes = [r[0] for r in spark.createDataFrame(rows, "x string, y string").select(row_hash(F.col("x"), F.col("y"))).collect()]
    assert len(set(hashes)) == len(rows) and hashes[-1] == digest("2:é-") and hashes[2] == digest("-3:abc")
