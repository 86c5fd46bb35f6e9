"""The manifest against a tree built in plain Python.  All rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from urnaflow.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def siblings(tree: list[list[str]], rank: int) -> list[str]:
    found = []
    for nodes in tree[:-1]:
        found += [nodes[k] for k in range(rank // 8 * 8, min(rank // 8 * 8 + 8, len(nodes))) if k != rank]
        rank //= 8
    return found


def test_leaves_tell_fields_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("é", "")], "x string, y string")
    found = [r[0] for r in rows.select(manifest.leaf_digest(F.col("x"), F.col("y"))).collect()]
    assert len(set(found)) == 5 and found[4] == digest("2:é0:") and found[2] == digest("-1:-")


@pytest.mark.parametrize("sizes", [{"only": 1}, {None: 3, "a": 1, "é": 8, "b": 9, "c": 65},
                                   {f"g{k}": k % 10 + 1 for k in range(70)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(g, k // 2 if k > 1 else None, f"{g}-{k // 2}") for g, n in sizes.items() for k in range(n)]  # twins
    made = manifest.build_manifest(spark.createDataFrame(rows, "g string, id long, leaf string").repartition(5),
                                   "g", ["id"], "leaf", keep=("g", "id"))
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf for _, _, leaf in sorted((r for r in rows if r[0] == g),
                                                      key=lambda r: (r[1] is not None, r[1], r[2]))]) for g in groups}
    above = levels([trees[g][-1][0] for g in groups])
    assert made.root == above[-1][0]
    found = manifest.prove(made, made.leaves).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).withColumn(
        "other", manifest.fold(F.lit("other"), F.col("path"))).withColumn("proof", manifest.proof_digest(F.col("path")))
    found = found.collect()
    assert len(found) == len(rows)
    for r in found:
        want = siblings(trees[r["g"]], r["rank"]) + siblings(above, groups.index(r["g"]))
        assert trees[r["g"]][0][r["rank"]] == r["leaf"] and r["proof"] == digest(*want)
        assert r["folded"] == made.root != r["other"]
    some = manifest.prove(made, made.leaves.where("rank = 0")).collect()
    assert {(r["g"], len(r["path"])) for r in some} == {(r["g"], len(r["path"])) for r in found if r["rank"] == 0}


def test_empty_table(spark):
    made = manifest.build_manifest(spark.createDataFrame([], "g string, id long, leaf string"), "g", ["id"], "leaf")
    assert made.root is None and manifest.prove(made, made.leaves).count() == 0
