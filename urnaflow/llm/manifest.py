"""A manifest that proves which rows a dataset has.

Every row is a leaf: a digest of its fields.  In each group (a language, say) the
leaves stand in order, and each run of eight consecutive nodes becomes one node of
the next level, up to one root for the group; the groups' roots form a tree of
their own in the same way.  The manifest stores each node by its content: a digest
and the digests of its children.

A proof for a leaf descends from the root by the base-8 digits of the leaf's rank
and collects, level by level, the children it does not choose.  Whoever has the
row, its proof and the root can check the row without the dataset.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnaflow.operators.ranking import global_position
from urnaflow.operators.star import broadcast_if_small
from urnaflow.session import materialize

#: Each level has one base-8 digit of a rank, three bits.
BITS = 3
STEP = "struct<position:bigint,siblings:array<string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields: each its length in bytes, a colon and its value, or
    ``-`` for null, so that no two different rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def node_digest(children: Column) -> Column:
    """SHA-256 of the children's digests, written one after the other."""
    return F.sha2(F.array_join(children, ""), 256)


@dataclass
class Manifest:
    """``leaves``: tree, rank, leaf and the columns kept; ``trees``: tree, group,
    size, height and subroot; ``records``: digest and children.  ``root`` stands
    ``height`` levels above the subroots and is null for an empty table."""

    leaves: DataFrame
    trees: DataFrame
    records: DataFrame
    root: str | None
    height: int


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree: the base-8 digits of its last rank."""
    return F.when(size > 1, F.ceil(F.length(F.bin(size - 1)) / BITS)).otherwise(0).cast("int")


def _climb(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """The records and the roots (tree, digest) above nodes (tree, height, rank,
    digest).  Each level has an eighth of the rows of the one below and is stored."""
    records, roots = [], [nodes.where("height = 0")]
    for level in range(1, levels + 1):
        members = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        nodes = materialize(
            nodes.where(F.col("height") >= level)
            .groupBy("tree", "height", F.shiftright("rank", BITS).alias("rank")).agg(members.alias("members"))
            .select("tree", "height", "rank", F.col("members.digest").alias("children"))
            .withColumn("digest", node_digest(F.col("children"))))
        records.append(nodes.select("digest", "children"))
        roots.append(nodes.where(F.col("height") == level))
    named = [r.select("tree", "digest") for r in roots]
    none = nodes.limit(0).select("digest", F.array("digest").alias("children"))
    return reduce(DataFrame.union, records, none), reduce(DataFrame.union, named)


def build_manifest(rows: DataFrame, group: str, order: list[str], leaf: str, keep: tuple[str, ...] = ()) -> Manifest:
    """The manifest of rows that have their digest in column ``leaf``.

    Groups are ordered by value, null first, and rows within one by ``order``,
    null first, then by leaf; so rows that repeat stand side by side, each a leaf
    of its own.  The leaves have the columns ``keep`` too, whose names must differ
    from those of ``Manifest``.  A group's only leaf is its subroot, and an empty table has no root."""
    # Stored, as sorting reads its input twice and the digests are dear.
    chosen = materialize(rows.select(F.col(group).alias("group"), F.struct(*order).alias("order"), F.col(leaf).alias("leaf"),
                         F.struct(F.lit(0), *keep).alias("kept")))
    placed = materialize(global_position(chosen, [F.col("group"), F.col("order"), F.col("leaf")], "place"))
    spans = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = materialize(global_position(spans, [F.col("first")], "tree").withColumn("height", _height(F.col("size"))))
    of_tree = broadcast_if_small(trees.select(F.col("group").alias("of"), "tree", "height", "first"), materialize=False)
    leaves = placed.join(of_tree, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "height", (F.col("place") - F.col("first")).alias("rank"), "leaf",
        *[F.col("kept")[c].alias(c) for c in keep])
    size = trees.agg(F.max("height").alias("levels"), F.count("*").alias("trees")).first()
    records, roots = _climb(leaves.select("tree", "height", "rank", F.col("leaf").alias("digest")), size["levels"] or 0)
    trees = materialize(trees.join(roots.withColumnRenamed("digest", "subroot"), "tree"))
    above_height = -(-max(size["trees"] - 1, 0).bit_length() // BITS)
    over = trees.select(F.lit(0).alias("tree"), F.lit(above_height).alias("height"), (F.col("tree") - 1).alias("rank"),
                        F.col("subroot").alias("digest"))
    above, root = _climb(over, above_height)
    # Equal parts of the data have one record.
    records = materialize(records.union(above).dropDuplicates(["digest"]))
    return Manifest(leaves, trees, records, (root.first() or [None, None])[1], above_height)


def _descend(requests: DataFrame, starts: DataFrame, records: DataFrame, levels: int) -> DataFrame:
    """The requests (tree, height, rank and others) with their ``path``, from the
    roots in ``starts`` (tree, height, digest, path).

    Requests travel together as long as they take the same way, so a level has as
    many rows as it has nodes to pass, and a request is only alone in the end.
    Steps are collected from the root down and put in front of those before, so
    ``path`` reads from the leaf up."""
    digit = F.col("rank").bitwiseAND((1 << BITS) - 1)
    run = ["tree", "height", F.shiftright("rank", BITS).alias("rank")]
    asked = F.struct(digit.alias("digit"), F.struct(*requests.columns).alias("request"))
    turn = F.struct(digit.alias("digit"))
    turns = {}
    for level in range(1, levels + 1):
        below = turns[level - 1] if level > 1 else requests
        turns[level] = materialize(below.where(F.col("height") >= level).groupBy(*run)
                                   .agg(F.collect_list(turn if level > 1 else asked).alias("turns")))
    alone = starts.where("height = 0").select("tree", "path")
    found = requests.where("height = 0").join(alone, "tree").select(*requests.columns, "path")
    here = starts.withColumn("rank", F.lit(0).cast("long"))
    passing = here.limit(0)
    for level in range(levels, 0, -1):
        passing = passing.unionByName(here.where(F.col("height") == level))
        chosen = passing.join(turns[level], ["tree", "height", "rank"]).join(records, "digest").select(
            "tree", "height", "rank", "path", "children", F.explode("turns").alias("turn"))
        at = F.col("turn.digit").cast("int")
        others = F.concat(F.slice("children", F.lit(1), at), F.slice("children", at + 2, F.lit(1 << BITS)))
        step = F.struct(F.col("turn.digit").alias("position"), others.alias("siblings")).cast(STEP)
        path = F.concat(F.array(step), "path").alias("path")
        if level == 1:
            return found.unionByName(chosen.select("turn.request.*", path))
        passing = chosen.select("tree", "height", F.get("children", at).alias("digest"), path,
                                F.shiftleft("rank", BITS).bitwiseOR(F.col("turn.digit")).alias("rank"))
    return found


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The requested leaves (rows of ``manifest.leaves``, all or some) with their
    proof ``path``: from the leaf up, the node's position among its parent's
    children and the other children's digests."""
    no_steps = F.array().cast(f"array<{STEP}>")
    trees = manifest.trees.select("tree", "height", "subroot")
    height = F.lit(manifest.height).alias("height")
    over = trees.select(F.lit(0).alias("tree"), height, (F.col("tree") - 1).alias("rank"),
                        F.struct("tree", "height", F.col("subroot").alias("digest")).alias("below"))
    root = trees.sparkSession.range(1).select(F.lit(0).alias("tree"), height, F.lit(manifest.root).alias("digest"),
                                              no_steps.alias("path"))
    starts = _descend(over, root, manifest.records, manifest.height).select("below.*", "path")
    levels = trees.agg(F.max("height")).first()[0] or 0
    return _descend(requests, materialize(starts), manifest.records, levels)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    def up(node: Column, step: Column) -> Column:
        at = step["position"].cast("int")
        return F.sha2(F.concat(F.array_join(F.slice(step["siblings"], F.lit(1), at), ""), node,
                               F.array_join(F.slice(step["siblings"], at + 1, F.lit(1 << BITS)), "")), 256)

    return F.aggregate(path, leaf, up)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda s: s["siblings"])), ""), 256)
