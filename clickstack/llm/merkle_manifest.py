"""A manifest of a dataset as a tree of SHA-256 digests, with proofs and resumable parents.

Rows are leaves.  Every three consecutive nodes of a source become their parent, level by level, until
one is left; the sources' last nodes form a tree of their own.  A parent keeps copies of its
hash state from before each child.  When a leaf may have changed, its parent is folded by
resuming the state before it with the new digest and the siblings to its right, and so on up to
the root, without hashing anything to its left again.

A task builds ``LEVELS`` levels at a time: blocks of 3 ** LEVELS nodes go up as one node each, and on the way
down each block gets the siblings above it once.  So no task holds more than a block, whatever the size of a source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstack.llm.staging import staged

FAN, LEVELS = 3, 7
BLOCK = FAN**LEVELS
#: The tree above the sources; names of sources start with "=", and the null source is the empty name.
TOP = "top"

Siblings = list[tuple[str, str]]


def field(value: Column) -> Column:
    """A value as part of a leaf: ``-`` for null, else its length in bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row's columns."""
    return F.sha2(F.concat(*map(field, columns)), 256)


class Parent:
    """A run of nodes, the hash states before each of them, and their common digest."""

    def __init__(self, children: list[str]):
        self.children, self.before = children, []
        state = hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()


def levels_above(nodes: list[str], total: int) -> list[list[Parent]]:
    """Parents of a block's nodes, up to ``LEVELS`` levels or until the tree of ``total`` nodes has a single one."""
    levels = []
    while len(levels) < LEVELS and total > 1:
        levels.append([Parent(nodes[i : i + FAN]) for i in range(0, len(nodes), FAN)])
        nodes, total = [p.digest for p in levels[-1]], -(-total // FAN)
    return levels


def top_of(nodes: list[str], total: int) -> str:
    levels = levels_above(nodes, total)
    return levels[-1][0].digest if levels else nodes[0]


def own_siblings(levels: list[list[Parent]], place: int) -> Iterator[tuple[Parent, int]]:
    """The parents above the node at ``place`` of a block, each with the node's slot in it."""
    for parents in levels:
        yield parents[place // FAN], place % FAN
        place //= FAN


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds place (from 0) and total within ``tree``, in the order of columns and null first, for trees of any size.

    Rows are sorted over partitions, and those in earlier partitions are counted beforehand.
    """
    cut = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    cut = staged(cut, "ordered")
    counts = cut.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("total"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return cut.withColumn("within", within).join(counts, ["tree", "part"]).withColumn(
        "place", F.col("before") + F.col("within") - 1).drop("part", "within", "before")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _raised(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes (tree, place, total, digest), those at the top of their blocks, and so on until every tree has one node.

    There are two bands at least, so the last always has one node for each tree.
    """

    def raise_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        first, total = rows.iloc[0], int(rows["total"].iloc[0])
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "total": [-(-total // BLOCK)],
                             "digest": [top_of(rows["digest"].tolist(), total)]})

    bands = [nodes]
    while len(bands) == 1 or not bands[-1].where("total > 1").isEmpty():
        below = _blocks(bands[-1].select("tree", "place", "total", "digest")).groupBy("tree", "block")
        bands.append(staged(below.applyInPandas(raise_block, "tree string, place long, total long, digest string"), "nodes"))
    return bands


ABOVE = "tree string, place long, subroot string, siblings array<string>"


def _lowered(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, place, subroot, siblings) for the nodes of the second band, from those for the last band.

    ``siblings`` holds, for each level upwards, the digests left and right of the way to the root.
    """

    def lower_block(rows: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels = levels_above(rows["digest"].tolist(), int(rows["total"].iloc[0]))
        higher = over["siblings"].iloc[0].tolist()
        found = []
        for place in range(len(rows)):
            ways = [("".join(p.children[:slot]), "".join(p.children[slot + 1 :])) for p, slot in own_siblings(levels, place)]
            found.append([side for way in ways for side in way] + higher)
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "subroot": over["subroot"].iloc[0], "siblings": found})

    for band in reversed(bands[1:-1]):
        blocks = _blocks(band).groupBy("tree", "block")
        above = staged(blocks.cogroup(above.groupBy("tree", "place")).applyInPandas(lower_block, ABOVE), "siblings")
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified for every leaf.

    Takes ``doc_id``, ``source``, ``leaf`` (the digest recorded for a row) and ``found`` (that of the row as it is now).
    Leaves of a source come in the order of doc_id, null first, and equal ones in that of their digests.
    ``subroot`` is the last node of the source, ``root`` that of all sources by name, null first.
    ``proof_sha256`` is the digest of all siblings on the way up; ``folded_root`` is the root as it follows from ``found`` and these
    siblings, and ``verified`` whether it is the recorded one.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    digests = staged(leaves.select(tree, "doc_id", F.col("leaf").alias("digest"), "found"), "digests")
    placed = staged(in_order(digests, ["doc_id", "digest", "found"]), "leaves")
    bands = _raised(placed)
    names = bands[-1].select(F.lit(TOP).alias("tree"), F.col("tree").alias("source"), "digest")
    sources = staged(in_order(names, ["source"]), "subroots")
    upper = _raised(sources)
    last = upper[-1].first()
    root = last["digest"] if last else None
    start = upper[-1].select("tree", "place", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("siblings"))
    ways = _lowered([sources, *upper], start).select("place", "siblings")
    subroots = sources.join(ways, "place").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "siblings")
    blocks = _lowered(bands, staged(subroots, "siblings"))

    def fold_block(rows: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels = levels_above(rows["digest"].tolist(), int(rows["total"].iloc[0]))
        sides = over["siblings"].iloc[0].tolist()
        higher = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(sides[::2], sides[1::2])]
        rest = "".join(sides).encode()
        proofs, folded = [], []
        for place, digest in enumerate(rows["found"]):
            proof = hashlib.sha256()
            for parent, slot in own_siblings(levels, place):
                right = "".join(parent.children[slot + 1 :]).encode()
                proof.update("".join(parent.children[:slot]).encode() + right)
                digest = _resumed(parent.before[slot], digest, right)
            proof.update(rest)
            for state, right in higher:
                digest = _resumed(state, digest, right)
            proofs.append(proof.hexdigest())
            folded.append(digest)
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": over["subroot"].iloc[0], "root": root,
            "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _blocks(placed).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "place")).applyInPandas(fold_block, schema)


def _resumed(before, digest: str, right: bytes) -> str:
    """A parent's digest from its state before a child, the child's digest and the siblings to its right."""
    state = before.copy()
    state.update(digest.encode() + right)
    return state.hexdigest()
