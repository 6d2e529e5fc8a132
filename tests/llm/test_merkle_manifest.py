"""The digest tree against a plain one, over rows made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clickstack.llm import merkle_manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_way(nodes: list[str], place: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """The last node above ``nodes``, and the siblings left and right of the way there."""
    sides = []
    while len(nodes) > 1:
        first = place // 3 * 3
        sides.append((nodes[first:place], nodes[place + 1 : first + 3]))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        place //= 3
    return nodes[0], sides


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_tree_equals_a_plain_one(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3**levels)
    sizes = {None: 5, "": 1, "a": 28, "b": 3, "z": 4, "é": 10}
    rows = [(100 * k + i, source, digest(f"{source}{i}")) for k, (source, size) in enumerate(sizes.items()) for i in range(size)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(4)
    changed = F.when(F.col("doc_id") % 4 == 1, F.lit(digest("changed"))).otherwise(F.col("leaf"))
    found = {r.doc_id: tuple(r)[1:] for r in merkle_manifest.manifest(leaves.withColumn("found", changed)).collect()}
    by_source = {s: [leaf for _, source, leaf in rows if source == s] for s in sizes}
    tops = [plain_way(nodes, 0)[0] for nodes in by_source.values()]
    root = plain_way(tops, 0)[0]
    expected = {}
    for doc_id, source, leaf in rows:
        nodes = by_source[source]
        sides = plain_way(nodes, nodes.index(leaf))[1] + plain_way(tops, list(sizes).index(source))[1]
        value = digest("changed") if doc_id % 4 == 1 else leaf
        for left, right in sides:
            value = digest(*left, value, *right)
        proof = digest(*(node for left, right in sides for node in left + right))
        expected[doc_id] = (leaf, plain_way(nodes, 0)[0], root, proof, value, doc_id % 4 != 1)
    assert found == expected


def test_leaves_tell_null_from_text(spark):
    row = spark.sql("SELECT CAST(NULL AS STRING) a, '-' b, 'é' c, 12 d")
    assert row.select(merkle_manifest.leaf_digest(*map(F.col, "abcd"))).first()[0] == digest("-1:-2:é2:12")


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(1, "s", "x", "x")] * 5 + [(None, "s", "y", "y"), (None, None, "z", "z")]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string")
    assert [r.verified for r in merkle_manifest.manifest(leaves).collect()] == [True] * 7
    assert merkle_manifest.manifest(leaves.limit(0)).count() == 0
