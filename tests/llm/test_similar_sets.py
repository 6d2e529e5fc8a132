"""Classes of similar n-gram sets against all pairs, over texts made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickstack.llm import linking, similar_sets, staging
from clickstack.llm.linking import linked_classes


def ngrams(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_classes(texts: list[str | None], n: int, percent: int) -> list[int]:
    sets = [ngrams(t, n) for t in texts]
    classes = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    return classes


def edited(pick: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        at = pick.randrange(len(words))
        words[at : at + pick.randrange(2)] = [f"new{pick.randrange(40)}"] * pick.randrange(3)
    return " ".join(words)


@pytest.mark.parametrize("n, percent", [(5, 80), (2, 60)])
def test_classes_equal_those_of_all_pairs(spark, n, percent):
    pick = random.Random(n)
    base = [[f"w{pick.randrange(900)}" for _ in range(size)] for size in (6, 12, 30, 80, 200)]
    texts: list[str | None] = [None, "", " \t", "one", "ONE", "one two", "two one", "x " * 30, "a b c d e", "A b c D e"]
    texts += [edited(pick, words, pick.randrange(1 + len(words) // 12)) for words in base for _ in range(25)]
    texts += [" ".join(base[2]) + f" tail{i} " + " ".join(pick.choices(base[3], k=i)) for i in range(12)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_classes(docs, n, percent).collect()}
    expected = plain_classes(texts, n, percent)
    assert found == {i: (len(ngrams(t, n)), expected[i]) for i, t in enumerate(texts)}


def test_only_texts_that_may_have_a_partner_are_written(spark, monkeypatch):
    texts = [" ".join(f"w{i}-{j}" for j in range(30)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id long, text string")
    written = []

    def staged(df, name):
        written.append(staging.staged(df, name))
        return written[-1]

    monkeypatch.setattr(similar_sets, "staged", staged)
    monkeypatch.setattr(linking, "staged", staged)
    assert similar_sets.similar_classes(docs).where("component_id != doc_id").count() == 1
    assert sum(df.count() for df in written if "text" in df.columns) == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_sets.similar_classes(docs).count() == 0


def test_no_link_is_lost_in_a_large_bucket(spark):
    # Made-up texts, all in one bucket: only the two that come last as leaders are close.
    entries = spark.range(60).selectExpr("7L bucket", "id", "cast(id as double) rank", "true opens")
    texts = spark.range(60).selectExpr("id", "encode(cast(id as string), 'UTF-8') text")
    found = linked_classes(entries, texts, int, lambda a, b: a + b == 117, lambda a, b: F.lit(True), shared=True)
    assert [(r.id, r.class_id) for r in found.collect()] == [(59, 58)]
