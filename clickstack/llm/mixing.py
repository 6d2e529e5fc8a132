"""Mixing sources to target weights by systematic sampling.

A source that should give t words and holds s gives every document t / s expected
copies.  Laying the documents of a source end to end on a line, each as long as
its expected copies, and marking every whole number after one common offset, a
document is taken once per mark that falls on it.  Documents lie in classes of
size, the longest first.  What the marks have taken of a class is known from its
counts, and the expected copies of the shorter documents make up for it, so the sum
of words ends near the target even where a few long documents hold most of a source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.llm.numbering import numbered
from clickstack.llm.staging import keyed, staged, word_count

#: Steps of size classes to a doubling of the size; sizes below 2**64 have fewer than CLASSES.
CLASSES_PER_DOUBLING, CLASSES = 8, 512


def repeating_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... in the given order of sources."""
    return [1.0 + i % 3 for i in range(len(sources))]


def fill_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Shares the sum of ``sizes`` by weight, none above ``max_repeats`` times its size; the excess goes to the others."""
    total, targets, open_ = float(sum(sizes)), [0.0] * len(sizes), list(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if total * weights[i] >= max_repeats * sizes[i] * weight]
        if not full:
            for i in open_:
                targets[i] = total * weights[i] / weight
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            total -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
        total = max(total, 0.0)
    return targets


def lay_out(classes: pd.DataFrame, offset: float, max_repeats: int) -> pd.DataFrame:
    """Where each size class of one source starts on the line, and the expected copies of each of its documents."""
    classes = classes.sort_values("size_class", ascending=False)
    wanted, held = float(classes["target"].iloc[0]), int(classes["words"].sum())
    start, laid = 0.0, []
    for rows, words in zip(classes["rows"].tolist(), classes["words"].tolist()):
        rate = min(max(wanted / held, 0.0), float(max_repeats)) if held else 0.0
        if abs(rate - round(rate)) < 1e-9:
            rate = float(round(rate))
        laid.append((start, rate))
        taken = math.floor(start + rows * rate + offset) - math.floor(start + offset)
        wanted, held, start = wanted - taken * words / rows, held - words, start + rows * rate
    return classes[["cell"]].assign(start=[x[0] for x in laid], rate=[x[1] for x in laid])


def mixing_plan(
    docs: DataFrame,
    weights: Callable[[Sequence[str | None]], Sequence[float]] = repeating_weights,
    max_repeats: int = 3,
    offset: float = 0.4375,
    max_sources: int = 10_000,
    row_id: str | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``source`` and ``text``.  Returns doc_id, source, size (words;
    0 for null text), source_size, target and copies.  ``weights`` gets the sources
    by code point, null last.  The table of sources is held by the driver and sent
    to all tasks, so more than ``max_sources`` sources are an error.  ``offset``
    (a multiple of 1/1024, so that sums stay exact) is the one random start; the
    same offset gives the same mix.  An empty table gives no rows.  ``row_id`` names a
    column that tells rows with the same doc_id apart; it is returned as well.
    """
    spark = docs.sparkSession
    row = [row_id] if row_id else []
    sizes = staged(docs.select(*row, "doc_id", "source", word_count("text").alias("size")), "sizes")
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).limit(max_sources + 1).collect()
    if len(found) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    held = [int(r.source_size) for r in found]
    targets = fill_targets(held, weights([r.source for r in found]), max_repeats)
    plan = spark.createDataFrame(
        [(r.source, i, s, t) for i, (r, s, t) in enumerate(zip(found, held, targets))],
        "mix_source string, source_no long, source_size long, target double",
    )
    rows = sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source"))).drop("mix_source")
    size_class = F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING)
    rows = rows.withColumn("cell", F.col("source_no") * CLASSES + size_class)
    classes = rows.groupBy("cell", "source_no", "target").agg(
        F.count("*").alias("rows"), F.sum("size").alias("words"), F.first(size_class).alias("size_class"))
    line = classes.groupBy("source_no").applyInPandas(
        lambda of_source: lay_out(of_source, offset, max_repeats), "cell long, start double, rate double")
    placed = numbered(rows, "cell", ["doc_id"], last=row).join(F.broadcast(line), "cell")
    begin = F.col("start") + F.col("n") * F.col("rate") + F.lit(offset)
    end = F.col("start") + (F.col("n") + 1) * F.col("rate") + F.lit(offset)
    return placed.select(
        *row, "doc_id", "source", "size", "source_size", "target",
        F.least(F.floor(end) - F.floor(begin), F.lit(max_repeats)).cast("int").alias("copies"),
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as the plan takes it, with all its columns."""
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies")))
    rows = keyed(docs)
    plan = mixing_plan(rows.select("key", "row.doc_id", "row.source", "row.text"), row_id="key", **options)
    return rows.join(plan.where("copies > 0").select("key", repeats).select("key"), "key").select("row.*")
