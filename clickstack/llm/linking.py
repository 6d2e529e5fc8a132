"""Classes of linked texts, found by comparing few leaders with all other members of their buckets.

Texts with a bucket in common are candidates.  The most central text of each bucket
meets all members of other classes, and a few more leaders follow.  A group of near copies has a text that most others were made from; once that one
has led, the group is a single class, so it costs a few comparisons a member and not one a pair.
All pairs that are left between different classes are compared in the end, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickstack.llm.components import components, moved
from clickstack.llm.staging import staged

#: Members that are compared with one leader in one run of rows.
TOGETHER = 512


def linked_classes(
    entries: DataFrame,
    texts: DataFrame,
    prepared: Callable,
    close: Callable,
    may_link: Callable[[Column, Column], Column],
    leaders: tuple[int, ...] = (1, 16),
    shared: bool = False,
) -> DataFrame:
    """(id, class_id) for every id in ``entries`` that belongs to a class with a smaller id.

    ``entries`` has bucket, id, rank (small for texts that many others resemble; the same in
    all entries of an id), opens (of two entries that link, one at least must have it true) and
    traits of the entry; ``texts`` has id and text, of other documents too.  ``may_link`` tells from two entries, given as
    structs, whether their texts can be linked at all; ``close`` decides on two texts, each as
    ``prepared`` returns it.  Where all entries of an id have the same traits, they can be one row whose bucket is the
    list of all its buckets; a text that changes its class then does so once and not in every bucket.

    Each bucket has so many ``leaders`` in each round, those of earlier rounds included; all remaining pairs follow.
    ``shared`` says that every bucket of ``entries`` holds several ids and an entry that opens.
    """
    listed = isinstance(entries.schema["bucket"].dataType, ArrayType)
    rows = entries.withColumn("class_id", F.col("id"))
    members = staged(_members(rows), "entries")
    members = members if shared else _mixed(members)
    candidates = members.select("m.id").distinct().hint("merge")  # they grow with the corpus, so they are never broadcast
    texts = staged(texts.join(candidates, "id", "left_semi"), "candidate-texts")
    classes = rows.select("id", "class_id").limit(0)
    checked = None
    rounds = [*leaders, None]
    while rounds and not members.isEmpty():
        count = rounds.pop(0)
        led = None if count is None else staged(_first(members, count), "leaders")
        pairs = _all_pairs(members) if led is None else _led_pairs(members, led)
        pairs = pairs.where((F.col("a.class_id") != F.col("b.class_id")) & may_link(F.col("a"), F.col("b")))
        pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"),
                             F.col("a.class_id").alias("x"), F.col("b.class_id").alias("y")).distinct()
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = staged(pairs, "pairs")
        moves = components(staged(confirmed(pairs, texts, prepared, close), "links")).where("id != class_id")
        classes = moved(classes, moves.toDF("old", "new"), "class_id").union(moves)
        if rounds:
            checked = pairs.select("a", "b") if checked is None else checked.union(pairs.select("a", "b"))
            rows = rows if listed else members.select("bucket", "m.*")
            rows = staged(moved(rows, moves.toDF("old", "new"), "class_id"), "moved-entries")
            members = _mixed(_members(rows))
    return staged(classes, "classes")


def _members(rows: DataFrame) -> DataFrame:
    """(bucket, m) for every bucket of every row; m holds the other columns and is ordered by rank."""
    traits = [c for c in rows.columns if c not in ("bucket", "rank", "id", "class_id")]
    listed = isinstance(rows.schema["bucket"].dataType, ArrayType)
    bucket = F.explode("bucket").alias("bucket") if listed else F.col("bucket")
    return rows.select(bucket, F.struct("rank", "id", "class_id", *traits).alias("m"))


def _first(members: DataFrame, count: int) -> DataFrame:
    """The ``count`` most central members of each bucket."""
    if count == 1:
        return members.groupBy("bucket").agg(F.min("m").alias("m"))
    order = Window.partitionBy("bucket").orderBy("m")
    return members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def _led_pairs(members: DataFrame, led: DataFrame) -> DataFrame:
    """Pairs (a, b) of a leader and a member of its bucket; a has the smaller rank."""
    return members.withColumnRenamed("m", "b").join(led.withColumnRenamed("m", "a"), "bucket").where("a < b").select("a", "b")


def _mixed(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes and an entry that opens."""
    spread = members.groupBy("bucket").agg(
        F.min("m.class_id").alias("x"), F.max("m.class_id").alias("y"), F.max("m.opens").alias("opens"))
    mixed = spread.where("x != y and opens").select("bucket")
    return staged(members.join(mixed, "bucket", "left_semi"), "bucket-members")


def _all_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a bucket's members that one entry opens, without those within its largest class; a has the smaller rank."""
    sizes = members.groupBy("bucket", F.col("m.class_id").alias("class_id")).agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max_by("class_id", F.struct("n", "class_id")).alias("main"))
    is_main = (members["bucket"] == main["bucket"]) & (members["m.class_id"] == main["main"])
    others = members.join(main, is_main, "left_anti").withColumnRenamed("m", "o")
    met = others.join(members, "bucket").where("(o.opens or m.opens) and o.class_id != m.class_id")
    return met.select(F.least("o", "m").alias("a"), F.greatest("o", "m").alias("b"))


def confirmed(pairs: DataFrame, texts: DataFrame, prepared: Callable, close: Callable) -> DataFrame:
    """The classes (x, y) of those pairs (a, b, x, y) whose texts are close.

    Each text ``a`` travels once for up to about ``TOGETHER`` partners, and rows are compared as they stream by.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / TOGETHER).alias("parts"))
    cut = pairs.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")))
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    leaders = parts.select("a", part, F.col("a").alias("id"), F.lit(None).alias("x"), F.lit(None).alias("y"))
    wanted = cut.select("a", "part", F.col("b").alias("id"), "x", "y").union(leaders)
    rows = wanted.join(texts, "id").repartition("a", "part").sortWithinPartitions("a", "part", F.col("x").isNotNull())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = None
        for batch in batches:
            found = []
            for text, x, y in zip(batch["text"], batch["x"].to_pylist(), batch["y"].to_pylist()):
                if x is None:
                    leader = prepared(text.as_py())
                elif close(leader, prepared(text.as_py())):
                    found.append((x, y))
            columns = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["x", "y"])

    return rows.select("text", "x", "y").mapInArrow(compare, "x long, y long").toDF("a", "b")
