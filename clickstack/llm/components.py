"""Connected components of a graph that is held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """(id, class_id) for every node of the links (a, b); class_id is the smallest id of the component.

    Each round every class joins the smallest class it is linked to, and only links
    between different classes go on, so the links shrink from round to round.
    Every round is written to the shared work folder.
    """
    open_links = staged(links.where("a != b").select("a", "b").distinct(), "links")
    if open_links.isEmpty():
        return open_links.toDF("id", "class_id")
    nodes = open_links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    classes = nodes.withColumn("class_id", F.col("id"))
    while not open_links.isEmpty():
        ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        nearest = open_links.select(ends.alias("e")).groupBy(F.col("e.a").alias("old")).agg(F.min("e.b").alias("new"))
        moves = staged(nearest.where("new < old"), "class-moves")
        classes = moved(classes, moves, "class_id")
        open_links = staged(moved(moved(open_links, moves, "a"), moves, "b").where("a != b").distinct(), "links")
    return staged(classes, "classes")


def moved(df: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """``df`` with the ids of a column replaced where they moved."""
    return df.join(moves.withColumnRenamed("old", column), column, "left").withColumn(
        column, F.coalesce("new", column)).drop("new").select(df.columns)
