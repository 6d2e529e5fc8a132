"""Row numbers within groups of any size, without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64


def numbered(df: DataFrame, group: str, ties: list[str], name: str = "n", last: Sequence[str] = ()) -> DataFrame:
    """Adds the 0-based position of each row within ``group`` (never null), in the order of a hash of ``ties``.

    Rows are cut into cells of one group and one of 64 hash slices: positions within
    a cell come from a window, and the rows of earlier slices are counted
    beforehand.  Rows with equal ``ties`` come in the order of the columns ``last``.
    ``df`` is read twice, so pass a staged table.
    """
    cell = [group, "_slice"]
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(*ties), F.lit(SLICES)).cast("int"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = cut.groupBy(*cell).agg(F.count("*").alias("_rows"))
    cells = cells.select(*cell, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*cell).orderBy(*ties, *last))
    return (
        cut.withColumn("_within", within)
        .join(cells, cell)
        .withColumn(name, F.col("_before") + F.col("_within") - 1)
        .select(*df.columns, name)
    )
