"""Items that are often sold together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_pairs(order_lines: DataFrame, one_in: int = 10_000, together: int = 1000) -> DataFrame:
    """Pairs of items that at least one in ``one_in`` orders hold, each in both directions.

    ``confidence`` is the share of the orders with ``itemid`` that hold ``withItem`` too, ``lift`` how
    many times that is the share of all orders.  A pair is never more frequent than its items, so items below the
    support are left out before any pair is made.  A large order is paired in parts: each part
    of up to about ``together`` of its items meets all of them, so no task makes all pairs of one order.
    """
    lines = order_lines.where("ordernumber is not null").select("ordernumber", "itemid").distinct()
    total = lines.select(F.count_distinct("ordernumber")).first()[0]
    held = lines.where("itemid is not null")
    frequent = held.groupBy("itemid").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") * one_in >= total)
    baskets = held.join(frequent.select("itemid"), "itemid", "left_semi")
    parts = baskets.groupBy("ordernumber").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("parts"))
    sized = baskets.join(parts, "ordernumber")
    left = sized.select("ordernumber", "itemid", F.pmod(F.xxhash64("itemid"), F.col("parts")).cast("int").alias("part"))
    right = sized.select("ordernumber", F.col("itemid").alias("withItem"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (
        left.join(right, ["ordernumber", "part"]).where("itemid < withItem")
        .groupBy("itemid", "withItem").agg(F.count(F.lit(1)).alias("orders"))
    )
    counted = pairs.join(frequent.select("itemid", F.col("held").alias("a")), "itemid").join(
        frequent.select(F.col("itemid").alias("withItem"), F.col("held").alias("b")), "withItem"
    ).where(F.col("orders") * one_in >= total)
    lift = F.col("orders").cast("double") * total / (F.col("a").cast("double") * F.col("b"))
    return counted.select(
        F.explode(F.array(
            F.struct("itemid", "withItem", "orders", (F.col("orders") / F.col("a")).alias("confidence"), lift.alias("lift")),
            F.struct(F.col("withItem").alias("itemid"), F.col("itemid").alias("withItem"), "orders",
                     (F.col("orders") / F.col("b")).alias("confidence"), lift.alias("lift")),
        )).alias("pair")
    ).select("pair.*")
