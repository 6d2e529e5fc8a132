"""Grouped aggregates: counts, exact distinct counts, sums, maxima and key/value reduction.

Every aggregate is a ``groupBy`` with built-in functions, so Spark aggregates
partially on the map side and shuffles one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.functions import timeframes as TF

# Sums of DECIMAL(18,2) amounts, exact for up to 10^10 summed lines.
TOTAL_AMOUNT_TYPE = "decimal(28,2)"


def group_count(events: DataFrame, tz: str) -> DataFrame:
    """Events per local calendar day and reading channel (null day and null channel are groups)."""
    return events.groupBy(
        TF.local_date("createTime", tz).alias("eventDate"), F.col("readFrom").alias("channel")
    ).agg(F.count(F.lit(1)).alias("events"))


def group_count_distinct(events: DataFrame) -> DataFrame:
    """Exact distinct non-null users beside the event count, per app and event type."""
    return events.groupBy("appName", "eventType").agg(
        F.count_distinct("userId").alias("users"), F.count(F.lit(1)).alias("events")
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Quantity and exact amount per order number; null order numbers form a group.

    Sums skip nulls, and a sum over only nulls stays null.
    """
    return lines.groupBy("ordernumber").agg(
        F.sum("qty").alias("totalqty"),
        F.sum("amount").cast(TOTAL_AMOUNT_TYPE).alias("totalamount"),
    )


def group_sum(lines: DataFrame) -> DataFrame:
    """Quantity and exact amount per order number."""
    return order_totals(lines)


def group_max(events: DataFrame) -> DataFrame:
    """Latest event time per user id as stored (null and ``'-1'`` are users here)."""
    return events.groupBy("userId").agg(F.max("createTime").alias("lastSeen"))


def reduce_by_key(df: DataFrame, key: str, value_name: str = "hits") -> DataFrame:
    """Add one per row to its key: partial sums per task, then a final sum per key."""
    return df.select(F.col(key), F.lit(1).cast("bigint").alias("one")).groupBy(key).agg(
        F.sum("one").alias(value_name)
    )
