"""Audits: sales orders that distort the location totals, and stored reports that no longer match the events.

Both compare two tables by a key that may be null.  Each side is first reduced
to one row per key, with as little as the comparison needs; the two are then
stacked and grouped by the key.  Grouping takes null as equal to null, which a
join does not, and a key with very many rows reaches the last step as one row
per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.functions import timeframes as TF
from clickstack.functions.predicates import all_present, in_codes, is_view, text_equals
from clickstack.operators.aggregates import TOTAL_AMOUNT_TYPE
from clickstack.plans.behavior import READ_CHANNEL
from clickstack.schemas import ORDER_LINE_SCHEMA

ORDER_AUDIT_COLUMNS = ["ordernumber", "headerRows", "locations", "lineRows", "repeatedLines", "amount", "countedAmount"]
COUNTED_AMOUNT_TYPE = "decimal(38,2)"


def order_audit(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose missing, repeated or conflicting headers and lines distort the sales totals per location.

    An order is listed if its number is null, it has no header or several, it has no lines, or a line is
    stored more than once.  ``amount`` is what its lines add up to, ``countedAmount`` what the order adds to the totals per
    location, where every line counts once per header row and lines without a number count nowhere.
    """
    no_header = [F.lit(0).cast("bigint").alias(c) for c in ("headerRows", "locations")]
    distinct_lines = lines.groupBy(*ORDER_LINE_SCHEMA.fieldNames()).agg(F.count(F.lit(1)).alias("stored"))
    per_lines = distinct_lines.groupBy("ordernumber").agg(
        F.sum("stored").alias("lineRows"),
        F.sum(F.col("stored") - 1).alias("repeatedLines"),
        F.sum((F.col("amount") * F.col("stored")).cast(TOTAL_AMOUNT_TYPE)).alias("amount"),
    ).select("ordernumber", *no_header, "lineRows", "repeatedLines", "amount")
    per_headers = headers.groupBy("ordernumber", "locationid").agg(F.count(F.lit(1)).alias("stored")).groupBy(
        "ordernumber").agg(F.sum("stored").alias("headerRows"), F.count("locationid").alias("locations"))
    orders = (
        per_lines.unionByName(per_headers, allowMissingColumns=True)
        .groupBy("ordernumber")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ORDER_AUDIT_COLUMNS[1:5]],
             F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_AMOUNT_TYPE).alias("amount"))
    )
    counted = F.when(F.col("ordernumber").isNull(), F.lit(0)).otherwise(F.col("amount") * F.col("headerRows"))
    distorts = (F.col("ordernumber").isNull() | (F.col("headerRows") != 1) | (F.col("lineRows") == 0)
                | (F.col("repeatedLines") > 0))
    return orders.where(distorts).withColumn("countedAmount", counted.cast(COUNTED_AMOUNT_TYPE)).select(*ORDER_AUDIT_COLUMNS)


def report_store_audit(events: DataFrame, stored: DataFrame, tz: str) -> DataFrame:
    """Every stored or due channel count, with its ``status`` against the events as they are now.

    ``missing``: due but not stored; ``surplus``: stored without any event; ``repeated``: stored more than
    once; ``right``; ``stale``: stored with another count, as after late events.
    """
    key = ["appName", "analysisDate", "channel"]
    due = (
        events.where(is_view() & all_present("newsId", "createTime") & in_codes("readFrom"))
        .groupBy("appName", TF.local_date("createTime", tz).alias("analysisDate"), F.col("readFrom").alias("channel"))
        .agg(F.count(F.lit(1)).alias("eventCount"))
    )
    kept = stored.where(text_equals("analysisType", READ_CHANNEL)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("storedRows"), F.sum("readCount").alias("storedCount"))
    status = (
        F.when(F.col("storedRows") == 0, "missing")
        .when(F.col("eventCount") == 0, "surplus")
        .when(F.col("storedRows") > 1, "repeated")
        .when(F.col("storedCount") == F.col("eventCount"), "right")
        .otherwise("stale")
    )
    return (
        due.unionByName(kept, allowMissingColumns=True)
        .groupBy(*key)
        .agg(F.coalesce(F.sum("storedRows"), F.lit(0)).alias("storedRows"), F.sum("storedCount").alias("storedCount"),
             F.coalesce(F.sum("eventCount"), F.lit(0)).alias("eventCount"))
        .withColumn("status", status)
    )
