"""Behaviour reports kept up to date as events arrive (Structured Streaming).

Each report is a streaming aggregation whose state (in the state store) and
source position live in the query's checkpoint, so a stopped query resumes
where it left off.  Exact distinct visitors are kept in two levels: the
stream counts views per ``(group, user)``; the report counts the users of a
group and sums their views when it is read.  There is no watermark, because
events that arrive days late must still count toward their own day; the state
therefore holds one entry per group (per group and user for UV reports).
A RocksDB state store provider keeps such state off the JVM heap.

The ``*_STATE`` schemas describe each stream's change log (see
:mod:`clickstack.streaming.changelog`); the ``*_view`` functions read the
current values from it, and ``compact_changes`` keeps those reads short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstack.functions import predicates as P
from clickstack.functions import timeframes as TF
from clickstack.functions.text import space_tokens
from clickstack.plans import behavior as B
from clickstack.schemas import BEHAVIOR_SCHEMA, TEXT_SCHEMA
from clickstack.streaming.changelog import (
    compact_changes,
    current_values,
    empty_superseded,
    run_to_end,
    stored_rows,
    write_changes,
)


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Behaviour events landing as Parquet files under ``path``, read as a stream."""
    reader = spark.readStream.schema(BEHAVIOR_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines landing as Parquet files (column ``value``) under ``path``, read as a stream."""
    reader = spark.readStream.schema(TEXT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(agg: DataFrame, out: str, checkpoint: str) -> None:
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(write_changes(out)), checkpoint)


# --- per-user view counts (state of the exact UV reports) ---------------------------------------

PRODUCT_STATE = T.StructType(
    [
        T.StructField("appName", T.StringType()),
        T.StructField("newsId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("views", T.LongType()),
    ]
)

DAILY_STATE = T.StructType(
    [
        T.StructField("appName", T.StringType()),
        T.StructField("statisDate", T.DateType()),
        T.StructField("userId", T.StringType()),
        T.StructField("views", T.LongType()),
    ]
)

VISITOR_STATE = T.StructType(
    [
        T.StructField("appName", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("visitTime", T.TimestampType()),
    ]
)

CHANNEL_STATE = T.StructType(
    [
        T.StructField("analysisDate", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("readCount", T.LongType()),
    ]
)

WORD_STATE = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def update_product_views(events: DataFrame, out: str, checkpoint: str) -> None:
    """Streams identified views into per (app, item, user) view counts, resuming from ``checkpoint``."""
    views = events.where(P.identified_view())
    _run(views.groupBy("appName", "newsId", "userId").agg(F.count(F.lit(1)).alias("views")), out, checkpoint)


PRODUCT_STATE_KEYS = ["appName", "newsId", "userId"]


def product_popularity_view(spark: SparkSession, out: str, shop: str) -> DataFrame:
    """Current product popularity from the per-user counts: users per (app, item) and their views."""
    return _popularity(current_values(spark, out, PRODUCT_STATE, PRODUCT_STATE_KEYS), shop)


def _popularity(state: DataFrame, shop: str) -> DataFrame:
    return (
        state.groupBy("appName", "newsId")
        .agg(F.count(F.lit(1)).alias("uv"), F.sum("views").alias("pv"))
        .withColumns({"shopId": F.lit(shop), "statisType": F.lit(B.STATIS_SHOP_PRODUCT)})
        .select(*B.PRODUCT_COLUMNS)
    )


def compact_product_views(spark: SparkSession, out: str, shop: str) -> DataFrame:
    """Shrinks the report's changes to one row per app, item and user, and returns the report from all rows stored then.

    The running report goes on from its position afterwards.
    """
    compact_changes(spark, out, PRODUCT_STATE, PRODUCT_STATE_KEYS)
    empty_superseded(spark, out, PRODUCT_STATE)
    return _popularity(stored_rows(spark, out, PRODUCT_STATE), shop)


def update_daily_views(events: DataFrame, tz: str, out: str, checkpoint: str) -> None:
    """Streams identified views into per (app, local day, user) view counts; late events count on their own day."""
    views = events.where(P.identified_view())
    agg = views.groupBy("appName", TF.local_date("createTime", tz).alias("statisDate"), "userId").agg(
        F.count(F.lit(1)).alias("views")
    )
    _run(agg, out, checkpoint)


def daily_traffic_view(spark: SparkSession, out: str, shop: str) -> DataFrame:
    """Current exact daily unique visitors and page views per app and day."""
    state = current_values(spark, out, DAILY_STATE, ["appName", "statisDate", "userId"])
    return (
        state.groupBy("appName", "statisDate")
        .agg(F.count(F.lit(1)).alias("uv"), F.sum("views").alias("pv"))
        .withColumns({"shopId": F.lit(shop), "statisType": F.lit(B.STATIS_SHOP)})
        .select(*B.SHOP_TRAFFIC_COLUMNS)
    )


def update_latest_visits(events: DataFrame, out: str, checkpoint: str) -> None:
    """Streams identified views into the latest view time per (app, user)."""
    views = events.where(P.identified_view())
    _run(views.groupBy("appName", "userId").agg(F.max("createTime").alias("visitTime")), out, checkpoint)


def recent_visitors_view(spark: SparkSession, out: str, shop: str, k: int = 100) -> DataFrame:
    """The current ``k`` most recent visitors over all apps."""
    state = current_values(spark, out, VISITOR_STATE, ["appName", "userId"])
    return B.top_visitors(state, shop, k)


def update_channel_counts(events: DataFrame, app: str, tz: str, out: str, checkpoint: str) -> None:
    """Streams one app's views into counts per local day and reading channel."""
    counted = events.where(P.channel_view(app))
    agg = counted.groupBy(
        TF.local_date("createTime", tz).alias("analysisDate"), F.col("readFrom").alias("channel")
    ).agg(F.count(F.lit(1)).alias("readCount"))
    _run(agg, out, checkpoint)


def channel_counts_view(spark: SparkSession, out: str, app: str) -> DataFrame:
    """Current channel counts in the channel report's shape."""
    state = current_values(spark, out, CHANNEL_STATE, ["analysisDate", "channel"])
    return state.withColumns({"analysisType": F.lit(B.READ_CHANNEL), "appName": F.lit(app)}).select(
        *B.READ_CHANNEL_COLUMNS
    )


def update_word_counts(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Streams text lines into running word counts."""
    words = lines.select(F.explode(space_tokens("value")).alias("word"))
    _run(words.groupBy("word").agg(F.count(F.lit(1)).alias("count")), out, checkpoint)


def word_counts_view(spark: SparkSession, out: str) -> DataFrame:
    """Current word counts."""
    return current_values(spark, out, WORD_STATE, ["word"])
