"""Quality of behaviour events: how late they arrive, and events that clients sent twice.

A document id's first 8 hex digits are the second the document was stored,
so ``stored - createTime`` is how late an event arrived.  A daily snapshot
taken shortly after midnight misses the events of that day that arrive
later; the profile per event day shows how many that are, and so how long to
wait before snapshotting or how many days a backfill must cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.functions import timeframes as TF
from clickstack.schemas import BEHAVIOR_COLUMNS
from clickstack.sources.tables import table_path

HOUR = 3600
DAY = 86400
PROFILE_COLUMNS = ["eventDate", "events", "late_1h", "late_1d", "late_7d", "max_lateness_seconds"]


def late_event_profile(events: DataFrame, tz: str) -> DataFrame:
    """Per local event day: events, events stored more than 1 hour / 1 day / 7 days late, and the largest delay.

    Events without a time form the null day; their delay is unknown and not counted as late.
    """
    lateness = TF.seconds_between("createTime", TF.object_id_time("_id"))
    return (
        events.select(TF.local_date("createTime", tz).alias("eventDate"), lateness.alias("late"))
        .groupBy("eventDate")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("late") > HOUR, 1)).alias("late_1h"),
            F.count(F.when(F.col("late") > DAY, 1)).alias("late_1d"),
            F.count(F.when(F.col("late") > 7 * DAY, 1)).alias("late_7d"),
            F.max("late").alias("max_lateness_seconds"),
        )
        .select(*PROFILE_COLUMNS)
    )


def events_once(events: DataFrame) -> DataFrame:
    """One row per event, the one with the smallest ``_id``, and how many ``copies`` the event had.

    A client that gets no answer sends its event again, and the copy is stored under a new id.  Rows
    are one event if they are equal in every other field and tell a time; rows that tell none cannot be told apart from
    new events and all stay.  The rows of an event are counted where they are read, so an event sent very often is no burden.
    """
    fields = [c for c in BEHAVIOR_COLUMNS if c != "_id"]
    own = F.when(~TF.tells_time(), F.col("_id")).alias("own")
    return events.groupBy(*fields, own).agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("copies")).select(
        *BEHAVIOR_COLUMNS, "copies")


def remove_client_retries(events: DataFrame, folder: str) -> DataFrame:
    """Writes the events without retries as the ``user_behaviors`` table of a new folder, and returns them with their copies."""
    spark = events.sparkSession
    events_once(events).write.parquet(f"{folder}/copies")
    once = spark.read.parquet(f"{folder}/copies")
    once.drop("copies").write.parquet(table_path(folder, "user_behaviors"))
    return once
