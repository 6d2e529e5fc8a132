"""Readers of the input tables kept as Parquet datasets in one folder, one dataset per table.

Each reader projects the declared columns, so a later ``select`` prunes the
Parquet read schema and filters on raw columns reach the scan as pushed
filters.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack import schemas
from clickstack.functions.timeframes import local_date
from clickstack.sinks import paths


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of the Parquet files landing in it.

    A table kept as one file is streamed from its folder with a file-name
    filter, so files of other tables in the folder are not read.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if paths.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _declared(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return read_table(spark, folder, name).select(*[f.name for f in schema.fields])


EVENT_DAY = "eventDay"


def user_behaviors(spark: SparkSession, folder: str, days: tuple[date, date] | None = None) -> DataFrame:
    """Behaviour events: the document id and the eleven declared fields.

    With ``days`` (first and last local day a job needs) and a table laid out
    by :func:`write_events_by_day`, only the day directories around those days
    are read.  The range is widened by one day on each side, so it
    holds for any time zone; jobs still filter ``createTime`` exactly.
    """
    df = read_table(spark, folder, "user_behaviors")
    if days is not None and EVENT_DAY in df.columns:
        first, last = days
        df = df.where(F.col(EVENT_DAY).between(first - timedelta(days=1), last + timedelta(days=1)))
    return df.select(*[f.name for f in schemas.BEHAVIOR_SCHEMA.fields])


def write_events_by_day(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Lays out behaviour events partitioned by their UTC day (events without a time go to the null day).

    Rows are range-partitioned by day and event time, then sorted by event
    time, so each task writes one or two day folders, a busy day is spread over
    several tasks and files (as are events without a time, by a hash of their id), and each file covers a narrow time range that
    Parquet statistics can skip.
    """
    (
        events.withColumn(EVENT_DAY, local_date("createTime", "UTC"))
        .repartitionByRange(EVENT_DAY, "createTime", F.xxhash64("_id"))
        .sortWithinPartitions(EVENT_DAY, "createTime")
        .write.mode(mode)
        .partitionBy(EVENT_DAY)
        .parquet(path)
    )


def behavior_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw behaviour documents: ``_id`` and the extended-JSON text ``doc``."""
    return read_table(spark, folder, "behavior_docs").select("_id", "doc")


def behavior_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the report store."""
    return _declared(spark, folder, "behavior_statistics", schemas.STORE_SCHEMA)


def order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _declared(spark, folder, "order_headers", schemas.ORDER_HEADER_SCHEMA)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _declared(spark, folder, "order_lines", schemas.ORDER_LINE_SCHEMA)


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _declared(spark, folder, "text_lines", schemas.TEXT_SCHEMA)


def access_hits(spark: SparkSession, folder: str) -> DataFrame:
    return _declared(spark, folder, "access_hits", schemas.ACCESS_HIT_SCHEMA)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return _declared(spark, folder, "messages", schemas.MESSAGE_SCHEMA)


def person(spark: SparkSession, folder: str) -> DataFrame:
    return _declared(spark, folder, "person", schemas.PERSON_SCHEMA)
