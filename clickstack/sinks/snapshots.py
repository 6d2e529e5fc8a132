"""Reusable Parquet snapshots of a time window of source rows.

A window's snapshots live under ``<base>/window=<start millis>-<end millis>``,
keyed by both bounds.  Every write goes to a new version folder
``v=<sequence>-<id>`` below it, numbered one above the newest version present,
and a version counts as present only when its writer left the success
marker; readers take the complete version with the highest number (a window
folder written without versions, holding its own success marker, is read as
it is).  Reading through a snapshot writes it on a miss and then always reads
the rows back from it, so one run never scans the source twice and later runs
reuse the snapshot even if the source has changed.  A refresh writes a new
version, so an earlier or concurrent writer's files are never removed, and
readers switch to the new rows once it is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickstack.functions import timeframes as TF
from clickstack.sinks import paths


def snapshot_path(base: str, start: datetime, end: datetime) -> str:
    """The folder holding every version of the window's snapshot."""
    start_ms = TF.to_micros(start) // 1000
    end_ms = TF.to_micros(end) // 1000
    return f"{base.rstrip('/')}/window={start_ms}-{end_ms}"


def _versions(spark: SparkSession, window: str) -> list[tuple[int, str, bool]]:
    """(number, folder name, complete) of every version folder of a window."""
    found = []
    for name in paths.list_children(spark, window):
        number = name[2:].partition("-")[0]
        if name.startswith("v=") and number.isdigit():
            found.append((int(number), name, paths.is_complete(spark, f"{window}/{name}")))
    return found


def current_version(spark: SparkSession, base: str, start: datetime, end: datetime) -> str | None:
    """The newest complete version of the window's snapshot, or None."""
    window = snapshot_path(base, start, end)
    complete = [(number, name) for number, name, done in _versions(spark, window) if done]
    if complete:
        return f"{window}/{max(complete)[1]}"
    if paths.is_complete(spark, window):
        return window
    return None


def _new_version(spark: SparkSession, base: str, start: datetime, end: datetime) -> str:
    window = snapshot_path(base, start, end)
    number = max([n for n, _, _ in _versions(spark, window)], default=0) + 1
    return f"{window}/v={number}-{uuid.uuid4().hex[:8]}"


def read_through(
    spark: SparkSession,
    extract: Callable[[datetime, datetime], DataFrame],
    start: datetime,
    end: datetime,
    base: str,
    refresh: bool = False,
) -> DataFrame:
    """Rows of the window ``[start, end)``, read from its snapshot.

    ``extract(start, end)`` defines the source rows of the window; it runs only
    when no complete snapshot exists, or when ``refresh`` is asked for, in
    which case a new version replaces the old one for every later reader.
    """
    current = None if refresh else current_version(spark, base, start, end)
    if current is not None:
        return spark.read.parquet(current)
    source = extract(start, end)
    schema = source.schema
    target = _new_version(spark, base, start, end)
    source.write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)


def read_snapshots(spark: SparkSession, base: str, windows: list[tuple[datetime, datetime]]) -> DataFrame:
    """Rows of the current snapshots of several windows, read as one dataset."""
    folders = []
    for start, end in windows:
        current = current_version(spark, base, start, end)
        if current is None:
            raise FileNotFoundError(f"no complete snapshot at {snapshot_path(base, start, end)}")
        folders.append(current)
    return spark.read.parquet(*folders)
