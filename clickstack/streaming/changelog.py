"""Durable outputs of streaming queries.

Aggregating streams run in ``update`` mode: each micro-batch emits the groups
whose values changed.  :func:`write_changes` stores every micro-batch's
changes under ``batch=<id>`` of an output folder, overwriting that folder, so
a micro-batch replayed after a failure rewrites the same rows (exactly-once
output on top of the checkpointed source position and state).  The current
value of each group is its row from the latest batch, which
:func:`current_values` picks with a grouped ``max_by`` (partial aggregation,
no window over the whole log).

A long-running stream's log grows with every micro-batch.
:func:`compact_changes` writes the current values up to the newest batch as
one dataset under ``_compacted/upto=<id>``; later reads start from the newest
complete compaction and read only the batches after it (a partition filter on
``batch``), so reading stays proportional to recent changes.
:func:`empty_superseded` then frees the space of what no reader needs any more.

Record streams without aggregation use :func:`append_new_records`: it keeps
only records whose key is not in the output yet, looking up existing keys
only within the offset range of the micro-batch, and appends them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickstack.sinks import paths

BATCH = "batch"


def write_changes(out_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that writes each micro-batch's changed groups under ``batch=<id>``."""
    def handle(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/{BATCH}={batch_id}")

    return handle


COMPACTED = "_compacted"


def _with_batch(schema) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def _latest_compaction(spark: SparkSession, out_path: str) -> int | None:
    folder = f"{out_path.rstrip('/')}/{COMPACTED}"
    done = [
        int(name.split("=", 1)[1])
        for name in paths.list_children(spark, folder)
        if name.startswith("upto=") and paths.is_complete(spark, f"{folder}/{name}")
    ]
    return max(done) if done else None


def _log_rows(spark: SparkSession, out_path: str, schema) -> DataFrame:
    """Compacted values plus the changes written after the compaction, each with its batch id."""
    log = spark.read.schema(_with_batch(schema)).parquet(out_path)
    upto = _latest_compaction(spark, out_path)
    if upto is None:
        return log
    base = spark.read.schema(_with_batch(schema)).parquet(f"{out_path.rstrip('/')}/{COMPACTED}/upto={upto}")
    return base.unionByName(log.where(F.col(BATCH) > F.lit(upto)))


def _latest(log: DataFrame, schema, keys: Sequence[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, F.col(BATCH)), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.col(f"_v.{BATCH}").alias(BATCH))


def current_values(spark: SparkSession, out_path: str, schema, keys: Sequence[str]) -> DataFrame:
    """The latest value of every group in a change log written by :func:`write_changes`."""
    if not paths.exists(spark, out_path):
        return spark.createDataFrame([], schema)
    return _latest(_log_rows(spark, out_path, schema), schema, keys).select(*[f.name for f in schema.fields])


def _sums(log: DataFrame, schema, keys: Sequence[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    return log.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values], F.max(BATCH).alias(BATCH))


def summed_values(spark: SparkSession, out_path: str, schema, keys: Sequence[str]) -> DataFrame:
    """Totals per group of a log whose batches hold increments (each batch written once per batch id)."""
    if not paths.exists(spark, out_path):
        return spark.createDataFrame([], schema)
    return _sums(_log_rows(spark, out_path, schema), schema, keys).select(*[f.name for f in schema.fields])


def compact_changes(spark: SparkSession, out_path: str, schema, keys: Sequence[str],
                    summed: bool = False) -> int | None:
    """Writes the current values (or, with ``summed``, the totals) up to the newest batch as a compaction.

    Returns the newest batch id folded in.
    """
    if not paths.exists(spark, out_path):
        return None
    log = _log_rows(spark, out_path, schema)
    newest = log.agg(F.max(BATCH)).first()[0]
    if newest is None or newest == _latest_compaction(spark, out_path):
        return newest
    upto = log.where(F.col(BATCH) <= F.lit(newest))
    current = _sums(upto, schema, keys) if summed else _latest(upto, schema, keys)
    current.withColumn(BATCH, F.lit(newest).cast("long")).write.mode("overwrite").parquet(
        f"{out_path.rstrip('/')}/{COMPACTED}/upto={newest}"
    )
    return newest


def stored_rows(spark: SparkSession, out_path: str, schema) -> DataFrame:
    """Every row in storage, whatever version of its group it holds."""
    folder = f"{out_path.rstrip('/')}/{COMPACTED}"
    rows = spark.read.schema(schema).parquet(out_path).select(*schema.fieldNames())
    for name in paths.list_children(spark, folder):
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{folder}/{name}"))
    return rows


def empty_superseded(spark: SparkSession, out_path: str, schema) -> None:
    """Overwrites with nothing all batches and compactions that the newest complete compaction replaces.

    Readers that start after that compaction do not look at them.  Call it when those that started before have ended.
    If it is broken off, the next call does the rest.
    """
    upto = _latest_compaction(spark, out_path)
    if upto is None:
        return
    log = spark.read.schema(_with_batch(schema)).parquet(out_path)
    nothing = spark.createDataFrame([], schema).coalesce(1)
    for row in log.where(F.col(BATCH) <= F.lit(upto)).select(BATCH).distinct().collect():
        nothing.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/{BATCH}={row[BATCH]}")
    folder = f"{out_path.rstrip('/')}/{COMPACTED}"
    for name in paths.list_children(spark, folder):
        older = f"{folder}/{name}"
        if int(name.split("=", 1)[1]) < upto and not spark.read.schema(schema).parquet(older).isEmpty():
            nothing.write.mode("overwrite").parquet(older)


def keep_running(stream_writer, checkpoint: str, every: str) -> StreamingQuery:
    """Starts from the saved position and looks for new input at the given interval, until the query is stopped."""
    return stream_writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def run_to_end(stream_writer, checkpoint: str) -> StreamingQuery:
    """Processes everything available now from the saved position, then stops."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def append_new_records(out_path: str, keys: Sequence[str], partition_key: Sequence[str], offset: str,
                       partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """Appends a micro-batch's records whose key is not in the output yet.

    ``partition_key`` names the columns that, together with ``offset``, make
    up ``keys`` (for broker records: topic and partition).  Existing keys are
    read only within each partition's offset range of the batch, which Parquet
    statistics prune to a few row groups.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(list(keys)).withColumn(BATCH, F.lit(batch_id).cast("long"))
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _append_fresh(spark, fresh)
        finally:
            fresh.unpersist()

    def _append_fresh(spark: SparkSession, fresh: DataFrame) -> None:
        if paths.exists(spark, out_path):
            ranges = fresh.groupBy(*partition_key).agg(F.min(offset).alias("lo"), F.max(offset).alias("hi")).collect()
            if ranges:
                cond = F.lit(False)
                for r in ranges:
                    term = F.col(offset).between(r["lo"], r["hi"])
                    for k in partition_key:
                        term = term & (F.col(k).eqNullSafe(F.lit(r[k])))
                    cond = cond | term
                existing = spark.read.schema(fresh.schema).parquet(out_path).where(cond).select(*keys)
                fresh = fresh.join(existing, list(keys), "left_anti")
        writer = fresh.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(out_path)

    return handle
