"""Named consumers of message topics that go on where they stopped.

Each consumer owns a folder below a common base: its position (the stream's
checkpoint) and the records it has taken, with keys and values as text.  A run
starts at the position, takes what has landed since and adds it to the records.
A run that is broken off repeats its last micro-batch, and records that were
already stored are not stored again.  Consumers do not affect each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstack.streaming import messages as M


@dataclass(frozen=True)
class Consumer:
    """The consumer ``name`` with its folder below ``base``, which the driver and all executors must share."""

    spark: SparkSession
    base: str
    name: str

    @property
    def folder(self) -> str:
        return f"{self.base.rstrip('/')}/{self.name}"

    def consume(self, stream: DataFrame, topics: Sequence[str] | None = None, every: str | None = None) -> StreamingQuery:
        """Takes the new records of the given topics, or of all.

        Without ``every`` the run ends once everything that has landed is stored.  With an
        interval such as ``"10 seconds"`` it looks for new records that often; the query
        is returned at once and goes on until it is stopped.
        """
        return M.subscribe_decode(stream, topics, f"{self.folder}/records", f"{self.folder}/position", every)

    def records(self) -> DataFrame:
        """Everything the consumer has stored; no rows before its first run."""
        return M.read_records(self.spark, f"{self.folder}/records", M.DECODED_SCHEMA)


def stored_positions(consumers: Sequence[Consumer]) -> DataFrame:
    """How many records each consumer holds of every topic partition, and the last offset among them."""
    spark = consumers[0].spark
    held = spark.createDataFrame([], "consumer string, topic string, partition int, records bigint, lastOffset bigint")
    for consumer in consumers:
        counts = consumer.records().groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("records"), F.max("offset").alias("lastOffset"))
        held = held.union(counts.select(F.lit(consumer.name), "topic", "partition", "records", "lastOffset"))
    return held
