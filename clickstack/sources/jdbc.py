"""Parallel reads of relational tables over JDBC.

The read is split on a numeric column into ``num_partitions`` ranges between
``lower`` and ``upper``.  The bounds only set the stride: the first range also
takes nulls and everything below it, the last range everything above, so no
row is filtered out.  Each Spark partition of the read is one range, which
``read_partition`` records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_partitioned_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The table (or an aliased subquery given as ``table``) with ``read_partition`` per row."""
    df = spark.read.jdbc(
        url=url,
        table=table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
    return df.withColumn("read_partition", F.spark_partition_id())


def preview(df: DataFrame, n: int = 20) -> tuple[str, DataFrame]:
    """The schema as text and the first ``n`` rows."""
    return df.schema.simpleString(), df.limit(n)


def person_jdbc_preview(spark: SparkSession, url: str, table: str = "person",
                        properties: dict[str, str] | None = None, lower: int = 0, upper: int = 100,
                        num_partitions: int = 2, rows: int = 20) -> DataFrame:
    """Reads a person table over JDBC in key ranges, prints its schema, names it ``person`` and shows rows.

    The read splits on ``person_id`` (bounds 0 and 100, two ranges by default;
    the bounds never filter rows).  Returns the first ``rows`` rows.
    """
    people = jdbc_partitioned_scan(spark, url, table, "person_id", lower, upper, num_partitions, properties)
    people = people.drop("read_partition")
    people.printSchema()
    people.createOrReplaceTempView("person")
    _, first = preview(people, rows)
    return first
