"""Named persistent tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Names the Parquet data at ``location`` as the persistent table ``name``, without copying it.

    The table is external: dropping or replacing it leaves the files alone, and a
    metastore-backed catalog (``enableHiveSupport``) keeps the definition across sessions.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a named table, as stored."""
    return spark.table(name)


def register_bucketed(spark: SparkSession, df: DataFrame, name: str, key: str, buckets: int, location: str) -> None:
    """Stores ``df`` as the persistent table ``name``, hash-bucketed and sorted by ``key``.

    Tables bucketed the same way on the join key (same key, same bucket count)
    are joined and aggregated by that key without shuffling either side, which
    pays off when the same large tables are joined by several jobs.
    """
    (
        df.write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", location)
        .saveAsTable(name)
    )
