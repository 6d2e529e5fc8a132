"""Session helpers: a local session for tests and benchmarks, and the shared work folder.

Jobs never change session settings.  The only thing they read from the session
is the shared folder named by ``spark.checkpoint.dir``; staged results,
snapshots, stream checkpoints and stream outputs of the table-folder entry
points live below it, so that they survive the loss of any executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def local_session(cores: int = 8, app_name: str = "clickstack", extra: dict | None = None) -> SparkSession:
    """A local-mode session sized for ``cores`` threads, with AQE on and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    On a cluster this is ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``); a cluster session without either is an
    error.  Only a local session gets a private folder, which is registered as the
    session's checkpoint folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="clickstack-work-")
        spark.sparkContext.setCheckpointDir(root)
        _LOCAL_ROOTS[key] = spark.sparkContext.getCheckpointDir() or root
    return _LOCAL_ROOTS[key].rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
