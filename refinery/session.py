"""Session settings and the shared storage locations the jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; callers may pass their own builder instead.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed intermediates are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "refinery", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stream state.

    It is read from ``spark.checkpoint.dir``. When the setting is missing, the
    folder ``_checkpoints`` under the warehouse is used and registered as the
    session's checkpoint folder, so that every executor sees the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of a table written by this package: <warehouse>/<db>.db/<table>."""
    database, _, table = name.rpartition(".")
    database = database or "default"
    return f"{warehouse_root(spark)}/{database}.db/{table}"


def table_of_input(name: str, root: str) -> str:
    """A table name of its own for each input folder, for tables that grow from run to run."""
    return f"{name}_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store), checked from the driver."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
