"""Session helpers: a local session for development and shared scratch folders.

Jobs that write intermediate or output tables put them under the shared folder
the cluster names in ``spark.checkpoint.dir``. On a local master with no such
setting a fresh local folder is used; on a cluster the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "ledgerlens", shuffle_partitions: int = 8,
                  **conf: str) -> SparkSession:
    """A local session with settings suited to development and tests."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


# Settings suggested for large clusters (hundreds of executors, tens of TB):
# adaptive execution re-plans joins and shuffles from measured sizes, merges
# small shuffle partitions and splits skewed ones; file splits of 256 MB keep
# scan tasks few but sized to executor memory.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def apply_large_cluster_settings(spark: SparkSession) -> None:
    """Apply :data:`LARGE_CLUSTER_SETTINGS` that a session may change at runtime."""
    for key, value in LARGE_CLUSTER_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def ship_by_value(module_name: str) -> None:
    """Send functions of ``module_name`` to Python workers by value.

    Functions that run inside tasks are otherwise pickled by reference, which
    needs this package installed on every executor.
    """
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when unset on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if re.fullmatch(r"local(\[[^]]*\])?", sc.master):  # not local-cluster, which has separate workers
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
