"""Session settings and shared folders.

Clock semantics of the audit columns assume a UTC session time zone: instants
are rendered to Paris wall-clock text explicitly, never through the session
zone.  Work folders live under the cluster's checkpoint folder, which every
executor can reach; the library never invents a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (UTC clock, AQE, Arrow)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Only a local-mode session (one machine, where every task sees the same
    disk) may fall back to a fresh temporary folder; on a cluster an unset
    folder is an error, because a machine-local one would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/lakeshot/{purpose}/{uuid.uuid4().hex}"


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as a parquet table in a fresh work folder.

    For steps of many short rounds: where they read checkpoints instead, the driver
    serialised rows along with each stage, and its memory grew.
    """
    folder = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
