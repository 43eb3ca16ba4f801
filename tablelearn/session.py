"""Session construction and shared working folders.

Jobs that cut lineage or publish tables write under the folder that the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, object store, NFS) on a real cluster; only a ``local[...]``
master may fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tablelearn",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  When neither is set and the master is local, a
    fresh temporary folder is created and registered; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage before running tablelearn jobs")
    path = tempfile.mkdtemp(prefix="tablelearn-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder below which jobs write: ``root``, or one below the checkpoint root."""
    return root.rstrip("/") if root else checkpoint_root(spark) + "/tablelearn-output"


def new_output_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder that no earlier run used, below ``root`` or the checkpoint root."""
    return f"{output_root(spark, root)}/{job}-{uuid.uuid4().hex[:12]}"
