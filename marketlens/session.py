"""Session settings the jobs rely on, and where jobs keep their working tables.

All dates in this package are UTC calendar dates, so every job pins the session time
zone to UTC before it builds a plan.

Jobs that write (stream checkpoints, rebuilt tables, lineage cuts) put their files
under the shared folder that the cluster names in ``spark.checkpoint.dir``. That
folder must be visible to every executor (HDFS, S3, ABFS, ...). Only a local session
without that setting gets a fresh private folder, which is how tests run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so casts to date give UTC calendar dates."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Return the shared working folder of the session.

    It is read from ``spark.checkpoint.dir``. When that is unset and the session is
    local, a private folder is made and recorded, so later calls agree. A cluster
    session without the setting is refused: a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors before running jobs"
            )
        root = tempfile.mkdtemp(prefix="marketlens-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder, unique to one run of ``job``, under the shared working folder."""
    return os.path.join(shared_root(spark), "marketlens", job, uuid.uuid4().hex)


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")
