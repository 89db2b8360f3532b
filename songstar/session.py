"""Where jobs put the files they write.

Jobs that materialise tables (staging, star tables, checkpoints of streams)
write below one shared root. On a cluster that root is the folder named by
``spark.checkpoint.dir``, which every executor can reach. Only a local
session without that setting gets a private temporary folder, so tests can
run without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job output.

    It is the checkpoint folder of the application (``spark.checkpoint.dir``).
    Only a local session without one gets a fresh temporary folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no SparkContext: use the setting.
        root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if not root:
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
        return root.rstrip("/")
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="songstar-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count; a non-numeric setting falls back to 200."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200


def join_path(root: str, *parts: str) -> str:
    """Join path parts with single slashes; works for URIs as well as local paths."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
