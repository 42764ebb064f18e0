"""Session-level helpers: where jobs may write intermediate and staged data.

On a cluster, jobs never write to a machine-local temporary folder.  Everything they stage
(checkpoints, Parquet outputs, saved models) goes below the shared folder the
cluster names in ``spark.checkpoint.dir``; each job takes a fresh sub-folder so
that reruns never collide and nothing written earlier is touched.  Only a
``local[...]`` session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, failing clearly if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session: its own disk is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scalelab-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach "
        "(for example on HDFS or object storage) before running scalelab jobs"
    )


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the checkpoint root, named after ``label``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/scalelab/{label}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is sized for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
