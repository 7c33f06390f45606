"""Session-level helpers: where jobs may write, and bounded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    Uses the checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (or one already set on the SparkContext).  Only a local-mode session with
    no setting gets a fresh private folder, so tests run without setup; on a
    cluster a missing setting is an error, because a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="bidlens-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under :func:`work_dir` for one output."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or "://" not in path


def local_fs_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can list a local folder."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def bounded_broadcast(df: DataFrame, max_rows: int, what: str = "table") -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    Counting a dimension table is one small job.  Above the bound the plain
    DataFrame is returned and Spark falls back to a shuffled join, so the
    result is the same either way; only the strategy changes.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    return df


def checkpoint_table(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts lineage for iterative algorithms and survives executor loss, unlike
    a local checkpoint.
    """
    path = new_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
