"""Where jobs put the files they make."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep the tables they write there, so every executor sees them and they
    outlive a lost executor. When the setting is absent on a local master, a
    fresh folder is taken and set; on a cluster an absent setting is an error,
    because a machine-local folder would not be shared.
    """
    context = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if configured:
        if context is not None and context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="fieldbook-")
    spark.conf.set("spark.checkpoint.dir", folder)
    if context is not None:
        context.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/fieldbook/{label}-{uuid.uuid4().hex[:12]}"
