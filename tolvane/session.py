"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that persist results write under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a
test) is a fresh local folder created and registered.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tolvane") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``, or from the checkpoint folder the
    session already has. A plain local session without either gets a new local
    folder; a cluster session without either is an error, because executors
    cannot share a folder that only this machine has.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[[^,\]]+(,[^\]]+)?\])?", context.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tolvane-"))
    return context.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """Folder a job writes into: ``out`` when given, else ``<work root>/tolvane/<job>``."""
    if out:
        return out.rstrip("/")
    return f"{work_root(spark)}/tolvane/{job}"
