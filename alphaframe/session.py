"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "alphaframe", driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions. Time zone is UTC so calendar days
    of landing timestamps are UTC days. ``driver_memory`` only takes effect
    when this call starts the JVM (local mode); on a cluster it is set at submit.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and written tables.

    Read from the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint folder). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is a configuration error.
    The context's checkpoint folder is set from it when missing, so
    ``DataFrame.checkpoint()`` writes there too.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or _named_checkpoint_dir(sc.getCheckpointDir())
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="alphaframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def _named_checkpoint_dir(context_dir: str | None) -> str | None:
    """The folder given to ``setCheckpointDir``: Spark adds one random
    subfolder per application, which would hide what other runs stored."""
    if not context_dir:
        return None
    head, tail = os.path.split(context_dir.rstrip("/"))
    return head if _UUID.fullmatch(tail) else context_dir


_UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run's output."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
