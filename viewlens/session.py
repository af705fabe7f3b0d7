"""Session helpers: a local session for tests and tools, and the shared folder
that jobs use for checkpoints and intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "viewlens") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("VIEWLENS_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


#: Rows that a task sorts or aggregates at once.
TASK_ROWS = 200_000


def partitions_for(*stored_rows: DataFrame) -> int:
    """Number of partitions that keeps a task's memory the same, however many rows there are.

    The rows are counted, which for stored tables takes only the files' own row counts.
    """
    rows = sum(part.count() for part in stored_rows)
    return max(stored_rows[0].sparkSession.sparkContext.defaultParallelism, rows // TASK_ROWS + 1)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints (``spark.checkpoint.dir``).

    On a cluster it must be configured: executors can be lost at any time, so
    lineage is cut into that shared folder and never into machine-local disk.
    A local-mode session without one gets a fresh folder of its own, because
    there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="viewlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows written once as Parquet under the shared checkpoint folder, and read back.

    This cuts the lineage as a checkpoint does, in a fraction of its disk space.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def side_by_side(spark: SparkSession, job: Callable, *calls: tuple) -> list:
    """Results of ``job`` for each tuple of arguments. The Spark jobs run at the same time, so one with few tasks leaves no cores idle."""
    with ThreadPoolExecutor(len(calls)) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(spark)(job), *call) for call in calls]]
