"""Session helpers: building a session and finding shared storage for job output."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WORK_FOLDER = "chargeline"


def build_session(master: str | None = None, app_name: str = "chargeline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and UTC timestamps.

    ``master`` is left to spark-submit when not given."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Job output must live on storage every executor and a restarted driver can
    reach, so there is deliberately no fallback to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs that write")
    return root.rstrip("/")


def job_location(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A location below the shared root for one job; ``fresh`` appends a unique run id."""
    path = "/".join([shared_root(spark), WORK_FOLDER, *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


@contextmanager
def persisted(*frames: DataFrame):
    """Keep DataFrames that several actions reuse (model passes, calibration)
    in executor memory and disk for the duration of a block.  Lost executors
    only cost a recomputation from lineage."""
    for frame in frames:
        frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frames
    finally:
        for frame in frames:
            frame.unpersist()
