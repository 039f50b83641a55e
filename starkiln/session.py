"""Spark session defaults and the shared work folder.

Jobs that write (bronze, silver, gold, cursor state) need a folder every
executor can reach. Unless the caller passes one, they use a fresh folder
under the cluster's ``spark.checkpoint.dir``; that folder is also where
``DataFrame.checkpoint`` cuts long lineages.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
# A side is broadcast only when its measured runtime size is under the
# adaptive threshold; otherwise the join stays a sort-merge join. Start
# with many shuffle partitions and let adaptive execution coalesce them
# towards the advisory size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starkiln",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def unsorted_partitions(spark: SparkSession, open_files: int = 8) -> Iterator[None]:
    """Partitioned writes started inside keep up to ``open_files`` files open in each task.

    Otherwise a task sorts its rows by partition first, and spills them when
    they are many. A task that meets more partitions sorts only the rest.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(open_files))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, or an error if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No shared work folder: set spark.checkpoint.dir (or pass an explicit root)."
    )


def fresh_work_folder(spark: SparkSession, label: str = "run") -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/starkiln/{label}-{uuid.uuid4().hex[:12]}"
