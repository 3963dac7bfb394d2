"""Session settings the engine relies on, and where it keeps its working tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times are UTC: dates, ISO weeks and the text form of timestamps depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Spark lists many input paths with a job of up to this many tasks, one per path.
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_PARALLELISM_DEFAULT = "10000"


def bound_listing(spark: SparkSession) -> None:
    """List many small landed files with one task per core, not one per file.

    A folder of landed pages holds one file per page; with Spark's default,
    listing them launches a task per file, which costs more than reading
    them. A value set by the user is kept.
    """
    if spark.conf.get(LISTING_PARALLELISM, LISTING_PARALLELISM_DEFAULT) == LISTING_PARALLELISM_DEFAULT:
        spark.conf.set(LISTING_PARALLELISM, str(max(spark.sparkContext.defaultParallelism, 1)))


@contextmanager
def shuffle_partitions(spark: SparkSession, at_most: int) -> Iterator[None]:
    """Lower the session's number of shuffle partitions to ``at_most`` within the block.

    A stream keeps the number that it is started with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(1, min(int(before), at_most))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It comes from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only when neither is set (a local session) is a fresh folder made and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="encore-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
