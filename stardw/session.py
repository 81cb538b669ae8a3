"""Session helpers: where the library writes, and the settings its jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every table the library writes (dimension states, fact partitions, stream
    checkpoints) lives below it, so executors on any host see the same data.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the warehouse jobs need a shared folder to write to"
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used location below the shared folder."""
    return "/".join([shared_root(spark), "stardw", *parts, uuid.uuid4().hex])


#: Tasks that list a table's folders, at most.
LISTING_TASKS = 64


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: days, months and key texts are UTC.

    Also keeps the driver's memory small when tables with thousands of day folders
    are read again and again.  By default each folder is listed by a task of its
    own, and the driver keeps a record of every task and, for each reader, the
    files found, which no later reader uses.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)
    spark.conf.set("spark.sql.hive.filesourcePartitionFileCacheSize", 0)
