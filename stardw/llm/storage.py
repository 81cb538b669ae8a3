"""Intermediate tables and binary files in the folder that driver and executors share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stardw.session import new_location


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to a new shared folder and read back.

    Cuts the lineage: a lost executor costs the tasks that read the table, not
    the steps before it.
    """
    path = new_location(frame.sparkSession, "llm", name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder, as a URI, for files that tasks write themselves."""
    path = new_location(spark, "llm", name)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the folder's path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:").replace("///", "/", 1).replace("//", "/", 1)
    return fs.FileSystem.from_uri(uri)


def small_batches(batches: Iterator[pa.RecordBatch], column: int, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in ``column`` hold about ``limit`` bytes at most.

    A longer text is a batch of its own.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at, before = 0, 0
        while at < len(batch):
            upto = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, upto - at)
            at, before = upto, int(ends[upto - 1])
