"""Running this package's Python functions on the executors."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import rdfloom
from pyspark.sql import DataFrame, SparkSession


@cache
def _packed() -> tuple[tempfile.TemporaryDirectory, str]:
    """The library as one zip file; the folder that holds it goes when the process ends."""
    folder, root = tempfile.TemporaryDirectory(prefix="rdfloom-"), Path(rdfloom.__file__).parent
    return folder, shutil.make_archive(f"{folder.name}/rdfloom-library", "zip", root.parent, root.name)


@cache
def _send(context) -> None:
    context.addPyFile(_packed()[1])


def send_library(spark: SparkSession) -> None:
    """Make this library known to the executors."""
    _send(spark.sparkContext)


def free_unused() -> None:
    """Give memory that is free in this process back to the system, where its allocators can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow``, with this library made known to the executors first.

    Spark keeps Python processes for later tasks. What a task needed is freed at its end, so that waiting
    processes don't take memory from the executor.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        free_unused()

    send_library(df.sparkSession)
    return df.mapInArrow(mapped, schema)
