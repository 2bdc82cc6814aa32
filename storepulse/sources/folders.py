"""Output folders that replace earlier output without deleting any."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def write_in_place_of(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder and put it at ``target``, so that any reader of ``target`` finds only that.

    What stood there moves to ``_replaced`` beside it, for its owner to keep or remove. A write that fails leaves
    ``target`` as it was.
    """
    parent, name = os.path.split(target.rstrip("/"))
    run = uuid.uuid4().hex
    made = os.path.join(parent, "_writing", f"{name}-{run}")
    write(made)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark._jsc.hadoopConfiguration())

    def move(source: str, to: str) -> None:
        files.mkdirs(path(to).getParent())
        if not files.rename(path(source), path(to)):
            raise OSError(f"could not move {source} to {to}")

    if files.exists(path(target)):
        move(target, os.path.join(parent, "_replaced", f"{name}-{run}"))
    move(made, target)
