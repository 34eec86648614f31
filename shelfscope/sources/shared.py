"""The folder that the driver and all executors share, for results that later steps read again."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, as set by ``spark.checkpoint.dir``.

    A session on a single machine that has none gets a new temporary folder. On a
    cluster such a folder would not be shared, so a missing setting is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-"))
    return context.getCheckpointDir().rstrip("/")
