"""Result tables published together, so that reports never mix old and new results.

Every run writes its tables to a folder of its own. When all are complete, one small
file lists them. That file publishes them: readers follow the newest such list, and
until it exists they find the tables of the one before, complete and unchanged. A
release may leave tables out, which then stay as they were. Nothing is ever removed;
folders that no list names can be cleared once no reader needs them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.tables import path_exists

LIST = "release-{:09d}.json"


def new_run_folder(folder: str) -> str:
    """A new name under ``folder`` for the tables of one run."""
    return f"{folder.rstrip('/')}/run-{uuid.uuid4().hex}"


def _newest(spark: SparkSession, folder: str) -> int:
    """Number of the newest release, 0 if there is none."""
    jvm = spark.sparkContext._jvm
    lists = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/release-*.json")
    found = lists.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(lists) or []
    return max((int(status.getPath().getName()[8:-5]) for status in found), default=0)


def released_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of every table of the newest release by name; empty if nothing was released yet."""
    number = _newest(spark, folder)
    if not number:
        return {}
    listed = spark.read.schema("name string, path string").json(f"{folder.rstrip('/')}/{LIST.format(number)}")
    return {row["name"]: row["path"] for row in listed.collect()}


def read_released(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the newest release. It keeps reading that release, whatever is published later."""
    return spark.read.parquet(released_tables(spark, folder)[name])


def publish(spark: SparkSession, folder: str, tables: dict[str, str]) -> int:
    """Publish complete tables, given as paths by name, in one step. Returns the release's number.

    If another run publishes at the same moment, one of the two fails.
    """
    number = _newest(spark, folder) + 1
    tables = released_tables(spark, folder) | tables
    missing = [path for path in tables.values() if not path_exists(spark, path)]
    if missing:
        raise ValueError(f"tables that do not exist: {missing}")
    lines = "".join(json.dumps({"name": name, "path": path}) + "\n" for name, path in sorted(tables.items()))
    jvm = spark.sparkContext._jvm
    drafted = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/.draft-{uuid.uuid4().hex}")
    listed = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{LIST.format(number)}")
    fs = listed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(drafted, False)
    stream.write(bytearray(lines.encode()))
    stream.close()
    # A file appears under its final name only with all of its lines.
    if fs.exists(listed) or not fs.rename(drafted, listed):
        raise RuntimeError(f"release {number} exists already")
    return number
