from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import common, loyalty
from shelfscope.sources import tables
from shelfscope.sources.shared import shared_folder


def session(master, folder=None):
    """Holds what ``shared_folder`` reads of a session and sets on it."""
    context = SimpleNamespace(master=master, folder=folder)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context)


def test_the_sessions_own_folder_is_used(spark):
    assert shared_folder(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_only_a_single_machine_gets_a_temporary_folder():
    alone = session("local[4]")
    assert shared_folder(alone) == shared_folder(alone) == alone.sparkContext.folder
    assert shared_folder(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_folder(session(master))


def test_lines_are_dealt_to_more_tasks_as_their_table_grows(spark, sf_mid, monkeypatch):
    path = f"{sf_mid}/purchase_lines.parquet"
    monkeypatch.setattr(tables, "TASK_BYTES", tables.stored_bytes(spark, path) // 40)
    tasks = tables.tasks_for(spark, path)
    assert tasks >= 40
    assert common.lines(spark, sf_mid, common.LOYALTY_LINE_COLUMNS, dealt_by=common.BASKET).rdd.getNumPartitions() == tasks


def test_tightly_stored_lines_are_dealt_to_as_many_tasks(spark, scratch_dir, monkeypatch):
    # Made-up rows: many that are alike take hardly any space.
    path = f"{scratch_dir}/alike.parquet"
    spark.range(4000).selectExpr("1 AS line").coalesce(1).write.parquet(path)
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    assert tables.stored_bytes(spark, path) < tables.TASK_BYTES
    assert tables.tasks_for(spark, path) == 40


def test_household_figures_stay_in_the_parts_their_lines_were_dealt_to(spark, sf_mid, monkeypatch):
    path = f"{sf_mid}/purchase_lines.parquet"
    monkeypatch.setattr(tables, "TASK_BYTES", tables.stored_bytes(spark, path) // 40)
    for figures in (loyalty.household_brand_summary, loyalty.household_brand_count, loyalty.household_brand_rank):
        assert figures(spark, sf_mid).rdd.getNumPartitions() == tables.tasks_for(spark, path)


def test_quarters_of_a_large_household_are_dealt_out_apart(spark, sf_mid):
    lines = loyalty._loyalty_lines(spark, sf_mid).withColumn("task", F.spark_partition_id())
    largest = lines.groupBy("hshd_id", "category").agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks")).orderBy(F.desc("n")).first()
    assert largest["tasks"] > 1


def test_favourites_are_followed_without_joining_households(spark, sf_mid):
    plan = loyalty.favourite_brand_switching(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(hshd_id") == 1
