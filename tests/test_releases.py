"""Tables stay readable when a run fails, and release lists switch all tables at once."""

import pytest
from pyspark.sql import functions as F
from shelfscope.sources import releases
from shelfscope.sources.tables import replace_partitions, write_report_csv, write_table
from tests.helpers import assert_rows_equal, rows_of_spark


def _rows(spark, n, kind="a"):
    return spark.range(n).select((F.col("id") % 3 + 1).alias("fis_quarter_id"), F.lit(kind).alias("category"), "id")


def _broken(spark):
    """Rows whose computation fails after some of them."""
    return _rows(spark, 40, "b").withColumn("id", F.when(F.col("id") < 35, F.col("id")).otherwise(F.raise_error(F.lit("made up")).cast("long")))


@pytest.mark.parametrize("by", [None, "fis_quarter_id"])
def test_failed_rebuild_leaves_the_table(spark, scratch_dir, by):
    path = f"{scratch_dir}/table"
    write_table(_rows(spark, 10), path, by)
    with pytest.raises(Exception, match="made up"):
        write_table(_broken(spark), path, by)
    assert_rows_equal(rows_of_spark(spark.read.parquet(path).select("id")), [(i,) for i in range(10)])
    write_table(_rows(spark, 2), path, by)  # quarter 3 has no rows any more
    assert_rows_equal(rows_of_spark(spark.read.parquet(path).select("fis_quarter_id", "id")), [(1, 0), (2, 1)])


def test_failed_report_and_partition_refresh_change_nothing(spark, scratch_dir):
    report, table = f"{scratch_dir}/report", f"{scratch_dir}/table"
    write_report_csv(_rows(spark, 3), report)
    write_table(_rows(spark, 9), table, "fis_quarter_id")
    for attempt in (lambda: write_report_csv(_broken(spark), report), lambda: replace_partitions(_broken(spark), table, "fis_quarter_id", [1, 2, 3])):
        with pytest.raises(Exception, match="made up"):
            attempt()
    assert spark.read.option("header", True).csv(report).count() == 3
    assert spark.read.parquet(table).count() == 9
    replace_partitions(_rows(spark, 1), table, "fis_quarter_id", [1, 2, 4])
    assert {r.fis_quarter_id: r["count"] for r in spark.read.parquet(table).groupBy("fis_quarter_id").count().collect()} == {1: 1, 3: 3}


def test_release_switches_all_tables_at_once(spark, scratch_dir):
    first, second = releases.new_run_folder(scratch_dir), releases.new_run_folder(scratch_dir)
    assert releases.released_tables(spark, scratch_dir) == {}
    for name, n in (("x", 1), ("y", 2)):
        write_table(_rows(spark, n), f"{first}/{name}")
    assert releases.publish(spark, scratch_dir, {name: f"{first}/{name}" for name in "xy"}) == 1
    write_table(_rows(spark, 5), f"{second}/x")
    sizes = lambda: [releases.read_released(spark, scratch_dir, name).count() for name in "xy"]
    with pytest.raises(ValueError):
        releases.publish(spark, scratch_dir, {name: f"{second}/{name}" for name in "xy"})
    assert sizes() == [1, 2]
    assert releases.publish(spark, scratch_dir, {"x": f"{second}/x"}) == 2
    assert sizes() == [5, 2]
