"""Streaming ingestion: copies across batches, quarantine, late returns, restart."""

import datetime as dt
import decimal
import os
import time

from pyspark.sql import functions as F

from shelfscope.operators import repeat
from shelfscope.operators.rollup import basket_brand_rollup
from shelfscope.sources.schemas import PURCHASE_LINES
from shelfscope.streaming import lines as streaming
from tests.helpers import assert_rows_equal, rows_of_spark

T0 = dt.datetime(2024, 2, 5, 9, 0, 0)


def _line(line_id, hh, basket, brand, qty, spend, loaded_hours, quarter=20241, week=202401):
    return (
        line_id, hh, basket, 7, week, quarter, "SNACKS", brand, hh,
        decimal.Decimal(spend).quantize(decimal.Decimal("0.0001")), qty,
        T0, T0 + dt.timedelta(hours=loaded_hours),
    )


# Made-up arrivals for the test, one list per arrival file, in arrival order.
ARRIVALS = [
    [_line(1, 10, 100, "ACME", 2, "4.00", 1), _line(2, 10, 100, "ZEST", 1, "3.00", 1),
     _line(3, 11, 101, "ACME", 1, "2.00", 2)],
    [_line(3, 11, 101, "ACME", 1, "2.00", 2),  # re-sent copy of line 3
     _line(4, None, 102, "ACME", 1, "2.00", 3),  # no household: quarantined
     _line(5, 10, 103, "ACME", 1, "2.00", 4)],
    [_line(6, 11, 104, "ACME", 1, "2.00", 900),
     _line(7, 10, 100, "ZEST", -1, "-3.00", 2000)],  # late return netting basket 100 to zero
    [_line(8, 12, 105, "ZEST", 3, "9.00", 5000, quarter=20242, week=202414)],
]


def _write(spark, folder, rows):
    spark.createDataFrame(rows, PURCHASE_LINES).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_stream_with_restart_matches_batch(spark, scratch_dir):
    source = os.path.join(scratch_dir, "arrivals")
    paths = {name: os.path.join(scratch_dir, name) for name in ("lines", "quarantine", "checkpoint", "totals", "repeat")}
    results = {
        "brand_totals": (streaming.brand_totals_result, paths["totals"]),
        "repeat_rate": (streaming.repeat_rate_result, paths["repeat"]),
    }
    for stage in (ARRIVALS[:2], ARRIVALS[2:]):
        for rows in stage:
            _write(spark, source, rows)
        query = streaming.start_lines_stream(
            spark, source, paths["lines"], paths["quarantine"], paths["checkpoint"], results,
            max_files_per_trigger=1, available_now=True,
        )
        query.awaitTermination()

    lines = streaming.read_streamed_lines(spark, paths["lines"])
    assert sorted(r.line_id for r in lines.collect()) == [1, 2, 3, 5, 6, 7, 8]
    assert [r.line_id for r in spark.read.parquet(paths["quarantine"]).collect()] == [4]

    expected_lines = spark.createDataFrame([r for batch in ARRIVALS for r in batch], PURCHASE_LINES).where(
        F.col("hshd_id").isNotNull()
    ).distinct()
    baskets = basket_brand_rollup(expected_lines)
    totals = spark.read.parquet(paths["totals"]).select(*repeat.brand_totals(baskets).columns)
    assert_rows_equal(rows_of_spark(totals), rows_of_spark(repeat.brand_totals(baskets)))
    zest = totals.where("brand = 'ZEST' AND fis_quarter_id = 20241").collect()
    assert zest == []  # the late return removed the only quarter-one ZEST basket
    rates = spark.read.parquet(paths["repeat"]).select(*repeat.repeat_rate(baskets).columns)
    assert_rows_equal(rows_of_spark(rates), rows_of_spark(repeat.repeat_rate(baskets)))


def _run(spark, folder, results=None):
    streaming.start_lines_stream(
        spark, f"{folder}/arrivals", f"{folder}/lines", f"{folder}/quarantine", f"{folder}/checkpoint",
        {name: (build, f"{folder}/{name}") for name, build in (results or {}).items()},
        max_files_per_trigger=1, available_now=True,
    ).awaitTermination()
    return streaming.read_streamed_lines(spark, f"{folder}/lines")


def test_late_files_are_kept_and_later_copies_add_nothing(spark, scratch_dir):
    # Made-up arrivals: the last file was loaded ten hours before the others, then a copy follows.
    hours = [20, 21, 22, 23, 10]
    for i, hour in enumerate(hours):
        _write(spark, f"{scratch_dir}/arrivals", [_line(i, 10, 100 + i, "ACME", 1, "1.00", hour)])
    assert sorted(r.line_id for r in _run(spark, scratch_dir).collect()) == [0, 1, 2, 3, 4]
    _write(spark, f"{scratch_dir}/arrivals", [_line(0, 10, 100, "ACME", 1, "1.00", 20), _line(9, 10, 109, "ACME", 1, "1.00", 1)])
    table = _run(spark, scratch_dir)
    assert sorted(r.line_id for r in table.collect()) == [0, 1, 2, 3, 4, 9]
    assert sorted(r.line_id for r in _run(spark, scratch_dir).collect()) == [0, 1, 2, 3, 4, 9]


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    batch = spark.createDataFrame([r for part in ARRIVALS for r in part], PURCHASE_LINES)
    paths = f"{scratch_dir}/lines", f"{scratch_dir}/quarantine"
    results = {"brand_totals": (streaming.brand_totals_result, f"{scratch_dir}/totals")}
    seen = []
    for _ in range(2):
        streaming.handle_batch(spark, batch, 7, *paths, results)
        seen.append([rows_of_spark(spark.read.parquet(p)) for p in (*paths, f"{scratch_dir}/totals")])
    for once, again in zip(*seen):
        assert_rows_equal(once, again)


def test_return_that_empties_a_quarter_leaves_no_totals(spark, scratch_dir):
    # Made-up arrivals: the quarter's only purchase, and its return in a later file.
    _write(spark, f"{scratch_dir}/arrivals", [_line(1, 10, 100, "ACME", 1, "4.00", 1)])
    results = {"totals": streaming.brand_totals_result}
    _run(spark, scratch_dir, results)
    assert spark.read.parquet(f"{scratch_dir}/totals").count() == 1
    _write(spark, f"{scratch_dir}/arrivals", [_line(2, 10, 100, "ACME", -1, "-4.00", 2)])
    _run(spark, scratch_dir, results)
    assert spark.read.parquet(f"{scratch_dir}/totals").count() == 0


def test_a_batch_rebuilds_only_the_buckets_of_its_households(spark, scratch_dir):
    # Made-up arrivals: many households first, then one more basket and a late return of one household.
    rows = [_line(i, i, 100 + i, "ACME", 1, "4.00", 1) for i in range(60)]
    late = [_line(100, 7, 500, "ACME", 1, "5.00", 9), _line(101, 7, 107, "ACME", -1, "-4.00", 9)]
    results = {"totals": (streaming.brand_totals_result, f"{scratch_dir}/totals")}
    files = lambda: set(spark.read.parquet(f"{scratch_dir}/lines-brand-figures").inputFiles())
    seen = []
    for number, part in enumerate((rows, late)):
        streaming.handle_batch(
            spark, spark.createDataFrame(part, PURCHASE_LINES), number, f"{scratch_dir}/lines", f"{scratch_dir}/quarantine", results, buckets=8
        )
        seen.append(files())
    assert len(seen[0]) == len(seen[1]) == 8 and len(seen[1] - seen[0]) == 1
    total = spark.read.parquet(f"{scratch_dir}/totals").first()
    assert (total.brand_hhs, total.brand_units, float(total.brand_spend)) == (60, 60, 241)


def test_copies_are_found_with_one_shuffle(spark):
    # Made-up lines: one comes twice, one is in the table already, one is new.
    rows = spark.createDataFrame([_line(i, 10, 100, "ACME", 1, "4.00", 1) for i in (1, 2, 2, 3)], PURCHASE_LINES)
    rows = rows.withColumn(streaming.BUCKET, F.lit(0))
    new = streaming.new_lines(rows, rows.where("line_id = 1"), tasks=3)
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(r.line_id for r in new.collect()) == [2, 3]
