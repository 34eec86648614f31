"""Table-writing jobs: reruns, merges, partition refresh and CSV loading."""

import os

from pyspark.sql import functions as F

from shelfscope.operators import repeat
from shelfscope.plans import lines
from shelfscope.sources.tables import (
    market_sales_csv_rejects,
    read_input,
    read_market_sales_csv,
    table_path,
)
from tests.conftest import data_root
from tests.helpers import assert_rows_equal, rows_of_spark

ODD = os.path.join(data_root(), "odd")


def _split(spark, scratch):
    delivered = read_input(spark, ODD, "purchase_lines")
    bounds = delivered.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    cut = bounds[0] + (bounds[1] - bounds[0]) / 2
    early = os.path.join(scratch, "early")
    delivered.where(F.col("loaded_at") < F.lit(cut)).write.parquet(early)
    return early, delivered.where(F.col("loaded_at") >= F.lit(cut))


def test_market_sales_csv_round_trip_and_rejects(spark, scratch_dir):
    market = read_input(spark, ODD, "market_sales")
    path = os.path.join(scratch_dir, "market_csv")
    (market.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    assert_rows_equal(rows_of_spark(read_market_sales_csv(spark, path)), rows_of_spark(market))
    # Made-up file for the test: one good line and two malformed ones.
    bad = os.path.join(scratch_dir, "bad.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("brand,market,period_label,total_us_sales\n")
        fh.write("ACME,WEST,CY2023,12.5\n")
        fh.write("ACME,EAST,CY2023,not-a-number\n")
        fh.write("ACME,EAST\n")
    assert read_market_sales_csv(spark, bad).collect() == [("ACME", "WEST", "CY2023", 12.5)]
    assert market_sales_csv_rejects(spark, bad).count() == 2


def test_catalog_table_round_trip(spark):
    from shelfscope.sources.tables import read_table, write_table

    market = read_input(spark, ODD, "market_sales").withColumnRenamed("brand", "Brand")
    write_table(market, "market_sales_roundtrip")
    back = read_table(spark, "market_sales_roundtrip", where="total_us_sales > 0", lower_names=True)
    assert back.columns == ["brand", "market", "period_label", "total_us_sales"]
    want = market.where("total_us_sales > 0")
    assert_rows_equal(rows_of_spark(back), rows_of_spark(want))


def test_select_slices_and_filtered_read(spark):
    from shelfscope.operators.penetration import select_slices
    from shelfscope.sources.schemas import PURCHASE_LINES
    from shelfscope.sources.tables import read_table

    path = table_path(ODD, "purchase_lines")
    lines = read_table(spark, path, schema=PURCHASE_LINES, where=F.col("item_qty") > 0)
    assert lines.where(F.col("item_qty") <= 0).count() == 0
    some = [r[0] for r in lines.select("category").where(F.col("category").isNotNull()).distinct().limit(2).collect()]
    chosen = select_slices(lines, categories=some, quarters=[20241])
    assert {r.category for r in chosen.select("category").distinct().collect()} <= set(some)
    assert {r.fis_quarter_id for r in chosen.select("fis_quarter_id").distinct().collect()} <= {20241}
    assert select_slices(lines).count() == lines.count()


def test_market_sales_csv_from_another_tool(spark, scratch_dir):
    # Made-up file: a quoted name with quotes and a comma, and lines with a bad number and a missing field.
    path = os.path.join(scratch_dir, "market.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('brand,market,period_label,total_us_sales\n"BIG ""B"", INC",WEST,CY2023,12.5\nACME,EAST,CY2023,many\nACME,EAST\n')
    sales = read_market_sales_csv(spark, path)
    assert sales.count() == 1
    assert sales.select("brand").collect() == [('BIG "B", INC',)]
    assert sales.collect() == [('BIG "B", INC', "WEST", "CY2023", 12.5)]
