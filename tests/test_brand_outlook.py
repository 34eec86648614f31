"""Laws of the queries that follow brands over time or ask what would happen to their sales."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import growth, repeat, substitution
from tests.conftest import data_root
from tests.helpers import assert_rows_equal, rows_of_spark

ODD = os.path.join(data_root(), "odd")


def _changed_copy(spark, folder, scratch, changed):
    """The data folder with the spend, brands and stores of some purchase lines changed, and some of these lines gone."""
    for name in ("fiscal_calendar", "brand_universe"):
        shutil.copy(f"{folder}/{name}.parquet", f"{scratch}/{name}.parquet")
    lines = spark.read.parquet(f"{folder}/purchase_lines.parquet").where(~changed | (F.col("line_id") % 3 > 0))
    spend = F.when(changed, F.col("net_spend_amt") * 7).otherwise(F.col("net_spend_amt")).cast("decimal(18,4)")
    store = F.when(changed, F.lit(1)).otherwise(F.col("store_id")).cast("bigint")
    lines.withColumns({"net_spend_amt": spend, "store_id": store}).write.parquet(f"{scratch}/purchase_lines.parquet")
    return scratch


def test_forecast_ignores_the_quarter_it_is_tested_on(spark, scratch_dir):
    changed = _changed_copy(spark, ODD, scratch_dir, F.col("fis_quarter_id") == 20254)
    columns = ["category", "brand", "preperiod_sales", "predicted_score"]
    given, again = (growth.out_of_time_growth_forecast(spark, x) for x in (ODD, changed))
    assert_rows_equal(rows_of_spark(again.select(columns)), rows_of_spark(given.select(columns)))
    assert rows_of_spark(again.select("actual_score")) != rows_of_spark(given.select("actual_score"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, folder):
    forecast = growth.out_of_time_growth_forecast(spark, os.path.join(data_root(), folder))
    error = F.avg(F.pow(F.col("predicted_score") - F.col("actual_score"), 2))
    found = forecast.agg(error.alias("error"), F.var_pop("actual_score").alias("variance"), F.count_if(F.col("predicted_score").isNull()).alias("missing")).first()
    assert found.error < 0.9 * found.variance and found.missing == 0


def test_features_ignore_the_target_year(spark, scratch_dir):
    changed = _changed_copy(spark, ODD, scratch_dir, F.col("fis_week_id") >= 202500)
    outcomes = ["target_sales", "target_cagr_sales"]
    given, again = (growth.growth_feature_table(spark, x) for x in (ODD, changed))
    assert_rows_equal(rows_of_spark(again.drop(*outcomes)), rows_of_spark(given.drop(*outcomes)))
    assert rows_of_spark(again.select(outcomes)) != rows_of_spark(given.select(outcomes))


def test_retention_starts_at_one_with_all_buyers(spark):
    rows = repeat.new_buyer_retention(spark, ODD).collect()
    assert all(r.retention == 1 for r in rows if r.quarters_since == 0) and all(0 <= r.retention <= 1 for r in rows)
    buyers = {}
    for r in rows:
        if r.quarters_since == 0:
            buyers[r.category, r.brand] = buyers.get((r.category, r.brand), 0) + r.new_hhs
    named = repeat.basket_rollup(spark, ODD).where("category IS NOT NULL AND brand IS NOT NULL")
    distinct = named.groupBy("category", "brand").agg(F.count_distinct("hshd_id").alias("n")).collect()
    assert buyers == {(r.category, r.brand): r.n for r in distinct}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_delisted_sales_are_all_accounted_for(spark, folder):
    impact = substitution.delisting_impact(spark, os.path.join(data_root(), folder))
    shares = impact.groupBy("category", "fis_quarter_id", "brand").agg(F.sum("spend_share").alias("total"), F.count_if(F.col("receiving_brand").isNull()).alias("lost"))
    assert shares.where("abs(total - 1) > 1e-9 OR total IS NULL OR lost <> 1").count() == 0
    assert impact.where("receiving_brand = brand").count() == 0
