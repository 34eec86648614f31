"""Sketch-based reach estimates stay within 5% of the exact counts on every row."""

import os

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import penetration, repeat
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _within(df, approx, exact, tolerance=0.05):
    bad = df.where(F.abs(F.col(approx) - F.col(exact)) > F.lit(tolerance) * F.col(exact))
    return bad.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_penetration_base(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = penetration.penetration_denominator(spark, d)
    approx = penetration.approx_penetration_base(spark, d)
    keys = ["brand", "category", "fis_quarter_id"]
    joined = exact.join(approx, keys, "full")
    assert joined.where(F.col("tot_hhs").isNull() | F.col("approx_tot_hhs").isNull()).count() == 0
    assert _within(joined, "approx_tot_hhs", "tot_hhs") == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_brand_buyers(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = repeat.brand_totals(spark, d)
    approx = penetration.approx_brand_buyers(spark, d)
    keys = ["category", "brand", "fis_quarter_id"]
    joined = exact.join(approx, keys, "full")
    assert joined.where(F.col("brand_hhs").isNull() | F.col("approx_brand_hhs").isNull()).count() == 0
    assert _within(joined, "approx_brand_hhs", "brand_hhs") == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_category_reach(spark, folder):
    d = os.path.join(data_root(), folder)
    baskets = repeat.basket_rollup(spark, d)
    per_category = (
        baskets.where(F.col("category").isNotNull())
        .groupBy("category", "fis_quarter_id")
        .agg(F.count_distinct("hshd_id").alias("exact"))
    )
    overall = baskets.groupBy("fis_quarter_id").agg(F.count_distinct("hshd_id").alias("exact"))
    approx = penetration.approx_category_reach(spark, d)
    detail = per_category.join(approx.where(F.col("category").isNotNull()), ["category", "fis_quarter_id"], "full")
    assert detail.where(F.col("exact").isNull() | F.col("approx_hhs").isNull()).count() == 0
    assert _within(detail, "approx_hhs", "exact") == 0
    total = overall.join(approx.where(F.col("category").isNull()).drop("category"), "fis_quarter_id", "full")
    assert total.where(F.col("exact").isNull() | F.col("approx_hhs").isNull()).count() == 0
    assert _within(total, "approx_hhs", "exact") == 0
    floor = per_category.groupBy("fis_quarter_id").agg(F.max("exact").alias("largest"))
    assert total.join(floor, "fis_quarter_id").where(F.col("approx_hhs") < 0.95 * F.col("largest")).count() == 0


def test_sketches_read_the_stored_rollup(spark, sf_small):
    """Both sides of the estimate come from one rollup, so the lines are not dealt out twice."""
    files = penetration.approx_penetration_base(spark, sf_small).inputFiles()
    assert files and not any("purchase_lines" in file for file in files)
