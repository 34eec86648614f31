"""Department reports against the plain report over the brands of each department."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import evaluation
from tests.conftest import data_root
from tests.helpers import assert_rows_equal, rows_of_spark

COLUMNS = ["classification", "value", "total", "percentage"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_report_is_that_of_its_own_brands(spark, scratch_dir, folder):
    folder = os.path.join(data_root(), folder)
    reports = evaluation.validation_by_department(spark, folder).cache()
    assert_rows_equal(rows_of_spark(reports.where("department IS NULL").select(COLUMNS)), rows_of_spark(evaluation.confusion_report(spark, folder)))
    features = spark.read.parquet(f"{folder}/brand_features.parquet")
    departments = [r.department for r in features.select("department").distinct().collect() if r.department is not None]
    assert reports.count() == 14 * (len(departments) + 1)
    for i, department in enumerate(sorted(departments)[:3]):
        own = f"{scratch_dir}/{i}"
        features.where(F.col("department") == department).write.parquet(f"{own}/brand_features.parquet")
        for name in ("market_sales", "predictions"):
            shutil.copy(f"{folder}/{name}.parquet", f"{own}/{name}.parquet")
        got = reports.where(F.col("department") == department).select(COLUMNS)
        assert_rows_equal(rows_of_spark(got), rows_of_spark(evaluation.confusion_report(spark, own)))


def test_limits_and_cutoff_are_the_users(spark):
    folder = os.path.join(data_root(), "sf0.001")
    counts = lambda **limits: {r.classification: r for r in evaluation.validation_by_department(spark, folder, **limits).where("department IS NULL").collect()}
    usual, all_win, few = counts(), counts(quantile=1.0), counts(min_stores=200)
    assert all_win["TP"].value == all_win["TP"].total == usual["TP"].total
    assert few["TP"].total < usual["TP"].total
