"""Repeat-purchase queries over a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import repeat
from shelfscope.plans import common
from shelfscope.sources.tables import read_input


def basket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each basket's lines netted per brand, groups with positive net units."""
    return common.baskets(spark, data_dir)


def brand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and distinct buyers per category, brand and quarter."""
    return repeat.brand_totals(common.baskets(spark, data_dir))


def household_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baskets per household, brand and quarter."""
    return repeat.household_visits(common.baskets(spark, data_dir))


def repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, repeats and repeaters per category, brand and quarter."""
    return repeat.repeat_counts(repeat.household_visits(common.baskets(spark, data_dir)))


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly repeat rate per brand, ordered by category, brand, quarter."""
    return repeat.repeat_rate(common.baskets(spark, data_dir)).orderBy("category", "brand", "fis_quarter_id")


def repeat_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate per brand with the fiscal year as the period."""
    baskets = common.with_fiscal_year(
        common.baskets(spark, data_dir), read_input(spark, data_dir, "fiscal_calendar")
    )
    return repeat.repeat_rate(baskets, period="fis_year")


def new_buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each brand's new buyers still buy it one, two or more quarters later."""
    quarters = common.ordered_quarters(read_input(spark, data_dir, "fiscal_calendar"))
    return repeat.new_buyer_retention(common.baskets(spark, data_dir), quarters)
