"""Penetration and reach queries over a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import penetration, repeat
from shelfscope.operators.penetration import SKETCH_LG_K
from shelfscope.plans import common
from shelfscope.plans import loyalty as loyalty_plans
from shelfscope.sources.tables import read_input

Q = "fis_quarter_id"


def _universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "brand_universe")


def brand_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-weeks in which each brand sold, with its net units."""
    return penetration.brand_store_weeks(common.baskets(spark, data_dir))


def household_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-weeks in which each household bought anything."""
    return penetration.household_store_weeks(common.baskets(spark, data_dir))


def slice_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every universe category with every universe quarter, marking listed pairs."""
    return penetration.slice_grid(_universe(spark, data_dir))


def _brand_rows(baskets: DataFrame) -> DataFrame:
    # Every rollup row has positive units, so its (brand, week, store) is a
    # store-week in which the brand sold: the set aggregates can read the
    # rollup directly instead of first building the store-week tables.
    return baskets.where(F.col("brand").isNotNull() & F.col("category").isNotNull())


def penetration_denominator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households reached where and when each brand sold, for every slice of the grid."""
    return _denominator(spark, data_dir, common.stored_baskets(spark, data_dir))


def _denominator(spark: SparkSession, data_dir: str, baskets: DataFrame) -> DataFrame:
    brand_rows = penetration.in_grid(_brand_rows(baskets), _universe(spark, data_dir))
    return penetration.penetration_base(brand_rows, baskets)


def empty_penetration_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid slices for which the penetration denominator has no row."""
    grid = penetration.slice_grid(_universe(spark, data_dir))
    baskets = common.baskets(spark, data_dir)
    brand_weeks = penetration.in_grid(penetration.brand_store_weeks(baskets), _universe(spark, data_dir))
    # A slice has a denominator row exactly when some brand sold in it.
    return penetration.empty_slices(grid, brand_weeks)


def adjusted_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand buyers over households reached where and when the brand sold."""
    baskets = common.stored_baskets(spark, data_dir)
    return penetration.adjusted_penetration(
        _denominator(spark, data_dir, baskets), repeat.brand_totals(baskets)
    )


def approx_penetration_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penetration denominators estimated from per-store-week household sketches."""
    baskets = common.stored_baskets(spark, data_dir)
    brand_rows = penetration.in_grid(_brand_rows(baskets), _universe(spark, data_dir))
    return penetration.approx_penetration_base(brand_rows, baskets)


def approx_brand_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying households per category, brand and quarter."""
    return (
        common.baskets(spark, data_dir)
        .where(F.col("category").isNotNull() & F.col("brand").isNotNull())
        .groupBy("category", "brand", Q)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("hshd_id", SKETCH_LG_K)).cast("double").alias("approx_brand_hhs"))
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct households per category and quarter, and per quarter overall.

    One aggregate with two grouping sets, (quarter, category) and (quarter),
    reads the rollup once; the all-categories row (category NULL) counts
    NULL-category rows too, and ``grouping`` tells it apart from the
    NULL-category group, which is not reported.
    """
    baskets = common.baskets(spark, data_dir)
    sketches = baskets.groupingSets([[Q, "category"], [Q]], Q, "category").agg(
        F.grouping("category").alias("_all"),
        F.hll_sketch_estimate(F.hll_sketch_agg("hshd_id", SKETCH_LG_K)).cast("double").alias("approx_hhs"),
    )
    return sketches.where((F.col("_all") == 1) | F.col("category").isNotNull()).select(
        F.when(F.col("_all") == 0, F.col("category")).alias("category"), Q, "approx_hhs"
    )


def brand_kpi_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per category, brand and quarter: sales, repeat, penetration, loyalty."""
    baskets = common.stored_baskets(spark, data_dir)
    totals = repeat.brand_summary(baskets)
    base = penetration.penetration_base(_brand_rows(baskets), baskets)
    pen = penetration.adjusted_penetration(base, totals).select("category", "brand", Q, "tot_hhs", "hh_penetration")
    card = loyalty_plans.loyalty_scorecard(spark, data_dir).select(
        "category", "brand", Q, "sor_revenue", "fav_share_ratio", "exclusive_share"
    )
    keys = ["category", "brand", Q]
    return (
        totals.join(pen, keys, "left")
        .join(card, keys, "left")
        .select(
            "category",
            "brand",
            Q,
            "brand_spend",
            "brand_units",
            "brand_hhs",
            "brand_repeatrate_adj",
            "tot_hhs",
            "hh_penetration",
            "sor_revenue",
            "fav_share_ratio",
            "exclusive_share",
        )
    )


def penetration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution-adjusted penetration with the fiscal year as the period.

    Every brand and category that sold in the year (the universe lists
    brands per quarter, so no slice filter applies); households are matched
    to the brand's store-weeks within the year.
    """
    yearly = common.with_fiscal_year(common.stored_baskets(spark, data_dir), read_input(spark, data_dir, "fiscal_calendar"))
    base = penetration.penetration_base(_brand_rows(yearly), yearly, period="fis_year")
    return penetration.adjusted_penetration(base, repeat.brand_totals(yearly, period="fis_year"), period="fis_year")


def distribution_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores that sell a category but not one of its in-scope brands, and what the brand could earn there."""
    yearly = common.with_fiscal_year(common.baskets(spark, data_dir), read_input(spark, data_dir, "fiscal_calendar"))
    return penetration.distribution_gaps(yearly, _universe(spark, data_dir))
