"""Repeat purchase: what share of a brand's buyers came back within the period?

All operators read the basket rollup and work on every category, brand and
period at once. The household step collapses baskets to one row per
household and brand, so the final per-brand aggregate only moves small
partial counts, even for a brand sold to most households.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import count_where, ratio


def _named(baskets: DataFrame) -> DataFrame:
    return baskets.where(F.col("category").isNotNull() & F.col("brand").isNotNull())


def brand_totals(baskets: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Sales, units and distinct buying households per category, brand and period."""
    return (
        _named(baskets)
        .groupBy("category", "brand", period)
        .agg(
            F.sum("spend").alias("brand_spend"),
            F.sum("units").alias("brand_units"),
            F.count_distinct("hshd_id").alias("brand_hhs"),
        )
    )


def household_visits(baskets: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Distinct baskets in which each household bought each brand in the period."""
    return (
        _named(baskets)
        .groupBy("category", "brand", period, "hshd_id")
        .agg(F.count_distinct("transaction_fid").alias("visits"))
    )


def repeat_counts(visits: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Total visits, and households with two or more (repeats) and three or more (repeaters)."""
    return visits.groupBy("category", "brand", period).agg(
        F.sum("visits").alias("visits"),
        count_where(F.col("visits") >= 2).alias("brand_repeats"),
        count_where(F.col("visits") >= 3).alias("brand_repeaters"),
    )


def repeat_rate(baskets: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Share of each brand's buyers who bought it in two or more baskets of the period.

    Buyers, repeats and repeaters come from one household-level aggregate, so
    the plan has a single chain of shuffles. The rate is 0 when a brand has
    no buyers.
    """
    per_household = household_visits(baskets, period)
    return (
        per_household.groupBy("category", "brand", period)
        .agg(
            F.count("hshd_id").alias("brand_hhs"),
            count_where(F.col("visits") >= 2).alias("brand_repeats"),
            count_where(F.col("visits") >= 3).alias("brand_repeaters"),
        )
        .withColumn(
            "brand_repeatrate_adj",
            F.coalesce(ratio("brand_repeats", "brand_hhs"), F.lit(0.0)),
        )
        .select(
            "brand",
            "category",
            period,
            "brand_hhs",
            "brand_repeats",
            "brand_repeaters",
            "brand_repeatrate_adj",
        )
    )


def new_buyer_retention(baskets: DataFrame, quarters: DataFrame) -> DataFrame:
    """How many of a brand's new buyers still buy it in each later quarter.

    ``quarters`` has fis_quarter_id and position, which numbers the quarters from 0 in
    order of time. A household is new to a brand in a category in the first quarter
    in which it buys it there. The quarters in which it does are gathered once per
    household and brand, and give both its first purchase and its later activity.
    Quarters in which none of the new buyers came back have a row too.
    """
    last = quarters.agg(F.max("position")).first()[0]
    bought = (
        _named(baskets)
        .join(quarters, "fis_quarter_id")
        .groupBy("category", "brand", "hshd_id")
        .agg(F.collect_set("position").alias("positions"))
    )
    first = F.array_min("positions").alias("first")
    active = bought.select("category", "brand", first, F.explode("positions").alias("position"))
    counted = active.groupBy("category", "brand", "first", "position").agg(F.count("*").alias("hhs"))
    # From here on there is one row per brand and first quarter, with a count for each quarter.
    cohorts = counted.groupBy("category", "brand", "first").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "hhs"))).alias("active")
    )
    new = F.element_at("active", F.col("first"))
    every = cohorts.withColumn("new_hhs", new).select("*", F.explode(F.sequence("first", F.lit(last))).alias("position"))
    active_hhs = F.coalesce(F.try_element_at("active", F.col("position")), F.lit(0).cast("bigint"))
    return every.join(quarters.select(F.col("fis_quarter_id").alias("first_quarter_id"), F.col("position").alias("first")), "first").select(
        "category",
        "brand",
        "first_quarter_id",
        (F.col("position") - F.col("first")).cast("int").alias("quarters_since"),
        "new_hhs",
        active_hhs.alias("active_hhs"),
        ratio(active_hhs, "new_hhs").alias("retention"),
    )


def brand_summary(baskets: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Brand totals and repeat rate from one household-level aggregate.

    One row per (category, brand, period): brand_spend, brand_units,
    brand_hhs, brand_repeats, brand_repeaters and brand_repeatrate_adj, as
    ``brand_totals`` and ``repeat_rate`` define them, computed in a single
    chain of shuffles.
    """
    per_household = (
        _named(baskets)
        .groupBy("category", "brand", period, "hshd_id")
        .agg(
            F.sum("spend").alias("spend"),
            F.sum("units").alias("units"),
            F.count_distinct("transaction_fid").alias("visits"),
        )
    )
    return (
        per_household.groupBy("category", "brand", period)
        .agg(
            F.sum("spend").alias("brand_spend"),
            F.sum("units").alias("brand_units"),
            F.count("hshd_id").alias("brand_hhs"),
            count_where(F.col("visits") >= 2).alias("brand_repeats"),
            count_where(F.col("visits") >= 3).alias("brand_repeaters"),
        )
        .withColumn("brand_repeatrate_adj", F.coalesce(ratio("brand_repeats", "brand_hhs"), F.lit(0.0)))
    )
