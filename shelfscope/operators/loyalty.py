"""Loyalty: how exclusive and how favoured is a brand among its buyers?

The unit of analysis is a household's purchases of a brand in a category and
period ("group"). Groups are kept when the household really bought the brand
(positive net spend and units) and shops the category repeatedly (at least
two category visits). From the kept groups come:

* exclusivity - share of a brand's households that kept no other brand;
* favourite share - share of a brand's spend from households whose
  engagement score ranks it first;
* share of requirements - brand spend over its buyers' category spend.

Every operator is keyed by ``(category, period)``, so all slices run in one
plan. Windows over a household's category-period only ever see that
household's kept brands (bounded by the brands of a category), never raw
lines, and they all share one hash partitioning on ``(hshd_id, category,
period)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import count_where, ratio, rounded

METRICS = ["sor_revenue", "sor_units", "fav_share_ratio", "exclusive_share"]


def _household_window(period: str):
    return Window.partitionBy("hshd_id", "category", period)


def kept_groups(lines: DataFrame, period: str = "fis_quarter_id", min_category_visits: int = 2) -> DataFrame:
    """Kept household-brand groups, NULL brands included.

    Columns: hshd_id, category, period, brand, hh_comm_visits, hh_upc_spend,
    hh_upc_units, hh_upc_visits. A visit is a distinct basket with a line of
    positive quantity. Category visits are counted over all of the
    household's category lines before the keep filter, so a fully returned
    brand still adds its visit.

    One chain, no second pass over the lines: a window credits each positive
    basket to exactly one of its brand rows; summing the credits per household and
    category gives the distinct category visits without a distinct count. Lines
    already dealt out by household and category are not shuffled again, neither here
    nor for the windows over a household's brands, so the parts they were dealt to
    bound the memory of every step.
    """
    basket = ["hshd_id", "category", period, "transaction_fid"]
    per_basket = (
        lines.where(F.col("category").isNotNull())
        .groupBy(*basket, "brand")
        .agg(
            F.sum("net_spend_amt").alias("spend"),
            F.sum("item_qty").alias("units"),
            F.max(F.col("item_qty") > 0).alias("positive"),
        )
    )
    first_in_basket = Window.partitionBy(*basket).orderBy(F.col("positive").desc(), F.col("brand").asc_nulls_first())
    credited = per_basket.withColumn(
        "category_visit", F.col("positive") & (F.row_number().over(first_in_basket) == 1)
    )
    groups = credited.groupBy("hshd_id", "category", period, "brand").agg(
        F.sum("spend").cast("decimal(28,4)").alias("hh_upc_spend"),
        F.sum("units").alias("hh_upc_units"),
        count_where(F.col("positive")).alias("hh_upc_visits"),
        count_where(F.col("category_visit")).alias("_category_visits"),
    )
    return (
        groups.withColumn("hh_comm_visits", F.sum("_category_visits").over(_household_window(period)))
        .where(
            (F.col("hh_upc_spend") > 0)
            & (F.col("hh_upc_units") > 0)
            & (F.col("hh_comm_visits") >= min_category_visits)
        )
        .select(
            "hshd_id",
            "category",
            period,
            "brand",
            "hh_comm_visits",
            "hh_upc_spend",
            "hh_upc_units",
            "hh_upc_visits",
        )
    )


def household_brand_summary(groups: DataFrame) -> DataFrame:
    """Kept groups with a brand: the per-household loyalty base."""
    return groups.where(F.col("brand").isNotNull())


def household_brand_count(groups: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Adds ``hh_num_upcs``: kept non-NULL brands of the household's category-period."""
    return groups.withColumn("hh_num_upcs", F.count("brand").over(_household_window(period)))


def engagement_shares(groups: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Adds the brand's shares of the household's kept spend, units and visits, and their sum.

    Visits are shared over the sum of brand visits, so a basket with two
    brands counts twice. A share is NULL when its total is 0.
    """
    w = _household_window(period)
    return (
        groups.withColumn("pct_hh_sub_spend", ratio("hh_upc_spend", F.sum("hh_upc_spend").over(w)))
        .withColumn("pct_hh_sub_units", ratio("hh_upc_units", F.sum("hh_upc_units").over(w)))
        .withColumn("pct_hh_sub_visits", ratio("hh_upc_visits", F.sum("hh_upc_visits").over(w)))
        .withColumn(
            "rank_summ",
            F.col("pct_hh_sub_spend") + F.col("pct_hh_sub_units") + F.col("pct_hh_sub_visits"),
        )
    )


def household_brand_rank(shares: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Adds ``product_rank``: dense rank of the engagement score, highest first.

    Tied brands share a rank, so every tied top brand is a favourite.
    """
    w = _household_window(period).orderBy(rounded("rank_summ").desc())
    return shares.withColumn("product_rank", F.dense_rank().over(w))


def household_category_totals(groups: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Adds the household's kept category spend and units to each of its brand rows."""
    w = _household_window(period)
    return groups.withColumn("hh_cat_spend", F.sum("hh_upc_spend").over(w)).withColumn(
        "hh_cat_units", F.sum("hh_upc_units").over(w)
    )


def brand_exclusivity(counted: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Share of a brand's households that kept no other brand in the category-period."""
    return (
        counted.where(F.col("brand").isNotNull())
        .groupBy("category", period, "brand")
        .agg(
            count_where(F.col("hh_num_upcs") == 1).alias("exclusive_hhs"),
            F.count_distinct("hshd_id").alias("total_hhs"),
        )
        .withColumn("exclusive_share", ratio("exclusive_hhs", "total_hhs"))
    )


def favorite_share(ranked: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Share of a brand's kept spend from households ranking it first."""
    return (
        ranked.where(F.col("brand").isNotNull())
        .groupBy("category", period, "brand")
        .agg(
            F.sum(F.when(F.col("product_rank") == 1, F.col("hh_upc_spend")).otherwise(F.lit(0))).alias(
                "upc_fav_spend"
            ),
            F.sum("hh_upc_spend").alias("upc_tot_spend"),
        )
        .withColumn("fav_share_ratio", ratio("upc_fav_spend", "upc_tot_spend"))
    )


def share_of_requirements(totals: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Brand spend and units over the category spend and units of the brand's own buyers."""
    return (
        totals.where(F.col("brand").isNotNull())
        .groupBy("category", period, "brand")
        .agg(
            ratio(F.sum("hh_upc_spend"), F.sum("hh_cat_spend")).alias("sor_revenue"),
            ratio(F.sum("hh_upc_units"), F.sum("hh_cat_units")).alias("sor_units"),
        )
    )


def loyalty_scorecard(groups: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Share of requirements, favourite share and exclusivity per category, period and brand.

    All household-level columns come from windows over one partitioning, and
    the three brand metrics come from a single aggregate instead of three
    aggregates joined back together.
    """
    w = _household_window(period)
    enriched = household_brand_rank(engagement_shares(groups, period), period).select(
        "hshd_id",
        "category",
        period,
        "brand",
        "hh_upc_spend",
        "hh_upc_units",
        "product_rank",
        F.count("brand").over(w).alias("hh_num_upcs"),
        F.sum("hh_upc_spend").over(w).alias("hh_cat_spend"),
        F.sum("hh_upc_units").over(w).alias("hh_cat_units"),
    )
    return (
        enriched.where(F.col("brand").isNotNull())
        .groupBy("category", period, "brand")
        .agg(
            ratio(F.sum("hh_upc_spend"), F.sum("hh_cat_spend")).alias("sor_revenue"),
            ratio(F.sum("hh_upc_units"), F.sum("hh_cat_units")).alias("sor_units"),
            F.sum(F.when(F.col("product_rank") == 1, F.col("hh_upc_spend")).otherwise(F.lit(0))).alias(
                "upc_fav_spend"
            ),
            F.sum("hh_upc_spend").alias("upc_tot_spend"),
            ratio(count_where(F.col("hh_num_upcs") == 1), F.count("hshd_id")).alias("exclusive_share"),
        )
        .select(
            "category",
            period,
            "brand",
            "sor_revenue",
            "sor_units",
            "upc_fav_spend",
            "upc_tot_spend",
            ratio("upc_fav_spend", "upc_tot_spend").alias("fav_share_ratio"),
            "exclusive_share",
        )
    )


def category_index(scorecard: DataFrame, period: str = "fis_quarter_id", metrics=METRICS) -> DataFrame:
    """Each metric over its unweighted mean across the slice's brands (1.0 = average).

    ``avg_X`` ignores NULL values; ``ind_X`` is NULL when ``avg_X`` is 0 or NULL.
    The window is over ``(category, period)`` at brand grain, so its size is
    bounded by the brands of one category.
    """
    w = Window.partitionBy("category", period)
    out = scorecard
    for m in metrics:
        out = out.withColumn(f"avg_{m}", F.avg(m).over(w))
    for m in metrics:
        out = out.withColumn(f"ind_{m}", ratio(m, f"avg_{m}"))
    return out
