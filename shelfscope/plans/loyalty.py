"""Loyalty queries over a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.operators import loyalty
from shelfscope.plans import common
from shelfscope.sources.tables import read_input

Q = "fis_quarter_id"
HOUSEHOLD_KEYS = ["hshd_id", "category", Q, "brand"]


def _groups(spark: SparkSession, data_dir: str, dealt_by=common.HOUSEHOLD_QUARTER) -> DataFrame:
    return loyalty.kept_groups(_loyalty_lines(spark, data_dir, dealt_by))


def _loyalty_lines(spark: SparkSession, data_dir: str, dealt_by=common.HOUSEHOLD_QUARTER) -> DataFrame:
    # NULL-category lines can only form NULL-category groups, which are never
    # reported, so they are dropped at the scan. Quarters are dealt out apart, since
    # one household number may stand for very many buyers.
    return common.lines(spark, data_dir, common.LOYALTY_LINE_COLUMNS, F.col("category").isNotNull(), dealt_by)


def household_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net spend, units and visits of each household's kept brands."""
    return loyalty.household_brand_summary(_groups(spark, data_dir))


def household_brand_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of brands each household kept in its category and quarter."""
    counted = loyalty.household_brand_count(_groups(spark, data_dir))
    return loyalty.household_brand_summary(counted).select(
        *HOUSEHOLD_KEYS, "hh_upc_spend", "hh_upc_units", "hh_num_upcs"
    )


def brand_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a brand's loyal-base households that bought no other brand."""
    return loyalty.brand_exclusivity(loyalty.household_brand_count(_groups(spark, data_dir)))


def engagement_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """A brand's shares of its households' category spend, units and visits."""
    shares = loyalty.engagement_shares(_groups(spark, data_dir))
    return loyalty.household_brand_summary(shares).select(
        *HOUSEHOLD_KEYS,
        "hh_upc_spend",
        "pct_hh_sub_spend",
        "pct_hh_sub_units",
        "pct_hh_sub_visits",
        "rank_summ",
    )


def household_brand_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each brand by engagement score within a household's category."""
    ranked = loyalty.household_brand_rank(loyalty.engagement_shares(_groups(spark, data_dir)))
    return loyalty.household_brand_summary(ranked).select(*HOUSEHOLD_KEYS, "hh_upc_spend", "product_rank")


def favorite_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a brand's loyal-base spend from households ranking it first."""
    ranked = loyalty.household_brand_rank(loyalty.engagement_shares(_groups(spark, data_dir)))
    return loyalty.favorite_share(ranked)


def household_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's kept category spend and units on each of its brand rows."""
    totals = loyalty.household_category_totals(_groups(spark, data_dir))
    return loyalty.household_brand_summary(totals).select(
        *HOUSEHOLD_KEYS, "hh_upc_spend", "hh_upc_units", "hh_cat_spend", "hh_cat_units"
    )


def share_of_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand spend and units over its buyers' category spend and units."""
    return loyalty.share_of_requirements(loyalty.household_category_totals(_groups(spark, data_dir)))


def loyalty_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requirements, favourite share and exclusivity per brand and quarter."""
    return loyalty.loyalty_scorecard(_groups(spark, data_dir))


def loyalty_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loyalty scorecard with each metric indexed to the slice's average brand."""
    return loyalty.category_index(loyalty_scorecard(spark, data_dir))


def loyalty_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indexed loyalty scorecard with the fiscal year as the period."""
    yearly = common.yearly_lines(spark, data_dir, common.LOYALTY_LINE_COLUMNS, F.col("category").isNotNull(), common.HOUSEHOLD)
    groups = loyalty.kept_groups(yearly, period="fis_year")
    return loyalty.category_index(loyalty.loyalty_scorecard(groups, period="fis_year"), period="fis_year")


def previous_quarters(calendar: DataFrame) -> DataFrame:
    """Each fiscal quarter with the quarter immediately before it in calendar order.

    The window runs over the calendar's distinct quarters only (a handful of
    rows per year), never over data rows.
    """
    quarters = calendar.select(Q).distinct()
    return quarters.withColumn("prev_quarter", F.lag(Q).over(Window.orderBy(Q)))


def loyalty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-on-quarter change of share of requirements, favourite share and exclusivity."""
    card = loyalty_scorecard(spark, data_dir).select("category", Q, "brand", *TREND_METRICS)
    prev = card.select(
        "category",
        F.col(Q).alias("prev_quarter"),
        "brand",
        *[F.col(m).alias(f"prev_{m}") for m in TREND_METRICS],
    )
    with_prev = card.join(previous_quarters(read_input(spark, data_dir, "fiscal_calendar")), Q, "left").join(
        prev, ["category", "prev_quarter", "brand"], "left"
    )
    cols = []
    for m in TREND_METRICS:
        cols += [F.col(m), F.col(f"prev_{m}"), (F.col(m) - F.col(f"prev_{m}")).alias(f"delta_{m}")]
    return with_prev.select("category", Q, "brand", *cols)


TREND_METRICS = ["sor_revenue", "fav_share_ratio", "exclusive_share"]


def favourite_brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households whose favourite brand in a category changed from one fiscal quarter to the next.

    Favourites are a household's kept brands with engagement rank 1 in the
    category and quarter (ties give several). For a household with
    favourites in a quarter and in the quarter before it (fiscal calendar
    order), every brand it dropped is paired with every brand it gained.
    One row per (category, fis_quarter_id = the later quarter, from_brand,
    to_brand) with the number of such households. Favourite sets are per
    household and category, so they hold at most the category's brands.
    """
    ranked = loyalty.household_brand_rank(loyalty.engagement_shares(_groups(spark, data_dir, common.HOUSEHOLD)))
    favourites = (
        ranked.where((F.col("product_rank") == 1) & F.col("brand").isNotNull())
        .groupBy("hshd_id", "category", Q)
        .agg(F.array_sort(F.collect_set("brand")).alias("favourites"))
    )
    earlier = Window.partitionBy("hshd_id", "category").orderBy(Q)
    followed = favourites.select("*", F.lag(Q).over(earlier).alias("last_quarter"), F.lag("favourites").over(earlier).alias("before"))
    calendar = previous_quarters(read_input(spark, data_dir, "fiscal_calendar"))
    moves = followed.join(calendar, Q).where(F.col("last_quarter") == F.col("prev_quarter")).select(
        "hshd_id",
        "category",
        Q,
        F.explode(F.array_except("before", "favourites")).alias("from_brand"),
        F.array_except("favourites", "before").alias("gained"),
    )
    return (
        moves.select("hshd_id", "category", Q, "from_brand", F.explode("gained").alias("to_brand"))
        .groupBy("category", Q, "from_brand", "to_brand")
        .agg(F.count_distinct("hshd_id").alias("households"))
    )
