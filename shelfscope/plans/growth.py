"""Growth features and forecasts from household purchases, over a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import growth, loyalty, penetration, repeat
from shelfscope.plans import common
from shelfscope.sources.shared import shared_folder
from shelfscope.sources.tables import read_input

YEAR = "fis_year"


def growth_feature_table(spark: SparkSession, data_dir: str, pre_year: int | None = None, target_year: int | None = None) -> DataFrame:
    """Growth-scoring features per brand from one fiscal year, and the outcome in a later one.

    Default: the first and the last year of the fiscal calendar.
    """
    calendar = read_input(spark, data_dir, "fiscal_calendar")
    first, last = calendar.agg(F.min(YEAR), F.max(YEAR)).first()
    pre_year, target_year = pre_year or first, target_year or last
    baskets = common.with_fiscal_year(common.stored_baskets(spark, data_dir), calendar)
    before = baskets.where(F.col(YEAR) == pre_year)
    named = before.where(F.col("brand").isNotNull() & F.col("category").isNotNull())
    summary = repeat.brand_summary(before, YEAR)
    reach = penetration.adjusted_penetration(penetration.penetration_base(named, before, YEAR), summary, YEAR)
    lines = common.yearly_lines(spark, data_dir, common.LOYALTY_LINE_COLUMNS, F.col("category").isNotNull(), common.HOUSEHOLD)
    card = loyalty.loyalty_scorecard(loyalty.kept_groups(lines.where(F.col(YEAR) == pre_year), period=YEAR), period=YEAR)
    return growth.growth_features(baskets, summary, reach, card, pre_year, target_year)


def out_of_time_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of every brand in the latest quarter, as it was and as earlier quarters let expect."""
    quarters = common.ordered_quarters(read_input(spark, data_dir, "fiscal_calendar"))
    shared_folder(spark)
    # A few rows per brand, which training and forecast both read.
    pairs = growth.quarter_pairs(common.baskets(spark, data_dir), quarters).checkpoint()
    return growth.growth_forecast(pairs).select(
        "category", "brand", "preperiod_sales", "target_sales", "actual_score", "predicted_score"
    )
