"""Basket rollup: each basket's lines netted per brand.

Repeat, penetration and substitution all read this table. Netting inside the
basket makes a returned item cancel its purchase, so a basket whose brand
lines net to zero or fewer units does not count as a purchase of that brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Grouping keys of the rollup. All lines of a basket normally share household,
# store, week and quarter, but dirty lines may not, so every key is kept.
ROLLUP_KEYS = [
    "hshd_id",
    "transaction_fid",
    "store_id",
    "fis_week_id",
    "fis_quarter_id",
    "category",
    "brand",
    "converted_hshd_id",
]


def basket_brand_rollup(lines: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Net spend and units per basket and brand, keeping groups with units > 0.

    ``lines`` are clean lines (see ``sources.lines.usable_lines``). NULL keys
    form their own groups. Spend is not filtered and may be zero or negative.
    ``period`` names the period column carried as a key (the fiscal quarter,
    or another period column already present on ``lines``).
    """
    keys = [period if k == "fis_quarter_id" else k for k in ROLLUP_KEYS]
    return (
        lines.groupBy(*keys)
        .agg(
            F.sum("net_spend_amt").alias("spend"),
            F.sum("item_qty").alias("units"),
        )
        .where(F.col("units") > 0)
    )
