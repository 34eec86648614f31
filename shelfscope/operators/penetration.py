"""Distribution-adjusted household penetration.

Plain penetration divides a brand's buyers by all households. Adjusted
penetration divides by the households that shopped *where and when the brand
was on sale*: households with a basket in a store-week in which the brand
sold. This module builds both sides from the basket rollup and counts the
denominator for every brand of every slice in one plan.

The exact denominator asks, per brand, for the union of the households of its
store-weeks. Turned around, a household reaches every brand on sale in one of the
store-weeks it shopped in. Brands are few and numbered, so those on sale in a
store-week are a bitmap, those that a household reaches are the union of a few
bitmaps, and the denominator of a brand is the number of households with its bit.
No step has a row per brand and household. Skewed stores are split by adaptive
query execution's skew-join handling.

The approximate variant replaces households by a HyperLogLog sketch per
store-week, so the data moved grows with brands x store-weeks and not with
households at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import ratio

BITMAP_BYTES = 4096  # of Spark's bitmap functions
HOUSEHOLDS_AT_ONCE = 1024
SKETCH_LG_K = 14  # 2^14 buckets: about 0.8% relative standard error


def brand_store_weeks(baskets: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Store-weeks in which each brand sold, with its net units there (NULL store is a group)."""
    return (
        baskets.where(F.col("brand").isNotNull() & F.col("category").isNotNull())
        .groupBy("brand", "category", period, "fis_week_id", "store_id")
        .agg(F.sum("units").alias("units"))
        .where(F.col("units") > 0)
    )


def household_store_weeks(baskets: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Store-weeks in which each household bought anything, in any category."""
    return baskets.select(period, "fis_week_id", "store_id", "hshd_id").distinct()


def slice_grid(universe: DataFrame) -> DataFrame:
    """Every universe category with every universe quarter, and whether the pair is listed.

    The quarters are gathered once into a small array (one element per
    quarter of the universe) by a scalar subquery and exploded per category,
    so no join is needed to build the grid.
    """
    quarters = universe.select(F.array_sort(F.collect_set("fis_quarter_id"))).scalar()
    grid = universe.select("category").distinct().select("category", F.explode(quarters).alias("fis_quarter_id"))
    listed = universe.select("category", "fis_quarter_id").distinct().withColumn("listed", F.lit(1))
    return (
        grid.join(listed, ["category", "fis_quarter_id"], "left")
        .select("category", "fis_quarter_id", F.coalesce("listed", F.lit(0)).alias("listed"))
    )


def select_slices(df: DataFrame, categories=None, quarters=None, period: str = "fis_quarter_id") -> DataFrame:
    """Restricts work to chosen categories and quarters (``None`` keeps all); pushed to the scan."""
    if categories is not None:
        df = df.where(F.col("category").isin(list(categories)))
    if quarters is not None:
        df = df.where(F.col(period).isin(list(quarters)))
    return df


def in_grid(df: DataFrame, universe: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Rows whose category and quarter each occur in the universe (the full work grid)."""
    categories = universe.select("category").distinct()
    quarters = universe.select(F.col("fis_quarter_id").alias(period)).distinct()
    return df.join(categories, "category", "left_semi").join(quarters, period, "left_semi")


def _households_by_bit(period: str, width: int) -> callable:
    """Per period and bitmap bucket, how many households have each bit in one of their bitmaps of ``width`` bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            limits = batch["bitmaps"].offsets.to_numpy()
            packed = np.frombuffer(b"".join(batch["bitmaps"].flatten().to_pylist()), np.uint8).reshape(-1, width)
            reached = np.bitwise_or.reduceat(packed, limits[:-1] - limits[0], axis=0)
            keys, group = np.unique(np.column_stack([batch[period].to_numpy(), batch["bucket"].to_numpy()]), axis=0, return_inverse=True)
            totals = np.zeros((len(keys), width * 8), np.int64)
            for i in range(len(keys)):
                own = reached[group.reshape(-1) == i]
                for at in range(0, len(own), HOUSEHOLDS_AT_ONCE):
                    totals[i] += np.unpackbits(own[at : at + HOUSEHOLDS_AT_ONCE], axis=1, bitorder="little").sum(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(totals.tolist())], [period, "bucket", "households"])

    return count


def penetration_base(
    brand_weeks: DataFrame, household_weeks: DataFrame, period: str = "fis_quarter_id"
) -> DataFrame:
    """Distinct households that shopped in a store-week where the brand sold.

    ``brand_weeks`` has (brand, category, period, fis_week_id, store_id)
    rows where the brand sold (store-week table or rollup rows);
    ``household_weeks`` has (period, fis_week_id, store_id, hshd_id) rows
    (household store-week table or rollup rows). Both are read more than once, so
    they should be stored tables. One row per (brand, category, period) of
    ``brand_weeks``; ``tot_hhs`` is 0 for a brand sold only with an unknown store
    (NULL store matches nothing).
    """
    sold = brand_weeks.select("brand", "category", period).distinct()
    # The brands of a range are a short list, whatever is sold of them.
    listed = sold.select(F.array_sort(F.collect_set(F.struct("category", "brand"))).alias("brands"))
    brands = listed.select(F.posexplode("brands")).select("col.*", (F.col("pos") + 1).cast("bigint").alias("number"))
    width = min(BITMAP_BYTES, -(-brands.count() // 8))
    store_week = [period, "fis_week_id", "store_id"]
    on_sale = (
        brand_weeks.where(F.col("store_id").isNotNull())
        .join(brands, ["brand", "category"])
        .groupBy(*store_week, F.bitmap_bucket_number("number").alias("bucket"))
        .agg(F.substring(F.bitmap_construct_agg(F.bitmap_bit_position("number")), 1, width).alias("bitmap"))
    )
    visits = household_weeks.where(F.col("store_id").isNotNull()).select(*store_week, "hshd_id").distinct()
    reached = visits.join(on_sale, store_week).groupBy(period, "hshd_id", "bucket").agg(F.collect_list("bitmap").alias("bitmaps"))
    counted = (
        reached.select(F.col(period).cast("bigint").alias(period), "bucket", "bitmaps")
        .mapInArrow(_households_by_bit(period, width), f"{period} bigint, bucket bigint, households array<bigint>")
        .select(period, "bucket", F.posexplode("households").alias("bit", "households"))
        .groupBy(period, ((F.col("bucket") - 1) * BITMAP_BYTES * 8 + F.col("bit") + 1).alias("number"))
        .agg(F.sum("households").alias("households"))
    )
    return (
        sold.join(brands, ["brand", "category"])
        .join(counted, [period, "number"], "left")
        .select("brand", "category", period, F.coalesce("households", F.lit(0)).cast("bigint").alias("tot_hhs"))
    )


def approx_penetration_base(
    brand_weeks: DataFrame, household_weeks: DataFrame, period: str = "fis_quarter_id", lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """``penetration_base`` estimated with HyperLogLog sketches, without the brand x household fan-out.

    Inputs as for ``penetration_base``; the brand side is reduced to distinct
    store-weeks before it meets the sketches.
    """
    sketches = (
        household_weeks.where(F.col("store_id").isNotNull())
        .groupBy(period, "fis_week_id", "store_id")
        .agg(F.hll_sketch_agg("hshd_id", lg_k).alias("households"))
    )
    # Left join: a brand seen only with an unknown store keeps its row, with 0.
    reached = (
        brand_weeks.select("brand", "category", period, "fis_week_id", "store_id")
        .distinct()
        .join(sketches, [period, "fis_week_id", "store_id"], "left")
        .groupBy("brand", "category", period)
        .agg(F.hll_union_agg("households", True).alias("households"))
    )
    return reached.select(
        "brand",
        "category",
        period,
        F.coalesce(F.hll_sketch_estimate("households").cast("double"), F.lit(0.0)).alias("approx_tot_hhs"),
    )


def empty_slices(grid: DataFrame, result: DataFrame) -> DataFrame:
    """Slices of the grid with no row in ``result``."""
    return grid.select("category", "fis_quarter_id").join(
        result.select("category", "fis_quarter_id").distinct(), ["category", "fis_quarter_id"], "left_anti"
    )


def adjusted_penetration(base: DataFrame, buyers: DataFrame, period: str = "fis_quarter_id") -> DataFrame:
    """Brand buyers over the households reached where and when the brand sold.

    ``buyers`` has (brand, category, period, brand_hhs).
    """
    return (
        base.join(buyers.select("brand", "category", period, "brand_hhs"), ["brand", "category", period], "left")
        .select(
            "brand",
            "category",
            period,
            "brand_hhs",
            "tot_hhs",
            ratio("brand_hhs", "tot_hhs").alias("hh_penetration"),
        )
    )


def distribution_gaps(baskets: DataFrame, brands: DataFrame) -> DataFrame:
    """Stores that sell a category but not a given brand, by fiscal year, with what the brand could earn there.

    ``baskets`` is the rollup with fis_year; ``brands`` lists brand and category. A
    brand is expected to take the share of category sales that it has in the stores
    which sell it. The result has one row per brand and store at most, however many
    households there are.
    """
    store, brand = ["category", "fis_year", "store_id"], ["category", "brand", "fis_year"]
    known = baskets.where(F.col("category").isNotNull() & F.col("store_id").isNotNull())
    spend = lambda name: F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,4)").alias(name)
    sold = known.where(F.col("brand").isNotNull()).groupBy(*brand, "store_id").agg(spend("brand_spend"))
    stores = known.groupBy(*store).agg(spend("category_spend"))
    listed = sold.select(*brand).distinct().join(brands.select("brand", "category").distinct(), ["brand", "category"], "left_semi")
    every = listed.join(stores, ["category", "fis_year"]).join(sold, [*brand, "store_id"], "left")
    over_stores = Window.partitionBy(*brand)
    sells = F.col("brand_spend").isNotNull()
    share = ratio(F.sum("brand_spend").over(over_stores), F.sum(F.when(sells, F.col("category_spend"))).over(over_stores))
    return (
        every.withColumn("brand_share", share)
        .where(~sells)
        .select(*brand, "store_id", "category_spend", "brand_share", (F.col("category_spend").cast("double") * F.col("brand_share")).alias("expected_spend"))
    )
