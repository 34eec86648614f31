"""Substitution queries over a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. All
slices of the brand universe are scored in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import substitution as sub
from shelfscope.operators.graph import connected_components
from shelfscope.operators.penetration import empty_slices, slice_grid
from shelfscope.plans import common, loyalty
from shelfscope.sources.tables import read_input

#: Least number of households that must have bought both brands of a scored pair.
MIN_XY = 1
SCREENED_MIN_XY = 5


def _universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "brand_universe")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return sub.substitution_input(common.baskets(spark, data_dir), _universe(spark, data_dir))


def substitution_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchases of in-scope brands per slice."""
    return _purchases(spark, data_dir)


def brand_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct households buying each in-scope brand in each slice."""
    return sub.brand_buyers(_purchases(spark, data_dir))


def category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct households buying any in-scope brand in each slice."""
    return sub.category_buyers(_purchases(spark, data_dir))


def cross_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households buying both brands of each ordered pair in the slice."""
    return sub.cross_purchase_pairs(_purchases(spark, data_dir))


def same_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households buying both brands of each ordered pair in one basket."""
    return sub.same_basket_pairs(_purchases(spark, data_dir))


def pair_contingency(spark: SparkSession, data_dir: str, min_xy: int = MIN_XY) -> DataFrame:
    """Pairs with enough co-buyers and the counts needed to score them."""
    return sub.pair_contingency(_purchases(spark, data_dir), min_xy)


def pair_expectations(spark: SparkSession, data_dir: str, min_xy: int = MIN_XY) -> DataFrame:
    """Expected co-buyers of each pair and the partial index."""
    return sub.pair_expectations(sub.pair_contingency(_purchases(spark, data_dir), min_xy))


def pair_chi_square(spark: SparkSession, data_dir: str, min_xy: int = MIN_XY) -> DataFrame:
    """Substitute and complement chi-square scores of substitute pairs."""
    return sub.pair_chi_square(pair_expectations(spark, data_dir, min_xy), min_xy)


def substitution_scores(spark: SparkSession, data_dir: str, min_xy: int = MIN_XY) -> DataFrame:
    """Scores of every pair of every slice, one zero row per slice without a pair."""
    scores = sub.substitution_scores(_purchases(spark, data_dir), min_xy)
    return sub.pad_empty_slices(scores, slice_grid(_universe(spark, data_dir)))


def substitution_scores_by_min_xy(spark: SparkSession, data_dir: str, min_xy: int = SCREENED_MIN_XY) -> DataFrame:
    """Substitution scores without thin pairs: those with fewer than ``min_xy`` co-buying households."""
    return substitution_scores(spark, data_dir, min_xy)


def empty_substitution_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid slices in which no brand pair survived scoring."""
    return empty_slices(slice_grid(_universe(spark, data_dir)), pair_chi_square(spark, data_dir))


def top_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's five closest substitutes in each slice."""
    return sub.top_substitutes(sub.substitution_scores(_purchases(spark, data_dir), MIN_XY), k=5)


def delisting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each in-scope brand's sales would go if it left the shelf: lost, or to which substitutes."""
    universe = _universe(spark, data_dir).select("brand", *sub.SLICE).distinct()
    bought = loyalty.household_brand_count(spark, data_dir).join(universe, ["brand", *sub.SLICE], "left_semi")
    return sub.delisting_impact(bought, sub.substitution_scores(_purchases(spark, data_dir), MIN_XY))


def substitute_brand_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands linked directly or through others by scored substitution pairs."""
    edges = pair_chi_square(spark, data_dir).select(
        *sub.SLICE, F.col("brand_x").alias("src"), F.col("brand_y").alias("dst")
    )
    components = connected_components(edges, sub.SLICE)
    sizes = components.groupBy(*sub.SLICE, "component").agg(F.count("*").alias("group_size"))
    return components.join(sizes, [*sub.SLICE, "component"]).select(
        *sub.SLICE,
        F.col("vertex").alias("brand"),
        F.col("component").alias("group_brand"),
        "group_size",
    )


def slice_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slice of the work grid: why substitution found many, few or no pairs.

    in_scope_brands = distinct universe brands listed for the slice;
    selling_brands = in-scope brands with purchases; buying_households =
    households buying any of them; cobought_pairs = unordered brand pairs
    bought by a common household; scored_pairs = unordered pairs with a
    substitution score. Every grid slice has a row; absent counts are 0.
    """
    universe = _universe(spark, data_dir)
    purchases = _purchases(spark, data_dir)
    counts = sub.slice_counts(purchases)
    per_slice = counts.groupBy(*sub.SLICE).agg(
        F.count_if(F.col("brand_x") == F.col("brand_y")).cast("bigint").alias("selling_brands"),
        F.max(F.when(F.col("brand_x").isNull(), F.col("hshd_xy"))).cast("bigint").alias("buying_households"),
        F.count_if(F.col("brand_x") < F.col("brand_y")).cast("bigint").alias("cobought_pairs"),
    )
    scored = (
        sub.pair_chi_square(sub.pair_expectations(sub.pair_contingency(purchases, MIN_XY)), MIN_XY)
        .where(F.col("brand_x") < F.col("brand_y"))
        .groupBy(*sub.SLICE)
        .agg(F.count("*").alias("scored_pairs"))
    )
    in_scope = universe.groupBy(*sub.SLICE).agg(F.count_distinct("brand").alias("in_scope_brands"))
    numbers = ["in_scope_brands", "selling_brands", "buying_households", "cobought_pairs", "scored_pairs"]
    return (
        slice_grid(universe)
        .select(*sub.SLICE)
        .join(in_scope, sub.SLICE, "left")
        .join(per_slice, sub.SLICE, "left")
        .join(scored, sub.SLICE, "left")
        .select(*sub.SLICE, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in numbers])
    )
