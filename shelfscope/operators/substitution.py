"""Substitution and complementarity between brands of a slice.

Two brands are substitutes when households buy both, but in separate
baskets, more often than independence predicts; they complement each other
when they go into the same basket. For each slice (category, quarter):

1. keep pairs with ``hshd_xy >= min_xy`` households buying both;
2. ``hshd_diff = hshd_xy - hshd_same`` (both bought, never in one basket),
   ``e_xy = hshd_x * hshd_y / hshd_cat``, ``e_diff = e_xy * D`` and
   ``e_same = e_xy * S``, where D and S are the slice's unweighted means of
   ``hshd_diff / hshd_xy`` and ``hshd_same / hshd_xy``;
   ``partial = hshd_diff / e_diff``;
3. keep ``partial > 1``;
4. chi-square scores of observed against expected separate-basket and
   same-basket buyers;
5. keep ``hshd_xy > min_xy`` (strict: pairs at exactly ``min_xy`` only fed
   the means);
6. normalise scores per ``brand_x`` into shares and distances.

Pair counting. Households with identical purchase profiles (the set of
brands bought in the slice, and the set of brand pairs ever bought in one
basket) are grouped first; pairs are then generated once per distinct
profile and weighted by its household count. A profile holds at most the
brands of one category, so pair generation is bounded per profile and never
grows with a household's number of baskets or lines, while the number of
profiles grows far slower than the number of households. Brand and slice
buyer counts come out of the same aggregate (as self-pairs and a NULL pair),
and every later lookup is a window over one partitioning by slice, so the
whole score is a single chain of shuffles with no join back to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import ratio, rounded

SLICE = ["category", "fis_quarter_id"]
PAIR = SLICE + ["brand_x", "brand_y"]


def substitution_input(baskets: DataFrame, universe: DataFrame) -> DataFrame:
    """Distinct purchases of in-scope brands: (brand, category, quarter, basket, household)."""
    scope = universe.select("brand", "category", "fis_quarter_id").distinct()
    return (
        baskets.join(scope, ["brand", "category", "fis_quarter_id"], "left_semi")
        .select("brand", "category", "fis_quarter_id", "transaction_fid", "hshd_id")
        .distinct()
    )


def _ordered_pairs(brands: Column) -> Column:
    """All (x, y) with x before y in a sorted array of distinct brands."""
    return F.flatten(
        F.transform(
            brands,
            lambda x, i: F.transform(
                F.slice(brands, i + 2, F.size(brands) - i - 1),
                lambda y: F.struct(x.alias("brand_x"), y.alias("brand_y")),
            ),
        )
    )


def household_profiles(purchases: DataFrame) -> DataFrame:
    """Households grouped by purchase profile: (slice, brands, same_pairs, households).

    ``brands`` is the sorted set of brands the household bought in the
    slice; ``same_pairs`` the sorted set of brand pairs it ever bought in one
    basket. Both are bounded by the brands of a category, however many
    baskets the household has.
    """
    baskets = purchases.groupBy(*SLICE, "hshd_id", "transaction_fid").agg(
        F.array_sort(F.collect_set("brand")).alias("basket_brands")
    )
    singles = F.transform(
        "basket_brands", lambda b: F.struct(b.alias("brand_x"), F.lit(None).cast("string").alias("brand_y"))
    )
    items = baskets.select(
        *SLICE, "hshd_id", F.explode(F.concat(singles, _ordered_pairs(F.col("basket_brands")))).alias("item")
    )
    single = F.col("item.brand_y").isNull()
    households = items.groupBy(*SLICE, "hshd_id").agg(
        F.array_sort(F.collect_set(F.when(single, F.col("item.brand_x")))).alias("brands"),
        F.array_sort(F.collect_set(F.when(~single, F.col("item")))).alias("same_pairs"),
    )
    return households.groupBy(*SLICE, "brands", "same_pairs").agg(F.count("*").alias("households"))


def slice_counts(purchases: DataFrame) -> DataFrame:
    """Household counts of a slice in one table, keyed by (slice, brand_x, brand_y).

    * (x, y), x != y: ``hshd_xy`` households bought both, ``hshd_same`` of
      them in one basket at least once (both orders present);
    * (x, x): ``hshd_xy`` households bought x;
    * (NULL, NULL): ``hshd_xy`` households bought any in-scope brand.

    Every row comes from one exploded aggregate over household profiles,
    each profile weighted by its number of households.
    """
    profiles = household_profiles(purchases)
    pairs = _ordered_pairs(F.col("brands"))

    def entry(x, y, same):
        return F.struct(x.alias("x"), y.alias("y"), same.alias("same"))

    entries = F.concat(
        F.transform("brands", lambda b: entry(b, b, F.lit(False))),
        F.transform(pairs, lambda p: entry(p["brand_x"], p["brand_y"], F.array_contains("same_pairs", p))),
        F.transform(pairs, lambda p: entry(p["brand_y"], p["brand_x"], F.array_contains("same_pairs", p))),
        F.array(entry(F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(False))),
    )
    return (
        profiles.select(*SLICE, "households", F.explode(entries).alias("e"))
        .groupBy(*SLICE, F.col("e.x").alias("brand_x"), F.col("e.y").alias("brand_y"))
        .agg(
            F.sum("households").alias("hshd_xy"),
            F.sum(F.when(F.col("e.same"), F.col("households")).otherwise(F.lit(0))).alias("hshd_same"),
        )
    )


def _is_pair() -> Column:
    return F.col("brand_x").isNotNull() & (F.col("brand_x") != F.col("brand_y"))


def brand_buyers(purchases: DataFrame) -> DataFrame:
    """Distinct buying households per slice and brand (``hshd_n``)."""
    return purchases.where("brand IS NOT NULL").groupBy(*SLICE, "brand").agg(F.count_distinct("hshd_id").alias("hshd_n"))


def category_buyers(purchases: DataFrame) -> DataFrame:
    """Distinct households buying any in-scope brand of the slice (``hshd_cat``)."""
    return purchases.groupBy(*SLICE).agg(F.count_distinct("hshd_id").alias("hshd_cat"))


def cross_purchase_pairs(purchases: DataFrame) -> DataFrame:
    """Households that bought both brands of an ordered pair in the slice."""
    return slice_counts(purchases).where(_is_pair()).select(*PAIR, "hshd_xy")


def same_basket_pairs(purchases: DataFrame) -> DataFrame:
    """Households that bought both brands of an ordered pair in one basket at least once."""
    return slice_counts(purchases).where(_is_pair() & (F.col("hshd_same") > 0)).select(*PAIR, "hshd_same")


def pair_contingency(purchases: DataFrame, min_xy: int = 1) -> DataFrame:
    """Pairs with ``hshd_xy >= min_xy`` and the counts needed to score them.

    The slice, brand_x and brand_y counts are read from the same count table
    through windows, all satisfied by one hash partitioning on the slice: the
    count table is shuffled once and never joined back to itself.
    """
    counts = slice_counts(purchases).repartition(*SLICE)
    own = F.max(F.when(F.col("brand_x") == F.col("brand_y"), F.col("hshd_xy")))
    category = F.max(F.when(F.col("brand_x").isNull(), F.col("hshd_xy")))
    return (
        counts.withColumn("hshd_cat", category.over(Window.partitionBy(*SLICE)))
        .withColumn("hshd_x", own.over(Window.partitionBy(*SLICE, "brand_x")))
        .withColumn("hshd_y", own.over(Window.partitionBy(*SLICE, "brand_y")))
        .where(_is_pair() & (F.col("hshd_xy") >= min_xy))
        .select(
            *PAIR,
            F.col("hshd_xy").cast("bigint").alias("hshd_xy"),
            F.col("hshd_cat").cast("bigint").alias("hshd_cat"),
            F.col("hshd_same").cast("bigint").alias("hshd_same"),
            F.col("hshd_x").cast("bigint").alias("hshd_x"),
            F.col("hshd_y").cast("bigint").alias("hshd_y"),
            (F.col("hshd_xy") - F.col("hshd_same")).cast("bigint").alias("hshd_diff"),
        )
    )


def pad_empty_slices(scores: DataFrame, grid: DataFrame) -> DataFrame:
    """Adds one row per grid slice without a pair: NULL brands, every number 0.

    Grid rows are unioned with the scores and kept only in slices where no
    score row exists (a window over the slice), so the scores are computed
    once and never joined back.
    """
    fill = []
    for field in scores.schema.fields:
        if field.name in SLICE:
            continue
        if field.name in ("brand_x", "brand_y"):
            fill.append(F.lit(None).cast("string").alias(field.name))
        else:
            fill.append(F.lit(0).cast(field.dataType).alias(field.name))
    padding = grid.select(*SLICE, *fill, F.lit(1).alias("_padding"))
    combined = scores.withColumn("_padding", F.lit(0)).unionByName(padding)
    only_padding = F.min("_padding").over(Window.partitionBy(*SLICE)) == 1
    return (
        combined.withColumn("_keep", (F.col("_padding") == 0) | only_padding)
        .where("_keep")
        .drop("_padding", "_keep")
    )


def pair_expectations(contingency: DataFrame) -> DataFrame:
    """Adds expected co-buyers under independence and the partial index.

    The means D and S are taken over all pairs of the slice, both orders; the
    window is over the slice at pair grain, bounded by brands squared.
    """
    w = Window.partitionBy(*SLICE)
    e_xy = ratio(F.col("hshd_x").cast("double") * F.col("hshd_y").cast("double"), "hshd_cat")
    return (
        contingency.withColumn("e_xy", e_xy)
        .withColumn("e_diff", F.col("e_xy") * F.avg(ratio("hshd_diff", "hshd_xy")).over(w))
        .withColumn("e_same", F.col("e_xy") * F.avg(ratio("hshd_same", "hshd_xy")).over(w))
        .withColumn("partial", ratio("hshd_diff", "e_diff"))
    )


def pair_chi_square(expectations: DataFrame, min_xy: int = 1) -> DataFrame:
    """Substitute (``chi_sq``) and complement (``comp_chi_sq``) scores of substitute pairs."""
    return (
        expectations.where((rounded("partial") > 1) & (F.col("hshd_xy") > min_xy))
        .withColumn("chi_sq", ratio(F.pow(F.col("hshd_diff") - F.col("e_diff"), 2), "e_diff"))
        .withColumn("comp_chi_sq", ratio(F.pow(F.col("hshd_same") - F.col("e_same"), 2), "e_same"))
    )


def pair_distances(scores: DataFrame) -> DataFrame:
    """Normalises scores per (slice, brand_x) into shares and distances."""
    w = Window.partitionBy(*SLICE, "brand_x")
    return (
        scores.withColumn("chi_sq_tot", F.coalesce(F.sum("chi_sq").over(w), F.lit(0.0)))
        .withColumn("comp_chi_sq_tot", F.coalesce(F.sum("comp_chi_sq").over(w), F.lit(0.0)))
        .withColumn("chi_sq_pct", ratio("chi_sq", "chi_sq_tot"))
        .withColumn("chi_dist", ratio(F.lit(1.0), "chi_sq_pct"))
        .withColumn("comp_chi_sq_pct", ratio("comp_chi_sq", "comp_chi_sq_tot"))
        .withColumn("comp_chi_dist", ratio(F.lit(1.0), "comp_chi_sq_pct"))
    )


def substitution_scores(purchases: DataFrame, min_xy: int = 1) -> DataFrame:
    """Steps 1-6 for every slice at once."""
    return pair_distances(pair_chi_square(pair_expectations(pair_contingency(purchases, min_xy)), min_xy))


def delisting_impact(household_brands: DataFrame, scores: DataFrame) -> DataFrame:
    """Where each brand's sales would go if it were delisted.

    ``household_brands`` has one row per slice, household and kept brand with
    hh_upc_spend and hh_num_upcs. What households spend that buy no other brand is
    lost. The rest moves to the brand's substitutes in proportion to their share of
    its substitution score (``scores``). A brand without substitutes loses all. The
    row with a NULL receiving_brand holds the loss, so a brand's rows add up to its
    sales.
    """
    spent = household_brands.groupBy(*SLICE, "brand").agg(
        F.sum("hh_upc_spend").cast("double").alias("spend"),
        F.coalesce(F.sum(F.when(F.col("hh_num_upcs") == 1, F.col("hh_upc_spend"))), F.lit(0)).cast("double").alias("exclusive"),
    )
    receivers = (
        scores.where(F.col("brand_x").isNotNull())
        .groupBy(*SLICE, F.col("brand_x").alias("brand"))
        .agg(F.collect_list(F.struct(F.col("brand_y").alias("receiving_brand"), F.col("chi_sq_pct").alias("share"))).alias("receivers"))
    )
    lost = F.when(F.col("receivers").isNull(), F.col("spend")).otherwise(F.col("exclusive"))
    moved = F.transform(
        F.coalesce("receivers", F.array().cast(receivers.schema["receivers"].dataType)),
        lambda x: F.struct(x["receiving_brand"].alias("receiving_brand"), ((F.col("spend") - F.col("exclusive")) * x["share"]).alias("expected_spend")),
    )
    nowhere = F.array(F.struct(F.lit(None).cast("string").alias("receiving_brand"), lost.alias("expected_spend")))
    return (
        spent.join(receivers, [*SLICE, "brand"], "left")
        .select(*SLICE, "brand", "spend", F.inline(F.concat(nowhere, moved)))
        .select(*SLICE, "brand", "receiving_brand", "expected_spend", ratio("expected_spend", "spend").alias("spend_share"))
    )


def top_substitutes(scores: DataFrame, k: int = 5) -> DataFrame:
    """Each brand's ``k`` closest substitutes by share of its substitution score."""
    w = Window.partitionBy(*SLICE, "brand_x").orderBy(F.col("chi_sq_pct").desc(), F.col("brand_y").asc())
    return (
        scores.where(F.col("brand_x").isNotNull() & F.col("chi_sq_pct").isNotNull())
        .withColumn("substitute_rank", F.row_number().over(w))
        .where(F.col("substitute_rank") <= k)
        .select(*SLICE, "brand_x", "substitute_rank", "brand_y", "chi_sq_pct", "chi_dist")
    )
