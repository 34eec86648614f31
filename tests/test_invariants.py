"""Laws the results obey on real data, slice independence, and plan shape."""

import importlib
import os
import re

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import substitution as sub
from shelfscope.plans import common, evaluation, loyalty, penetration, repeat, scoring, substitution
from shelfscope.sources.tables import read_input
from tests.conftest import data_root
from tests.helpers import assert_rows_equal, rows_of_spark

MID = os.path.join(data_root(), "sf0.01")


def _none(df):
    return df.count() == 0


def test_loyalty_laws(spark):
    idx = loyalty.loyalty_index(spark, MID).cache()
    for share in ["exclusive_share", "fav_share_ratio"]:
        assert _none(idx.where((F.col(share) < 0) | (F.col(share) > 1)))
    for share in ["sor_revenue", "sor_units"]:
        assert _none(idx.where((F.col(share) <= 0) | (F.col(share) > 1 + 1e-12)))
    for m in loyalty.loyalty.METRICS:
        full = idx.groupBy("category", "fis_quarter_id").agg(
            F.count_if(F.col(m).isNull()).alias("nulls"), F.avg(f"ind_{m}").alias("mean_index")
        )
        assert _none(full.where((F.col("nulls") == 0) & (F.abs(F.col("mean_index") - 1) > 1e-9)))
    # Over all kept groups, NULL brands included (the query reports only named brands).
    ranks = loyalty.loyalty.household_brand_rank(loyalty.loyalty.engagement_shares(loyalty._groups(spark, MID)))
    assert _none(ranks.groupBy("hshd_id", "category", "fis_quarter_id").agg(F.min("product_rank").alias("m")).where("m != 1"))


def test_repeat_and_penetration_laws(spark):
    rates = repeat.repeat_rate(spark, MID)
    assert _none(rates.where(~((F.col("brand_repeaters") <= F.col("brand_repeats")) & (F.col("brand_repeats") <= F.col("brand_hhs")))))
    assert _none(rates.where((F.col("brand_repeatrate_adj") < 0) | (F.col("brand_repeatrate_adj") > 1)))
    # A household that comes back within a quarter also comes back within its year.
    yearly = repeat.repeat_rate_by_year(spark, MID).select("category", "brand", "fis_year", F.col("brand_repeats").alias("in_year"))
    in_quarter = rates.withColumn("fis_year", F.floor(F.col("fis_quarter_id") / 10)).join(yearly, ["category", "brand", "fis_year"], "left")
    assert _none(in_quarter.where("in_year IS NULL OR in_year < brand_repeats"))
    pen = penetration.adjusted_penetration(spark, MID)
    assert _none(pen.where("abs(hh_penetration * tot_hhs - brand_hhs) > 1e-6"))


def test_substitution_laws(spark):
    pairs = substitution.pair_contingency(spark, MID)
    bad = pairs.where(
        ~(
            (F.col("hshd_same") <= F.col("hshd_xy"))
            & (F.col("hshd_xy") <= F.least("hshd_x", "hshd_y"))
            & (F.least("hshd_x", "hshd_y") <= F.col("hshd_cat"))
        )
    )
    assert _none(bad)
    scores = substitution.substitution_scores(spark, MID).where(F.col("brand_x").isNotNull())
    sums = scores.groupBy("category", "fis_quarter_id", "brand_x").agg(F.sum("chi_sq_pct").alias("s"))
    assert _none(sums.where(F.abs(F.col("s") - 1) > 1e-9))
    chi = substitution.pair_chi_square(spark, MID)
    mirrored = chi.select(
        "category", "fis_quarter_id", F.col("brand_y").alias("brand_x"), F.col("brand_x").alias("brand_y"), "chi_sq", "comp_chi_sq"
    )
    assert_rows_equal(
        rows_of_spark(chi.select("category", "fis_quarter_id", "brand_x", "brand_y", "chi_sq", "comp_chi_sq")),
        rows_of_spark(mirrored),
    )


def test_ranking_and_report_laws(spark):
    ranked = scoring.actual_ranking(spark, MID)
    n = ranked.count()
    assert sorted(r.actual_rank for r in ranked.collect()) == list(range(1, n + 1))
    worse = ranked.alias("a").join(ranked.alias("b"), F.col("a.actual_score") > F.col("b.actual_score"))
    assert _none(worse.where(F.col("a.actual_decile") > F.col("b.actual_decile")))
    per_model = scoring.model_score_ranking(spark, MID)
    for row in per_model.groupBy("model_id").agg(F.count("*").alias("n"), F.max("pred_rank").alias("top")).collect():
        assert row.n == row.top
    grid = evaluation.quintile_crosstab(spark, MID)
    sums = grid.groupBy("predicted").agg(F.sum("value").alias("s")).where("s > 0")
    assert _none(sums.where(F.abs(F.col("s") - 1) > 1e-9))
    counts = {r.classification: r.value for r in evaluation.confusion_counts(spark, MID).collect()}
    assert sum(counts.values()) == evaluation.confusion_counts(spark, MID).first().total


def test_one_slice_alone_equals_all_slices(spark):
    baskets = common.baskets(spark, MID)
    universe = read_input(spark, MID, "brand_universe")
    everything = sub.substitution_scores(sub.substitution_input(baskets, universe))
    busiest = everything.groupBy("category", "fis_quarter_id").count().orderBy(F.desc("count")).first()
    one = (F.col("category") == busiest.category) & (F.col("fis_quarter_id") == busiest.fis_quarter_id)
    alone = sub.substitution_scores(sub.substitution_input(baskets, universe.where(one)))
    assert_rows_equal(rows_of_spark(alone), rows_of_spark(everything.where(one)))


def test_partition_count_changes_nothing(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of_spark(loyalty.loyalty_index(spark, MID))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(loyalty.loyalty_index(spark, MID))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_rows_equal(few, many)


HOUSEHOLD_LEVEL = {
    "loyalty": ["loyalty_index", "loyalty_by_year", "favourite_brand_switching"],
    "repeat": ["repeat_rate", "repeat_rate_by_year"],
    "penetration": ["adjusted_penetration", "approx_penetration_base", "brand_kpi_panel"],
    "substitution": ["substitution_scores", "top_substitutes"],
}


#: Queries with a window over the fiscal quarters, a handful of rows.
SHORT_WINDOWS = {"favourite_brand_switching"}


@pytest.mark.parametrize(
    "module,name", [(m, n) for m, names in HOUSEHOLD_LEVEL.items() for n in names]
)
def test_plan_shape(spark, module, name):
    df = getattr(importlib.import_module(f"shelfscope.plans.{module}"), name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "InPandas" not in plan
    # Spark puts the rows of a window without partition keys into one task; per-quarter tables are short enough for that.
    single = re.findall(r"Window \[.*\n.*\n?.*Exchange SinglePartition", plan)
    assert not single or name in SHORT_WINDOWS, "unpartitioned window"


def test_min_xy_screens_thin_pairs(spark):
    screened = substitution.substitution_scores_by_min_xy(spark, MID)
    assert _none(screened.where("brand_x IS NOT NULL AND hshd_xy <= 5"))
    same = substitution.substitution_scores_by_min_xy(spark, MID, 1)
    assert_rows_equal(rows_of_spark(same), rows_of_spark(substitution.substitution_scores(spark, MID)))


def test_rollup_shuffles_lines_once(spark):
    plan = repeat.basket_rollup(spark, MID)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_growth_plan_does_not_repeat_the_cohort(spark):
    plan = scoring.validation_frame(spark, MID)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("FileScan") <= 10 and "Subquery" not in plan


def test_ranks_over_several_ranges(spark):
    from shelfscope.functions.ranking import rank_rows

    rows = spark.range(5000).select(F.pmod(F.hash("id"), F.lit(700)).cast("double").alias("score"), F.col("id").alias("brand"), F.lit("A").alias("category"))
    ranked = rank_rows(rows, "score", "place").orderBy("place").collect()
    assert [r.place for r in ranked] == list(range(1, 5001))
    assert [(r.score, r.brand) for r in ranked] == sorted(((r.score, r.brand) for r in ranked), key=lambda x: (-x[0], x[1]))
