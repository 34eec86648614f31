"""Model evaluation reports over a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame built from
the validation frame of the default model (``model_comparison`` covers every
model at once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.ranking import score_ranks
from shelfscope.operators import evaluation, scoring
from shelfscope.plans import penetration, substitution
from shelfscope.plans import scoring as scoring_plans
from shelfscope.sources.tables import read_input


def _frame(spark, data_dir):
    return scoring_plans.validation_rows(spark, data_dir, [scoring_plans.DEFAULT_MODEL_ID])


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives of predicted against actual winners."""
    return evaluation.confusion_table(_frame(spark, data_dir), evaluation.COUNTS)


def class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive and negative rates."""
    return evaluation.confusion_table(_frame(spark, data_dir), evaluation.RATES)


def predictive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often predicted winners and non-winners were right or wrong."""
    return evaluation.confusion_table(_frame(spark, data_dir), evaluation.PREDICTIVE)


def accuracy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall accuracy and error rate."""
    return evaluation.confusion_table(_frame(spark, data_dir), evaluation.ACCURACY)


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen-row confusion report."""
    return evaluation.confusion_table(_frame(spark, data_dir), evaluation.REPORT)


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of predicted with actual score, rank and category rank."""
    return evaluation.score_correlations(_frame(spark, data_dir))


def quintile_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of actual quintile within each predicted quintile."""
    return evaluation.quintile_crosstab(_frame(spark, data_dir))


def quintile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand count and mean outcomes per predicted quintile."""
    return evaluation.quintile_profile(_frame(spark, data_dir))


def misclassification_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand count and mean outcomes per confusion class."""
    return evaluation.misclassification_profile(_frame(spark, data_dir))


def winner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean outcomes of the actual top-quarter winners."""
    cohort = scoring.growth_zscores(scoring_plans.eligible_cohort(spark, data_dir))
    winners = scoring_plans.winner_flags(spark, data_dir).select("brand", "category", "actual_rank", "qcut")
    scores = scoring_plans.composite_growth_score(spark, data_dir)
    frame = winners.join(scores, ["brand", "category"]).join(
        cohort.select("brand", "category", "target_cagr_sales", "target_sales_diff", "target_sales"),
        ["brand", "category"],
    )
    return evaluation.winner_profile(frame)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen-row confusion report for every model, side by side."""
    frame = scoring_plans.validation_rows(spark, data_dir)
    models = read_input(spark, data_dir, "predictions").select("model_id")
    return evaluation.confusion_table(frame, evaluation.REPORT, ["model_id"], models)


def validation_by_department(
    spark: SparkSession,
    data_dir: str,
    model_id: str = scoring_plans.DEFAULT_MODEL_ID,
    min_stores: int = scoring.MIN_STORES,
    cap: float = scoring.MARKET_SALES_CAP,
    quantile: float = scoring.WINNER_QUANTILE,
) -> DataFrame:
    """The confusion report over all brands (NULL department) and within each department.

    Each report validates its own brands anew: cohort limits, z-scores, ranks and
    cutoff. So a brand can win in its department and not overall. All reports come out
    of one plan, in which a brand takes part twice.
    """
    scope = lambda overall, name: F.struct(F.lit(overall).alias("overall"), name.alias("scope"))
    scopes = F.array_compact(F.array(scope(True, F.lit("")), F.when(F.col("department").isNotNull(), scope(False, F.col("department")))))
    features = read_input(spark, data_dir, "brand_features").withColumn("scopes", scopes)
    by = ["overall", "scope"]
    cohort = scoring.eligible_cohort(features, read_input(spark, data_dir, "market_sales"), min_stores, cap)
    scored = scoring.composite_score(scoring.growth_zscores_within(cohort.select("*", F.inline("scopes")), by))
    cutoff = scoring.cutoff_rank(F.count("*").over(Window.partitionBy(*by)), quantile)
    ranked = score_ranks(scored.withColumn("qcut", cutoff), "actual_score", "actual_rank", "actual_decile", "actual_category_rank", by)
    predictions = read_input(spark, data_dir, "predictions").where(F.col("model_id") == model_id)
    frame = scoring.predicted_ranking(scoring.attach_predictions(ranked, predictions), by)
    for rank, flag in (("actual_rank", "actual_winner"), ("pred_rank", "predicted_winner")):
        frame = scoring.flag_winners(frame, rank, F.col("qcut"), flag)
    report = evaluation.confusion_table(frame, evaluation.REPORT, by, features.select(F.inline("scopes")))
    department = F.when(~F.col("overall"), F.col("scope")).alias("department")
    return report.select(department, "classification", "value", "total", "percentage")


def growth_prospects(
    spark: SparkSession, data_dir: str, model_id: str = scoring_plans.DEFAULT_MODEL_ID, quarter: int | None = None
) -> DataFrame:
    """Small brands that the model expects to win, with their figures in a quarter (default: the latest) and closest rival."""
    if quarter is None:
        calendar = read_input(spark, data_dir, "fiscal_calendar")
        quarter = calendar.agg(F.max(F.struct("week_start", "fis_quarter_id"))["fis_quarter_id"]).first()[0]
    brand = ["category", "brand"]
    ranking = scoring_plans.model_score_ranking(spark, data_dir)
    winners = ranking.where((F.col("model_id") == model_id) & (F.col("predicted_winner") == 1))
    figures = ["brand_spend", "brand_hhs", "brand_repeatrate_adj", "hh_penetration", "sor_revenue", "exclusive_share"]
    in_quarter = F.col("fis_quarter_id") == quarter
    panel = penetration.brand_kpi_panel(spark, data_dir).where(in_quarter).select(*brand, *figures)
    rivals = substitution.top_substitutes(spark, data_dir).where(in_quarter & (F.col("substitute_rank") == 1))
    return (
        winners.join(panel, brand, "left")
        .join(rivals.select("category", F.col("brand_x").alias("brand"), F.col("brand_y").alias("closest_rival")), brand, "left")
        .select("pred_rank", *brand, "predicted_score", *figures, "closest_rival")
        .orderBy("pred_rank")
    )
