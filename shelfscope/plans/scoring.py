"""Growth scoring and validation queries over a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.ranking import rank_rows
from shelfscope.functions.columns import rounded
from shelfscope.operators import scoring
from shelfscope.sources.tables import read_input, with_lower_names

DEFAULT_MODEL_ID = "growth_m1"

# A simple baseline growth model used when no fitted one is given: equal
# weights on the four demand and distribution features, a small penalty on
# price and promotion dependence.
BASELINE_LINEAR_MODEL = {
    "intercept": 0.0,
    "weights": {
        "f_hh_penetration": 1.0,
        "f_repeat_rate": 1.0,
        "f_sor_revenue": 1.0,
        "f_distribution_growth": 1.0,
        "f_price_index": -0.25,
        "f_promo_share": -0.5,
    },
}


def _features(spark, data_dir):
    return read_input(spark, data_dir, "brand_features")


def _market(spark, data_dir):
    return read_input(spark, data_dir, "market_sales")


def _cohort(spark, data_dir):
    return scoring.eligible_cohort(_features(spark, data_dir), _market(spark, data_dir))


def _scored(spark, data_dir):
    return scoring.composite_score(scoring.growth_zscores(_cohort(spark, data_dir)))


def _ranked(spark, data_dir):
    return scoring.actual_ranking(_scored(spark, data_dir))


def market_sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total syndicated market sales per brand."""
    return scoring.market_sales_by_brand(_market(spark, data_dir))


def brand_features_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand features with positive pre-period sales per store, lower-case column names."""
    return with_lower_names(scoring.positive_preperiod(_features(spark, data_dir)))


def eligible_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands eligible for growth scoring, with their market sales."""
    return _cohort(spark, data_dir)


def growth_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales change and cohort z-scores."""
    return scoring.growth_zscores(_cohort(spark, data_dir)).select(
        "brand", "category", "target_sales_diff", *scoring.ZSCORES
    )


def composite_growth_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual growth score: equal blend of standardised sales change and growth rate."""
    return _scored(spark, data_dir).select("brand", "category", "actual_score")


def actual_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall rank, value quintile and category rank of the actual score."""
    return _ranked(spark, data_dir).select(
        "brand", "category", "actual_score", "actual_rank", "actual_decile", "actual_category_rank"
    )


def winner_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-quarter cutoff on the actual rank and each brand's winner flag."""
    scored = _scored(spark, data_dir)
    ranked = scoring.actual_ranking(scored).select("brand", "category", "actual_rank")
    cutoff = scoring.winner_cutoff(scored)
    return scoring.flag_winners(ranked.withColumn("qcut", cutoff), "actual_rank", F.col("qcut"), "actual_winner")


def size_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative score: 0.7 on standardised target sales, 0.3 on growth, with its rank."""
    scored = scoring.composite_score(
        scoring.growth_zscores(_cohort(spark, data_dir)), "std_fyr3", "std_cagr_yr3", 0.7, "size_score"
    ).select("brand", "category", "size_score")
    keyed = scored.withColumn("_score", rounded("size_score"))
    return rank_rows(keyed, "_score", "size_rank").drop("_score")


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's stored scores joined to the scored cohort by brand and category."""
    scored = _scored(spark, data_dir).select("brand", "category", "actual_score")
    return scoring.attach_predictions(scored, read_input(spark, data_dir, "predictions")).select(
        "brand", "category", "model_id", "actual_score", "predicted_score"
    )


def linear_model_scoring(
    spark: SparkSession, data_dir: str, intercept: float | None = None, weights: dict | None = None
) -> DataFrame:
    """Score every eligible brand with a linear model over its declared features.

    Without arguments the baseline model ``BASELINE_LINEAR_MODEL`` is used.
    """
    if weights is None:
        weights = BASELINE_LINEAR_MODEL["weights"]
        intercept = BASELINE_LINEAR_MODEL["intercept"] if intercept is None else intercept
    scored = scoring.linear_model_score(_cohort(spark, data_dir), intercept or 0.0, weights)
    return scored.select("brand", "category", "predicted_score")


def model_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: rank, quintile, category rank and winner flag of the predicted scores."""
    scored = _scored(spark, data_dir)
    cutoff = scoring.winner_cutoff(scored)
    attached = scoring.attach_predictions(
        scored.select("brand", "category"), read_input(spark, data_dir, "predictions")
    )
    per_model = scoring.predicted_ranking(attached, ["model_id"]).withColumn("qcut", cutoff)
    return scoring.flag_winners(per_model, "pred_rank", F.col("qcut"), "predicted_winner").select(
        "model_id",
        "brand",
        "category",
        "predicted_score",
        "pred_rank",
        "pred_decile",
        "pred_category_rank",
        "qcut",
        "predicted_winner",
    )


VALIDATION_COLUMNS = [
    "brand",
    "category",
    "numstores",
    "preperiod_sales",
    "target_sales",
    "target_cagr_sales",
    "target_sales_diff",
    "actual_score",
    "actual_rank",
    "actual_decile",
    "actual_category_rank",
    "qcut",
    "actual_winner",
    "predicted_score",
    "pred_rank",
    "pred_decile",
    "pred_category_rank",
    "predicted_winner",
]


def validation_rows(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    """Cohort with actual and predicted rankings, one block per model (``model_id`` kept).

    ``models`` restricts to some model ids; the cutoff is shared by all
    models and comes from the actual ranking of the whole cohort.
    """
    scored = _scored(spark, data_dir)
    ranked = scoring.actual_ranking(scored)
    cutoff = scoring.winner_cutoff(scored)
    predictions = read_input(spark, data_dir, "predictions")
    if models is not None:
        predictions = predictions.where(F.col("model_id").isin(list(models)))
    attached = scoring.attach_predictions(ranked, predictions)
    ranked_both = scoring.predicted_ranking(attached, ["model_id"]).withColumn("qcut", cutoff)
    flagged = scoring.flag_winners(ranked_both, "actual_rank", F.col("qcut"), "actual_winner")
    return scoring.flag_winners(flagged, "pred_rank", F.col("qcut"), "predicted_winner").select(
        "model_id", *VALIDATION_COLUMNS
    )


def validation_frame(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL_ID) -> DataFrame:
    """Growth cohort with actual and predicted rankings and winner flags, by predicted score."""
    return (
        validation_rows(spark, data_dir, [model_id])
        .select(*VALIDATION_COLUMNS)
        .orderBy(F.col("predicted_score").desc(), "category", "brand")
    )


def growth_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of the actual growth score on pre-period features and score the cohort."""
    scored = _scored(spark, data_dir)
    model = scoring.fit_growth_model(scored)
    return scoring.apply_model(scored, model).select("brand", "category", "actual_score", "predicted_score")
