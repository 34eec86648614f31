"""Growth scoring: which brands grew most, and which did a model predict?

The cohort is brands that sold before, in enough stores, are not the
retailer's own label, and are small enough in the syndicated market. Each
brand's actual growth score blends its standardised sales change and
standardised growth rate; brands are ranked overall, bucketed into value
quintiles and ranked within their category; the top quarter are winners.

Cohort statistics (means, deviations, row counts) are one row: they are
computed when a query is built and enter its plan as constants, so the plan does
not repeat the cohort for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.columns import half_even, ratio, rounded
from shelfscope.functions.ranking import score_ranks
from shelfscope.sources.schemas import MODEL_FEATURES

# Default eligibility thresholds: more than this many stores, and market
# sales at most this amount.
MIN_STORES = 25
MARKET_SALES_CAP = 100_000_000.0
WINNER_QUANTILE = 0.25

ZSCORES = {
    "std_cagr_yr3": "target_cagr_sales",
    "std_pyr": "preperiod_sales",
    "std_fyr3": "target_sales",
    "std_fyr3diff": "target_sales_diff",
}

LINEAR_MODEL_FEATURES = MODEL_FEATURES + ["preperiod_sps", "preperiod_sales", "numstores"]


def market_sales_by_brand(market: DataFrame) -> DataFrame:
    """Total market sales per brand; an all-missing brand sums to 0, NULL brands are dropped."""
    return (
        market.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.coalesce(F.sum("total_us_sales"), F.lit(0.0)).alias("total_us_sales"))
    )


def positive_preperiod(features: DataFrame) -> DataFrame:
    """Brands with positive pre-period sales per store (NULL fails)."""
    return features.where(F.col("preperiod_sps") > 0)


def fill_missing(df: DataFrame) -> DataFrame:
    """Every NULL number becomes 0 and every NULL string becomes '0'."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.NumericType):
            cols.append(F.coalesce(F.col(field.name), F.lit(0).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.coalesce(F.col(field.name), F.lit("0")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def eligible_cohort(
    features: DataFrame,
    market: DataFrame,
    min_stores: int = MIN_STORES,
    cap: float = MARKET_SALES_CAP,
    departments=None,
) -> DataFrame:
    """Brands eligible for growth scoring, with their market sales, NULLs made 0.

    A brand without market sales fails the cap test, so the market join is
    an inner join; one market total serves every category of a brand.
    """
    keep = (
        (F.col("preperiod_sps") > 0)
        & (F.col("numstores") > min_stores)
        & (F.col("is_private_label") == 0)
    )
    if departments is not None:
        keep = keep & F.col("department").isin(list(departments))
    cohort = (
        features.where(keep)
        .join(market_sales_by_brand(market), "brand")
        .where(F.col("total_us_sales") <= cap)
    )
    return fill_missing(cohort.select(*features.columns, "total_us_sales"))


def growth_zscores(cohort: DataFrame) -> DataFrame:
    """Adds ``target_sales_diff`` and population z-scores over the cohort.

    A z-score is NULL when its column has no spread. Reads the cohort once for
    its means and deviations.
    """
    with_diff = cohort.withColumn("target_sales_diff", F.col("target_sales") - F.col("preperiod_sales"))
    stats = with_diff.agg(
        *[F.avg(src).alias(f"mean_{z}") for z, src in ZSCORES.items()],
        *[F.stddev_pop(src).alias(f"sd_{z}") for z, src in ZSCORES.items()],
    ).first()
    out = with_diff
    for z, src in ZSCORES.items():
        out = out.withColumn(z, ratio(F.col(src) - F.lit(stats[f"mean_{z}"]), F.lit(stats[f"sd_{z}"])))
    return out


def growth_zscores_within(cohort: DataFrame, groups: list[str]) -> DataFrame:
    """``growth_zscores`` with each group of brands standardised by itself."""
    group = Window.partitionBy(*groups)
    out = cohort.withColumn("target_sales_diff", F.col("target_sales") - F.col("preperiod_sales"))
    return out.withColumns({z: ratio(F.col(x) - F.avg(x).over(group), F.stddev_pop(x).over(group)) for z, x in ZSCORES.items()})


def blended_score(z_size: str, z_growth: str, size_weight: float):
    """Growth score from two standardised columns; the size score alone where growth is exactly average."""
    return F.when(rounded(z_growth) == 0, F.col(z_size)).otherwise(
        F.lit(size_weight) * F.col(z_size) + F.lit(1.0 - size_weight) * F.col(z_growth)
    )


def composite_score(zscores: DataFrame, size_col: str = "std_fyr3diff", growth_col: str = "std_cagr_yr3",
                    size_weight: float = 0.5, name: str = "actual_score") -> DataFrame:
    """Adds a growth score: ``size_weight`` on ``size_col``, the rest on ``growth_col``.

    Rows without a growth z-score are dropped; when the growth z-score is
    exactly 0 (growth at the cohort mean) the score is ``size_col`` alone.
    """
    return zscores.where(F.col(growth_col).isNotNull()).withColumn(name, blended_score(size_col, growth_col, size_weight))


def actual_ranking(scored: DataFrame) -> DataFrame:
    """Adds actual_rank, actual_decile (a value quintile) and actual_category_rank."""
    return score_ranks(scored, "actual_score", "actual_rank", "actual_decile", "actual_category_rank")


def cutoff_rank(size, quantile: float = WINNER_QUANTILE):
    """The last winning rank among ``size`` brands."""
    return half_even(F.lit(1.0) + F.lit(quantile) * (size - 1))


def winner_cutoff(ranked: DataFrame, quantile: float = WINNER_QUANTILE):
    """The rank cutoff: ``1 + quantile * (n - 1)`` rounded half to even, as a constant column; counts the rows of ``ranked``."""
    return cutoff_rank(F.lit(ranked.count()), quantile)


def flag_winners(ranked: DataFrame, rank_col: str, cutoff, flag: str) -> DataFrame:
    """Adds ``flag`` = 1 when ``rank_col <= cutoff``."""
    return ranked.withColumn(flag, (F.col(rank_col) <= cutoff).cast("int"))


def linear_model_score(cohort: DataFrame, intercept: float = 0.0, weights: dict | None = None) -> DataFrame:
    """Adds ``predicted_score`` from a linear model over declared features only.

    Outcome columns never enter the score; absent weights are 0.
    """
    weights = dict(weights or {})
    unknown = set(weights) - set(LINEAR_MODEL_FEATURES)
    if unknown:
        raise ValueError(f"not model features: {sorted(unknown)}")
    score = F.lit(float(intercept))
    for feature in LINEAR_MODEL_FEATURES:
        w = float(weights.get(feature, 0.0))
        if w:
            score = score + F.lit(w) * F.col(feature).cast("double")
    return cohort.withColumn("predicted_score", score)


def attach_predictions(scored: DataFrame, predictions: DataFrame, keys=("brand", "category")) -> DataFrame:
    """Joins stored model scores to the cohort by key, never by position."""
    return scored.join(predictions.select(*keys, "model_id", "predicted_score"), list(keys))


def predicted_ranking(with_predictions: DataFrame, groups=("model_id",)) -> DataFrame:
    """Adds pred_rank, pred_decile and pred_category_rank of predicted_score, per group."""
    return score_ranks(
        with_predictions, "predicted_score", "pred_rank", "pred_decile", "pred_category_rank", list(groups)
    )


def fit_growth_model(training: DataFrame, features=MODEL_FEATURES, label: str = "actual_score",
                     reg_param: float = 0.0):
    """Fit a linear regression of ``label`` on the declared model ``features``.

    The default inputs are the feature table's model features; raw size
    columns (pre-period sales, stores) are left out because a few very large
    brands dominate them and the fit then generalises worse than the mean.

    Uses ``pyspark.ml``: the normal equations are accumulated across the
    cluster with a tree aggregate, so training scales with the cohort and
    only the small coefficient vector reaches the driver. Returns a fitted
    ``PipelineModel`` whose ``transform`` adds ``predicted_score``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    regression = LinearRegression(
        featuresCol="_features", labelCol=label, predictionCol="predicted_score", regParam=reg_param, solver="normal"
    )
    return Pipeline(stages=[assembler, regression]).fit(training.where(F.col(label).isNotNull()))


def apply_model(df: DataFrame, model) -> DataFrame:
    """Score every row with a fitted model (a ``Transformer``); adds ``predicted_score``."""
    return model.transform(df).drop("_features")
