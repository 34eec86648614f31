"""The fitted growth model predicts held-out brands better than the cohort mean."""

import os

from pyspark.sql import functions as F

from shelfscope.operators import scoring
from shelfscope.plans import scoring as plans
from tests.conftest import data_root


def test_model_beats_mean_on_held_out_brands(spark):
    folder = os.path.join(data_root(), "sf0.01")
    scored = plans._scored(spark, folder).withColumn("_fold", F.abs(F.hash("brand", "category")) % 4)
    train, test = scored.where("_fold != 0"), scored.where("_fold = 0")
    model = scoring.fit_growth_model(train)
    mean = train.agg(F.avg("actual_score")).first()[0]
    out = scoring.apply_model(test, model).agg(
        F.avg(F.pow(F.col("actual_score") - F.col("predicted_score"), 2)).alias("model_mse"),
        F.avg(F.pow(F.col("actual_score") - F.lit(mean), 2)).alias("mean_mse"),
        F.corr("actual_score", "predicted_score").alias("r"),
    ).first()
    assert out["model_mse"] < out["mean_mse"]
    assert out["r"] > 0


def test_outcomes_never_enter_the_model(spark):
    folder = os.path.join(data_root(), "sf0.001")
    model = scoring.fit_growth_model(plans._scored(spark, folder))
    assembler = model.stages[0]
    assert not {"target_sales", "target_cagr_sales", "actual_score"} & set(assembler.getInputCols())


def test_growth_model_training_scores_every_cohort_row(spark):
    folder = os.path.join(data_root(), "sf0.01")
    out = plans.growth_model_training(spark, folder)
    assert out.columns == ["brand", "category", "actual_score", "predicted_score"]
    assert out.count() == plans.composite_growth_score(spark, folder).count()
    assert out.where(F.col("predicted_score").isNull()).count() == 0
