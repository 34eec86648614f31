"""Brand growth from household purchases: feature tables, and forecasts that are tested on a later quarter.

Everything past the first aggregate has one row per brand and category, or one per
quarter of these, whatever the number of households.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.functions.columns import ratio
from shelfscope.operators.scoring import blended_score

BRAND = ["brand", "category"]
FORECAST_FEATURES = ["log_sales", "last_growth", "above_usual", "size_score", "change_score"]
#: Keeps the few brands with extreme growth from steering the forecast.
REGULARISATION = 0.1


def growth_features(
    baskets: DataFrame, repeat_rates: DataFrame, penetration: DataFrame, scorecard: DataFrame, pre_year: int, target_year: int
) -> DataFrame:
    """Growth-scoring features of every brand that sold in ``pre_year``, and its outcome in ``target_year``.

    ``baskets`` is the rollup with fis_year; the other tables describe ``pre_year``
    only, one row per brand and category.
    """
    before, after = F.col("fis_year") == pre_year, F.col("fis_year") == target_year
    spend = lambda year: F.coalesce(F.sum(F.when(year, F.col("spend"))).cast("double"), F.lit(0.0))
    sales = (
        baskets.where((before | after) & F.col("brand").isNotNull() & F.col("category").isNotNull())
        .groupBy(*BRAND)
        .agg(
            F.max(before).alias("_sold_before"),
            F.count_distinct(F.when(before, F.col("store_id"))).alias("numstores"),
            spend(before).alias("preperiod_sales"),
            spend(after).alias("target_sales"),
        )
        .where("_sold_before")
    )
    grown = (F.col("preperiod_sales") > 0) & (F.col("target_sales") > 0)
    yearly = F.pow(F.col("target_sales") / F.col("preperiod_sales"), F.lit(1.0 / (target_year - pre_year))) - 1
    return (
        sales.join(penetration.select(*BRAND, F.col("hh_penetration").alias("f_hh_penetration")), BRAND, "left")
        .join(repeat_rates.select(*BRAND, F.col("brand_repeatrate_adj").alias("f_repeat_rate")), BRAND, "left")
        .join(scorecard.select(*BRAND, F.col("sor_revenue").alias("f_sor_revenue")), BRAND, "left")
        .select(
            *BRAND,
            "numstores",
            ratio("preperiod_sales", "numstores").alias("preperiod_sps"),
            "preperiod_sales",
            "target_sales",
            F.when(grown, yearly).alias("target_cagr_sales"),
            "f_hh_penetration",
            "f_repeat_rate",
            "f_sor_revenue",
        )
    )


def _score(value, pair) -> F.Column:
    """Standardised over the brands of a pair of quarters; NULL where they do not differ."""
    return ratio(value - F.avg(value).over(pair), F.stddev_pop(value).over(pair))


def quarter_pairs(baskets: DataFrame, quarters: DataFrame) -> DataFrame:
    """Every brand in every pair of consecutive quarters, if it had sales in the earlier one.

    ``quarters`` has fis_quarter_id and position in order of time; ``position`` of the
    result is that of the later quarter. The growth score blends the standardised
    change and growth rate of sales. FORECAST_FEATURES only tell of quarters before
    the later one.
    """
    last = quarters.agg(F.max("position")).first()[0]
    named = baskets.where(F.col("brand").isNotNull() & F.col("category").isNotNull()).join(quarters, "fis_quarter_id")
    sold = named.groupBy(*BRAND, "position").agg(F.coalesce(F.sum("spend"), F.lit(0)).cast("double").alias("sales"))
    by_quarter = F.map_from_entries(F.collect_list(F.struct("position", "sales")))
    brands = sold.groupBy(*BRAND).agg(by_quarter.alias("sales"))
    sales_of = lambda position: F.coalesce(F.try_element_at("sales", position), F.lit(0.0))
    position = F.col("position")
    earlier = F.transform(F.sequence(F.lit(0), position - 1), sales_of)
    usual = F.aggregate(earlier, F.lit(0.0), lambda total, x: total + x) / position
    pairs = (
        brands.select(*BRAND, "sales", F.explode(F.sequence(F.lit(1), F.lit(max(last, 1)))).alias("position"))
        .select(
            *BRAND, "position", sales_of(position - 1).alias("preperiod_sales"), sales_of(position).alias("target_sales"),
            F.when(position > 1, sales_of(position - 2)).alias("sales_before"), usual.alias("usual"),
        )
        .where("preperiod_sales > 0")
    )
    pair = Window.partitionBy("position")
    before, after = F.col("preperiod_sales"), F.col("target_sales")
    size, growth = _score(after - before, pair), _score(after / before - 1, pair)
    relative = lambda x: F.log((before + 1) / (F.greatest(x, F.lit(0.0)) + 1))
    never_null = lambda x: F.coalesce(x, F.lit(0.0))
    return pairs.withColumns({"std_change": size, "std_growth": growth}).select(
        *BRAND, "position", "preperiod_sales", "target_sales",
        blended_score("std_change", "std_growth", 0.5).alias("actual_score"),
        F.log1p(before).alias("log_sales"),
        never_null(relative(F.col("sales_before"))).alias("last_growth"),
        relative(F.col("usual")).alias("above_usual"),
        never_null(_score(before, pair)).alias("size_score"),
        never_null(_score(before - F.col("usual"), pair)).alias("change_score"),
    )


def growth_forecast(pairs: DataFrame) -> DataFrame:
    """Growth scores forecast for the latest pair of quarters by a regression on all earlier pairs.

    Nothing of the latest quarter enters the forecast. Without earlier pairs it is 0,
    the mean score.
    """
    latest = pairs.agg(F.max("position")).first()[0]
    known = pairs.where((F.col("position") < F.lit(latest)) & F.col("actual_score").isNotNull())
    test = pairs.where(F.col("position") == F.lit(latest))
    if known.isEmpty():
        return test.withColumn("predicted_score", F.lit(0.0))
    inputs = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="_features")
    regression = LinearRegression(
        featuresCol="_features", labelCol="actual_score", predictionCol="predicted_score", regParam=REGULARISATION, solver="normal"
    )
    return Pipeline(stages=[inputs, regression]).fit(known).transform(test)
