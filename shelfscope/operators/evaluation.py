"""Model evaluation: how well did predicted winners match actual winners?

Every report is one aggregate over the validation frame (optionally per
group, such as per model), turned into labelled rows with ``inline``. The
confusion counts are computed once; rates, predictive values and accuracy
are arithmetic on them, so a report never re-scans the frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import count_where, ratio

ACTUAL = ["actual_score", "actual_rank", "actual_category_rank"]
PREDICTED = ["predicted_score", "pred_rank", "pred_category_rank"]


def _counts(frame: DataFrame, by: list[str]) -> DataFrame:
    p, a = F.col("predicted_winner"), F.col("actual_winner")
    return frame.groupBy(*by).agg(
        count_where((p == 1) & (a == 1)).alias("TP"),
        count_where((p == 0) & (a == 0)).alias("TN"),
        count_where((p == 1) & (a == 0)).alias("FP"),
        count_where((p == 0) & (a == 1)).alias("FN"),
        F.count("*").alias("N"),
    )


def _c(name: str) -> Column:
    return F.col(name)


COUNTS = [("TP", "TP", "N"), ("TN", "TN", "N"), ("FP", "FP", "N"), ("FN", "FN", "N")]
RATES = [("TPR", "TP", "TP+FN"), ("FNR", "FN", "TP+FN"), ("TNR", "TN", "TN+FP"), ("FPR", "FP", "TN+FP")]
PREDICTIVE = [
    ("Precision-Good", "TP", "TP+FP"),
    ("Failure-Bad", "FP", "TP+FP"),
    ("Precision-Bad", "TN", "TN+FN"),
    ("Failure-Good", "FN", "TN+FN"),
]
ACCURACY = [("Overall Accuracy Rate", "TP+TN", "N"), ("Overall Error Rate", "FP+FN", "N")]
REPORT = COUNTS + RATES + PREDICTIVE + ACCURACY


def _sum_of(expr: str) -> Column:
    parts = [_c(p) for p in expr.split("+")]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def _labelled(counts: DataFrame, spec, by: list[str]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("classification"),
                _sum_of(value).cast("bigint").alias("value"),
                _sum_of(total).cast("bigint").alias("total"),
            )
            for label, value, total in spec
        ]
    )
    return counts.select(*by, F.inline(rows)).withColumn("percentage", ratio("value", "total"))


def confusion_table(frame: DataFrame, spec=REPORT, by=(), groups: DataFrame | None = None) -> DataFrame:
    """Rows (classification, value, total, percentage) for the labels of ``spec``.

    ``by`` computes one block per group; ``groups`` (a DataFrame of the
    ``by`` columns) lists groups that must appear even without rows.
    """
    by = list(by)
    counts = _counts(frame, by)
    if groups is not None and by:
        counts = groups.select(*by).distinct().join(counts, by, "left").fillna(0, ["TP", "TN", "FP", "FN", "N"])
    return _labelled(counts, spec, by)


def classification_label() -> Column:
    """TP, TN, FP or FN of a validation row."""
    p, a = F.col("predicted_winner"), F.col("actual_winner")
    return (
        F.when((p == 1) & (a == 1), F.lit("TP"))
        .when((p == 0) & (a == 0), F.lit("TN"))
        .when((p == 1) & (a == 0), F.lit("FP"))
        .when((p == 0) & (a == 1), F.lit("FN"))
    )


def score_correlations(frame: DataFrame) -> DataFrame:
    """Pearson correlation of each predicted measure with each actual measure.

    NULL when either side has no variance or there are fewer than two rows.
    """
    aggs = [F.count("*").alias("n")]
    for c in ACTUAL + PREDICTED:
        aggs.append(F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}"))
    for p in PREDICTED:
        for a in ACTUAL:
            aggs.append(F.corr(F.col(p).cast("double"), F.col(a).cast("double")).alias(f"r_{p}_{a}"))
    one = frame.agg(*aggs)

    def guarded(p, a):
        ok = (F.col("n") >= 2) & (F.col(f"sd_{p}") > 0) & (F.col(f"sd_{a}") > 0)
        return F.when(ok, F.col(f"r_{p}_{a}"))

    rows = F.array(
        *[F.struct(F.lit(p).alias("variable"), *[guarded(p, a).alias(a) for a in ACTUAL]) for p in PREDICTED]
    )
    return one.select(F.inline(rows))


def quintile_crosstab(frame: DataFrame, buckets: int = 5) -> DataFrame:
    """Share of each actual quintile within each predicted quintile, full grid, 0 where empty."""
    cells = frame.groupBy(F.col("pred_decile").alias("predicted"), F.col("actual_decile").alias("actual")).agg(
        F.count("*").alias("cell")
    )
    rows = frame.groupBy(F.col("pred_decile").alias("predicted")).agg(F.count("*").alias("row_total"))
    grid = (
        frame.agg(F.count("*").alias("_n"))
        .select(F.explode(F.sequence(F.lit(1), F.lit(buckets))).alias("predicted"))
        .select("predicted", F.explode(F.sequence(F.lit(1), F.lit(buckets))).alias("actual"))
    )
    return (
        grid.join(cells, ["predicted", "actual"], "left")
        .join(rows, "predicted", "left")
        .select(
            F.col("predicted").cast("int").alias("predicted"),
            F.col("actual").cast("int").alias("actual"),
            F.coalesce(ratio("cell", "row_total"), F.lit(0.0)).alias("value"),
        )
    )


OUTCOME_MEANS = [
    ("avg_actual_score", "actual_score"),
    ("avg_target_cagr_sales", "target_cagr_sales"),
    ("avg_target_sales_diff", "target_sales_diff"),
    ("avg_target_sales", "target_sales"),
]


def quintile_profile(frame: DataFrame) -> DataFrame:
    """Brand count and mean outcomes per predicted quintile."""
    return frame.groupBy(F.col("pred_decile").alias("quintile")).agg(
        F.count("*").alias("brand_count"), *[F.avg(src).alias(name) for name, src in OUTCOME_MEANS]
    )


def misclassification_profile(frame: DataFrame) -> DataFrame:
    """Brand count and mean outcomes, prediction, pre-period sales and stores per confusion class."""
    return (
        frame.withColumn("classification", classification_label())
        .where(F.col("classification").isNotNull())
        .groupBy("classification")
        .agg(
            F.count("*").alias("brand_count"),
            F.avg("actual_score").alias("avg_actual_score"),
            F.avg("predicted_score").alias("avg_predicted_score"),
            F.avg("target_cagr_sales").alias("avg_target_cagr_sales"),
            F.avg("target_sales_diff").alias("avg_target_sales_diff"),
            F.avg("target_sales").alias("avg_target_sales"),
            F.avg("preperiod_sales").alias("avg_preperiod_sales"),
            F.avg("numstores").alias("avg_numstores"),
        )
    )


def winner_profile(winners: DataFrame, method: str = "Top25Pctl") -> DataFrame:
    """Count and mean outcomes of the rows with ``actual_rank <= qcut``."""
    return (
        winners.where(F.col("actual_rank") <= F.col("qcut"))
        .groupBy("qcut")
        .agg(F.count("*").alias("brand_count"), *[F.avg(src).alias(name) for name, src in OUTCOME_MEANS])
        .withColumn("method", F.lit(method))
    )
