"""Ranks over whole tables (or large groups) without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
Instead, ``RANGES`` score ranges of about equal size are fixed once from
approximate quantiles, rows are numbered inside their range with a
window partitioned by range, and each range adds the row count of all
higher ranges. Equal scores always share a range, so the result is exact
wherever the range boundaries fall. The only data shared across ranges is a
table of per-range counts, one row per range and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import COMPARE_DECIMALS

RANGES = 64


def _score_ranges(df: DataFrame, score: str) -> Column:
    """Range number of each row, 0 for the highest scores; equal scores share a range."""
    probabilities = [i / RANGES for i in range(1, RANGES)]
    bounds = sorted(set(df.approxQuantile(score, probabilities, 0.001)))
    if not bounds:
        return F.lit(0)
    # Number of boundaries strictly above the score: high scores get low ranges.
    above = F.aggregate(
        F.array(*[F.lit(float(b)) for b in bounds]),
        F.lit(0),
        lambda acc, b: acc + F.when(b > F.col(score), 1).otherwise(0),
    )
    return F.when(F.col(score).isNull(), F.lit(len(bounds))).otherwise(above)


def rank_rows(
    df: DataFrame,
    score: str,
    name: str,
    groups=(),
    tie_break=("category", "brand"),
    size_col: str | None = None,
) -> DataFrame:
    """Adds ``name``: 1..n within each group, highest ``score`` first, no shared ranks.

    ``score`` is compared as given (round it first when needed); ties are
    broken by ``tie_break`` ascending, which must complete a unique key.
    NULL scores rank last. With ``size_col``, the group's row count is added
    too (taken from the per-range counts, not from a window over the group).
    """
    groups = list(groups)
    ranged = df.withColumn("_range", _score_ranges(df, score))
    counts = ranged.groupBy(*groups, "_range").agg(F.count("*").alias("_rows"))
    higher = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups,
        "_range",
        F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*groups)).alias(size_col or "_size"),
    )
    order = [F.col(score).desc_nulls_last()] + [F.col(c).asc() for c in tie_break]
    within = Window.partitionBy(*groups, "_range").orderBy(*order)
    return (
        ranked_join(ranged.withColumn("_local", F.row_number().over(within)), offsets, [*groups, "_range"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_range", "_local", "_offset", *([] if size_col else ["_size"]))
    )


def ranked_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def score_ranks(
    df: DataFrame,
    score: str,
    rank_col: str,
    quintile_col: str,
    category_rank_col: str,
    groups=(),
    buckets: int = 5,
) -> DataFrame:
    """Overall rank, value-based quantile bucket and category rank of a score.

    * ``rank_col``: 1..n, highest score first, ties broken by category then
      brand, no shared ranks;
    * ``quintile_col``: ``buckets + 1 - max(1, ceil(buckets * r / (n - 1)))``
      with ``r`` the rows of strictly smaller score (1 = best; equal scores
      share a bucket; a single row gets 1);
    * ``category_rank_col``: dense rank of the score within its category.

    Scores are compared after rounding to 12 decimals. ``groups`` ranks
    separately within each group (for example per model).
    """
    groups = list(groups)
    keyed = df.withColumn("_score", F.round(F.col(score).cast("double"), COMPARE_DECIMALS))
    ranked = rank_rows(keyed, "_score", rank_col, groups, size_col="_n")
    # Equal scores are contiguous and share a range, so the last rank among
    # them (a window inside the range) counts the rows scoring at least as high.
    ties = Window.partitionBy(*groups, "_score")
    smaller = F.col("_n") - F.max(rank_col).over(ties)
    bucket = F.lit(buckets + 1) - F.greatest(
        F.lit(1), F.ceil(F.try_divide(F.lit(float(buckets)) * smaller, F.col("_n") - 1))
    )
    category_order = Window.partitionBy(*groups, "category").orderBy(F.col("_score").desc_nulls_last())
    return (
        ranked.withColumn(quintile_col, F.when(F.col("_n") == 1, F.lit(1)).otherwise(bucket).cast("int"))
        .withColumn(category_rank_col, F.dense_rank().over(category_order))
        .drop("_score", "_n")
    )
