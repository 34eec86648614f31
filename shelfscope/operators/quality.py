"""Data-quality reports on delivered purchase lines.

Run before the analytic jobs: they count, per fiscal quarter, the defects
the cleaning step will remove or keep, and how much arrived after the
quarter had closed (late lines change closed-quarter results).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Brand text is untidy when it has leading or trailing white space (any
# Unicode white space) or is not in upper case.
_EDGE_SPACE = r"(?U)^\s|\s$"


def _flag(condition) -> F.Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def line_quality_report(delivered: DataFrame) -> DataFrame:
    """Per fiscal quarter: rows, copies and each kind of defect, copies included.

    One two-level aggregate: first per (quarter, line_id), which counts the
    copies of a line, then per quarter. Both levels combine map-side, so a
    line sent many times costs no more than one row per map task.
    """
    brand = F.col("brand")
    per_row = {
        "no_household": F.col("hshd_id").isNull(),
        "no_basket": F.col("transaction_fid").isNull(),
        "no_store": F.col("store_id").isNull(),
        "no_brand": brand.isNull(),
        "no_category": F.col("category").isNull(),
        "no_spend": F.col("net_spend_amt").isNull(),
        "no_qty": F.col("item_qty").isNull(),
        "return_lines": F.col("item_qty") < 0,
        "zero_qty_lines": F.col("item_qty") == 0,
        "untidy_brand": brand.isNotNull() & (brand.rlike(_EDGE_SPACE) | (brand != F.upper(brand))),
    }
    per_line = delivered.groupBy("fis_quarter_id", "line_id").agg(
        F.count("*").alias("copies"),
        *[F.sum(_flag(cond)).alias(name) for name, cond in per_row.items()],
    )
    return per_line.groupBy("fis_quarter_id").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("copy_rows"),
        *[F.sum(name).cast("bigint").alias(name) for name in per_row],
    )


def quarter_close(calendar: DataFrame) -> DataFrame:
    """Close of each fiscal quarter: 00:00 UTC of the day after its last week ends, in epoch micros."""
    return calendar.groupBy("fis_quarter_id").agg(
        ((F.unix_date(F.max("week_end")) + 1).cast("bigint") * _MICROS_PER_DAY).alias("close_micros")
    )


def late_lines_report(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per quarter of the lines: lines, lines loaded after close, their spend and the longest delay."""
    late = F.unix_micros("loaded_at") >= F.col("close_micros")
    delay = F.max(F.when(late, F.unix_micros("loaded_at"))) - F.first("close_micros")
    return (
        lines.join(quarter_close(calendar), "fis_quarter_id", "left")
        .groupBy("fis_quarter_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(late).cast("bigint").alias("late_lines"),
            F.coalesce(
                F.sum(F.when(late, F.col("net_spend_amt"))),
                F.lit(0).cast("decimal(28,4)"),
            ).alias("late_spend"),
            F.floor(delay / F.lit(_MICROS_PER_DAY)).cast("int").alias("max_delay_days"),
        )
    )


def brand_key(brand) -> Column:
    """A brand's spelling without white space around it, in upper case."""
    return F.upper(F.regexp_replace(brand, r"(?U)^\s+|\s+$", ""))


def unmatched_brand_names(tables: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """Brands of each table that are spelled like no brand of ``known``, with the known spelling meant.

    Joins on the brand lose the rows of such brands. One row per table and spelling,
    with the number of its rows and the known brand that differs in upper case or
    outer white space only: the first in binary order if there are several, NULL if
    there is none.
    """
    spelled = [table.select(F.lit(name).alias("source_table"), "brand").where(F.col("brand").isNotNull()) for name, table in tables.items()]
    counted = reduce(DataFrame.union, spelled).groupBy("source_table", "brand").agg(F.count("*").alias("table_rows"))
    brands = known.select("brand").where(F.col("brand").isNotNull()).distinct()
    meant = brands.groupBy(brand_key("brand").alias("_key")).agg(F.min("brand").alias("suggested_brand"))
    return (
        counted.join(brands, "brand", "left_anti")
        .withColumn("_key", brand_key("brand"))
        .join(meant, "_key", "left")
        .select("source_table", "brand", "table_rows", "suggested_brand")
    )
