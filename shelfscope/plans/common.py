"""Inputs shared by the query plans: clean lines, the basket rollup, periods."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfscope.operators.rollup import ROLLUP_KEYS, basket_brand_rollup
from shelfscope.sources.lines import usable_lines
from shelfscope.sources.shared import shared_folder
from shelfscope.sources.tables import read_input, table_path, tasks_for


BASKET = ["hshd_id", "transaction_fid"]
HOUSEHOLD = ["hshd_id", "category"]
HOUSEHOLD_QUARTER = [*HOUSEHOLD, "fis_quarter_id"]
ROLLUP_LINE_COLUMNS = [*ROLLUP_KEYS, "net_spend_amt", "item_qty"]
LOYALTY_LINE_COLUMNS = ["hshd_id", "transaction_fid", "fis_quarter_id", "category", "brand", "net_spend_amt", "item_qty"]


def lines(spark: SparkSession, data_dir: str, columns=None, where=None, dealt_by=()) -> DataFrame:
    """Clean purchase lines of a data folder: usable, one row per line.

    ``columns`` keeps only what the caller reads (so the scan is pruned and
    the de-duplication is narrow); ``where`` filters delivered lines before
    de-duplication, which is exact because copies of a line are identical,
    and lets the filter reach the Parquet scan. ``dealt_by``: see ``usable_lines``.
    """
    delivered = read_input(spark, data_dir, "purchase_lines")
    if where is not None:
        delivered = delivered.where(where)
    tasks = tasks_for(spark, table_path(data_dir, "purchase_lines")) if dealt_by else None
    return usable_lines(delivered, columns, dealt_by, tasks)


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basket rollup of a data folder."""
    return basket_brand_rollup(lines(spark, data_dir, ROLLUP_LINE_COLUMNS, dealt_by=BASKET))


def stored_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basket rollup, written to the session's shared folder for queries that read it several times."""
    path = f"{shared_folder(spark)}/baskets-{uuid.uuid4().hex}"
    baskets(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def with_fiscal_year(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``fis_year`` from the fiscal calendar by ``fis_week_id``.

    The calendar has one row per week, so the join never multiplies rows;
    it is small, and Spark broadcasts it when its size allows.
    """
    return df.join(calendar.select("fis_week_id", "fis_year"), "fis_week_id")


def ordered_quarters(calendar: DataFrame) -> DataFrame:
    """Every fiscal quarter with its position, from 0 in order of time (a handful of rows per year)."""
    begins = calendar.groupBy("fis_quarter_id").agg(F.min("week_start").alias("begins"))
    place = F.row_number().over(Window.orderBy("begins", "fis_quarter_id")) - 1
    return begins.select("fis_quarter_id", place.alias("position"))


def yearly_lines(spark: SparkSession, data_dir: str, columns=None, where=None, dealt_by=()) -> DataFrame:
    """Clean lines carrying the fiscal year of their week."""
    cols = None if columns is None else [*columns, "fis_week_id"]
    return with_fiscal_year(lines(spark, data_dir, cols, where, dealt_by), read_input(spark, data_dir, "fiscal_calendar"))
