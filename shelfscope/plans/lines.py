"""Line-level queries over a data folder: the clean lines and quality reports.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import quality
from shelfscope.plans import common
from shelfscope.sources.lines import LINE_COLUMNS
from shelfscope.sources.tables import read_input


def lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the clean lines table: one per line_id among usable lines, as delivered.

    ``shelfscope.sources.lines_table.ingest_lines`` writes exactly these rows,
    partitioned by quarter, with the unusable ones quarantined.
    """
    return common.lines(spark, data_dir).select(*LINE_COLUMNS)


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal quarter, counts of each kind of defect in the delivered lines."""
    return quality.line_quality_report(read_input(spark, data_dir, "purchase_lines"))


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal quarter, usable lines and spend that arrived after the quarter closed."""
    lines = common.lines(spark, data_dir, ["fis_quarter_id", "net_spend_amt", "loaded_at"])
    return quality.late_lines_report(lines, read_input(spark, data_dir, "fiscal_calendar"))


def unmatched_brand_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand spellings in each table that match no brand of the feature table, with the spelling meant."""
    tables = {name: read_input(spark, data_dir, name) for name in ("purchase_lines", "brand_universe", "market_sales", "predictions")}
    return quality.unmatched_brand_names(tables, read_input(spark, data_dir, "brand_features"))
