"""Continuous ingestion of arriving purchase lines, with results kept current.

The stream reads delivered lines (declared schema) file by file. Nothing is
dropped for arriving late or out of order, whatever its time of sale or load.

Each micro-batch is handled by an idempotent ``foreachBatch``:

* usable lines whose ``line_id`` the clean lines table does not have yet are
  written to it, partitioned by ``fis_quarter_id``, household bucket and
  micro-batch id. Ids are looked up only in the buckets that the batch touches, and
  what this very batch wrote before a crash is left out;
* unusable lines go to the quarantine table, partitioned by the micro-batch id;
* brand figures are kept per quarter and household bucket, and rebuilt for the
  touched ones from all of their lines, so a late return nets against its basket
  however late it comes. A household is in one bucket only, so these figures add up
  to the result tables (brand totals, repeat rate), which are small.

What a batch reads therefore follows the households in it, not the size of the
quarter. More buckets make that finer, at the price of more files.

After a crash Structured Streaming replays the unfinished batch with the same
id and the same rows, which rewrites the same partitions: no line is lost or
doubled, however often the stream is stopped and restarted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.columns import ratio
from shelfscope.operators import repeat
from shelfscope.operators.rollup import basket_brand_rollup
from shelfscope.sources.lines import LINE_COLUMNS, is_usable
from shelfscope.sources.lines_table import PARTITION, read_result_table, refresh_partitions, write_quarantine
from shelfscope.sources.schemas import PURCHASE_LINES
from shelfscope.sources.tables import path_exists, tasks_for

BATCH_COLUMN = "load_batch"
BUCKET = "household_bucket"
HOUSEHOLD_BUCKETS = 16
#: Lines of a batch that one task compares with each other and with the written ones.
TASK_LINES = 300_000
TABLE_SCHEMA = T.StructType([*PURCHASE_LINES.fields, T.StructField(BUCKET, T.IntegerType()), T.StructField(BATCH_COLUMN, T.StringType())])


def read_lines_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines arriving as Parquet files in ``source_dir``, with the declared schema."""
    reader = spark.readStream.schema(PURCHASE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_streamed_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    """The clean lines table written by the stream, columns in delivered order."""
    return spark.read.schema(TABLE_SCHEMA).parquet(lines_path).select(*LINE_COLUMNS)


def brand_figures(lines: DataFrame, tasks: int) -> DataFrame:
    """Brand figures of whole household buckets, given their clean lines with the bucket.

    Lines are dealt out to ``tasks`` tasks by household and quarter once, which serves every aggregate.

    One row per category, brand, quarter and bucket, and one without brand for each
    bucket, so that a bucket whose purchases were all returned is still written.
    """
    part = F.struct(PARTITION, BUCKET)
    baskets = basket_brand_rollup(lines.withColumn("part", part).repartition(tasks, "part", "hshd_id"), period="part")
    figures = repeat.brand_summary(baskets, period="part").drop("brand_repeatrate_adj")
    parts = lines.select(part.alias("part")).distinct()
    return figures.unionByName(parts, allowMissingColumns=True).select("*", "part.*").drop("part")


def _added_up(figures: DataFrame, *columns: str) -> DataFrame:
    brands = figures.where(F.col("brand").isNotNull()).groupBy("category", "brand", PARTITION)
    return brands.agg(*(F.sum(x).alias(x) for x in columns))


def brand_totals_result(figures: DataFrame) -> DataFrame:
    """Brand totals from brand figures (for :func:`start_lines_stream` ``results``)."""
    totals = _added_up(figures, "brand_spend", "brand_units", "brand_hhs")
    return totals.withColumn("brand_spend", F.col("brand_spend").cast("decimal(38,4)"))


def repeat_rate_result(figures: DataFrame) -> DataFrame:
    """Repeat rate from brand figures (for :func:`start_lines_stream` ``results``)."""
    rates = _added_up(figures, "brand_hhs", "brand_repeats", "brand_repeaters")
    return rates.withColumn("brand_repeatrate_adj", ratio("brand_repeats", "brand_hhs"))


RESULT_ORDER = {"repeat_rate": ["category", "brand", PARTITION]}


def _in_parts(parts: dict[int, list[int]]) -> Column:
    """Rows of the given household buckets of each quarter; prunes partitions."""
    chosen = ((F.col(PARTITION) == quarter) & F.col(BUCKET).isin(buckets) for quarter, buckets in parts.items())
    return reduce(Column.__or__, chosen, F.lit(False))


def new_lines(usable: DataFrame, known: DataFrame | None, tasks: int) -> DataFrame:
    """One row per line of a batch that the table does not have yet.

    Both have the household bucket; ``known`` are the written lines to look up. Copies of
    a line are identical, so they are found among the lines of one household in one
    quarter. Dealt out that way once, lines are also ready to be written.
    """
    rows = usable.select(*LINE_COLUMNS, BUCKET, F.lit(False).alias("known"))
    if known is not None:
        rows = rows.unionByName(known.select("line_id", "hshd_id", PARTITION, BUCKET, F.lit(True).alias("known")), allowMissingColumns=True)
    household = [PARTITION, BUCKET, "hshd_id"]
    copies = Window.partitionBy(*household, "line_id").orderBy(F.col("known").desc())
    dealt = rows.repartitionByRange(tasks, *household)
    return dealt.withColumn("copy", F.row_number().over(copies)).where((F.col("copy") == 1) & ~F.col("known")).drop("copy", "known")


def handle_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    lines_path: str,
    quarantine_path: str,
    results: dict[str, tuple[Callable[[DataFrame], DataFrame], str]],
    buckets: int = HOUSEHOLD_BUCKETS,
) -> None:
    """Write one micro-batch and bring the results of its quarters up to date.

    Each step reads the arrived files again, and only the columns it needs: that takes
    less time than to keep a copy of the batch.
    """
    label = f"batch-{batch_id:012d}"
    write_quarantine(batch, quarantine_path, label)
    bucket = F.pmod(F.xxhash64("hshd_id"), F.lit(buckets)).cast("int")
    usable = batch.where(is_usable()).withColumn(BUCKET, bucket)
    touched = usable.groupBy(PARTITION).agg(F.sort_array(F.collect_set(BUCKET)).alias("parts"), F.count("*").alias("lines")).collect()
    parts = {row[PARTITION]: row["parts"] for row in touched}
    known = None
    if path_exists(spark, lines_path):
        written = spark.read.schema(TABLE_SCHEMA).parquet(lines_path).where(_in_parts(parts))
        known = written.where(F.col(BATCH_COLUMN) != label)
    (
        new_lines(usable, known, 1 + sum(row["lines"] for row in touched) // TASK_LINES)
        .withColumn(BATCH_COLUMN, F.lit(label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION, BUCKET, BATCH_COLUMN)
        .parquet(lines_path)
    )
    if not parts or not results:
        return
    lines = spark.read.schema(TABLE_SCHEMA).parquet(lines_path).where(_in_parts(parts))
    figures_path = f"{lines_path.rstrip('/')}-brand-figures"
    (
        brand_figures(lines, tasks_for(spark, lines_path))
        .hint("rebalance", F.col(PARTITION), F.col(BUCKET))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION, BUCKET)
        .parquet(figures_path)
    )
    quarters = sorted(parts)
    figures = read_result_table(spark, figures_path).where(F.col(PARTITION).isin(quarters))
    for name, (build, path) in results.items():
        refresh_partitions(build(figures), path, quarters, RESULT_ORDER.get(name))


def start_lines_stream(
    spark: SparkSession,
    source_dir: str,
    lines_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    results: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    buckets: int = HOUSEHOLD_BUCKETS,
):
    """Start the ingestion stream; returns the ``StreamingQuery``.

    ``results`` maps a name to ``(build, path)``: ``build`` turns brand figures (see
    ``brand_figures``) into a result by ``fis_quarter_id``, kept current at
    ``path``. The figures themselves are kept beside the lines table. ``buckets``
    must stay the same for a table. ``available_now`` processes what has arrived and stops, which
    suits scheduled runs; otherwise the stream runs until stopped.
    """
    results = dict(results or {})
    stream = read_lines_stream(spark, source_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .queryName(f"shelfscope_lines_{abs(hash(lines_path)) % 10**8}")
        .foreachBatch(lambda df, bid: handle_batch(spark, df, bid, lines_path, quarantine_path, results, buckets))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
