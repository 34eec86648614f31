"""Reading and writing tables.

Inputs live as one Parquet dataset per table in a folder; results are written
back as Parquet, partitioned by period so that later jobs prune partitions.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.sources import schemas
from shelfscope.sources.shared import shared_folder


#: Stored bytes of a table that one task of an aggregate holds in memory, where they take many times the space.
TASK_BYTES = 8 << 20
#: Rows of a table that one such task gets at most on average. Memory follows the rows, however tightly a table is stored.
TASK_ROWS = 150_000


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    source: str,
    schema=None,
    where=None,
    lower_names: bool = False,
) -> DataFrame:
    """Load a Parquet table or a catalog table, optionally filtered.

    ``source`` is a path (anything containing a slash or ending in
    ``.parquet``) or a catalog table name. ``where`` is a Column or SQL
    predicate; it is pushed to the scan by Catalyst. ``lower_names`` renames
    every column to lower case.
    """
    if "/" in source or source.endswith(".parquet"):
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(source)
    else:
        df = spark.table(source)
    if where is not None:
        df = df.where(where)
    if lower_names:
        df = df.toDF(*[c.lower() for c in df.columns])
    return df


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one of the known input tables from ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name), schema=schemas.BY_NAME.get(name))


def read_purchase_lines(spark: SparkSession, source: str) -> DataFrame:
    """Purchase lines as delivered, with the declared schema."""
    return read_table(spark, source, schema=schemas.PURCHASE_LINES)


def _parsed_market_sales(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the file with its fields, and its raw text in _corrupt_record if it is malformed.

    Spark parses only the columns a query selects, and would miss faults in the
    others; the parsed lines are therefore kept, all columns at once. Quotes
    inside quoted text are doubled, as spreadsheets and databases write them.
    """
    schema = T.StructType(schemas.MARKET_SALES.fields + [T.StructField("_corrupt_record", T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .csv(path)
        .persist()
    )


def read_market_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Syndicated market sales from a CSV file with a header line.

    The declared schema is enforced and malformed lines (wrong number of
    fields, a value that does not parse) are rejected rather than loaded;
    ``market_sales_csv_rejects`` lists them.
    """
    return _parsed_market_sales(spark, path).where("_corrupt_record IS NULL").select(*schemas.MARKET_SALES.names)


def market_sales_csv_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Malformed lines of a market sales CSV: the raw text and whatever fields parsed."""
    rejects = _parsed_market_sales(spark, path).where("_corrupt_record IS NOT NULL")
    return rejects.select(F.col("_corrupt_record").alias("line"), *schemas.MARKET_SALES.names)


def write_table(df: DataFrame, target: str, partition_by=None, mode: str = "overwrite") -> None:
    """Replace a result table (a path or a catalog table name) as a whole.

    With ``partition_by`` the table is partitioned on those columns; partitions
    that ``df`` has no rows for are empty afterwards. If the rows cannot be
    computed, the table at a path stays as it was.
    """
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if "/" not in target:
        df.write.mode(mode).partitionBy(*columns).saveAsTable(target)
    elif mode != "overwrite":
        df.write.mode(mode).partitionBy(*columns).parquet(target)
    elif columns:
        replace_partitions(df, target, columns)
    else:
        _computed(df).write.mode(mode).parquet(target)


def _computed(df: DataFrame) -> DataFrame:
    """``df`` with its rows computed and stored, so that writing them elsewhere is only a copy."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def replace_partitions(df: DataFrame, path: str, partition_by, values=None) -> None:
    """Replace partitions of the table at ``path`` by the rows of ``df``.

    Without ``values`` all partitions are replaced. Otherwise ``values`` are those of
    the first partition column that ``df`` has rows for or that should be empty; all
    other partitions stay. Values must be numbers or made of letters, digits, dots,
    dashes and underscores.

    Spark moves the new files in once all are written, so a run that fails before
    then changes nothing. Partitions left without rows are emptied after that.
    """
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    if any(not re.fullmatch(r"[\w.-]+", str(value)) for value in values or []):
        raise ValueError(f"not partition values: {values!r}")
    spark = df.sparkSession
    files = lambda: set(spark.read.schema(df.schema).parquet(path).inputFiles()) if path_exists(spark, path) else set()
    before = files()
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)
    after = files()
    left_over = {os.path.dirname(file) for file in before & after}
    if values is not None:
        named = {f"{columns[0]}={value}" for value in values}
        left_over = {folder for folder in left_over if named & set(folder.split("/"))}
        missing = named - {part for file in after for part in file.split("/")}
        left_over |= {f"{path.rstrip('/')}/{part}" for part in missing}
    nothing = spark.createDataFrame([], df.drop(*columns).schema)
    for folder in sorted(left_over):
        nothing.write.mode("overwrite").parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files of the table at ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hadoop_path).getLength()


def tasks_for(spark: SparkSession, path: str) -> int:
    """Number of tasks among which to deal out the table at ``path``, so that each gets as much however large the table is."""
    rows = spark.read.parquet(path).count()  # known from the files' footers
    return max(spark.sparkContext.defaultParallelism, -(-stored_bytes(spark, path) // TASK_BYTES), -(-rows // TASK_ROWS))


def write_sorted_table(df: DataFrame, target: str, order_by, partition_by=None) -> None:
    """Write a table whose rows are ordered by ``order_by`` (range-partitioned, then sorted)."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    write_table(df.repartitionByRange(*cols).sortWithinPartitions(*cols), target, partition_by)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a small report as CSV with a header line."""
    _computed(df).coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a report written by ``write_report_csv``."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def with_lower_names(df: DataFrame) -> DataFrame:
    """Rename every column to lower case."""
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
