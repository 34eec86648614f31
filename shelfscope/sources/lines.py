"""Clean purchase lines: the one cleaning step every analytic job shares.

Delivered lines are dirty in two ways that change results:

* a line may arrive more than once, as an exact copy with the same
  ``line_id``; it must count once;
* a line without household or basket cannot be attributed, so it is set
  aside (quarantined) with the reason.

Nothing else is corrected: text is kept exactly as delivered and negative or
zero quantities stay, because returns and coupons are part of the netting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_COLUMNS = [
    "line_id",
    "hshd_id",
    "transaction_fid",
    "store_id",
    "fis_week_id",
    "fis_quarter_id",
    "category",
    "brand",
    "converted_hshd_id",
    "net_spend_amt",
    "item_qty",
    "txn_ts",
    "loaded_at",
]


def is_usable() -> Column:
    """A line is usable when it names both its household and its basket."""
    return F.col("hshd_id").isNotNull() & F.col("transaction_fid").isNotNull()


def quarantine_reason() -> Column:
    """Why a line is unusable, or NULL when it is usable."""
    return (
        F.when(F.col("hshd_id").isNull() & F.col("transaction_fid").isNull(), F.lit("no household and no basket"))
        .when(F.col("hshd_id").isNull(), F.lit("no household"))
        .when(F.col("transaction_fid").isNull(), F.lit("no basket"))
    )


def usable_lines(lines: DataFrame, columns=None, dealt_by=(), tasks: int | None = None) -> DataFrame:
    """One row per ``line_id`` among usable lines.

    ``columns`` limits the result to ``line_id`` and the columns a job needs
    (default: all, unchanged). Copies of a line are identical, so a
    ``distinct`` over ``line_id`` and those columns keeps exactly one row per
    line. It is a hash aggregate with a map-side partial step, so even a
    line re-sent very many times collapses before the shuffle, and the scan
    reads only the listed columns.

    ``dealt_by`` names columns that a following aggregate groups by, among
    others. The lines are then dealt out by them once, which serves both the
    de-duplication and that aggregate. ``tasks`` is the number of parts; without it
    Spark chooses.
    """
    keep = lines.columns if columns is None else ["line_id", *[c for c in columns if c != "line_id"]]
    usable = lines.where(is_usable()).select(*keep)
    return (usable.repartition(*([tasks] if tasks else []), *dealt_by) if dealt_by else usable).distinct()


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Unusable delivered lines with a ``reason`` column."""
    return lines.where(~is_usable()).withColumn("reason", quarantine_reason())
