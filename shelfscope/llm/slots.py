"""Shards of records by way of a fixed number of virtual slots.

A record's key decides its slot for good. A slot map says which shard holds each
slot, and only that map changes when shards are added or grow uneven: whole slots
move, and all other records stay where they are. Maps are kept by version, so a
reader can find records as they lay under any earlier one.
"""

from __future__ import annotations

import heapq
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

SLOTS = 16_384
MAP_SCHEMA = T.StructType([T.StructField(x, T.LongType()) for x in ("slot", "shard", "bytes", "rows", "rows_before")])


def record_slot(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """Virtual slot of a record by its key, or by its text where the key is null."""
    return F.pmod(F.xxhash64(F.coalesce(key, F.xxhash64(text))), F.lit(slots))


def record_size(text: Column) -> Column:
    """Bytes that a record takes: its text in UTF-8 (null: none) and eight for its key."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def slot_loads(documents: DataFrame, slots: int = SLOTS) -> list[tuple[int, int, int]]:
    """(slot, bytes, rows) of every slot, empty ones too; ``slots`` rows whatever the input."""
    slot = record_slot(F.col("doc_id"), F.col("text"), slots)
    loads = (
        documents.select(slot.alias("slot"), record_size(F.col("text")).alias("size"))
        .groupBy("slot")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .collect()
    )
    known = {row["slot"]: (row["bytes"], row["rows"]) for row in loads}
    return [(slot, *known.get(slot, (0, 0))) for slot in range(slots)]


def build_slot_map(loads: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """Shard of each slot for near equal bytes: the largest slot left goes to the lightest shard."""
    lightest = [(0, shard) for shard in range(shards)]
    shard_of = {}
    for slot, size, _ in sorted(loads, key=lambda x: (-x[1], x[0])):
        total, shard = heapq.heappop(lightest)
        shard_of[slot] = shard
        heapq.heappush(lightest, (total + size, shard))
    return shard_of


def rebalance(shard_of: dict[int, int], loads: list[tuple[int, int, int]], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """``shard_of`` edited for ``shards`` shards, moving as few bytes as near equal sizes allow.

    Slots leave removed shards and those more than ``tolerance`` above the mean, the
    largest that fit the surplus first, and go to the lightest of the other shards.
    """
    size_of = {slot: size for slot, size, _ in loads}
    mean = sum(size_of.values()) / shards
    held: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    moving = []
    for slot, shard in shard_of.items():
        held[shard].append(slot) if shard < shards else moving.append(slot)
    totals, givers = {}, set()
    for shard, slots in held.items():
        total = sum(size_of[x] for x in slots)
        if total > mean * (1 + tolerance):
            givers.add(shard)
            given = []
            for slot in sorted(slots, key=lambda x: (-size_of[x], x)):
                if size_of[slot] and total - size_of[slot] >= mean:
                    total -= size_of[slot]
                    given.append(slot)
            # One more, the smallest left, if that brings the shard closer to the mean.
            smallest = min((size_of[x], x) for x in set(slots) - set(given) if size_of[x])
            if smallest[0] < 2 * (total - mean):
                total -= smallest[0]
                given.append(smallest[1])
            moving += given
        totals[shard] = total
    lightest = [(total, shard) for shard, total in totals.items() if shard not in givers or len(givers) == shards]
    heapq.heapify(lightest)
    edited = dict(shard_of)
    for slot in sorted(moving, key=lambda x: (-size_of[x], x)):
        total, shard = heapq.heappop(lightest)
        edited[slot] = shard
        heapq.heappush(lightest, (total + size_of[slot], shard))
    return edited


def slot_table(spark: SparkSession, shard_of: dict[int, int], loads: list[tuple[int, int, int]]) -> DataFrame:
    """The map as a table of one row per slot: slot, shard, bytes, rows and the rows of lower slots of the same shard."""
    before: dict[int, int] = {}
    rows = []
    for slot, size, n in loads:
        shard = shard_of[slot]
        rows.append({"slot": slot, "shard": shard, "bytes": size, "rows": n, "rows_before": before.get(shard, 0)})
        before[shard] = before.get(shard, 0) + n
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema([(x, pa.int64()) for x in MAP_SCHEMA.names])), MAP_SCHEMA)


def write_slot_map(table: DataFrame, folder: str, version: int) -> None:
    """Store a map under its version, which must be new."""
    table.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"version={version}"))


def read_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(os.path.join(folder, f"version={version}"))


def shard_positions(documents: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Shard of every record and its place there.

    Returns one row for each row of ``documents``: doc_id, size, text_crc32 (null
    counts as empty), virtual_slot, shard and position, which numbers the records
    of a shard from 0 without gaps. An empty table gives an empty result.
    """
    loads = slot_loads(documents, slots)
    table = slot_table(documents.sparkSession, build_slot_map(loads, shards), loads)
    records = documents.select(
        "doc_id",
        record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        record_slot(F.col("doc_id"), F.col("text"), slots).alias("slot"),
    )
    in_slot = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        records.withColumn("in_slot", in_slot)
        .join(F.broadcast(table.select("slot", "shard", "rows_before")), "slot")
        .select(
            "doc_id", "size", "text_crc32", F.col("slot").alias("virtual_slot"), F.col("shard").cast("int").alias("shard"),
            (F.col("rows_before") + F.col("in_slot") - 1).alias("position"),
        )
    )


def with_shard(documents: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """``documents`` with the column shard, which replaces one of that name."""
    loads = slot_loads(documents, slots)
    table = slot_table(documents.sparkSession, build_slot_map(loads, shards), loads).select(F.col("slot").alias("_map_slot"), F.col("shard").cast("int").alias("_map_shard"))
    kept = [documents[f"`{x}`"] for x in documents.columns if x.lower() != "shard"]
    slot = record_slot(documents["doc_id"], documents["text"], slots)
    return documents.join(F.broadcast(table), slot == table["_map_slot"]).select(*kept, table["_map_shard"].alias("shard"))
