"""Centroid clustering of vectors with the dimensions dealt out to shards.

Vectors are packed into blocks of rows, and each block is cut into slices of
columns. A task that holds a slice knows only its own columns of the centroids. It
computes what these columns add to the squared distance from every row to every
centroid. The parts are added up by block, which gives the exact distances and the
nearest centroid of each row. These labels go back to the slices, and each column
shard computes its own columns of the new centroids. So neither a task nor a
message ever holds whole vectors with whole centroids, however wide they are.

All numbers are integers, so results are exact and do not depend on the order in
which parts are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.shared import shared_folder

BLOCK_ROWS = 2048
#: Larger components could make squared distances of 64 columns exceed 64 bits.
LARGEST = 1 << 28


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and ``components``, floor(scale * x) for each component x, of the usable vectors.

    Usable are those with exactly ``dimensions`` components, none of them null, NaN
    or infinite.
    """
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(usable).select("vec_id", scaled.alias("components"))


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same integers in four bytes each where they fit, so that less is shuffled."""
    return numbers.astype(np.int32) if numbers.size and np.abs(numbers).max() < 1 << 31 else numbers


def _pack(shards: int) -> callable:
    """Blocks of rows as one row for each column shard, with the block's vec_id list in the first."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                rows = part["components"].flatten().to_numpy().reshape(len(part), -1)
                if np.abs(rows).max() >= LARGEST:
                    raise ValueError(f"a scaled component is {LARGEST} or more")
                columns = [_small(np.ascontiguousarray(x)).tobytes() for x in np.array_split(rows, shards, axis=1)]
                keys = pa.array([part["vec_id"].to_pylist(), *[None] * (shards - 1)], pa.list_(part["vec_id"].type))
                yield pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int32()), pa.array([len(part)] * shards, pa.int32()), pa.array(columns), keys], ["shard", "rows", "columns", "keys"])

    return pack


def _distances(columns: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid over these columns."""
    out = np.empty((len(columns), len(centroids)), np.int64)
    for i, centroid in enumerate(centroids):
        difference = columns - centroid
        np.einsum("ij,ij->i", difference, difference, out=out[:, i])
    return _small(out)


def _labels(slices: RDD, centroids: list[np.ndarray], partitions: int) -> RDD:
    """(block, (nearest centroid, squared distance)) of every block; the lowest number wins a tie."""
    sliced = slices.context.broadcast(centroids)  # as many rows as centroids

    def nearest(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        label = total.argmin(1)
        return label, total[np.arange(len(total)), label].astype(np.int64)

    parts = slices.map(lambda x: (x[0][0], _distances(x[1], sliced.value[x[0][1]])))
    return parts.reduceByKey(lambda a, b: _small(a.astype(np.int64) + b), partitions).mapValues(nearest)


def _sums(columns: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    out = np.zeros((k, columns.shape[1]), np.int64)
    np.add.at(out, labels, columns)
    return out


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, dimensions: int, scale: int = 256, seed: str = "2", shards: int = 4
) -> tuple[DataFrame, list[np.ndarray]]:
    """Cluster of every usable vector (see ``whole_vectors``) after ``rounds`` of Lloyd's algorithm.

    Reads vec_id and embedding. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``; there are fewer than ``clusters`` where
    there are fewer vectors. In each round, centroids move to the floor of their
    vectors' mean; those without vectors stay. Returns vec_id, cluster and distance
    (squared) for each usable vector, equal and repeated ones too, and the final
    centroids. Scaled components of 2**28 or more are an error, since distances
    might not fit 64 bits.
    """
    spark = vectors.sparkSession
    shared_folder(spark)
    kept = whole_vectors(vectors, dimensions, scale)
    key_type = vectors.schema["vec_id"].dataType.simpleString()
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(by_hash, "components").limit(clusters).select("components").collect()
    result_type = f"vec_id {key_type}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], result_type), []
    shards = min(shards, dimensions)
    centroids = np.array_split(np.array([row["components"] for row in first], np.int64), shards, axis=1)
    widths = [x.shape[1] for x in centroids]

    packed = kept.mapInArrow(_pack(shards), f"shard int, rows int, columns binary, keys array<{key_type}>")
    # Blocks are numbered once and stored, since tasks that run again must find the same rows in them.
    packed = packed.withColumn("block", F.monotonically_increasing_id() - F.col("shard")).checkpoint()
    partitions = max(spark.sparkContext.defaultParallelism, packed.rdd.getNumPartitions())

    def unpack(row) -> tuple[tuple[int, int], np.ndarray]:
        width = len(row["columns"]) // (row["rows"] * widths[row["shard"]])
        return (row["block"], row["shard"]), np.frombuffer(row["columns"], f"<i{width}").reshape(row["rows"], -1).astype(np.int64)

    slices = packed.select("block", "shard", "rows", "columns").rdd.map(unpack).partitionBy(partitions).persist()
    for _ in range(rounds):
        labels = _labels(slices, centroids, partitions).flatMap(lambda x: [((x[0], shard), x[1][0]) for shard in range(shards)])
        k = len(first)
        sums = slices.join(labels, partitions).map(lambda x: (x[0][1], (_sums(*x[1], k), np.bincount(x[1][1], minlength=k))))
        # One row for each column shard: its columns of all centroids.
        for shard, (total, count) in sums.reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), shards).collect():
            filled = count > 0
            moved = centroids[shard].copy()
            moved[filled] = total[filled] // count[filled, None]
            centroids[shard] = moved
    keys = packed.where("shard = 0").select("block", "keys").rdd.map(tuple)
    final = _labels(slices, centroids, partitions).join(keys, partitions).flatMap(
        lambda x: zip(x[1][1], x[1][0][0].tolist(), x[1][0][1].tolist())
    )
    assigned = spark.createDataFrame(final, result_type).checkpoint()
    slices.unpersist()
    return assigned, list(np.concatenate(centroids, axis=1))
