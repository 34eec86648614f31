"""Connected components of graphs kept as DataFrames of edges.

Label propagation with pointer jumping: every vertex starts with its own name as
label; each round, a vertex takes the smallest label among itself and its
neighbours, and then the label of its label, which halves the remaining
distance. Rounds go on until no label changes. Each round is a join and an
aggregate keyed by vertex, so the work is spread over the cluster whatever the
size of the graph or of one component.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.shared import shared_folder


def connected_components(edges: DataFrame, keys=()) -> DataFrame:
    """Component of every vertex of ``edges`` (columns ``keys`` + src, dst).

    Graphs with different ``keys`` are separate. Returns ``keys`` + vertex,
    component, where component is the smallest vertex reachable within the same
    keys. Every round is written to the session's shared folder.
    """
    folder = f"{shared_folder(edges.sparkSession)}/components-{uuid.uuid4().hex}"

    def written(rows: DataFrame, name: str) -> DataFrame:
        """Rows read back from a table. Checkpoints would keep the estimated size, which each round's joins multiply until planning never ends."""
        rows.write.parquet(f"{folder}/{name}")
        return edges.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")

    keys = list(keys)
    undirected = written(
        edges.select(*keys, "src", "dst")
        .unionByName(edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct(),
        "edges",
    )
    labels = written(undirected.groupBy(*keys, F.col("src").alias("vertex")).agg(F.least("vertex", F.min("dst")).alias("label")), "labels-0")
    turn = 0
    while True:
        turn += 1
        from_neighbours = undirected.join(
            labels.select(*keys, F.col("vertex").alias("src"), F.col("label").alias("neighbour_label")),
            [*keys, "src"],
        ).select(*keys, F.col("dst").alias("vertex"), F.col("neighbour_label").alias("label"), F.lit(None).cast(labels.schema["label"].dataType).alias("before"))
        stepped = (
            labels.withColumn("before", F.col("label"))
            .unionByName(from_neighbours)
            .groupBy(*keys, "vertex")
            .agg(F.min("label").alias("label"), F.min("before").alias("before"))
        )
        parents = labels.select(
            *[F.col(k).alias(f"parent_{k}") for k in keys],
            F.col("vertex").alias("parent_vertex"),
            F.col("label").alias("label_of_label"),
        )
        on = [F.col(k) == F.col(f"parent_{k}") for k in keys] + [F.col("label") == F.col("parent_vertex")]
        jumped = written(
            stepped.join(parents, on, "left")
            .select(*keys, "vertex", F.least("label", F.coalesce("label_of_label", "label")).alias("label"), "before"),
            f"labels-{turn}",
        )
        labels = jumped.drop("before")
        if jumped.where(F.col("label") != F.col("before")).isEmpty():
            return labels.withColumnRenamed("label", "component")
