"""Clusters against a plain version of Lloyd's algorithm in whole numbers."""

import hashlib
import math
import random

import pytest

from shelfscope.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_clusters(rows, clusters, rounds, dimensions):
    """(vec_id, cluster, distance) of each usable row, and the centroids."""
    usable = [
        (key, [math.floor(256 * x) for x in vector])
        for key, vector, _ in rows
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector)
    ]
    by_hash = sorted(usable, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [vector for _, vector in by_hash[:clusters]]

    def assign():
        out = []
        for key, vector in usable:
            distances = [sum((a - b) ** 2 for a, b in zip(vector, c)) for c in centroids]
            out.append((key, distances.index(min(distances)), min(distances)))
        return out

    for _ in range(rounds):
        members = {}
        for (_, cluster, _), (_, vector) in zip(assign(), usable):
            members.setdefault(cluster, []).append(vector)
        for cluster, vectors in members.items():
            centroids[cluster] = [sum(x) // len(vectors) for x in zip(*vectors)]
    return assign(), centroids


@pytest.mark.parametrize("shards", [1, 3])
def test_clusters_match_a_plain_version(spark, shards):
    rng = random.Random(8)
    coarse = lambda: [rng.randrange(-8, 8) / 4 for _ in range(7)]  # many ties
    rows = [(i, coarse(), 0) for i in range(500)] + [(1000 + i, [0.5] * 7, None) for i in range(300)]
    rows += [(2000, None, 1), (2001, [], 1), (2002, [1.0] * 6, 1), (2003, [1.0] * 8, 1), (2004, [1.0] * 6 + [None], 1)]
    rows += [(2005, [1.0] * 6 + [math.nan], 1), (2006, [1.0] * 6 + [math.inf], 1), (2007, [-1000.0] * 7, 1)]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), 9, 3, 7, shards=shards)
    expected, expected_centroids = plain_clusters(rows, 9, 3, 7)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert [c.tolist() for c in centroids] == expected_centroids


def test_few_vectors_and_none(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], 0), (2, [1.0, 0.0], 0)], SCHEMA)
    assert sorted(r.distance for r in cluster_vectors(two, 5, 2, 2)[0].collect()) == [0, 0]
    none, centroids = cluster_vectors(two.where("false"), 5, 2, 2)
    assert none.collect() == [] and centroids == []
    with pytest.raises(Exception, match="scaled component"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], 0)], SCHEMA), 1, 1, 2)
