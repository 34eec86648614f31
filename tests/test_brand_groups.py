"""Brand groups equal the connected components found by a plain union-find."""

import os

from shelfscope.operators.graph import connected_components
from shelfscope.plans import substitution
from tests.conftest import data_root


def _union_find(edges):
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(members), len(members)) for members in groups.values() for v in members}


def test_components_of_a_small_graph(spark):
    edges = spark.createDataFrame(
        [("s", "b", "a"), ("s", "c", "b"), ("s", "d", "c"), ("s", "x", "y"), ("t", "a", "z"), ("s", "e", "e")],
        "k string, src string, dst string",
    )
    got = {(r.k, r.vertex): r.component for r in connected_components(edges, ["k"]).collect()}
    assert got == {
        ("s", "a"): "a",
        ("s", "b"): "a",
        ("s", "c"): "a",
        ("s", "d"): "a",
        ("s", "x"): "x",
        ("s", "y"): "x",
        ("t", "a"): "a",
        ("t", "z"): "a",
    }


def test_brand_groups_match_union_find(spark):
    folder = os.path.join(data_root(), "sf0.001")
    edges = substitution.pair_chi_square(spark, folder).select("category", "fis_quarter_id", "brand_x", "brand_y")
    by_slice = {}
    for r in edges.collect():
        by_slice.setdefault((r.category, r.fis_quarter_id), []).append((r.brand_x, r.brand_y))
    want = {}
    for key, pairs in by_slice.items():
        for brand, (group, size) in _union_find(pairs).items():
            want[(*key, brand)] = (group, size)
    got = {
        (r.category, r.fis_quarter_id, r.brand): (r.group_brand, r.group_size)
        for r in substitution.substitute_brand_groups(spark, folder).collect()
    }
    assert got == want
    assert all(size >= 2 for _, size in got.values())


def test_long_chains_are_one_component(spark):
    links = [(f"{c}", f"{i * 37 % 101:03d}", f"{(i + 1) * 37 % 101:03d}") for c in "ab" for i in range(100)]
    found = connected_components(spark.createDataFrame(links, "chain string, src string, dst string"), ["chain"])
    assert {(r.chain, r.vertex, r.component) for r in found.collect()} == {(c, f"{i:03d}", "000") for c in "ab" for i in range(101)}
