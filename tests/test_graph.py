from __future__ import annotations

import random

from recordmatch.operators.graph import connected_components

from bruteforce import components


def labels(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r["id"]: r["component"] for r in connected_components(df).collect()}


def test_long_path_converges_to_one_component(spark):
    edges = [(i, i + 1) for i in range(1, 1000)]
    got = labels(spark, edges)
    assert len(got) == 1000
    assert set(got.values()) == {1}


def test_repeated_reversed_and_self_edges_change_nothing(spark):
    edges = [(1, 2), (2, 1), (1, 2), (3, 3), (4, 5)]
    assert labels(spark, edges) == {1: 1, 2: 1, 4: 4, 5: 4}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(350)]
    expected = components([(a, b) for a, b in edges if a != b])
    assert labels(spark, edges) == expected


def test_no_edges_gives_empty_result(spark):
    df = spark.createDataFrame([], "src long, dst long")
    out = connected_components(df)
    assert out.columns == ["id", "component"]
    assert out.count() == 0
