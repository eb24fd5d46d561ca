"""Connected components against a union-find over the same links."""

import random

from stationseries.operators.graph import connected_components


def union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {x: find(x) for x in root}


def components(spark, links):
    df = spark.createDataFrame(links, "x long, y long")
    return {r["id"]: r["component"] for r in connected_components(df).collect()}


def test_random_graph_and_long_chain(spark):
    rng = random.Random(3)
    chain = list(range(1000, 1060))
    rng.shuffle(chain)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + list(zip(chain, chain[1:]))
    links += links[:5]
    assert components(spark, links) == union_find(links)


def test_star_self_links_and_nulls(spark):
    links = [(7, x) for x in range(20, 60)] + [(5, 5), (None, 3)]
    assert components(spark, links) == {7: 7, 5: 5, **{x: 7 for x in range(20, 60)}}


def test_no_links(spark):
    assert components(spark, []) == {}
