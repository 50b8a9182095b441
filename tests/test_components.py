"""Components of small graphs against a plain union-find."""

import random

from tenantdns.operators.components import connected_components, shared_origin_components


def plain_components(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in list(parent) if root(x) != x}


def found(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    rows = connected_components(df, "a", "b").collect()
    assert len({r["node"] for r in rows}) == len(rows)
    return {r["node"]: r["component"] for r in rows}


def test_random_graph_with_null_repeated_and_self_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    links += links[:20] + [(7, 7), (None, 3), (4, None)]
    assert found(spark, links) == plain_components(links)


def test_no_links(spark):
    assert found(spark, []) == {}


def test_chain_of_300_orgs_is_one_component(spark):
    order = list(range(1000, 1300))
    random.Random(3).shuffle(order)
    rows = [(str(org), str(i + step)) for i, org in enumerate(order) for step in (0, 1)]
    result = shared_origin_components(spark.createDataFrame(rows, "orgId string, originId string")).collect()
    assert {(r["component"], r["size"]) for r in result} == {("1000", 300)} and len(result) == 300
