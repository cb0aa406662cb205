"""Connected components on small graphs, compared with a plain search."""

import random

from gmpflow.operators.components import connected_components


def _components(spark, edges):
    rows = spark.createDataFrame(edges, "x long, y long")
    return {r.node: r.component for r in connected_components(rows, "x", "y").collect()}


def _search(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        held = [start] if start not in found else []
        while held:
            node = held.pop()
            if node not in found:
                found[node] = start
                held += near[node]
    return found


def test_a_chain_of_over_a_hundred_links_is_one_component(spark):
    chain = [(i, i + 1) for i in range(130)]
    random.Random(1).shuffle(chain)
    assert set(_components(spark, chain).values()) == {0}


def test_random_graph_with_loops_repeats_and_nulls(spark):
    draw = random.Random(2)
    edges = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(500, 500), (7, None), (None, None), (3, 4), (4, 3)]
    assert _components(spark, edges) == _search(edges)


def test_no_edges(spark):
    assert _components(spark, []) == {}
