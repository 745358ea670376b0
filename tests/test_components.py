import random

from carteira.functions.components import connected_components


def components(spark, edges):
    df = spark.createDataFrame(edges, "x long, y long")
    return {r["node"]: r["component"] for r in connected_components(df, "x", "y").collect()}


def brute_force(edges):
    label = {n: n for e in edges if None not in e for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a is not None and b is not None and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_long_chain_in_random_order(spark):
    nodes = list(range(60))
    random.Random(3).shuffle(nodes)
    assert set(components(spark, list(zip(nodes, nodes[1:]))).values()) == {0}


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(7, None), (9, 9)]
    assert components(spark, edges) == brute_force(edges)


def test_no_edges(spark):
    assert components(spark, []) == {}
