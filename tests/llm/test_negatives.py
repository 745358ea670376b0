import random

import pytest

from carteira.llm import negatives

SCHEMA = "vec_id long, vector array<long>, label string, score int"


def brute_force(rows, anchors, positives=5, wanted=3, low=50, high=95):
    out = []
    for anchor, a, label in anchors:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other) for i, b, other in rows
                        if i != anchor and len(a) == len(b))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(-n, i) for n, i, other in scored
                    if other != label and low * -score <= 100 * -n <= high * -score][:wanted]
            out += [(anchor, positive, rank + 1, i, -score, n) for rank, (n, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [300, 8192])
def test_results_match_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard_rows)
    rng = random.Random(5)
    rows = [(i, [rng.randrange(-9, 10) for _ in range(20)], rng.choice("aaab")) for i in range(1500)]
    rows += [(i, rows[7][1], "ab"[i % 2]) for i in range(1500, 1700)]
    rows += [(1700, [1, 2], "a"), (1701, [2, 1], "b"), (1702, [3, 1], "a"), (1750, [], "a"), (1703, [0] * 20, "b")]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    got = negatives.hard_negatives(df, df.filter("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, [r for r in rows if r[0] % 50 == 0])


def test_odd_rows(spark):
    rows = [(0, [10, 0], "a"), (1, [10, 5], "a"), (1, [10, 5], "a"), (2, [8, 1], "b"), (3, [8, 1], None), (4, None, "b"),
            (None, [8, 1], "b"), (5, [5, 0], "b"), (6, [4, 0], "b"), (7, [-3, 0], "a"), (8, [-2, 0], "b")]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    got = negatives.hard_negatives(df, df.filter("vec_id = 0"))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 2, 100, 80), (0, 1, 2, 5, 100, 50)]
    assert negatives.hard_negatives(df.limit(0), df.limit(0)).count() == 0
    large = spark.createDataFrame([(0, [2**40, 1], "a", 1), (1, [2**20, 4], "a", 1), (2, [2**19, 4], "b", 1)], SCHEMA)
    assert [r.negative_id for r in negatives.hard_negatives(large, large.filter("vec_id = 0")).collect()] == [2]


def test_search_copies_no_anchors_for_other_vectors(spark):
    df = spark.createDataFrame([(i, [i % 7, 1], "ab"[i % 2]) for i in range(100)], "vec_id long, vector array<long>, label string")
    found = negatives.hard_negatives(df, df.filter("vec_id % 50 = 0"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Generate" not in plan
