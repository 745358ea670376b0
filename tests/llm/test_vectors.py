import random

from pyspark.sql import functions as F

from carteira.llm import vectors


def brute_force(rows, queries, k):
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_results_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-9, 10) for _ in range(6)]) for i in range(9000)]
    rows += [(i, [3, 1, 4, 1, 5, 9]) for i in range(9000, 9400)]
    rows += [(9400, [1, 2]), (9401, []), (9402, [2**40, 2**20, 1, 1, 1, 1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, vector array<long>, score int")
    queries = [r for r in rows if r[0] % 100 == 0]
    got = vectors.top_k(df, df.filter("vec_id % 100 = 0")).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, queries, 5)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.1, -0.1]), (1, [0.1, -0.1]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (6, [0.0, 0.0])]
    df = (spark.createDataFrame(rows, "vec_id long, e array<float>").filter(vectors.usable("e"))
          .select("vec_id", vectors.in_steps("e", 256).alias("vector")))
    got = vectors.top_k(df, df.filter("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 256 * 25 - 128 * 26), (0, 2, 6, 0)]
    assert vectors.top_k(df.limit(0), df.limit(0)).count() == 0
    assert df.filter(F.col("vec_id") == 6).count() == 1


def test_search_copies_neither_table(spark):
    df = spark.createDataFrame([(i, [i % 7, 1]) for i in range(100)], "vec_id long, vector array<long>")
    plan = vectors.top_k(df, df.filter("vec_id % 50 = 0"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Generate" not in plan


def test_many_equal_vectors_and_large_numbers(spark):
    rows = [(i, [2, 1] if i % 3 else [1, i % 5]) for i in range(6000)] + [(6000, [2**21, 3]), (6001, [-2**40, 2**30])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vectors.top_k(df, df.filter("vec_id % 500 = 0")).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, [r for r in rows if r[0] % 500 == 0], 5)
