"""Comparing tables and refreshing totals; all rows are made up."""

import random

from pyspark.sql import functions as F

from carteira.operators import comparison, totals


def test_every_planted_change_is_found(spark):
    rng = random.Random(8)
    rows = {i: (i, rng.choice(["a", "", None]), rng.randrange(9)) for i in rng.sample(range(-50, 10**7), 5000)}
    other = dict(rows)
    want = {}
    for n, i in enumerate(rng.sample(sorted(rows), 60)):
        if n % 3 == 0:
            del other[i]
            want[i] = ("faltando", [])
        elif n % 3 == 1:
            other[i] = (i, {None: "", "": None, "a": "a "}[rows[i][1]], rows[i][2] + n % 2)
            want[i] = ("alterado", ["t", "n"] if n % 2 else ["t"])
        else:
            del rows[i]
            want[i] = ("sobrando", [])
    a, b = (spark.createDataFrame(list(r.values()), "id long, t string, n int") for r in (rows, other))
    got = comparison.table_differences(a, b).collect()
    assert {r.id: (r.diferenca, r.colunas) for r in got} == want and len(got) == len(want)


def test_rows_are_compared_only_where_checksums_differ(spark):
    a = spark.range(1_000_000).withColumn("v", F.col("id") % 7)
    b = a.withColumn("v", F.when(F.col("id").isin(5, 700_000), 9).otherwise(F.col("v")))
    ranges = comparison.differing_ranges(a, b, "id").collect()
    assert sorted(r.faixa for r in ranges) == [0, 700_000 // comparison.RANGE_IDS]
    assert comparison.table_differences(a, a).count() == 0
    assert comparison.table_differences(a.limit(0), a.limit(0)).count() == 0


def test_swapped_nulls_differ(spark):
    a = spark.createDataFrame([(1, None, "x")], "id long, s string, t string")
    b = spark.createDataFrame([(1, "x", None)], "id long, s string, t string")
    assert [r.colunas for r in comparison.table_differences(a, b).collect()] == [["s", "t"]]


def test_refreshed_totals_equal_new_ones(spark, data_root):
    sales = spark.read.parquet(f"{data_root}/odd/vendas.parquet").dropDuplicates(["id"])
    stored = sales.filter("id % 4 != 0")
    edited = sales.filter("id % 3 = 0").withColumn("status", F.lit("Cancelada"))
    changes = (sales.filter("id % 4 = 0").withColumn("seq", F.lit(1))
               .unionByName(edited.withColumn("seq", F.lit(2))))
    want = totals.signed_totals(sales.filter("id % 3 != 0").unionByName(edited))
    got = totals.refreshed_totals(totals.signed_totals(stored), stored, changes)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
