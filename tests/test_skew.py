"""The salted lookup join gives the plain join's rows while spreading hot keys.

Customers, addresses, password hashes and amounts in these tests are made up.
"""

import contextlib
import io
import random

from pyspark.sql import functions as F

from carteira.functions.skew import hot_keys, salted_lookup


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(True)
    return out.getvalue()


def test_salted_lookup_equals_plain_join(spark):
    rng = random.Random(5)
    facts = spark.createDataFrame(
        [(i, 1 if rng.random() < 0.7 else rng.choice([2, 3, 4, None, 99]), rng.randint(0, 9))
         for i in range(2000)], "id bigint, cliente_id bigint, v int")
    customers = spark.createDataFrame([(1, "Balcão"), (2, "Ana"), (3, "Bia"), (4, "Caio")],
                                      "_cid bigint, cliente_nome string")
    assert [r._hot for r in hot_keys(facts, "cliente_id", 500).collect()] == [1]
    for how in ("left", "inner"):
        salted = salted_lookup(facts, "cliente_id", customers, "_cid", how, hot_rows=500, salts=8,
                               salted=True)
        plain = facts.join(customers, facts["cliente_id"] == customers["_cid"], how)
        assert salted.columns == plain.columns
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_hot_key_rows_land_in_several_partitions(spark):
    facts = spark.range(4000).select(F.col("id"), F.lit(7).cast("bigint").alias("k"))
    lookup = spark.createDataFrame([(7, "x")], "_k bigint, nome string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_lookup(facts, "k", lookup, "_k", "inner", hot_rows=10, salts=8)
        assert joined.select("k").distinct().count() == 1
        used = joined.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert used > 1


def test_rows_without_a_key_land_in_several_partitions(spark):
    facts = spark.range(4000).select(F.col("id"), F.lit(None).cast("bigint").alias("k"))
    lookup = spark.range(2).select(F.col("id").alias("_k"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_lookup(facts, "k", lookup, "_k", "left", salts=8)
        rows = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(rows) > 1 and sum(r["count"] for r in rows) == 4000


def test_plain_join_when_adaptive_execution_splits_skew(spark):
    facts = spark.createDataFrame([(1, 7)], "id bigint, k bigint")
    lookup = spark.createDataFrame([(7, "x")], "_k bigint, nome string")
    plain = salted_lookup(facts, "k", lookup, "_k", "left")
    salted = salted_lookup(facts, "k", lookup, "_k", "left", salted=True)
    assert "xxhash64" not in plan_text(plain) and "xxhash64" in plan_text(salted)
