"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. When a fact table is
joined to a lookup table (sales to customers, say) and one key holds a large
share of the facts (the walk-in customer), that task does most of the work.
:func:`salted_lookup` splits such keys:

* the ``MOST_HOT_KEYS`` most frequent keys with more than ``hot_rows`` fact rows are
  found with one aggregate over the key column, a list that is safe to broadcast at
  any size of the table: a key beyond it holds less than 1/``MOST_HOT_KEYS`` of the rows;
* fact rows of a hot key, or without a key, get a salt ``0 .. salts-1`` from a hash of the
  row (deterministic, so a retried task salts the same way), other rows salt 0;
* lookup rows of a hot key are repeated once per salt, other rows once;
* the join runs on (key, salt), so a hot key is spread over ``salts`` tasks.

When the session runs adaptive execution with skew-join splitting (the
library's recommended settings), Spark already splits an oversized partition
of the fact side at run time, so the plain join is used and the extra pass
that finds hot keys is saved; ``salted=True`` forces salting. The threshold
and the salt count come from the session settings ``carteira.skew.hotKeyRows``
and ``carteira.skew.salts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 1_000_000
MOST_HOT_KEYS = 10_000
SALTS = 32


def _setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(f"carteira.skew.{name}", str(default)))


def hot_keys(df: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """The most frequent values of ``key`` held by more than ``hot_rows`` rows."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > hot_rows).orderBy(F.desc("_n"), key).limit(MOST_HOT_KEYS)
            .select(F.col(key).alias("_hot")))


def skew_split_at_run_time(df: DataFrame) -> bool:
    conf = df.sparkSession.conf
    return (conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true")


def salted_lookup(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str,
                  how: str = "left", hot_rows: int | None = None,
                  salts: int | None = None, salted: bool | None = None) -> DataFrame:
    """``df`` joined to ``lookup`` (unique on ``lookup_key``) with hot keys spread over salts.

    ``how`` is 'left' or 'inner'. The result has the columns of both sides,
    like ``df.join(lookup, df[key] == lookup[lookup_key], how)``.
    """
    if salted is None:
        salted = not skew_split_at_run_time(df)
    if not salted:
        return df.join(lookup, df[key] == lookup[lookup_key], how)
    hot_rows = hot_rows or _setting(df, "hotKeyRows", HOT_KEY_ROWS)
    salts = salts or _setting(df, "salts", SALTS)
    hot = F.broadcast(hot_keys(df, key, hot_rows))
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    big = (df.join(hot, df[key] == hot["_hot"], "left")
           .withColumn("_salt", F.when(F.col("_hot").isNotNull() | F.col(key).isNull(), F.pmod(row_hash, F.lit(salts)))
                       .otherwise(F.lit(0)).cast("int"))
           .drop("_hot"))
    copies = F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1))) \
        .otherwise(F.array(F.lit(0))).cast("array<int>")
    small = (lookup.join(hot, lookup[lookup_key] == hot["_hot"], "left")
             .withColumn("_salt_l", F.explode(copies))
             .drop("_hot"))
    on = (big[key] == small[lookup_key]) & (big["_salt"] == small["_salt_l"])
    return big.join(small, on, how).drop("_salt", "_salt_l")
