"""Differences between a table and its copy.

Both tables are first reduced to one checksum per range of ids, at several levels of
ever smaller ranges. Where the checksums of a range are equal, nothing below it is
looked at again; rows are compared only within the smallest ranges that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.session import materialize

#: Ids in a smallest range, and smaller ranges in each range of the next level.
RANGE_IDS, FAN_OUT, LEVELS = 1024, 64, 3


def row_hash(columns: list[str]) -> Column:
    """Hash of a row; NULLs are hashed by their place, as the hash function itself skips them."""
    return F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]).cast("string"))


def checksums(df: DataFrame, key: str) -> DataFrame:
    """Rows and checksum per smallest range of ids: ``faixa, linhas, soma, marca``."""
    # Two sums of half a hash each can't overflow and tell repeated rows apart.
    value = row_hash(df.columns)
    return (df.groupBy(F.floor(F.col(key) / RANGE_IDS).alias("faixa"))
            .agg(F.count(F.lit(1)).alias("linhas"), F.sum(F.shiftrightunsigned(value, 32)).alias("soma"),
                 F.sum(value.bitwiseAND(F.lit(0xFFFFFFFF))).alias("marca")))


def differing_ranges(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Smallest ranges of ids whose rows differ, found from the largest ranges down."""
    values = ["linhas", "soma", "marca"]
    sides = materialize(checksums(source, key).withColumn("lado", F.lit(1))
                        .unionByName(checksums(copy, key).withColumn("lado", F.lit(-1))), "checksums")
    for level in reversed(range(LEVELS)):
        # Sums of checksums are exact decimals, so a large range differs if the sums below it do.
        parent = F.floor(F.col("faixa") / FAN_OUT**level).alias("_acima")
        differs = (sides.groupBy(parent).agg(*[F.sum(F.col("lado") * F.col(v).cast("decimal(30,0)")).alias(v) for v in values])
                   .filter(" OR ".join(f"{v} != 0" for v in values)).select("_acima"))
        sides = sides.withColumn("_acima", parent).join(differs, "_acima", "left_semi").drop("_acima")
    return sides.select("faixa").distinct()


def table_differences(source: DataFrame, copy: DataFrame, key: str = "id") -> DataFrame:
    """One row per id that differs between ``source`` and ``copy``: ``id, diferenca, colunas``.

    ``diferenca`` is 'faltando' for rows only in ``source``, 'sobrando' for those only in
    ``copy`` and 'alterado' for different values, whose columns ``colunas`` then names. Values
    are compared exactly; NULL equals NULL. Both tables have the same columns and one row
    per ``key``.
    """
    ranges = materialize(differing_ranges(source, copy, key), "differing-ranges")
    others = [c for c in source.columns if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        within = F.floor(F.col(key) / RANGE_IDS)
        rows = df.withColumn("_faixa", within).join(ranges, F.col("_faixa") == F.col("faixa"), "left_semi")
        return rows.select(F.col(key).alias(f"{name}_id"), F.struct(*others).alias(name))

    a, b = side(source, "a"), side(copy, "b")
    changed = F.filter(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in others]),
                       lambda c: c.isNotNull())
    kind = F.when(F.col("b_id").isNull(), "faltando").when(F.col("a_id").isNull(), "sobrando").otherwise("alterado")
    return (a.join(b, F.col("a_id") == F.col("b_id"), "full")
            .select(F.coalesce("a_id", "b_id").alias(key), kind.alias("diferenca"),
                    F.when(kind == "alterado", changed).otherwise(F.array().cast("array<string>")).alias("colunas"))
            .filter((F.col("diferenca") != "alterado") | (F.size("colunas") > 0)))
