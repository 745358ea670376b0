"""Constraint checks over whole tables, with quarantine of violating rows.

Each stored table is checked against its declared spec: NOT NULL, text
length (in characters), unique ``id`` (and ``usuarios.email``) and foreign
keys. A row gets the list of every (column, rule) it breaks; rows with an
empty list are clean. An exact repeated row is not a violation: uniqueness
counts distinct rows per key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.keys import flag_keys, orphan_keys
from carteira.sources.schema import STORED_TABLES, spec
from carteira.sources.tables import Tables

VIOLATION_TYPE = "array<struct<coluna:string,regra:string>>"


@dataclass
class TableCheck:
    name: str
    flagged: DataFrame  # table rows plus ``violacoes``

    @property
    def clean(self) -> DataFrame:
        return self.flagged.filter(F.size("violacoes") == 0).drop("violacoes")

    @property
    def quarantined(self) -> DataFrame:
        return self.flagged.filter(F.size("violacoes") > 0)


def _duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more distinct rows.

    A key is in conflict when the smallest and the largest of its rows' 64-bit
    hashes differ. Only keys and hashes are shuffled, reduced on the map side.
    """
    # Nulls are hashed apart, as the hash of the values passes over them. Plain numbers are reduced in a hash
    # table; for a struct, each task would sort all its rows.
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(row).alias("_a"), F.max(row).alias("_b"))
            .filter("_a != _b").select(key))


def check_table(t: Tables, name: str) -> TableCheck:
    table = spec(name)
    df = t[name]
    rules = []
    for c in table.columns:
        col = F.col(c.name)
        if c.not_null:
            rules.append((c.name, "not_null", col.isNull()))
        if c.max_len:
            rules.append((c.name, "length", F.coalesce(F.length(col) > c.max_len, F.lit(False))))
    keys = {}
    for key in ("id", *table.unique):
        keys[f"_dup_{key}"] = (key, _duplicate_keys(df, key))
        rules.append((key, "unique", F.col(f"_dup_{key}")))
    for col, parent in table.foreign_keys.items():
        keys[f"_fk_{col}"] = (col, orphan_keys(df, col, t[parent]))
        rules.append((col, "foreign_key", F.col(f"_fk_{col}")))
    df = flag_keys(df, keys)
    found = F.array(*[F.when(cond, F.struct(F.lit(c).alias("coluna"), F.lit(r).alias("regra")))
                      for c, r, cond in rules])
    flagged = df.select(*table.names,
                        F.filter(found, lambda x: x.isNotNull()).alias("violacoes"))
    return TableCheck(name, flagged)


def violation_report(checks: list[TableCheck]) -> DataFrame:
    """Violation counts per (tabela, coluna, regra).

    ``linhas`` counts violating rows with repetition; only combinations with
    at least one violating row appear.
    """
    parts = [c.quarantined.select(F.lit(c.name).alias("tabela"),
                                  F.explode("violacoes").alias("v"))
             for c in checks]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("tabela", F.col("v.coluna").alias("coluna"), F.col("v.regra").alias("regra"))
            .agg(F.count(F.lit(1)).alias("linhas"))
            .orderBy("tabela", "coluna", "regra"))


def validate_tables(t: Tables, names: tuple[str, ...] = STORED_TABLES) -> tuple[DataFrame,
                                                                                  list[TableCheck]]:
    """The violation report and the per-table checks of the named tables."""
    checks = [check_table(t, n) for n in names]
    return violation_report(checks), checks
