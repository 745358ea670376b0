"""Small tables made in memory for tests; all values are made up."""

from __future__ import annotations

from carteira.sources.schema import spec
from carteira.sources.tables import Tables


def table(spark, name: str, rows: list[dict]):
    s = spec(name)
    filled = [tuple(r.get(c) for c in s.names) for r in rows]
    return spark.createDataFrame(filled, s.schema)


def bundle(spark, **tables: list[dict]) -> Tables:
    return Tables.of(spark, **{name: table(spark, name, rows) for name, rows in tables.items()})
