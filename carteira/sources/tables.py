"""Typed scans of the CRM tables.

Every table is read with its declared schema, so a missing or retyped column
fails early and Parquet never has to infer anything. The scans are lazy:
Catalyst prunes the columns and pushes the filters of whatever query uses
them down into the Parquet reader.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.sources.schema import NOW, STORED_TABLES, TABLES, spec


#: Columns that change jobs write wider than declared, as sums can leave the declared range.
WIDENED = {"produtos": "estoque_atual", "vendas": "valor_total", "itens_venda": "subtotal"}


def table_path(base: str, name: str) -> str:
    """Pattern for a table below ``base``: ``name`` or ``name.parquet``, a file or a folder."""
    return f"{base}/{{{name},{name}.parquet}}"


def load_table(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Read one table from ``source`` (a folder of tables) with its declared schema.

    The table is ``source/name.parquet`` or, failing that, ``source/name``; any
    file system Spark can read works. Stock and totals that a job stored with a
    wider type keep it. Departments, appointments and campaigns are empty until
    their first rows are stored; any other missing table is an error.
    """
    schema = spec(name).schema

    def read(path: str) -> DataFrame:
        if name not in WIDENED:
            return spark.read.schema(schema).parquet(path)
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
        kept = [T.StructField(f.name, stored.get(f.name, f.dataType) if f.name == WIDENED[name] else f.dataType)
                for f in schema]
        return spark.read.schema(T.StructType(kept)).parquet(path)

    for path in (f"{source}/{name}.parquet", f"{source}/{name}"):
        try:
            return read(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing = error
    if name in STORED_TABLES:
        raise missing
    return spark.createDataFrame([], schema)


def conform_table(df: DataFrame, name: str, now: datetime) -> DataFrame:
    """Bring a table written under an older layout up to the declared schema.

    Columns added after the table was first written are filled the way the
    schema change filled them: a job creation time with the run time ``now``,
    every other missing column with NULL. Present columns are cast to their
    declared type and put in declared order; unknown extra columns are dropped.
    """
    table = spec(name)
    present = set(df.columns)
    cols = []
    for c in table.columns:
        dtype = table.schema[c.name].dataType
        if c.name in present:
            cols.append(F.col(c.name).cast(dtype).alias(c.name))
        elif c.default == NOW:
            cols.append(F.lit(now.isoformat(sep=" ")).cast(dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(c.name))
    return df.select(*cols)


class Tables:
    """Bundle of the CRM tables, loaded lazily by attribute name.

    ``Tables(spark, folder)`` reads ``folder/<name>.parquet``;
    ``Tables.of(spark, clientes=df, ...)`` wraps DataFrames that are already
    built (for example rows made in memory or derived by another job).
    """

    def __init__(self, spark: SparkSession, source: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy of the bundle with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.source, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source is None:
                self._frames[name] = self.spark.createDataFrame([], spec(name).schema)
            else:
                self._frames[name] = load_table(self.spark, name, self.source)
        return self._frames[name]

