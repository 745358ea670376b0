"""Tables in a relational database, read and written over JDBC.

Reads are split into ``partitions`` ranges of ``id`` so each task reads its own
slice in parallel (the bounds come from one MIN/MAX query), and timestamps are
read without a zone, as the tables store them. Writes go in batches, one
connection per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.sources.schema import spec


def id_bounds(spark: SparkSession, name: str, url: str,
              properties: dict[str, str]) -> tuple[int, int] | None:
    """(min id, max id) of a table, or None when it is empty."""
    query = f"(SELECT MIN(\"id\") AS lo, MAX(\"id\") AS hi FROM {name}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def load_table_jdbc(spark: SparkSession, name: str, url: str,
                    properties: dict[str, str] | None = None,
                    partitions: int = 1) -> DataFrame:
    """Typed read of one table; with ``partitions`` > 1 the read is split on ``id`` ranges."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    bounds = id_bounds(spark, name, url, props) if partitions > 1 else None
    if bounds is None:
        df = spark.read.jdbc(url, name, properties=props)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(url, name, column="id", lowerBound=lo, upperBound=hi + 1,
                             numPartitions=partitions, properties=props)
    table = spec(name)
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in table.schema.fields])


def save_table_jdbc(df: DataFrame, name: str, url: str, properties: dict[str, str] | None = None,
                    mode: str = "append", batch_size: int = 10000) -> None:
    """Writes rows to a database table in batches (``mode`` 'append' or 'overwrite')."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, name, mode=mode, properties=props)


def copy_tables_jdbc(spark: SparkSession, source_url: str, target_url: str,
                     names: tuple[str, ...] = ("clientes", "servicos", "financeiro"),
                     source_properties: dict[str, str] | None = None,
                     target_properties: dict[str, str] | None = None,
                     partitions: int = 8) -> DataFrame:
    """Full-refresh copy between two databases, parents first, ids and values unchanged.

    Each target table is replaced (``truncate`` keeps its definition when it
    exists), so repeating the copy after a stop leaves the target equal to the
    source. Returns ``tabela, linhas, max_id`` read back from the target.
    """
    target_props = {"truncate": "true", **(target_properties or {})}
    report = []
    for name in names:
        rows = load_table_jdbc(spark, name, source_url, source_properties, partitions)
        save_table_jdbc(rows, name, target_url, target_props, mode="overwrite")
        copied = load_table_jdbc(spark, name, target_url, target_properties)
        report.append(copied.agg(F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas"),
                                 F.max("id").alias("max_id")))
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out
