"""Duplicate customer records linked by document number or e-mail.

Every customer is linked to the first one with the same key, so a key shared by
a large share of the customers is reduced with ``min`` instead of expanded into
pairs. Duplicate groups are the connected components of these links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.components import connected_components
from carteira.functions.shapes import strip_ws
from carteira.session import materialize
from carteira.sources.tables import Tables


def customer_keys(customers: DataFrame) -> DataFrame:
    """(cliente_id, chave) for every usable normalised document and e-mail.

    Document: every non-digit removed; e-mail: trimmed of white space and
    lower-cased. Empty results are ignored. Names play no part.
    """
    doc = F.regexp_replace(F.col("documento"), r"[^0-9]", "")
    mail = F.lower(strip_ws(F.col("email")))
    docs = customers.select(F.col("id").alias("cliente_id"), F.concat(F.lit("d:"), doc).alias("chave"),
                            doc.alias("_v"))
    mails = customers.select(F.col("id").alias("cliente_id"),
                             F.concat(F.lit("e:"), mail).alias("chave"), mail.alias("_v"))
    both = docs.unionByName(mails)
    return (both.filter(F.col("_v").isNotNull() & (F.col("_v") != ""))
            .select("cliente_id", "chave").distinct())


def connected_labels(edges: DataFrame) -> DataFrame:
    """(cliente_id, grupo): smallest customer id of each customer's component."""
    first = materialize(edges.groupBy("chave").agg(F.min("cliente_id").alias("primeiro")), "customer-keys")
    links = edges.join(first, "chave").select("cliente_id", "primeiro")
    return connected_components(links, "cliente_id", "primeiro").toDF("cliente_id", "grupo")


def customer_duplicate_groups(t: Tables) -> DataFrame:
    """Customers in a group of two or more: ``cliente_id, grupo, tamanho``."""
    labels = connected_labels(customer_keys(t.clientes))
    sizes = labels.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamanho"))
    return (labels.join(sizes, "grupo").filter(F.col("tamanho") >= 2)
            .select("cliente_id", "grupo", "tamanho").orderBy("grupo", "cliente_id"))


REFERRING_TABLES = ("servicos", "vendas", "leads", "contatos", "tickets", "compromissos")


def merged_ids(customers: DataFrame) -> DataFrame:
    """(id, mantido): every customer that another record of the same person replaces."""
    labels = connected_labels(customer_keys(customers))
    return labels.filter("cliente_id != grupo").select(F.col("cliente_id").alias("id"), F.col("grupo").alias("mantido"))


def merge_customers(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """One record per person: the name of the smallest id, and the first stored contact details.

    ``registros`` counts the records merged into it. ``merged`` comes from :func:`merged_ids`.
    """
    records = customers.join(merged, "id", "left").withColumn("mantido", F.coalesce("mantido", "id"))

    def first_filled(col: str) -> Column:
        filled = F.when(F.col(col) != "", F.col("id"))
        return F.coalesce(F.min_by(col, filled), F.min_by(col, "id")).alias(col)

    return (records.groupBy("mantido")
            .agg(F.min_by("nome", "id").alias("nome"), *[first_filled(c) for c in ("documento", "whatsapp", "email")],
                 F.count(F.lit(1)).alias("registros"))
            .withColumnRenamed("mantido", "id"))


def move_references(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows that point at a merged customer point at the kept one; no row is lost."""
    moved = merged.select(F.col("id").alias("_old"), "mantido")
    return (rows.join(moved, rows["cliente_id"] == moved["_old"], "left")
            .withColumn("cliente_id", F.coalesce("mantido", "cliente_id")).select(*rows.columns))


def count_references(t: Tables) -> DataFrame:
    """Per ``cliente_id``, the rows of each table that point at it; a repeated contact counts once."""
    parts = [(t[name].dropDuplicates(["id"]) if name == "contatos" else t[name])
             .select("cliente_id", F.lit(name).alias("_t")) for name in REFERRING_TABLES]
    return (reduce(DataFrame.unionByName, parts).filter(F.col("cliente_id").isNotNull()).groupBy("cliente_id")
            .agg(*[F.count_if(F.col("_t") == name).alias(name) for name in REFERRING_TABLES]))
