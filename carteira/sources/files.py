"""Sinks and table maintenance: CSV exports, table copies and repairs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.predicates import by_name, in_period, ntz
from carteira.functions.skew import salted_lookup
from carteira.sources.schema import spec
from carteira.sources.tables import Tables, load_table

# CSV dialect of the exports: ';'-separated, '"' quoting with doubled quotes,
# spaces kept, NULL and '' both written as nothing, UTF-8, '\n' line ends.
CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CUSTOMER_HEADER = ["ID", "Nome", "Documento", "WhatsApp", "Email"]
SALES_HEADER = ["ID", "Cliente", "Funcionário", "Data", "Valor Total", "Desconto",
                "Método Pagamento", "Status"]


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a folder of CSV parts; the parts in name order keep the DataFrame's sort."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Reads an export back as strings, with empty fields as ''."""
    schema = ", ".join(f"`{h}` string" for h in header)
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("nullValue", "emptyValue")}
    df = spark.read.options(**opts).option("multiLine", "true").schema(schema).csv(path)
    return df.select(*[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(h) for h in header])


def customers_for_export(t: Tables) -> DataFrame:
    """Customer rows as the export holds them, ordered by name then id."""
    c = t.clientes
    return (c.orderBy(by_name("nome").asc_nulls_last(), F.col("id").asc())
            .select(F.col("id").cast("string").alias("ID"), F.col("nome").alias("Nome"),
                    F.col("documento").alias("Documento"), F.col("whatsapp").alias("WhatsApp"),
                    F.col("email").alias("Email")))


def export_customers_csv(t: Tables, path: str) -> None:
    write_csv(customers_for_export(t), path)


def sales_for_export(t: Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    """Sales of any status with both names, newest first, day cut to 'yyyy-MM-dd'."""
    sales = t.vendas
    if start or end:
        sales = sales.filter(in_period("data_venda", start, end, False))
    customers = t.clientes.select(F.col("id").alias("_cid"), F.col("nome").alias("_cn"))
    staff = t.funcionarios.select(F.col("id").alias("_fid"), F.col("nome").alias("_fn"))
    joined = (salted_lookup(sales, "cliente_id", customers, "_cid", "left")
              .join(staff, F.col("funcionario_id") == F.col("_fid"), "left"))
    return (joined.orderBy(F.col("data_venda").desc_nulls_first(), F.col("id").desc())
            .select(F.col("id").cast("string"), F.col("_cn"), F.col("_fn"),
                    F.date_format("data_venda", "yyyy-MM-dd"), F.col("valor_total").cast("string"),
                    F.col("desconto").cast("string"), F.col("metodo_pagamento"), F.col("status"))
            .toDF(*SALES_HEADER))


def export_sales_csv(t: Tables, path: str, start: str | None = None,
                     end: str | None = None) -> None:
    write_csv(sales_for_export(t, start, end), path)


SERVICE_TABLES = ("clientes", "servicos", "financeiro")


def copy_tables(spark: SparkSession, source: str, target: str,
                names: tuple[str, ...] = SERVICE_TABLES) -> DataFrame:
    """Full-refresh copy, parents first, ids and values unchanged.

    Each target table is overwritten as a whole, so repeating the copy after a
    stop leaves it equal to its source, never doubled. The report
    (``tabela, linhas, max_id``) is computed from what was written.
    """
    report = []
    for name in names:
        load_table(spark, name, source).write.mode("overwrite").parquet(f"{target}/{name}")
        copied = spark.read.schema(spec(name).schema).parquet(f"{target}/{name}")
        report.append(copied.agg(F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas"),
                                 F.max("id").alias("max_id")))
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out


# First and last day a repaired job creation date may take.
BACKFILL_START = "2020-01-01"
BACKFILL_DAYS = 2557  # 2020-01-01 to 2026-12-31 inclusive


def backfill_service_dates(t: Tables, seed: int = 0) -> DataFrame:
    """Jobs whose ``criado_em`` is NULL or before 2020 get a midnight in 2020-2026.

    The day is a hash of the job id and ``seed``, so a rerun with the same seed
    gives the same dates (unlike ``rand``), and no row moves between tasks.
    """
    jobs = t.servicos
    bad = F.col("criado_em").isNull() | (F.col("criado_em") < ntz(datetime(2020, 1, 1)))
    offset = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(BACKFILL_DAYS)).cast("int")
    day = F.date_add(F.lit(BACKFILL_START).cast("date"), offset)
    fixed = F.when(bad, day.cast("timestamp_ntz")).otherwise(F.col("criado_em"))
    return jobs.select(*[fixed.alias(c) if c == "criado_em" else F.col(c) for c in jobs.columns])


# Key each growing table is most often filtered or joined on.
LAYOUT_KEYS = {
    "vendas": "data_venda",
    "itens_venda": "venda_id",
    "servicos": "criado_em",
    "financeiro": "servico_id",
    "contatos": "data_contato",
    "leads": "data_criacao",
    "tickets": "data_criacao",
}


def organize_table(spark: SparkSession, name: str, source: str, target: str,
                   files: int | None = None) -> None:
    """Rewrites a table range-partitioned and sorted on its key.

    Each output file then covers one key range, so the min/max statistics of
    the Parquet files and row groups let pushed-down range filters (a month of
    sales, a day range of payments) skip everything outside the range. Rows
    and values are unchanged.
    """
    key = LAYOUT_KEYS[name]
    df = load_table(spark, name, source)
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, F.col(key).asc_nulls_first(), F.col("id"))
     .sortWithinPartitions(F.col(key).asc_nulls_first(), F.col("id"))
     .write.mode("overwrite").parquet(f"{target}/{name}"))
