"""Structured Streaming jobs over the sales, sale lines and contacts tables.

All three read their source with the declared schema through the file
source, keep progress in a checkpoint location (offsets plus state store),
and run with an ``availableNow`` trigger: everything present is processed in
micro-batches and the query stops. Running the same job again with the same
checkpoint resumes where it stopped and neither loses nor repeats input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.predicates import SALE_COMPLETED, in_range, is_live_sale, sum0
from carteira.plans.jobs import REPORT_YEAR
from carteira.session import work_dir
from carteira.sources.schema import spec
from carteira.sources.tables import load_table, table_path


def stream_source(path: str) -> str:
    """The path as a pattern: the file source then takes a single file as well as a folder."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return path if "{" in name else f"{folder}/{{{name}}}"


def read_stream(spark: SparkSession, name: str, source: str,
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(spec(name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(source))


def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_sales_by_month(spark: SparkSession, source: str, out_dir: str, year: int,
                          checkpoint: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Monthly live sales of ``year`` kept current as sales arrive.

    No watermark is set, so a sale entered late with an old ``data_venda`` is
    still counted. The aggregate lives in the state store (one entry per
    month); after each micro-batch the full result replaces the output table.
    """
    sales = read_stream(spark, "vendas", source, files_per_batch)
    lo, hi = datetime(year, 1, 1), datetime(year + 1, 1, 1)
    monthly = (sales.filter(in_range("data_venda", lo, hi) & is_live_sale())
               .groupBy(F.month("data_venda").cast("int").alias("mes"))
               .agg(F.count(F.lit(1)).alias("total_vendas"),
                    sum0("valor_total").alias("valor_total"),
                    sum0(F.col("valor_total") - F.col("desconto"), "decimal(21,2)")
                    .alias("valor_liquido")))
    target = f"{out_dir}/vendas_por_mes"

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (monthly.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _run_available(query)
    return spark.read.parquet(target)


def stream_stock_levels(spark: SparkSession, lines_source: str, data_dir: str, out_dir: str,
                        checkpoint: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Product stock kept current as sale lines arrive.

    Each micro-batch of lines is joined to the completed sales (a static
    table) and summed per product; the running sum per product lives in the
    state store, and after each batch the stock table is rewritten as stored
    stock minus that sum.
    """
    lines = read_stream(spark, "itens_venda", lines_source, files_per_batch)
    done = (load_table(spark, "vendas", data_dir)
            .filter(F.col("status") == F.lit(SALE_COMPLETED)).select(F.col("id").alias("_vid")))
    sold = (lines.filter(F.col("produto_id").isNotNull() & F.col("quantidade").isNotNull())
            .join(done, F.col("venda_id") == F.col("_vid"), "inner")
            .groupBy("produto_id").agg(F.sum("quantidade").alias("_vendido")))
    products = load_table(spark, "produtos", data_dir).select("id", "estoque_atual")
    target = f"{out_dir}/estoque"

    def publish(batch: DataFrame, _batch_id: int) -> None:
        joined = products.join(batch, products["id"] == batch["produto_id"], "left")
        (joined.select("id", (F.col("estoque_atual").cast("bigint")
                              - F.coalesce(F.col("_vendido"), F.lit(0))).alias("estoque_atual"))
         .write.mode("overwrite").parquet(target))

    query = (sold.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _run_available(query)
    return spark.read.parquet(target)


def stream_contacts_dedup(spark: SparkSession, source: str, out_dir: str,
                          checkpoint: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Appends each interaction id once to the target table, however often it is delivered.

    ``dropDuplicates(["id"])`` keeps the ids already seen in the state store,
    so a copy arriving in a later batch or after a restart is dropped; the
    Parquet file sink commits each batch exactly once through its log.
    """
    contacts = read_stream(spark, "contatos", source, files_per_batch)
    target = f"{out_dir}/contatos"
    query = (contacts.dropDuplicates(["id"]).writeStream.outputMode("append").format("parquet")
             .option("path", target)
             .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _run_available(query)
    return spark.read.schema(spec("contatos").schema).parquet(target)


def run_stream_sales_by_month(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR,
                              out_dir: str | None = None) -> DataFrame:
    """Streams ``vendas`` below ``data_dir`` into monthly live sales of ``year``."""
    out = out_dir or work_dir(spark, "stream-sales-by-month")
    return stream_sales_by_month(spark, table_path(data_dir, "vendas"), out, year)


def run_stream_stock_levels(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Streams ``itens_venda`` below ``data_dir`` into current product stock."""
    out = out_dir or work_dir(spark, "stream-stock-levels")
    return stream_stock_levels(spark, table_path(data_dir, "itens_venda"), data_dir, out)


def run_stream_contacts_dedup(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Streams ``contatos`` below ``data_dir`` into a table holding each interaction once."""
    out = out_dir or work_dir(spark, "stream-contacts-dedup")
    return stream_contacts_dedup(spark, table_path(data_dir, "contatos"), out)
