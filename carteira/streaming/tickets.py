"""Reports support tickets whose promised hours run out, from tickets arriving as a stream.

The clock is the latest creation time in the arriving tickets, and at last the time
of the run. Each micro-batch reports the tickets whose deadline the clock has passed
and stores those that still wait for the next one. Nothing is dropped for arriving late:
a ticket whose deadline is long over is reported at once.

All files of a batch lie in folders that carry its number. A batch repeated after a
failure writes the same folders again, and tickets in the folders of other batches are
not reported anew, so every breach is reported once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.predicates import ntz
from carteira.plans.jobs import RUN_TIME
from carteira.session import work_dir
from carteira.sources.tables import table_path
from carteira.streaming.sales import _run_available, read_stream

BREACH = "id bigint, prioridade string, funcionario_id bigint, prazo timestamp_ntz"
WAITING = f"{BREACH}, fim timestamp_ntz, fechado boolean"


def latest(tickets: DataFrame) -> DataFrame:
    """One row per ticket with its deadline ``prazo`` and its end ``fim``, NULL while it is open.

    Tickets without a deadline, and closed ones without a resolution time, are left
    out. Of several rows of a ticket, the one closed last counts.
    """
    closed = F.coalesce(F.col("status").isin("Resolvido", "Fechado"), F.lit(False))
    deadline = F.col("data_criacao") + F.make_dt_interval(hours=F.col("sla_horas"))
    row = F.struct("prioridade", "funcionario_id", deadline.alias("prazo"),
                   F.when(closed, F.col("data_resolucao")).alias("fim"), closed.alias("fechado"))
    return (tickets.groupBy("id").agg(F.max_by(row, F.struct(closed, "data_resolucao")).alias("_t"))
            .select("id", "_t.*"))


def breached(clock: Column) -> Column:
    """Closed after the deadline or, if open, past it by the ``clock``."""
    return F.when(F.col("fechado"), F.col("fim") > F.col("prazo")).otherwise(F.col("prazo") < clock)


def stream_ticket_breaches(spark: SparkSession, source: str, out_dir: str, as_of: datetime,
                           checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Reports each ticket of ``source`` that ran past its deadline once: ``id, prioridade, funcionario_id, prazo``.

    Runs until all present tickets are read and the clock stands at ``as_of``. Run it
    again with the same folders and a later ``as_of`` to go on: waiting tickets are then
    reported even if no new ones arrived.
    """
    reports, waiting = f"{out_dir}/violados", f"{out_dir}/espera"

    def reported() -> DataFrame:
        return spark.read.schema(f"{BREACH}, lote string").parquet(reports)

    def report(tickets: DataFrame, clock: Column, batch: str) -> None:
        """Writes the breaches among ``tickets`` that no other batch has reported."""
        known = reported().filter(F.col("lote") != batch).select("id")
        (tickets.filter(breached(clock)).join(known, "id", "left_anti")
         .select("id", "prioridade", "funcionario_id", "prazo").write.mode("overwrite").parquet(f"{reports}/lote={batch}"))

    def keep(tickets: DataFrame, number: int, mode: str = "overwrite") -> None:
        """Writes the waiting tickets after a batch; a row without an id marks the batch even if there are none."""
        mark = spark.createDataFrame([()], "").select(F.lit(None).cast("bigint").alias("id"))
        tickets.unionByName(mark, allowMissingColumns=True).write.mode(mode).parquet(f"{waiting}/lote={number}")

    def waiting_before(number: int | None = None) -> DataFrame:
        """Tickets still waiting after the last batch, or the last one before ``number``."""
        rows = spark.read.schema(f"{WAITING}, lote int").parquet(waiting)
        if number is not None:
            rows = rows.filter(F.col("lote") < number)
        return rows.filter(F.col("lote") == rows.agg(F.max("lote")).first()[0]).filter("id IS NOT NULL").drop("lote")

    def advance(arrived: DataFrame, number: int) -> None:
        clock = ntz(min(as_of, arrived.agg(F.max("data_criacao")).first()[0] or datetime.min))
        new = latest(arrived)
        tickets = waiting_before(number).join(new.select("id"), "id", "left_anti").unionByName(new)
        report(tickets, clock, str(number))
        keep(tickets.filter(~F.col("fechado") & (F.col("prazo") >= clock)), number)

    spark.createDataFrame([], BREACH).write.mode("ignore").parquet(f"{reports}/lote=inicio")
    keep(spark.createDataFrame([], WAITING), -1, "ignore")
    query = (read_stream(spark, "tickets", source, files_per_batch).writeStream.foreachBatch(advance)
             .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    _run_available(query)
    report(waiting_before(), ntz(as_of), f"ate-{as_of:%Y%m%dT%H%M%S}")
    return reported().drop("lote")


def run_stream_ticket_breaches(spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME,
                               out_dir: str | None = None) -> DataFrame:
    """Streams ``tickets`` below ``data_dir`` and reports each one whose promised hours ran out."""
    out = out_dir or work_dir(spark, "stream-ticket-breaches")
    return stream_ticket_breaches(spark, table_path(data_dir, "tickets"), out, as_of)
