"""Runnable change jobs: apply a batch of requests and write the new tables.

Each job reads the tables below ``data_dir``, applies a
:class:`~carteira.operators.changes.ChangeSet`, and writes every new table,
the outcome of each request and the rejected requests to a new folder
(``out_dir``, by default a fresh folder below the session's checkpoint
directory). A table being read is never overwritten, so a stopped run can
simply be repeated into a new folder. The returned DataFrame is read back
from what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import (accounts, changes, comparison, identity, merchandise, postings, quality, services, totals,
                                users)
from carteira.operators.changes import ChangeSet
from carteira.plans.jobs import RUN_TIME, tables
from carteira.session import materialize, work_dir
from carteira.sources import files
from carteira.sources.schema import STORED_TABLES, spec
from carteira.sources.tables import conform_table, load_table

OUTCOMES = "resultado"
# Independent table jobs submitted at the same time.
CONCURRENT_JOBS = 4
REJECTS = "rejeitados"


NEW_ROWS = "novos"


def write_change_set(spark: SparkSession, change: ChangeSet, out_dir: str) -> str:
    """Writes new rows, rewritten tables, outcomes and rejects below ``out_dir``.

    New rows of a growing table go to ``novos/<table>`` (parents first, in the
    order given), ready to be added to the table's folder; tables whose rows
    changed are written whole to ``<table>``.
    """
    try:
        for name, df in change.appended.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{NEW_ROWS}/{name}")
        for name, df in change.tables.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        change.outcomes.write.mode("overwrite").parquet(f"{out_dir}/{OUTCOMES}")
    finally:
        change.release()
    written = spark.read.parquet(f"{out_dir}/{OUTCOMES}")
    if "aceito" in written.columns:
        written.filter(~F.col("aceito")).write.mode("overwrite").parquet(f"{out_dir}/{REJECTS}")
    return out_dir


def _run(spark: SparkSession, change: ChangeSet, label: str, out_dir: str | None) -> str:
    out = out_dir or work_dir(spark, label)
    return write_change_set(spark, change, out)


def append_rows(spark: SparkSession, data_dir: str, name: str, rows: DataFrame,
                out_dir: str | None = None, now: datetime = RUN_TIME) -> DataFrame:
    """Inserts request rows into table ``name``; returns one outcome per request with the new id."""
    out = _run(spark, changes.append_rows(tables(spark, data_dir), name, rows, now),
               f"append-{name}", out_dir)
    return spark.read.parquet(f"{out}/{OUTCOMES}")


def update_rows(spark: SparkSession, data_dir: str, name: str, rows: DataFrame,
                out_dir: str | None = None, now: datetime = RUN_TIME) -> DataFrame:
    """Applies full-row updates to table ``name``; returns one outcome per request."""
    out = _run(spark, changes.update_rows(tables(spark, data_dir), name, rows, now),
               f"update-{name}", out_dir)
    return spark.read.parquet(f"{out}/{OUTCOMES}")


def deactivate_rows(spark: SparkSession, data_dir: str, name: str, ids: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Soft-deletes the requested ids of ``name``; returns one outcome per request."""
    out = _run(spark, changes.deactivate_rows(tables(spark, data_dir), name, ids),
               f"deactivate-{name}", out_dir)
    return spark.read.parquet(f"{out}/{OUTCOMES}")


def delete_rows(spark: SparkSession, data_dir: str, name: str, ids: DataFrame,
                out_dir: str | None = None) -> DataFrame:
    """Removes the requested ids of ``name``; returns one outcome per request."""
    out = _run(spark, changes.delete_rows(tables(spark, data_dir), name, ids),
               f"delete-{name}", out_dir)
    return spark.read.parquet(f"{out}/{OUTCOMES}")


def onboard_customers(spark: SparkSession, data_dir: str, records: DataFrame,
                      out_dir: str | None = None, now: datetime = RUN_TIME) -> DataFrame:
    """Makes customers, jobs and first payments from nested records; returns the outcomes."""
    out = _run(spark, postings.onboard_customers(tables(spark, data_dir), records, now),
               "onboard", out_dir)
    return spark.read.parquet(f"{out}/{OUTCOMES}")


def post_sales(spark: SparkSession, data_dir: str, sales: DataFrame,
               out_dir: str | None = None, now: datetime = RUN_TIME) -> DataFrame:
    """Posts sales with their lines and deducts stock of completed ones; returns the outcomes."""
    out = _run(spark, postings.post_sales(tables(spark, data_dir), sales, now), "post-sales",
               out_dir)
    return spark.read.parquet(f"{out}/{OUTCOMES}")


def cancel_sales(spark: SparkSession, data_dir: str, requests: DataFrame,
                 out_dir: str | None = None) -> DataFrame:
    """Cancels sales and restocks their lines; returns one outcome per request."""
    out = _run(spark, postings.cancel_sales(tables(spark, data_dir), requests), "cancel-sales",
               out_dir)
    return spark.read.parquet(f"{out}/{OUTCOMES}")


def conform_tables(spark: SparkSession, old: dict[str, DataFrame], out_dir: str | None = None,
                   now: datetime = RUN_TIME) -> DataFrame:
    """Writes tables of an older layout in the current one.

    Returns ``tabela``, ``linhas`` and ``colunas_adicionadas`` as written.
    """
    out = out_dir or work_dir(spark, "conform-tables")
    parts = []
    for name, df in old.items():
        conform_table(df, name, now).write.mode("overwrite").parquet(f"{out}/{name}")
        missing = [c for c in spec(name).names if c not in df.columns]
        parts.append(load_table(spark, name, out).agg(
            F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas"),
            F.lit(",".join(missing)).alias("colunas_adicionadas")))
    return reduce(DataFrame.unionByName, parts)


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges customers registered more than once and moves everything that points at them.

    Writes ``clientes``, the tables that refer to customers, and ``mapa_clientes``
    (each merged id with the id that was kept). Returns one row per kept customer with
    the records merged into it and the rows that now point at it.
    """
    out = out_dir or work_dir(spark, "merge-customers")
    t = tables(spark, data_dir)
    identity.merged_ids(t.clientes).write.mode("overwrite").parquet(f"{out}/mapa_clientes")
    merged = spark.read.parquet(f"{out}/mapa_clientes")
    kept = materialize(identity.merge_customers(t.clientes, merged), "kept-customers")
    new = {"clientes": kept.select(*t.clientes.columns)}
    new |= {name: identity.move_references(t[name], merged) for name in identity.REFERRING_TABLES}
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(f"{out}/{item[0]}"), new.items()))
    counts = identity.count_references(tables(spark, out))
    joined = kept.join(counts, kept["id"] == counts["cliente_id"], "left").drop("cliente_id")
    return joined.fillna(0, list(identity.REFERRING_TABLES))


def reconcile_job_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settles every job's account, with double postings and payments without a job set aside.

    Those payments are written with the reason to ``financeiro/quarentena=true``, the
    others to ``financeiro/quarentena=false``. Returns one row per job.
    """
    out = out_dir or work_dir(spark, "reconcile")
    t = tables(spark, data_dir)
    (services.checked_payments(t).withColumn("quarentena", F.col("motivo").isNotNull())
     .write.mode("overwrite").partitionBy("quarentena").parquet(f"{out}/financeiro"))
    return services.reconcile_job_payments(t, spark.read.parquet(f"{out}/financeiro"))


def apply_changes(spark: SparkSession, data_dir: str, name: str, inserts: DataFrame, updates: DataFrame,
                  removals: DataFrame, out_dir: str | None = None, now: datetime = RUN_TIME) -> DataFrame:
    """Applies inserts, then updates, then removals to one table; returns the new table as written.

    Removed rows of a table with an ``ativo`` column stay, inactive. The outcome of
    every request is written to ``resultado/<table>``, with the reason of a rejection.
    """
    out = out_dir or work_dir(spark, f"changes-{name}")
    t = tables(spark, data_dir)
    remove = changes.deactivate_rows if spec(name).soft_delete else changes.delete_rows
    steps = {"inclusão": lambda: changes.append_rows(t, name, inserts, now),
             "alteração": lambda: changes.update_rows(t, name, updates, now),
             "remoção": lambda: remove(t, name, removals)}
    outcomes = []
    for step, apply in steps.items():
        change = apply()
        t = t.with_tables(**{name: materialize(change.applied_to(t)[name], f"{name}-changed")})
        outcomes.append(materialize(change.outcomes.withColumn("operacao", F.lit(step)), "outcomes"))
        change.release()
    changes.combine_outcomes(outcomes).write.mode("overwrite").parquet(f"{out}/{OUTCOMES}/{name}")
    t[name].write.mode("overwrite").parquet(f"{out}/{name}")
    return load_table(spark, name, out)


def deduct_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes ``produtos`` with completed sales deducted; returns ``id, estoque_atual``."""
    out = out_dir or work_dir(spark, "deduct-stock")
    postings.deduct_stock(tables(spark, data_dir)).write.mode("overwrite").parquet(
        f"{out}/produtos")
    return spark.read.parquet(f"{out}/produtos").select("id", "estoque_atual")


def move_leads(spark: SparkSession, data_dir: str, moves: DataFrame,
               out_dir: str | None = None, now: datetime = RUN_TIME) -> DataFrame:
    """Writes the moved ``leads``; returns ``id, estagio, probabilidade, data_atualizacao``."""
    out = _run(spark, postings.move_leads(tables(spark, data_dir), moves, now), "move-leads",
               out_dir)
    return spark.read.parquet(f"{out}/leads").select("id", "estagio", "probabilidade",
                                                     "data_atualizacao")


def update_tickets(spark: SparkSession, data_dir: str, changes_df: DataFrame,
                   out_dir: str | None = None, now: datetime = RUN_TIME) -> DataFrame:
    """Writes the updated ``tickets``; returns ``id, status, data_resolucao``."""
    out = _run(spark, postings.update_tickets(tables(spark, data_dir), changes_df, now),
               "update-tickets", out_dir)
    return spark.read.parquet(f"{out}/tickets").select("id", "status", "data_resolucao")


def register_users(spark: SparkSession, data_dir: str, rows: DataFrame,
                   out_dir: str | None = None, now: datetime = RUN_TIME) -> DataFrame:
    """Imports accounts with normalised names and addresses; returns the outcomes."""
    out = _run(spark, accounts.register_users(tables(spark, data_dir), rows, now),
               "register-users", out_dir)
    return spark.read.parquet(f"{out}/{OUTCOMES}")


def provision_users(spark: SparkSession, data_dir: str, identities: DataFrame,
                    out_dir: str | None = None, now: datetime = RUN_TIME) -> DataFrame:
    """Gets or creates the account of each signed-in identity; returns id and name per identity."""
    out = _run(spark, accounts.provision_users(tables(spark, data_dir), identities, now),
               "provision-users", out_dir)
    return spark.read.parquet(f"{out}/{OUTCOMES}").select("seq", "user_id", "nome")


def validate_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checks every stored table and returns the violation report.

    Each table is checked in one pass and written once, split by its
    quarantine flag: ``<table>/quarentena=true`` holds the violating rows with
    the rules they break (``violacoes``), ``<table>/quarentena=false`` the clean
    rows. The report is computed from the quarantined rows as written.
    """
    out = out_dir or work_dir(spark, "validate")

    t = tables(spark, data_dir)

    def run(name: str) -> quality.TableCheck:
        check = quality.check_table(t, name)
        path = f"{out}/{check.name}"
        (check.flagged.withColumn("quarentena", F.size("violacoes") > 0)
         .write.mode("overwrite").partitionBy("quarentena").parquet(path))
        return quality.TableCheck(check.name, spark.read.parquet(path).drop("quarentena"))

    # The tables are independent: their jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        written = list(pool.map(run, STORED_TABLES))
    quality.violation_report(written).write.mode("overwrite").parquet(f"{out}/{OUTCOMES}")
    return spark.read.parquet(f"{out}/{OUTCOMES}")


def export_customers_csv(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Writes the customer CSV export and returns its rows as read back from the files."""
    out = out_dir or work_dir(spark, "export-customers")
    files.export_customers_csv(tables(spark, data_dir), f"{out}/clientes_csv")
    return files.read_csv(spark, f"{out}/clientes_csv", files.CUSTOMER_HEADER)


def export_sales_csv(spark: SparkSession, data_dir: str, start: str | None = None,
                     end: str | None = None, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "export-sales")
    files.export_sales_csv(tables(spark, data_dir), f"{out}/vendas_csv", start, end)
    return files.read_csv(spark, f"{out}/vendas_csv", files.SALES_HEADER)


def copy_service_tables(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Copies customers, jobs and payments to ``out_dir``; returns rows and id high-water marks."""
    out = out_dir or work_dir(spark, "copy")
    return files.copy_tables(spark, data_dir, out)


def backfill_service_dates(spark: SparkSession, data_dir: str, seed: int = 0,
                           out_dir: str | None = None) -> DataFrame:
    """Writes ``servicos`` with repaired creation times and returns it."""
    out = out_dir or work_dir(spark, "backfill")
    files.backfill_service_dates(tables(spark, data_dir), seed).write.mode("overwrite").parquet(
        f"{out}/servicos")
    return spark.read.parquet(f"{out}/servicos")


def service_display_table(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Writes the formatted job table for publishing and returns it."""
    out = out_dir or work_dir(spark, "service-display")
    services.service_display_table(tables(spark, data_dir)).write.mode("overwrite").parquet(
        f"{out}/servicos_formatados")
    return spark.read.parquet(f"{out}/servicos_formatados")


def email_availability(spark: SparkSession, data_dir: str, probes: DataFrame) -> DataFrame:
    """For each probed address, whether a new account could still use it."""
    return users.email_availability(tables(spark, data_dir), probes)


def organize_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every growing table sorted on its key (see ``files.LAYOUT_KEYS``).

    Returns one row per table: ``tabela, chave, linhas`` counted from the copy.
    """
    out = out_dir or work_dir(spark, "organize")
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        list(pool.map(lambda n: files.organize_table(spark, n, data_dir, out), files.LAYOUT_KEYS))
    parts = [spark.read.parquet(f"{out}/{name}").agg(
        F.lit(name).alias("tabela"), F.lit(key).alias("chave"), F.count(F.lit(1)).alias("linhas"))
        for name, key in files.LAYOUT_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


#: Periods of whole months that the best-seller list covers: last year, its turn and the last month.
BEST_SELLER_PERIODS = (("2025-01", "2025-12"), ("2025-11", "2026-01"), ("2026-06", "2026-06"))


def best_sellers(spark: SparkSession, data_dir: str, periods: tuple[tuple[str, str], ...] = BEST_SELLER_PERIODS,
                 out_dir: str | None = None) -> DataFrame:
    """Writes the monthly sales of each product and returns the twenty best of each period from them.

    ``vendas_mensais`` below ``out_dir`` answers any other period with
    ``merchandise.best_sellers``, without reading the sales again.
    """
    out = out_dir or work_dir(spark, "best-sellers")
    merchandise.monthly_product_sales(tables(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/vendas_mensais")
    return merchandise.best_sellers(spark.read.parquet(f"{out}/vendas_mensais"), list(periods))


def compare_tables(source: DataFrame, copy: DataFrame, name: str) -> DataFrame:
    """Every row of a table that differs between ``source`` and ``copy``: ``tabela, id, diferenca, colunas``."""
    found = comparison.table_differences(source, copy)
    return found.select(F.lit(name).alias("tabela"), "id", "diferenca", "colunas")


def compare_copies(spark: SparkSession, data_dir: str, copy_dir: str) -> DataFrame:
    """Checks the customers, jobs and payments below ``copy_dir`` against those below ``data_dir``."""
    return reduce(DataFrame.unionByName, [
        compare_tables(load_table(spark, name, data_dir), load_table(spark, name, copy_dir), name)
        for name in files.SERVICE_TABLES])


def refresh_sales_totals(spark: SparkSession, stored: DataFrame, changes_df: DataFrame,
                         totals_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Brings stored sales totals up to date from new and edited sales, and writes them to ``out_dir``.

    ``totals_dir`` holds the totals of the ``stored`` sales as written by the run before;
    without it they are built and written first.
    """
    out = out_dir or work_dir(spark, "sales-totals")
    if totals_dir is None:
        totals_dir = f"{out}/antes"
        totals.signed_totals(stored).write.mode("overwrite").parquet(totals_dir)
    (totals.refreshed_totals(spark.read.parquet(totals_dir), stored, changes_df)
     .write.mode("overwrite").parquet(f"{out}/totais"))
    return spark.read.parquet(f"{out}/totais")
