"""Contracted jobs (``servicos``) and the payments on them (``financeiro``).

The service reports all start from one filtered set of jobs: created in a
period, with an exact status, for customers matching a name or document
search. Payments are summed per job **before** they meet the jobs, so a job
with several instalments counts its contract value once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.predicates import (
    JOB_FINISHED,
    JOB_IN_PRODUCTION,
    JOB_PENDING,
    by_name,
    contains_ci,
    in_period,
    sum0,
    whole_percent,
)
from carteira.functions.formatting import brl, date_or_dash, status_slug
from carteira.functions.keys import flag_keys, orphan_keys
from carteira.functions.shapes import combine_rows
from carteira.functions.skew import salted_lookup
from carteira.session import materialize
from carteira.sources.schema import MONEY_SUM
from carteira.sources.tables import Tables


@dataclass(frozen=True)
class JobFilters:
    """Filters of the service reports; None or '' leaves a filter off.

    ``start``/``end`` bound ``criado_em``; a 4-digit bound means the whole year.
    """

    start: str | None = None
    end: str | None = None
    status: str | None = None
    customer_q: str | None = None

    @property
    def filters_jobs(self) -> bool:
        return bool(self.start or self.end or self.status)


def customer_matches(customers: DataFrame, q: str | None) -> DataFrame:
    if not q:
        return customers
    return customers.filter(contains_ci("nome", q) | contains_ci("documento", q))


def filtered_jobs(t: Tables, f: JobFilters) -> DataFrame:
    """Jobs passing the period and status filters, whoever the customer is."""
    jobs = t.servicos
    if f.start or f.end:
        jobs = jobs.filter(in_period("criado_em", f.start, f.end))
    if f.status:
        jobs = jobs.filter(F.col("status") == F.lit(f.status))
    return jobs


def scoped_jobs(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    """Jobs passing the filters, with ``cliente_nome``; a job needs an existing customer."""
    jobs = filtered_jobs(t, f)
    customers = customer_matches(t.clientes, f.customer_q).select(
        F.col("id").alias("_cid"), F.col("nome").alias("cliente_nome"))
    return salted_lookup(jobs, "cliente_id", customers, "_cid", "inner").drop("_cid")


def paid_per_job(t: Tables) -> DataFrame:
    """Total received per job, every payment (double postings included)."""
    return (t.financeiro.filter(F.col("servico_id").isNotNull())
            .groupBy("servico_id").agg(F.sum("valor_recebido").alias("_pago")))


def job_groups(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    """Jobs and the payments on them, each read once and reduced to one small table.

    One row per customer, status and, for payments (``pago``), method, with the
    number of jobs or payments ``n`` and their value ``v``. Customers must exist.
    """
    def part(paid: bool, method: Column, n: Column, v: Column) -> Column:
        return F.struct(F.lit(paid).alias("pago"), method.cast("string").alias("metodo_pagamento"),
                        n.cast("bigint").alias("n"), v.cast(MONEY_SUM).alias("v"))

    per_method = (t.financeiro.filter(F.col("servico_id").isNotNull()).groupBy("servico_id", "metodo_pagamento")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("valor_recebido").alias("v")))
    payments = per_method.groupBy("servico_id").agg(F.collect_list(
        part(True, F.col("metodo_pagamento"), F.col("n"), F.col("v"))).alias("_pagamentos"))
    jobs = filtered_jobs(t, f)
    own = F.array(part(False, F.lit(None), F.lit(1), F.col("valor_total")))
    rows = (jobs.join(payments, jobs["id"] == payments["servico_id"], "left")
            .select("cliente_id", "status", F.inline(F.when(F.col("_pagamentos").isNull(), own)
                                                     .otherwise(F.concat(own, "_pagamentos")))))
    groups = (rows.groupBy("cliente_id", "status", "pago", "metodo_pagamento")
              .agg(F.sum("n").alias("n"), F.sum("v").alias("v")))
    customers = customer_matches(t.clientes, f.customer_q).select(F.col("id").alias("cliente_id"))
    return materialize(groups.join(customers, "cliente_id", "left_semi"), "job-groups")


def service_summary(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    """One row of job and payment totals for the filtered jobs.

    "Paid" counts jobs whose status is exactly 'Finalizado', not payments, and
    the outstanding amount is contracts minus received over every job,
    cancelled ones included, so it can be negative. Payments are selected by
    their job, whatever the payment date.
    """
    jobs = scoped_jobs(t, f).select("id", "valor_total", "status")
    paid = paid_per_job(t)
    joined = jobs.join(paid, jobs["id"] == paid["servico_id"], "left")
    totals = joined.agg(
        F.count(F.lit(1)).alias("total_servicos"),
        sum0("valor_total").alias("valor_total_contratos"),
        F.count_if(F.col("status") == F.lit(JOB_FINISHED)).alias("servicos_pagos"),
        F.count_if(F.col("status") == F.lit(JOB_PENDING)).alias("servicos_pendentes"),
        sum0("_pago").alias("total_recebido"))
    return totals.withColumn(
        "total_pendente",
        (F.col("valor_total_contratos") - F.col("total_recebido")).cast("decimal(21,2)"))


def services_by_status(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    """Job count and contract value per exact status (NULL is one group)."""
    return (scoped_jobs(t, f).groupBy("status")
            .agg(F.count(F.lit(1)).alias("quantidade"), sum0("valor_total").alias("valor"))
            .orderBy(F.col("status").asc_nulls_first()))


def scoped_payments(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    jobs = scoped_jobs(t, f).select(F.col("id").alias("_sid"))
    return t.financeiro.join(jobs, F.col("servico_id") == F.col("_sid"), "left_semi")


def payments_by_method(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    """Payment count and amount per exact method, for payments on the filtered jobs."""
    return (scoped_payments(t, f).groupBy("metodo_pagamento")
            .agg(F.count(F.lit(1)).alias("quantidade"), sum0("valor_recebido").alias("total"))
            .orderBy(F.col("metodo_pagamento").asc_nulls_first()))


def services_report(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    """Filtered job listing with the customer name, by customer name then id."""
    return scoped_jobs(t, f).orderBy(by_name("cliente_nome").asc_nulls_last(), F.col("id"))


def services_report_totals(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    return scoped_jobs(t, f).agg(F.count(F.lit(1)).alias("total"),
                                 sum0("valor_total").alias("total_valor"))


def payments_report(t: Tables, start: str | None = None, end: str | None = None,
                    status: str | None = None, customer_q: str | None = None,
                    method: str | None = None) -> DataFrame:
    """Payments with their job and customer, filtered on the payment date.

    ``status`` is the job's status; ``method`` compares exactly. A payment
    needs its job and the job its customer. Newest id first.
    """
    pays = t.financeiro
    if start or end:
        pays = pays.filter(in_period("data_pagamento", start, end))
    if method:
        pays = pays.filter(F.col("metodo_pagamento") == F.lit(method))
    jobs = t.servicos.select(F.col("id").alias("_sid"), F.col("titulo").alias("servico_titulo"),
                             F.col("status").alias("servico_status"), "descricao",
                             F.col("cliente_id").alias("_job_cliente"))
    if status:
        jobs = jobs.filter(F.col("servico_status") == F.lit(status))
    customers = customer_matches(t.clientes, customer_q).select(
        F.col("id").alias("cliente_id"), F.col("nome").alias("cliente_nome"))
    out = (pays.join(jobs, pays["servico_id"] == jobs["_sid"], "inner")
           .join(customers, F.col("_job_cliente") == customers["cliente_id"], "inner"))
    return (out.select("id", "servico_id", "valor_recebido", "metodo_pagamento", "data_pagamento",
                       "servico_titulo", "servico_status", "descricao", "cliente_nome", "cliente_id")
            .orderBy(F.col("id").desc()))


def payments_report_totals(t: Tables, **filters) -> DataFrame:
    return payments_report(t, **filters).agg(F.count(F.lit(1)).alias("total"),
                                             sum0("valor_recebido").alias("total_valor"))


def service_status_shares(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    """Finished and pending jobs as whole percentages (halves up) of all filtered jobs."""
    s = service_summary(t, f)
    return s.select(whole_percent(F.col("servicos_pagos"), F.col("total_servicos")).alias("pct_pagos"),
                    whole_percent(F.col("servicos_pendentes"), F.col("total_servicos"))
                    .alias("pct_pendentes"))


def top_customers(t: Tables, f: JobFilters = JobFilters(), k: int = 10) -> DataFrame:
    """The ``k`` customer names with the highest contracted value.

    Grouping is by the exact name, so namesakes merge. Jobs are aggregated per
    customer before meeting the customers. Without a date or status filter
    every customer takes part, those without jobs with zeros; with one, only
    customers that have matching jobs.
    """
    per_customer = (filtered_jobs(t, f).groupBy("cliente_id")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("valor_total").alias("_v")))
    return rank_customers(t, f, per_customer, k)


def rank_customers(t: Tables, f: JobFilters, per_customer: DataFrame, k: int) -> DataFrame:
    """:func:`top_customers` from job counts ``_n`` and values ``_v`` per ``cliente_id``."""
    customers = customer_matches(t.clientes, f.customer_q).select("id", "nome")
    how = "inner" if f.filters_jobs else "left"
    joined = customers.join(per_customer, customers["id"] == per_customer["cliente_id"], how)
    return (joined.groupBy("nome")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_servicos"),
                 sum0("_v").alias("valor_total"))
            .orderBy(F.col("valor_total").desc(), by_name("nome").asc_nulls_last())
            .limit(k))


def customer_balances(t: Tables) -> DataFrame:
    """Per customer: all jobs, finished jobs ("received") and pending or in-production jobs.

    "Received" is the contract value of finished jobs; payments are not read.
    Customers without jobs get zeros.
    """
    finished = F.col("status") == F.lit(JOB_FINISHED)
    pending = F.col("status").isin(JOB_PENDING, JOB_IN_PRODUCTION)
    per_customer = (t.servicos.filter(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("qtd_total"), F.sum("valor_total").alias("valor_total"),
        F.count_if(finished).alias("qtd_recebido"),
        F.sum(F.when(finished, F.col("valor_total"))).alias("valor_recebido"),
        F.count_if(pending).alias("qtd_pendente"),
        F.sum(F.when(pending, F.col("valor_total"))).alias("valor_pendente")))
    customers = t.clientes.select(F.col("id").alias("_cid"))
    joined = customers.join(per_customer, customers["_cid"] == per_customer["cliente_id"], "left")
    out = [F.col("_cid").alias("cliente_id")]
    for name in ("qtd_total", "valor_total", "qtd_recebido", "valor_recebido", "qtd_pendente",
                 "valor_pendente"):
        dtype = "bigint" if name.startswith("qtd") else MONEY_SUM
        out.append(F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name))
    return joined.select(*out)


def home_stats(t: Tables) -> DataFrame:
    """Home page counters: customers, jobs with a customer and amount received on them."""
    customers = t.clientes.agg(F.count(F.lit(1)).alias("total_clientes"))
    summary = service_summary(t).select("total_servicos", "total_recebido")
    return combine_rows(customers, summary)


def service_display_table(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    """The job listing as text ready to publish.

    Money in Brazilian format, creation day as 'dd/MM/yyyy', deadline as
    'yyyy-MM-dd' ('-' when missing), a status slug, and the cancellation
    reason: the description of a job whose lower-cased status is 'cancelado'.
    """
    jobs = scoped_jobs(t, f)
    cancelled = (F.lower(F.col("status")) == F.lit("cancelado")) & F.col("descricao").isNotNull() \
        & (F.col("descricao") != F.lit(""))
    return jobs.select(
        "id", "titulo", "cliente_nome",
        date_or_dash(F.col("criado_em"), "dd/MM/yyyy").alias("criado_em_fmt"),
        date_or_dash(F.col("prazo_entrega"), "yyyy-MM-dd").alias("prazo_fmt"),
        brl(F.col("valor_total")).alias("valor_fmt"),
        status_slug(F.col("status")).alias("status_slug"),
        F.when(cancelled, F.col("descricao")).alias("motivo_cancelamento"))


DOUBLE_POSTING = "lançado em duplicidade"
NO_JOB = "serviço inexistente"


def checked_payments(t: Tables) -> DataFrame:
    """Payments plus ``duplicado`` and ``motivo``, why a payment is set aside (NULL: it counts).

    Payments equal in job, amount, method and time are one payment posted
    repeatedly: the smallest id counts. A NULL in any of these equals nothing.
    The repeated postings and the unknown jobs are found first and stored, so the
    payments themselves move only where these lists are long.
    """
    key = ["servico_id", "valor_recebido", "metodo_pagamento", "data_pagamento"]
    repeated = materialize(
        t.financeiro.dropna(subset=key).groupBy(*key).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1").drop("_n"), "repeated-payments")
    known = flag_keys(t.financeiro, {"_no_job": ("servico_id", orphan_keys(t.financeiro, "servico_id", t.servicos))})
    double = F.coalesce(F.col("id") != F.col("_first"), F.lit(False))
    return (known.join(repeated, key, "left")
            .withColumn("duplicado", double)
            .withColumn("motivo", F.when(F.col("_no_job") | F.col("servico_id").isNull(), NO_JOB)
                        .when(F.col("duplicado"), DOUBLE_POSTING))
            .select(*t.financeiro.columns, "duplicado", "motivo"))


def reconcile_job_payments(t: Tables, payments: DataFrame) -> DataFrame:
    """Every job's account: what counts as received, double postings, and the balance still due.

    ``payments`` come from :func:`checked_payments`; they are summed per job before
    they meet the jobs.
    """
    counts = ~F.col("duplicado")
    sums = (payments.filter(F.col("servico_id").isNotNull()).groupBy("servico_id")
            .agg(F.count_if(counts).alias("pagamentos"),
                 F.sum(F.when(counts, F.col("valor_recebido"))).alias("recebido"),
                 F.count_if("duplicado").alias("duplicados"),
                 F.sum(F.when(F.col("duplicado"), F.col("valor_recebido"))).alias("valor_duplicado")))
    jobs = t.servicos.select(F.col("id").alias("servico_id"), "cliente_id", "valor_total")
    zero = F.lit(0)
    return (jobs.join(sums, "servico_id", "left")
            .select("servico_id", "cliente_id", "valor_total",
                    *[F.coalesce(c, zero).cast(kind).alias(c)
                      for c, kind in (("pagamentos", "bigint"), ("recebido", MONEY_SUM),
                                      ("duplicados", "bigint"), ("valor_duplicado", MONEY_SUM))])
            .withColumn("saldo", (F.coalesce("valor_total", zero) - F.col("recebido")).cast("decimal(21,2)")))
