"""Customer listings, customer detail with nested jobs and payments, and the 360 profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.predicates import by_name, contains_ci, is_live_sale
from carteira.functions.shapes import (
    desc_date_key,
    desc_ts_key,
    nulls_first_key,
    or_empty,
    sorted_list,
)
from carteira.functions.skew import salted_lookup
from carteira.sources.schema import MONEY_SUM, spec
from carteira.sources.tables import Tables

JOB_LIST_TYPE = ("array<struct<id:bigint,cliente_id:bigint,titulo:string,descricao:string,"
                 "valor_total:decimal(10,2),prazo_entrega:date,status:string,"
                 "criado_em:timestamp_ntz>>")
PAYMENT_LIST_TYPE = ("array<struct<id:bigint,servico_id:bigint,valor_recebido:decimal(10,2),"
                     "metodo_pagamento:string,data_pagamento:timestamp_ntz>>")


def _order_by_name(df: DataFrame, col: str = "nome") -> DataFrame:
    return df.orderBy(by_name(col).asc_nulls_last(), F.col("id").asc())


def list_customers(t: Tables) -> DataFrame:
    """All customers as stored, by name under Unicode collation, then id."""
    return _order_by_name(t.clientes)


def customer_directory(t: Tables) -> DataFrame:
    """Id and name of every customer, for pick lists."""
    return _order_by_name(t.clientes.select("id", "nome"))


def search_customers(t: Tables, q: str) -> DataFrame:
    """Customers whose name or document contains ``q``, ignoring case but not accents.

    Code points are compared as stored, so a decomposed accent does not match
    a composed one. '%' and '_' in ``q`` are wildcards.
    """
    found = t.clientes.filter(contains_ci("nome", q) | contains_ci("documento", q))
    return _order_by_name(found)


def _chosen(customers: DataFrame, ids: DataFrame | None) -> DataFrame:
    """All customers, or those whose id is in the one-column DataFrame ``ids``."""
    if ids is None:
        return customers
    return customers.join(ids.select(F.col(ids.columns[0]).alias("_pick")).distinct(),
                          F.col("id") == F.col("_pick"), "left_semi")


def customer_services(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Jobs of the chosen customers with ``nome_cliente``, by delivery deadline (NULL last)."""
    customers = _chosen(t.clientes, ids).select(F.col("id").alias("_cid"),
                                                 F.col("nome").alias("nome_cliente"))
    jobs = salted_lookup(t.servicos, "cliente_id", customers, "_cid", "inner").drop("_cid")
    return jobs.orderBy(F.col("prazo_entrega").asc_nulls_last(), F.col("id").asc())


def customer_payments(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Payments on jobs of the chosen customers, newest first, with the job's customer."""
    customers = _chosen(t.clientes, ids).select(F.col("id").alias("_cid"))
    jobs = (t.servicos.join(customers, F.col("cliente_id") == F.col("_cid"), "left_semi")
            .select(F.col("id").alias("_sid"), "cliente_id"))
    pays = t.financeiro.join(jobs, F.col("servico_id") == F.col("_sid"), "inner").drop("_sid")
    return pays.orderBy(F.col("data_pagamento").desc_nulls_first(), F.col("id").desc())


def customer_detail(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Each chosen customer with ``servicos[]`` and ``pagamentos[]``.

    Jobs and payments are collected separately per customer and then joined to
    the customers, so no payment repeats a job and no job repeats a payment.
    Jobs are ordered by delivery deadline descending (NULL first), payments by
    payment time descending (NULL first), ties by id. Empty lists, never NULL.
    """
    customers = _chosen(t.clientes, ids)
    job_cols = spec("servicos").names
    pay_cols = spec("financeiro").names
    jobs = t.servicos.filter(F.col("cliente_id").isNotNull())
    job_lists = jobs.groupBy(F.col("cliente_id").alias("_cid")).agg(
        sorted_list(F.struct(*job_cols), nulls_first_key(F.col("prazo_entrega")),
                    desc_date_key(F.col("prazo_entrega")), F.col("id")).alias("servicos"))
    owners = jobs.select(F.col("id").alias("_sid"), F.col("cliente_id").alias("_owner"))
    pays = t.financeiro.join(owners, F.col("servico_id") == F.col("_sid"), "inner")
    pay_lists = pays.groupBy(F.col("_owner").alias("_pid")).agg(
        sorted_list(F.struct(*pay_cols), nulls_first_key(F.col("data_pagamento")),
                    desc_ts_key(F.col("data_pagamento")), F.col("id")).alias("pagamentos"))
    out = (customers.join(job_lists, customers["id"] == job_lists["_cid"], "left")
           .join(pay_lists, customers["id"] == pay_lists["_pid"], "left"))
    return out.select("id", "nome", "documento", "whatsapp", "email",
                      or_empty(F.col("servicos"), JOB_LIST_TYPE).alias("servicos"),
                      or_empty(F.col("pagamentos"), PAYMENT_LIST_TYPE).alias("pagamentos"))


def distinct_contacts(t: Tables) -> DataFrame:
    """Interactions once each: a row delivered more than once is an exact copy with the same id."""
    return t.contatos.dropDuplicates(["id"])


def _contact_names(contacts: DataFrame, t: Tables, customer_join: str) -> DataFrame:
    customers = t.clientes.select(F.col("id").alias("_cid"), F.col("nome").alias("cliente_nome"))
    staff = t.funcionarios.select(F.col("id").alias("_fid"), F.col("nome").alias("funcionario_nome"))
    return (salted_lookup(contacts, "cliente_id", customers, "_cid", customer_join)
            .join(staff, F.col("funcionario_id") == F.col("_fid"), "left")
            .drop("_cid", "_fid"))


def customer_contacts(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Full interaction history of the chosen customers with both names, newest first."""
    contacts = distinct_contacts(t)
    if ids is not None:
        contacts = contacts.join(_chosen(t.clientes, ids).select(F.col("id").alias("_pick")),
                                 F.col("cliente_id") == F.col("_pick"), "left_semi")
    return (_contact_names(contacts, t, "inner")
            .orderBy(F.col("data_contato").desc_nulls_first(), F.col("id").desc()))


def recent_contacts(t: Tables, k: int = 200) -> DataFrame:
    """The ``k`` newest interactions across all customers, with both names.

    Only the (id, time) pairs are de-duplicated and ranked; the full rows of
    the ``k`` winning ids are then fetched with a semi join whose broadcast
    side holds at most ``k`` ids, so the long text columns never take part in
    a shuffle of the whole table. Only those ``k`` rows meet the customer and
    employee tables.
    """
    order = [F.col("data_contato").desc_nulls_first(), F.col("id").desc()]
    winners = (t.contatos.select("id", "data_contato").dropDuplicates(["id"])
               .orderBy(*order).limit(k).select(F.col("id").alias("_top")))
    top = (t.contatos.join(F.broadcast(winners), F.col("id") == F.col("_top"), "left_semi")
           .dropDuplicates(["id"]))
    return _contact_names(top, t, "left").orderBy(*order)


def customer_360(t: Tables) -> DataFrame:
    """One profile row per customer from jobs, payments, sales, leads, tickets and contacts.

    Each child table is aggregated per customer on its own and the small
    per-customer results are joined to the customers, so no amount is
    multiplied by another child's rows.
    """
    jobs = t.servicos.filter(F.col("cliente_id").isNotNull())
    per_job = (jobs.groupBy(F.col("cliente_id").alias("_k"))
               .agg(F.count(F.lit(1)).alias("servicos_qtd"),
                    F.sum("valor_total").alias("servicos_valor")))
    owners = jobs.select(F.col("id").alias("_sid"), F.col("cliente_id").alias("_owner"))
    paid = (t.financeiro.join(owners, F.col("servico_id") == F.col("_sid"), "inner")
            .groupBy(F.col("_owner").alias("_k")).agg(F.sum("valor_recebido").alias("recebido")))
    sales = (t.vendas.filter(is_live_sale() & F.col("cliente_id").isNotNull())
             .groupBy(F.col("cliente_id").alias("_k"))
             .agg(F.count(F.lit(1)).alias("vendas_qtd"), F.sum("valor_total").alias("vendas_valor")))
    open_lead = F.col("estagio").isNotNull() & ~F.col("estagio").isin("Ganho", "Perdido")
    leads = (t.leads.filter(open_lead & F.col("cliente_id").isNotNull())
             .groupBy(F.col("cliente_id").alias("_k")).agg(F.count(F.lit(1)).alias("leads_abertos")))
    tickets = (t.tickets.filter(F.col("status").isin("Aberto", "Em Andamento")
                                & F.col("cliente_id").isNotNull())
               .groupBy(F.col("cliente_id").alias("_k"))
               .agg(F.count(F.lit(1)).alias("tickets_abertos")))
    last_contact = (t.contatos.filter(F.col("cliente_id").isNotNull())
                    .groupBy(F.col("cliente_id").alias("_k"))
                    .agg(F.max("data_contato").alias("ultimo_contato")))
    out = t.clientes.select(F.col("id").alias("cliente_id"), "nome")
    for part in (per_job, paid, sales, leads, tickets, last_contact):
        out = out.join(part, out["cliente_id"] == part["_k"], "left").drop("_k")

    def zero(c: str, dtype) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)

    return out.select(
        "cliente_id", "nome", zero("servicos_qtd", "bigint"), zero("servicos_valor", MONEY_SUM),
        zero("recebido", MONEY_SUM), zero("vendas_qtd", "bigint"), zero("vendas_valor", MONEY_SUM),
        zero("leads_abertos", "bigint"), zero("tickets_abertos", "bigint"), "ultimo_contato")
