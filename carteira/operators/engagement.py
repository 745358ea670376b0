"""Leads, support tickets, appointments, campaigns and departments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.ordinal import number_rows, running_totals
from carteira.functions.predicates import active, by_name, ntz
from carteira.functions.skew import salted_lookup
from carteira.sources.tables import Tables


def _with_names(df: DataFrame, t: Tables, customer_col: str, staff_col: str,
                staff_name: str) -> DataFrame:
    customers = t.clientes.select(F.col("id").alias("_cid"), F.col("nome").alias("cliente_nome"))
    staff = t.funcionarios.select(F.col("id").alias("_fid"), F.col("nome").alias(staff_name))
    return (salted_lookup(df, customer_col, customers, "_cid", "left")
            .join(staff, F.col(staff_col) == F.col("_fid"), "left")
            .drop("_cid", "_fid"))


def leads_with_names(t: Tables) -> DataFrame:
    return _with_names(t.leads, t, "cliente_id", "responsavel_id", "responsavel_nome")


def list_leads(t: Tables) -> DataFrame:
    """All leads with customer and responsible employee names, newest first."""
    return leads_with_names(t).orderBy(F.col("data_criacao").desc_nulls_first(),
                                       F.col("id").desc())


def leads_by_stage(t: Tables) -> DataFrame:
    """Leads bucketed by exact stage for a board, as flat rows with a position.

    ``posicao`` counts within the stage, newest first. A stage can hold a large
    share of all leads, so positions are computed with a range-partitioned
    numbering instead of one window task per stage; the board stays flat rows
    rather than one array per stage.
    """
    leads = leads_with_names(t).select("estagio", "id", "titulo", "valor", "probabilidade",
                                       "cliente_nome", "responsavel_nome", "data_criacao")
    numbered = number_rows(leads, [F.col("data_criacao").desc_nulls_first(), F.col("id").desc()],
                           ["estagio"])
    return (numbered.select("estagio", "posicao", "id", "titulo", "valor", "probabilidade",
                            "cliente_nome", "responsavel_nome")
            .orderBy(F.col("estagio").asc_nulls_first(), "posicao"))


def list_tickets(t: Tables, status: str | None = None) -> DataFrame:
    """Tickets of an exact status (or all) with customer and assignee names, newest first."""
    tickets = t.tickets
    if status:
        tickets = tickets.filter(F.col("status") == F.lit(status))
    return (_with_names(tickets, t, "cliente_id", "funcionario_id", "funcionario_nome")
            .orderBy(F.col("data_criacao").desc_nulls_first(), F.col("id").desc()))


def ticket_sla_report(t: Tables, as_of: datetime) -> DataFrame:
    """Tickets solved within or beyond their promised hours, per month of opening and priority.

    ``indefinidos`` lack a creation time or promised hours, or are closed without
    a resolution time; open tickets count as ``violados`` once their deadline is
    before ``as_of``, else as ``em_curso``.
    """
    deadline = F.col("data_criacao") + F.make_dt_interval(hours=F.col("sla_horas"))
    closed = F.coalesce(F.col("status").isin("Resolvido", "Fechado"), F.lit(False))
    end = F.when(closed, F.col("data_resolucao")).otherwise(ntz(as_of))
    kind = (F.when(deadline.isNull() | end.isNull(), "indefinidos")
            .when(closed & (end <= deadline), "no_prazo")
            .when(~closed & (deadline >= end), "em_curso").otherwise("violados"))
    return (t.tickets.select(F.date_format("data_criacao", "yyyy-MM").alias("mes"), "prioridade", kind.alias("_kind"))
            .groupBy("mes", "prioridade")
            .agg(F.count(F.lit(1)).alias("total"),
                 *[F.count_if(F.col("_kind") == k).alias(k)
                   for k in ("no_prazo", "violados", "em_curso", "indefinidos")]))


def list_departments(t: Tables, include_inactive: bool = False) -> DataFrame:
    """Active departments, or all of them, by name then id."""
    deps = t.departamentos if include_inactive else t.departamentos.filter(active())
    return deps.orderBy(by_name("nome").asc_nulls_last(), F.col("id").asc())


def list_appointments(t: Tables, status: str | None = None) -> DataFrame:
    """Appointments of an exact status (or all) with customer and employee names, by start."""
    appts = t.compromissos
    if status:
        appts = appts.filter(F.col("status") == F.lit(status))
    return (_with_names(appts, t, "cliente_id", "funcionario_id", "funcionario_nome")
            .orderBy(F.col("data_inicio").asc_nulls_last(), F.col("id").asc()))


def double_booked_appointments(t: Tables) -> DataFrame:
    """Appointments that clash with another one of the same employee, with the number of clashes.

    The others that clash with an appointment are those that start before it ends,
    less those that have ended by its start, less itself. Both counts are running
    totals over the employee's starts and ends in time order, so no pairs are built
    and a busy employee is spread over several tasks.
    """
    busy = t.compromissos.filter(F.col("funcionario_id").isNotNull() & (F.col("data_fim") > F.col("data_inicio"))
                                 & ~F.col("status").eqNullSafe("Cancelado"))
    columns = ["id", "funcionario_id", "data_inicio", "data_fim"]
    # At the same moment ends (0) come before starts (1): meeting at a border is no clash.
    moments = (busy.select(*columns, F.explode(F.array(
        F.struct(F.col("data_inicio").alias("hora"), F.lit(1).alias("inicio")),
        F.struct(F.col("data_fim").alias("hora"), F.lit(0).alias("inicio")))).alias("_m"))
        .select(*columns, "_m.hora", "_m.inicio"))
    counted = running_totals(moments, [F.col("hora"), F.col("inicio"), F.col("id")],
                             {"_started": F.col("inicio"), "_ended": 1 - F.col("inicio")}, ["funcionario_id"])
    clashes = F.sum(F.when(F.col("inicio") == 0, F.col("_started")).otherwise(-F.col("_ended"))) - 1
    return counted.groupBy(*columns).agg(clashes.alias("conflitos")).filter("conflitos > 0")


def list_campaigns(t: Tables) -> DataFrame:
    """All campaigns, newest start first with missing start dates first, ties by id."""
    return t.campanhas.orderBy(F.col("data_inicio").desc_nulls_first(), F.col("id").asc())


def campaign_return(t: Tables) -> DataFrame:
    """What each campaign paid per lead and per conversion, and its conversion rate in percent.

    A ratio is NULL where one of its values is missing or its divisor isn't positive.
    """
    def ratio(value, by: str, digits: int):
        return F.when(F.col(by) > 0, F.round(value / F.col(by), digits))

    return t.campanhas.select(
        "id", "nome", "tipo",
        ratio(F.col("orcamento"), "leads_gerados", 2).cast("decimal(10,2)").alias("custo_por_lead"),
        ratio(F.col("orcamento"), "conversoes", 2).cast("decimal(10,2)").alias("custo_por_conversao"),
        ratio(F.col("conversoes").cast("decimal(10,0)") * 100, "leads_gerados", 1).cast("decimal(14,1)")
        .alias("taxa_conversao"))
