"""The two dashboards, each one nested row built from small aggregates.

Each part is reduced to a handful of rows before it is nested, so the
arrays hold groups (statuses, methods, months, employee names, the top ten
customers), never raw fact rows. The parts are lined up with
:func:`~carteira.functions.shapes.combine_rows`, a union plus one global
aggregate, not with joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.predicates import JOB_FINISHED, JOB_PENDING, active, by_name, is_live_sale, ratio, sum0
from carteira.functions.shapes import combine_rows, nulls_first_key, sorted_list
from carteira.operators import goals, inventory, sales, services
from carteira.operators.services import JobFilters
from carteira.sources.schema import MONEY_SUM
from carteira.sources.tables import Tables


def service_dashboard(t: Tables, f: JobFilters = JobFilters()) -> DataFrame:
    """Job and payment totals, status breakdown, top ten customers and payment methods."""
    groups = services.job_groups(t, f)
    jobs, payments = groups.filter(~F.col("pago")), groups.filter("pago")

    def jobs_with(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("n"))), F.lit(0))

    summary = combine_rows(
        jobs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_servicos"), sum0("v").alias("valor_total_contratos"),
                 jobs_with(JOB_FINISHED).alias("servicos_pagos"), jobs_with(JOB_PENDING).alias("servicos_pendentes")),
        payments.agg(sum0("v").alias("total_recebido"))).withColumn(
        "total_pendente", (F.col("valor_total_contratos") - F.col("total_recebido")).cast("decimal(21,2)"))
    by_status = jobs.groupBy("status").agg(F.sum("n").alias("quantidade"), sum0("v").alias("valor")).agg(
        sorted_list(F.struct("status", "quantidade", "valor"),
                    nulls_first_key(F.col("status")), F.col("status")).alias("por_status"))
    per_customer = jobs.groupBy("cliente_id").agg(F.sum("n").alias("_n"), F.sum("v").alias("_v"))
    top = services.rank_customers(t, f, per_customer, 10).agg(
        sorted_list(F.struct("nome", "total_servicos", "valor_total"),
                    -F.col("valor_total"), by_name("nome")).alias("top_clientes"))
    by_method = payments.groupBy("metodo_pagamento").agg(F.sum("n").alias("quantidade"), sum0("v").alias("total")).agg(
        sorted_list(F.struct("metodo_pagamento", "quantidade", "total"),
                    nulls_first_key(F.col("metodo_pagamento")), F.col("metodo_pagamento"))
        .alias("por_metodo"))
    return combine_rows(summary, by_status, top, by_method)


def sales_dashboard(t: Tables, as_of: date) -> DataFrame:
    """Month KPIs, revenue goal, stock alerts, top seller, trailing months, sellers, statuses.

    The sales are read once and reduced to one row per month, employee and status;
    every part about sales comes from that small table.
    """
    sold = sales.monthly_groups(t, as_of)
    month = sold.filter(F.col("mes") == f"{as_of:%Y-%m}")
    live = month.filter(is_live_sale("status"))
    kpis = (live.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_vendas_mes"),
                     sum0("_v").alias("receita_mes"))
            .withColumn("ticket_medio", ratio(F.col("receita_mes"), F.col("total_vendas_mes"))))
    kpis = goals.attainment(t, as_of, kpis)
    counts = inventory.operational_counts(t)
    per_seller = (live.groupBy("funcionario_id")
                  .agg(F.sum("_n").alias("_total"), F.sum("_v").alias("_valor")))
    staff = t.funcionarios.filter(active()).select("id", "nome")
    sellers = (staff.join(per_seller, staff["id"] == per_seller["funcionario_id"], "left")
               .select("id", "nome",
                       F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total"),
                       F.coalesce(F.col("_valor"), F.lit(0)).cast(MONEY_SUM).alias("valor")))
    best = (sellers.orderBy(F.col("valor").desc(), F.col("id").asc()).limit(1)
            .select(F.struct("id", "nome", F.col("valor").alias("valor_total"))
                    .alias("funcionario_do_mes")))
    by_name_rows = sellers.groupBy("nome").agg(F.sum("total").cast("bigint").alias("total"),
                                               sum0("valor").alias("valor"))
    per_name = by_name_rows.agg(
        sorted_list(F.struct("nome", "total", "valor"), -F.col("valor"), F.col("nome"))
        .alias("vendas_por_funcionario"))
    months = (sold.filter(is_live_sale("status")).groupBy("mes")
              .agg(F.sum("_n").alias("total"), sum0("_v").alias("receita")))
    trailing = months.agg(
        sorted_list(F.struct("mes", "total", "receita"), F.col("mes")).alias("vendas_por_mes"))
    statuses = (month.groupBy("status").agg(F.sum("_n").cast("bigint").alias("count"))
                .agg(sorted_list(F.struct("status", "count"), nulls_first_key(F.col("status")),
                                 F.col("status")).alias("status_vendas")))
    return combine_rows(kpis, counts, best, trailing, per_name, statuses).select(
        "total_vendas_mes", "receita_mes", "ticket_medio", "meta_receita",
        "percentual_meta_receita", "produtos_estoque_baixo", "funcionarios_ativos",
        "funcionario_do_mes", "vendas_por_mes", "vendas_por_funcionario", "status_vendas")
