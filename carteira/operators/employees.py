"""Employee listings and the employee detail with goals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.predicates import (
    GOAL_ACTIVE,
    by_name,
    contains_ci,
    filter_active,
    percent_1dp,
)
from carteira.functions.shapes import desc_date_key, nulls_first_key, or_empty, sorted_list
from carteira.operators.sales import employee_sales_stats
from carteira.sources.tables import Tables

GOAL_LIST_TYPE = ("array<struct<id:bigint,tipo:string,valor_meta:decimal(10,2),"
                  "valor_alcancado:decimal(10,2),data_inicio:date,data_fim:date,percentual:double>>")


def list_employees(t: Tables, q: str | None = None, department_id: int | None = None,
                   role: str | None = None, active_flag=True,
                   with_department: bool = False) -> DataFrame:
    """Employees filtered by a name-or-role search, department, role substring and active flag.

    With ``with_department`` the department name is added from
    ``departamentos`` (a small table, joined on its key).
    """
    staff = filter_active(t.funcionarios, active_flag)
    if q:
        staff = staff.filter(contains_ci("nome", q) | contains_ci("cargo", q))
    if department_id:
        staff = staff.filter(F.col("departamento_id") == F.lit(department_id))
    if role:
        staff = staff.filter(contains_ci("cargo", role))
    if with_department:
        deps = t.departamentos.select(F.col("id").alias("_did"),
                                      F.col("nome").alias("departamento_nome"))
        staff = staff.join(deps, F.col("departamento_id") == F.col("_did"), "left").drop("_did")
    return staff.orderBy(by_name("nome").asc_nulls_last(), F.col("id").asc())


def employee_detail(t: Tables) -> DataFrame:
    """Each employee, inactive included, with completed-sales statistics and active goals.

    Sales statistics and goal lists are each reduced to one row per employee
    before they are joined, so neither multiplies the other.
    """
    stats = employee_sales_stats(t)
    goals = t.metas.filter((F.col("status") == F.lit(GOAL_ACTIVE))
                           & F.col("funcionario_id").isNotNull())
    goal = F.struct("id", "tipo", "valor_meta", "valor_alcancado", "data_inicio", "data_fim",
                    percent_1dp(F.col("valor_alcancado"), F.col("valor_meta")).alias("percentual"))
    lists = goals.groupBy(F.col("funcionario_id").alias("_gf")).agg(
        sorted_list(goal, nulls_first_key(F.col("data_fim")), desc_date_key(F.col("data_fim")),
                    F.col("id")).alias("metas"))
    staff = t.funcionarios.select("id", "nome", "cargo", "ativo")
    out = (staff.join(stats, staff["id"] == stats["funcionario_id"], "left")
           .join(lists, staff["id"] == lists["_gf"], "left"))
    return out.select("id", "nome", "cargo", "ativo", "total_vendas", "valor_total_vendas",
                      "ticket_medio", or_empty(F.col("metas"), GOAL_LIST_TYPE).alias("metas"))
