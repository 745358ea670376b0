"""Employee goals (``metas``): listings, rankings and progress against sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.ordinal import number_rows
from carteira.functions.predicates import (
    GOAL_ACTIVE,
    contains_ci,
    is_completed_sale,
    percent_1dp,
    sum0,
)
from carteira.functions.shapes import combine_rows
from carteira.operators.sales import month_sales_kpis
from carteira.sources.schema import MONEY_SUM
from carteira.sources.tables import Tables


def goals_with_names(t: Tables) -> DataFrame:
    """Every goal with ``funcionario_nome`` and the stored percentage achieved.

    ``percentual`` is stored ``valor_alcancado`` over ``valor_meta`` times 100,
    half away from zero to one decimal; 0 unless the target is positive.
    """
    staff = t.funcionarios.select(F.col("id").alias("_fid"), F.col("nome").alias("funcionario_nome"))
    goals = t.metas.join(staff, F.col("funcionario_id") == F.col("_fid"), "left").drop("_fid")
    return goals.withColumn("percentual", percent_1dp(F.col("valor_alcancado"), F.col("valor_meta")))


def list_goals(t: Tables, employee_id: int | None = None, kind: str | None = None,
               status: str | None = None, period: str | None = None) -> DataFrame:
    """Goals filtered by employee, kind (substring, any case), exact status and period."""
    goals = goals_with_names(t)
    if employee_id:
        goals = goals.filter(F.col("funcionario_id") == F.lit(employee_id))
    if kind:
        goals = goals.filter(contains_ci("tipo", kind))
    if status:
        goals = goals.filter(F.col("status") == F.lit(status))
    if period:
        goals = goals.filter(F.col("periodo") == F.lit(period))
    return goals.orderBy(F.col("id").desc())


def active_goal_ranking(t: Tables) -> DataFrame:
    """Goals with status exactly 'Ativa', whatever their dates, ranked by percentage."""
    goals = goals_with_names(t).filter(F.col("status") == F.lit(GOAL_ACTIVE))
    order = [F.col("percentual").desc_nulls_last(), F.col("id").asc()]
    return number_rows(goals, order).orderBy("posicao")


SALES_GOAL = "Vendas"


def goal_progress(t: Tables) -> DataFrame:
    """Every goal with its stored percentage and, for sales goals, the completed sales inside it.

    A sale counts when ``data_inicio 00:00 <= data_venda <= data_fim 00:00``:
    the timestamp is compared with the end date at midnight, so on the last
    day only a sale at exactly midnight counts. Sales are first reduced to one
    row per (employee, day, at-midnight) so the range join meets a few rows
    per employee per day, however busy the employee.
    """
    sales = t.vendas.filter(is_completed_sale() & F.col("funcionario_id").isNotNull()
                            & F.col("data_venda").isNotNull())
    day = F.to_date("data_venda")
    daily = (sales.groupBy(
        "funcionario_id", day.alias("_dia"),
        (F.col("data_venda") == day.cast("timestamp_ntz")).alias("_meia_noite"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("valor_total").alias("_v")))
    goals = t.metas.filter((F.col("tipo") == F.lit(SALES_GOAL)) & F.col("data_inicio").isNotNull()
                           & F.col("data_fim").isNotNull() & F.col("funcionario_id").isNotNull())
    g = goals.select(F.col("id").alias("_gid"), F.col("funcionario_id").alias("_gf"),
                     "data_inicio", "data_fim")
    inside = ((daily["funcionario_id"] == g["_gf"]) & (daily["_dia"] >= g["data_inicio"])
              & ((daily["_dia"] < g["data_fim"])
                 | ((daily["_dia"] == g["data_fim"]) & daily["_meia_noite"])))
    progress = (g.join(daily, inside, "inner").groupBy("_gid")
                .agg(F.sum("_n").alias("_n"), F.sum("_v").alias("_v")))
    base = goals_with_names(t).select("id", "funcionario_id", "tipo", "funcionario_nome",
                                      "percentual")
    joined = base.join(progress, base["id"] == progress["_gid"], "left")
    is_sales = F.col("tipo") == F.lit(SALES_GOAL)
    return joined.select(
        "id", "funcionario_id", "tipo", "funcionario_nome", "percentual",
        F.when(is_sales, F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("total_vendas"),
        F.when(is_sales, F.coalesce(F.col("_v"), F.lit(0))).cast(MONEY_SUM).alias("valor_total"))


REVENUE_GOAL = "Receita"


def revenue_goal_attainment(t: Tables, as_of: date) -> DataFrame:
    """The month's live revenue against active revenue goals whose range contains ``as_of``.

    ``percentual_meta_receita`` rounds the decimal ratio half up to one
    decimal; it is 0 unless the summed target is positive.
    """
    return attainment(t, as_of, month_sales_kpis(t, as_of).select("receita_mes"))


def attainment(t: Tables, as_of: date, revenue: DataFrame) -> DataFrame:
    """:func:`revenue_goal_attainment` for a one-row table with ``receita_mes``; its other columns stay."""
    day = F.lit(as_of).cast("date")
    target = (t.metas.filter((F.col("status") == F.lit(GOAL_ACTIVE))
                             & (F.col("tipo") == F.lit(REVENUE_GOAL))
                             & (F.col("data_inicio") <= day) & (F.col("data_fim") >= day))
              .agg(sum0("valor_meta").alias("meta_receita")))
    both = combine_rows(revenue, target)
    return both.withColumn("percentual_meta_receita",
                           percent_1dp(F.col("receita_mes"), F.col("meta_receita")))
