"""Plan properties: pushed-down predicates, pruned columns, no Python in the plan."""

import contextlib
import io

import pytest

from carteira.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name,pushed", [
    ("sales_by_month", "GreaterThanOrEqual(data_venda,2025-01-01T00:00)"),
    ("month_sales_kpis", "LessThan(data_venda,2026-04-01T00:00)"),
    ("trailing_monthly_sales", "GreaterThanOrEqual(data_venda,2025-03-15T00:00)"),
    ("list_sales", "EqualTo(funcionario_id,3)"),
    ("service_summary", "LessThanOrEqual(criado_em,2025-12-31T23:59:59)"),
    ("payments_report", "EqualTo(metodo_pagamento,Pix)"),
])
def test_filters_reach_the_parquet_scan(spark, data_root, name, pushed):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert pushed in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.sales_by_month(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<data_venda:timestamp_ntz,valor_total:decimal(10,2),desconto:decimal(10,2),status:string>" in text


READ_JOBS = ["sales_by_month", "sales_dashboard", "service_dashboard", "customer_detail",
             "customer_360", "goal_progress", "employee_detail", "sale_detail", "top_customers",
             "inventory_summary", "approx_sale_value_quantiles", "list_leads"]


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_python_evaluation_in_plans(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


@pytest.mark.parametrize("name", ["month_sales_kpis", "list_sales", "services_report", "goal_progress",
                                  "customer_detail", "trailing_monthly_sales"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    d = f"{data_root}/sf0.01"
    utc = sorted(map(repr, getattr(jobs, name)(spark, d).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        local = sorted(map(repr, getattr(jobs, name)(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc


@pytest.mark.parametrize("name, fact", [("sales_dashboard", "vendas"), ("service_dashboard", "servicos")])
def test_dashboards_build_all_parts_from_one_stored_summary(spark, data_root, name, fact):
    files = getattr(jobs, name)(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not [f for f in files if f"/{fact}.parquet" in f]
