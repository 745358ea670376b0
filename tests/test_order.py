"""Listings come back in their documented order (the row comparisons ignore order)."""

from datetime import datetime

import pytest

from carteira.plans import jobs

LOW = datetime.min


def desc_nulls_first(v):
    """Sort key: NULL first, then newest first."""
    return (0, 0) if v is None else (1, -(v - LOW).total_seconds() if isinstance(v, datetime) else -v)


CASES = {
    "list_sales": lambda r: (desc_nulls_first(r.data_venda), -r.id),
    "list_leads": lambda r: (desc_nulls_first(r.data_criacao), -r.id),
    "list_tickets": lambda r: (desc_nulls_first(r.data_criacao), -r.id),
    "customer_contacts": lambda r: (desc_nulls_first(r.data_contato), -r.id),
    "recent_contacts": lambda r: (desc_nulls_first(r.data_contato), -r.id),
    "customer_payments": lambda r: (desc_nulls_first(r.data_pagamento), -r.id),
    "customer_services": lambda r: (r.prazo_entrega is None, r.prazo_entrega or datetime.min.date(), r.id),
    "payments_report": lambda r: -r.id,
    "list_goals": lambda r: -r.id,
    "low_stock_products": lambda r: (r.estoque_atual, r.id),
    "trailing_monthly_sales": lambda r: r.mes,
    "sales_by_month": lambda r: r.mes,
    "inventory_summary": lambda r: (r.categoria is not None, r.categoria or ""),
    "sales_by_employee": lambda r: (-r.valor_total, r.id),
    "employee_performance": lambda r: (-r.valor_total, r.id),
    "employee_ranking": lambda r: r.posicao,
    "active_goal_ranking": lambda r: r.posicao,
    "top_customers": lambda r: -r.valor_total,
    "month_sales_by_employee_name": lambda r: -r.valor,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_listing_order(spark, data_root, name):
    rows = getattr(jobs, name)(spark, f"{data_root}/odd").collect()
    keys = [CASES[name](r) for r in rows]
    assert keys == sorted(keys)


def test_leads_by_stage_positions_follow_the_board_order(spark, data_root):
    rows = jobs.leads_by_stage(spark, f"{data_root}/odd").collect()
    by_stage = {}
    for r in rows:
        by_stage.setdefault(r.estagio, []).append(r.posicao)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_stage.values())
