"""Expected revenue of open leads; all leads are made up."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from carteira.operators import forecast
from tests.rows import bundle

NOW = datetime(2026, 7, 1)


def lead(i, stage, age, value=None, took=None):
    created = None if age is None else NOW - timedelta(days=age)
    return {"id": i, "titulo": "x", "estagio": stage, "valor": value and Decimal(value), "probabilidade": 50,
            "data_criacao": created, "data_atualizacao": took is not None and created + timedelta(days=took) or None}


def test_curve_solved_by_hand(spark):
    # Ages: decided at 10 and 50, open at 5, 20 and 60. At 10, one of four that reach it is decided; at 50, one of two.
    leads = [lead(1, "Ganho", 100, took=10), lead(2, "Perdido", 70, took=50), lead(3, "Proposta", 5, 800),
             lead(4, None, 20, 400), lead(5, "Proposta", 60, 100), lead(6, "Proposta", None, 60),
             lead(7, "Ganho", -3, took=1), lead(8, "Ganho", None)]
    got = {r.mes: r.receita_esperada for r in forecast.lead_revenue_forecast(bundle(spark, leads=leads), NOW).collect()}
    # Lead 3 is decided on 6 July or on 15 August, lead 4 on 31 July.
    assert got == pytest.approx({"2026-07": 400 / 4 + 200 / 2, "2026-08": 400 * 3 / 4 / 2,
                                 None: 400 * 3 / 8 + 200 / 2 + 50 + 30})


def test_without_decided_or_dated_leads_all_revenue_remains(spark):
    for rows, rest in [([], 0), ([lead(1, "Proposta", None, 60)], 30), ([lead(1, "Proposta", 9, 60)], 30)]:
        got = forecast.lead_revenue_forecast(bundle(spark, leads=rows), NOW).collect()
        assert [tuple(r) for r in got] == [(None, rest)]
