"""Hand-computed report cases, including the edge cases the reports are known for.

Customers, addresses, password hashes and amounts in these tests are made up.
"""

from datetime import date, datetime
from decimal import Decimal as D

from carteira.operators import customers, goals, inventory, sales, services
from carteira.operators.services import JobFilters
from tests.rows import bundle


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_summary_counts_contract_once_with_several_payments(spark):
    t = bundle(spark,
               clientes=[{"id": 1, "nome": "Ana"}],
               servicos=[{"id": 1, "cliente_id": 1, "titulo": "a", "valor_total": D("100"),
                          "status": "Finalizado", "criado_em": datetime(2024, 5, 1)},
                         {"id": 2, "cliente_id": 1, "titulo": "b", "valor_total": D("40"),
                          "status": "Cancelado", "criado_em": datetime(2024, 6, 1)}],
               financeiro=[{"id": 1, "servico_id": 1, "valor_recebido": D("30")},
                           {"id": 2, "servico_id": 1, "valor_recebido": D("50")}])
    r = one(services.service_summary(t, JobFilters(start="2024")))
    assert (r.total_servicos, r.valor_total_contratos, r.total_recebido, r.total_pendente,
            r.servicos_pagos) == (2, D("140.00"), D("80.00"), D("60.00"), 1)
    b = one(services.customer_balances(t))
    assert (b.qtd_total, b.valor_total, b.valor_recebido, b.valor_pendente) == (
        2, D("140.00"), D("100.00"), D("0.00"))
    by_method = services.payments_by_method(t, JobFilters(start="2024")).collect()
    assert sum(r.total for r in by_method) == D("80.00")
    by_status = services.services_by_status(t, JobFilters(start="2024")).collect()
    assert sum(r.quantidade for r in by_status) == 2


def test_empty_tables_give_one_row_of_zeros(spark):
    t = bundle(spark, clientes=[], servicos=[], financeiro=[], vendas=[])
    r = one(services.service_summary(t))
    assert (r.total_servicos, r.valor_total_contratos, r.total_recebido) == (0, 0, 0)
    k = one(sales.month_sales_kpis(t, date(2026, 3, 15)))
    assert (k.total_vendas_mes, k.receita_mes, k.ticket_medio) == (0, 0, 0.0)
    assert one(services.service_status_shares(t)).pct_pagos == 0


def test_null_amount_counts_but_adds_nothing(spark):
    t = bundle(spark, clientes=[{"id": 1, "nome": "Ana"}],
               servicos=[{"id": i, "cliente_id": 1, "titulo": "x", "valor_total": v,
                          "status": "Finalizado"}
                         for i, v in [(1, D("0.10")), (2, D("0.20")), (3, None)]])
    r = one(services.services_report_totals(t, JobFilters(status="Finalizado")))
    assert (r.total, r.total_valor) == (3, D("0.30"))


def test_completed_and_live_pick_different_employees_of_month(spark):
    t = bundle(spark,
               funcionarios=[{"id": 1, "nome": "Um", "ativo": True},
                             {"id": 2, "nome": "Dois", "ativo": True}],
               vendas=[{"id": 1, "funcionario_id": 1, "data_venda": datetime(2026, 3, 2),
                        "valor_total": D("100"), "status": "Concluída"},
                       {"id": 2, "funcionario_id": 2, "data_venda": datetime(2026, 3, 3),
                        "valor_total": D("200"), "status": "Pendente"}])
    assert one(sales.employee_of_month(t, date(2026, 3, 15))).id == 1
    assert one(sales.top_seller_of_month(t, date(2026, 3, 15))).id == 2


def test_employee_without_sales_stays_in_ranking_with_zeros(spark):
    t = bundle(spark, funcionarios=[{"id": 1, "nome": "Um", "ativo": True},
                                    {"id": 2, "nome": "Dois", "ativo": True},
                                    {"id": 3, "nome": "Tres", "ativo": False}],
               vendas=[{"id": 1, "funcionario_id": 1, "data_venda": datetime(2025, 3, 2),
                        "valor_total": D("100"), "status": "Concluída"}])
    rows = sales.employee_ranking(t, "2025-01-01", "2025-12-31").collect()
    assert [(r.id, r.total_vendas, r.valor_total_vendas, r.posicao) for r in rows] == [
        (1, 1, D("100.00"), 1), (2, 0, D("0.00"), 2)]


def test_namesakes_merge_in_top_customers(spark):
    t = bundle(spark, clientes=[{"id": 1, "nome": "Ana"}, {"id": 2, "nome": "Ana"},
                                {"id": 3, "nome": "Bia"}],
               servicos=[{"id": 1, "cliente_id": 1, "titulo": "x", "valor_total": D("10")},
                         {"id": 2, "cliente_id": 2, "titulo": "y", "valor_total": D("20")}])
    rows = services.top_customers(t).collect()
    assert [(r.nome, r.total_servicos, r.valor_total) for r in rows] == [
        ("Ana", 2, D("30.00")), ("Bia", 0, D("0.00"))]


def test_period_end_stops_at_the_last_whole_second(spark):
    t = bundle(spark, clientes=[{"id": 1, "nome": "Ana"}],
               servicos=[{"id": 1, "cliente_id": 1, "titulo": "x"}],
               financeiro=[{"id": 1, "servico_id": 1, "valor_recebido": D("1"),
                            "metodo_pagamento": "Pix",
                            "data_pagamento": datetime(2024, 3, 31, 23, 59, 59)},
                           {"id": 2, "servico_id": 1, "valor_recebido": D("1"),
                            "metodo_pagamento": "Pix",
                            "data_pagamento": datetime(2024, 3, 31, 23, 59, 59, 500000)}])
    rows = services.payments_report(t, "2024-03-01", "2024-03-31").collect()
    assert [r.id for r in rows] == [1]


def test_year_shorthand_covers_whole_years(spark):
    t = bundle(spark, clientes=[{"id": 1, "nome": "Ana"}],
               servicos=[{"id": i, "cliente_id": 1, "titulo": "x", "criado_em": ts}
                         for i, ts in [(1, datetime(2023, 12, 31, 23, 59, 59)),
                                       (2, datetime(2024, 1, 1)),
                                       (3, datetime(2025, 12, 31, 23, 59, 59)),
                                       (4, datetime(2026, 1, 1)), (5, None)]])
    ids = [r.id for r in services.services_report(t, JobFilters("2024", "2025")).collect()]
    assert sorted(ids) == [2, 3]
    ids = [r.id for r in services.services_report(t, JobFilters("2024")).collect()]
    assert ids == [2]


def test_sales_goal_counts_last_day_only_at_midnight(spark):
    t = bundle(spark, funcionarios=[{"id": 1, "nome": "Um", "ativo": True}],
               metas=[{"id": 1, "funcionario_id": 1, "tipo": "Vendas", "valor_meta": D("400"),
                       "valor_alcancado": D("49"), "data_inicio": date(2024, 3, 1),
                       "data_fim": date(2024, 3, 31), "status": "Ativa"},
                      {"id": 2, "funcionario_id": 1, "tipo": "vendas", "valor_meta": D("0"),
                       "valor_alcancado": D("5"), "data_inicio": date(2024, 3, 1),
                       "data_fim": date(2024, 3, 31), "status": "Ativa"}],
               vendas=[{"id": 1, "funcionario_id": 1, "data_venda": datetime(2024, 3, 31),
                        "valor_total": D("7"), "status": "Concluída"},
                       {"id": 2, "funcionario_id": 1, "data_venda": datetime(2024, 3, 31, 10),
                        "valor_total": D("9"), "status": "Concluída"},
                       {"id": 3, "funcionario_id": 1, "data_venda": datetime(2024, 3, 1),
                        "valor_total": D("1"), "status": "Pendente"}])
    rows = {r.id: r for r in goals.goal_progress(t).collect()}
    assert (rows[1].total_vendas, rows[1].valor_total, rows[1].percentual) == (1, D("7.00"), 12.3)
    assert (rows[2].total_vendas, rows[2].valor_total, rows[2].percentual) == (None, None, 0.0)


def test_percent_rounds_half_up_on_decimals(spark):
    t = bundle(spark, funcionarios=[],
               metas=[{"id": 1, "tipo": "Vendas", "valor_meta": D("2000.00"),
                       "valor_alcancado": D("3.00"), "status": "Ativa"},
                      {"id": 2, "tipo": "Vendas", "valor_meta": D("10.00"),
                       "valor_alcancado": None, "status": "Ativa"}])
    rows = {r.id: r.percentual for r in goals.list_goals(t, kind="vend").collect()}
    assert rows == {1: 0.2, 2: None}


def test_trailing_window_starts_mid_month_and_has_no_end(spark):
    t = bundle(spark, vendas=[{"id": i, "data_venda": ts, "valor_total": D("1"),
                               "status": "Concluída"}
                              for i, ts in [(1, datetime(2023, 3, 14)), (2, datetime(2023, 3, 15)),
                                            (3, datetime(2024, 5, 1))]])
    rows = sales.trailing_monthly_sales(t, date(2024, 3, 15)).collect()
    assert [(r.mes, r.total) for r in rows] == [("2023-03", 1), ("2024-05", 1)]


def test_revenue_goal_attainment(spark):
    t = bundle(spark,
               vendas=[{"id": 1, "data_venda": datetime(2026, 3, 5), "valor_total": D("49"),
                        "status": "Pendente"},
                       {"id": 2, "data_venda": datetime(2026, 3, 6), "valor_total": D("500"),
                        "status": "Cancelada"}],
               metas=[{"id": 1, "tipo": "Receita", "valor_meta": D("400"), "status": "Ativa",
                       "data_inicio": date(2026, 3, 1), "data_fim": date(2026, 3, 15)},
                      {"id": 2, "tipo": "Receita", "valor_meta": D("999"), "status": "ativa",
                       "data_inicio": date(2026, 3, 1), "data_fim": date(2026, 3, 31)}])
    r = one(goals.revenue_goal_attainment(t, date(2026, 3, 15)))
    assert (r.receita_mes, r.meta_receita, r.percentual_meta_receita) == (D("49.00"), D("400.00"), 12.3)


def test_search_ignores_case_but_not_accents(spark):
    t = bundle(spark, clientes=[{"id": 1, "nome": "JOÃO"}, {"id": 2, "nome": "Joana"}])

    def ids(q):
        return [r.id for r in customers.search_customers(t, q).collect()]

    assert ids("joão") == [1]
    assert ids("joao") == []
    assert ids("j_ão") == [1]
    assert ids("jo%o") == [1]
    assert ids("o%a") == [2]


def test_names_sort_under_unicode_collation(spark):
    t = bundle(spark, clientes=[{"id": 1, "nome": "Zeca"}, {"id": 2, "nome": "Água"},
                                {"id": 3, "nome": "ana"}])
    assert [r.nome for r in customers.list_customers(t).collect()] == ["Água", "ana", "Zeca"]


def test_customer_detail_lists_are_sorted_and_never_null(spark):
    t = bundle(spark, clientes=[{"id": 1, "nome": "Ana"}, {"id": 2, "nome": "Bia"}],
               servicos=[{"id": 1, "cliente_id": 1, "titulo": "a", "prazo_entrega": date(2024, 1, 1)},
                         {"id": 2, "cliente_id": 1, "titulo": "b", "prazo_entrega": None},
                         {"id": 3, "cliente_id": 1, "titulo": "c", "prazo_entrega": date(2025, 1, 1)}],
               financeiro=[{"id": 1, "servico_id": 1, "data_pagamento": datetime(2024, 1, 1)},
                           {"id": 2, "servico_id": 3, "data_pagamento": datetime(2025, 1, 1)}])
    rows = {r.id: r for r in customers.customer_detail(t).collect()}
    assert [s.id for s in rows[1].servicos] == [2, 3, 1]
    assert [p.id for p in rows[1].pagamentos] == [2, 1]
    assert rows[2].servicos == [] and rows[2].pagamentos == []


def test_low_stock_and_inventory(spark):
    t = bundle(spark, produtos=[
        {"id": 1, "nome": "a", "categoria": "X", "preco": D("2"), "estoque_atual": -1,
         "estoque_minimo": 5, "ativo": True},
        {"id": 2, "nome": "b", "categoria": "X", "preco": D("3"), "estoque_atual": 10,
         "estoque_minimo": 5, "ativo": True},
        {"id": 3, "nome": "c", "categoria": None, "preco": None, "estoque_atual": 1,
         "estoque_minimo": None, "ativo": True},
        {"id": 4, "nome": "d", "categoria": "X", "preco": D("3"), "estoque_atual": 0,
         "estoque_minimo": 5, "ativo": None}], funcionarios=[])
    assert [r.id for r in inventory.low_stock_products(t).collect()] == [1]
    summary = {r.categoria: r for r in inventory.inventory_summary(t).collect()}
    assert (summary["X"].total_produtos, summary["X"].estoque_total, summary["X"].valor_estoque,
            summary["X"].alertas) == (2, 9, D("28.00"), 1)
    assert summary[None].valor_estoque == D("0.00")


def test_sale_total_mismatches(spark):
    t = bundle(spark,
               vendas=[{"id": 1, "valor_total": D("110"), "desconto": D("10")},
                       {"id": 2, "valor_total": D("5"), "desconto": None},
                       {"id": 3, "valor_total": None, "desconto": D("1")},
                       {"id": 4, "valor_total": D("-3"), "desconto": D("3")}],
               itens_venda=[{"id": 1, "venda_id": 1, "subtotal": D("100")},
                            {"id": 2, "venda_id": 1, "subtotal": D("20")},
                            {"id": 3, "venda_id": 2, "subtotal": None}])
    rows = {r.venda_id: r for r in sales.sale_total_mismatches(t).collect()}
    assert sorted(rows) == [2, 3]
    assert rows[2].diferenca == D("5.00") and rows[3].diferenca is None


def test_search_term_escapes(spark):
    t = bundle(spark, clientes=[{"id": 1, "nome": "Loja 100% Ana"}, {"id": 2, "nome": "Loja 1000 Ana"},
                                {"id": 3, "nome": "a_b"}, {"id": 4, "nome": "axb"}])

    def ids(q):
        return sorted(r.id for r in customers.search_customers(t, q).collect())

    assert ids("100\\%") == [1]
    assert ids("100%") == [1, 2]
    assert ids("a\\_b") == [3]
    assert ids("a_b") == [3, 4]
    assert ids("\\loja") == [1, 2]


def test_lone_end_year_fills_the_start(spark):
    from carteira.functions.predicates import filter_period, period_bounds

    assert period_bounds(None, "2025") == (datetime(2025, 1, 1), datetime(2025, 12, 31, 23, 59, 59))
    assert period_bounds("2025-02-01", None) == (datetime(2025, 2, 1), None)
    t = bundle(spark, servicos=[{"id": i, "titulo": "x", "criado_em": ts} for i, ts in
                                [(1, datetime(2024, 12, 31)), (2, datetime(2025, 6, 1)),
                                 (3, datetime(2026, 1, 1))]])
    assert [r.id for r in filter_period(t.servicos, "criado_em", None, "2025").collect()] == [2]
