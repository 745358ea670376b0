"""Reports of a company small enough to work them out by hand; all people and amounts are made up."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from carteira.operators import customers, employees, engagement, inventory, sales, services
from carteira.sources import files
from tests.rows import bundle

MAY, JUNE = datetime(2026, 5, 31, 23, 59), datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def t(spark):
    return bundle(
        spark,
        clientes=[{"id": 1, "nome": "Zeca"}, {"id": 2, "nome": "água"}, {"id": 3, "nome": "Bia; Filha"}],
        departamentos=[{"id": 1, "nome": "Loja", "ativo": False}],
        funcionarios=[{"id": 1, "nome": "Rui", "cargo": "Vendedor", "departamento_id": 1, "comissao_pct": D("2.50"), "ativo": True},
                      {"id": 2, "nome": "Ana", "cargo": "Gerente", "ativo": True},
                      {"id": 3, "nome": "Ivo", "cargo": "vendedor", "ativo": False}],
        metas=[{"id": 1, "funcionario_id": 1, "tipo": "Vendas", "valor_meta": D("80.00"), "valor_alcancado": D("10.00"),
                "status": "Ativa", "data_fim": date(2026, 6, 30)},
               {"id": 2, "funcionario_id": 1, "tipo": "Receita", "valor_meta": D("0.00"), "valor_alcancado": D("5.00"),
                "status": "Ativa"},
               {"id": 3, "funcionario_id": 1, "tipo": "Receita", "status": "Concluída"}],
        produtos=[{"id": 1, "nome": "Cabo", "categoria": "Redes", "codigo_barras": "789", "ativo": True},
                  {"id": 2, "nome": "cabo velho", "categoria": "Redes", "ativo": False},
                  {"id": 3, "nome": "Mouse", "categoria": "", "codigo_barras": "12CABO", "ativo": True},
                  {"id": 4, "nome": "Tela", "categoria": "monitores", "ativo": True}],
        vendas=[{"id": 1, "funcionario_id": 1, "cliente_id": 3, "data_venda": MAY, "valor_total": D("10.01"), "status": "Concluída"},
                {"id": 2, "funcionario_id": 1, "cliente_id": 1, "data_venda": JUNE, "valor_total": D("20.00"), "status": "Concluída",
                 "desconto": D("1.50"), "metodo_pagamento": "Pix"},
                {"id": 3, "funcionario_id": 1, "data_venda": JUNE, "valor_total": None, "status": "Concluída"},
                {"id": 4, "funcionario_id": 2, "data_venda": JUNE, "valor_total": D("99.00"), "status": "Cancelada"},
                {"id": 5, "valor_total": D("7.00"), "status": "Concluída"}],
        servicos=[{"id": 1, "cliente_id": 1, "titulo": "Site", "valor_total": D("1234.50"), "status": "Em Produção",
                   "criado_em": JUNE},
                  {"id": 2, "cliente_id": 2, "titulo": "Rede", "status": "CANCELADO", "descricao": "Sem verba",
                   "prazo_entrega": date(2026, 6, 9)}],
        financeiro=[{"id": i, "servico_id": job, "valor_recebido": value, "metodo_pagamento": "Pix", "data_pagamento": JUNE}
                    for i, (job, value) in enumerate([(1, D("5.00")), (1, D("5.00")), (1, None), (1, None), (9, D("3.00")),
                                                      (2, D("1.00"))], 1)],
        tickets=[{"id": i, "titulo": "x", "prioridade": "Alta", "status": status, "data_criacao": MAY, "sla_horas": hours,
                  "data_resolucao": solved}
                 for i, (status, hours, solved) in enumerate([("Resolvido", 1, JUNE), ("Fechado", 0, JUNE), ("Aberto", 1, None),
                                                              ("Aberto", 48, MAY), ("Resolvido", 1, None), (None, None, None)])])


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_lists(t):
    assert rows(customers.customer_directory(t)) == [(2, "água"), (3, "Bia; Filha"), (1, "Zeca")]
    assert rows(inventory.list_products(t, "cabo"), "id") == [(1,), (3,)]
    assert rows(inventory.list_products(t, "cabo", "red", active_flag=None), "id") == [(1,), (2,)]
    assert rows(inventory.product_categories(t)) == [("monitores",), ("Redes",)]
    assert rows(employees.list_employees(t, role="VENDEDOR", active_flag=None, with_department=True),
                "id", "departamento_nome") == [(3, None), (1, "Loja")]


def test_employees(t):
    detail = {r.id: r for r in employees.employee_detail(t).collect()}
    assert (detail[1].total_vendas, detail[1].valor_total_vendas) == (3, D("30.01"))
    assert detail[1].ticket_medio == pytest.approx(30.01 / 3)
    assert [(g.id, g.percentual) for g in detail[1].metas] == [(2, 0), (1, 12.5)]
    assert (detail[3].total_vendas, detail[3].metas) == (0, [])
    stats = {r.funcionario_id: r.total_vendas for r in sales.employee_sales_stats(t).collect()}
    assert stats[1] == 3
    assert sorted(rows(sales.monthly_commissions(t), "funcionario_id", "mes", "total_vendas", "comissao")) == [
        (1, "2026-05", 1, D("0.25")), (1, "2026-06", 2, D("0.50"))]


def test_totals(t):
    assert rows(services.payments_report_totals(t)) == [(5, D("11.00"))]
    assert rows(services.home_stats(t)) == [(3, 2, D("11.00"))]
    assert sorted(rows(sales.month_sales_by_status(t, JUNE.date()))) == [("Cancelada", 1), ("Concluída", 2)]
    # Solved a minute after opening: in time with an hour to go, late with none.
    assert rows(engagement.ticket_sla_report(t, datetime(2026, 6, 2))) == [
        ("2026-05", "Alta", 5 + 1, 1, 2, 1, 2)]


def test_jobs_and_their_payments(t):
    assert sorted(rows(services.service_display_table(t))) == [
        (1, "Site", "Zeca", "01/06/2026", "-", "R$ 1.234,50", "em-producao", None),
        (2, "Rede", "água", "-", "2026-06-09", "R$ 0,00", "cancelado", "Sem verba")]
    checked = services.checked_payments(t)
    assert {r.id: r.motivo for r in checked.collect() if r.motivo} == {
        2: "lançado em duplicidade", 5: "serviço inexistente"}
    assert sorted(rows(services.reconcile_job_payments(t, checked), "servico_id", "pagamentos", "recebido", "duplicados", "saldo")) == [
        (1, 3, D("5.00"), 1, D("1229.50")), (2, 1, D("1.00"), 0, D("-1.00"))]


def test_files(spark, t, tmp_path):
    files.export_sales_csv(t, f"{tmp_path}/csv", "2026-05-31", "2026-06-01")
    text = "".join(p.read_text() for p in sorted((tmp_path / "csv").glob("part-*")))
    assert [line for line in text.splitlines() if not line.startswith("ID;")] == [
        "4;;Ana;2026-06-01;99.00;;;Cancelada", "3;;Rui;2026-06-01;;;;Concluída",
        "2;Zeca;Rui;2026-06-01;20.00;1.50;Pix;Concluída", '1;"Bia; Filha";Rui;2026-05-31;10.01;;;Concluída']
    for name in files.SERVICE_TABLES:
        t[name].write.parquet(f"{tmp_path}/from/{name}")
    assert rows(files.copy_tables(spark, f"{tmp_path}/from", f"{tmp_path}/to")) == [
        ("clientes", 3, 3), ("servicos", 2, 2), ("financeiro", 6, 6)]


def test_products_that_sell_together(spark):
    baskets = [(1, 2), (1, 2), (1, 2), (1, 3), (1, 3), (1, 3), (2, 4), (1,)]
    own = bundle(spark, vendas=[{"id": i, "status": "Pendente"} for i in range(len(baskets))],
                 itens_venda=[{"id": 10 * i + p, "venda_id": i, "produto_id": p} for i, b in enumerate(baskets) for p in b])
    # Product 1 is in seven of eight sales, 2 in four and 3 in three; 2 and 4 meet only once.
    got = {(r.produto_id, r.posicao): (r.companheiro_id, r.vendas_juntas, r.lift) for r in sales.product_companions(own).collect()}
    assert got == {(1, 1): (3, 3, pytest.approx(8 / 7)), (1, 2): (2, 3, pytest.approx(6 / 7)),
                   (2, 1): (1, 3, pytest.approx(6 / 7)), (3, 1): (1, 3, pytest.approx(8 / 7))}
