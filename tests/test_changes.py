"""Batch changes: outcomes, ids, defaults and the stock invariants.

Customers, addresses, password hashes and amounts in these tests are made up.
"""

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from carteira.operators import  postings, sales
from carteira.sources.tables import Tables
from tests.rows import bundle, table

NOW = datetime(2026, 7, 1)
ITEM = "struct<produto_id:bigint,quantidade:int,preco_unitario:decimal(10,2)>"


def sale_requests(spark, rows):
    schema = ("seq bigint, funcionario_id bigint, cliente_id bigint, desconto decimal(10,2), "
              f"metodo_pagamento string, status string, observacoes string, itens array<{ITEM}>")
    return spark.createDataFrame(rows, schema)


def apply(t: Tables, change) -> Tables:
    return change.applied_to(t)


def test_posted_sale_totals_and_net_value(spark):
    t = bundle(spark, vendas=[], itens_venda=[], funcionarios=[{"id": 1, "nome": "Um"}],
               clientes=[{"id": 1, "nome": "Ana"}],
               produtos=[{"id": 1, "nome": "p", "estoque_atual": 10},
                         {"id": 2, "nome": "q", "estoque_atual": 5}])
    reqs = sale_requests(spark, [
        (1, 1, 1, D("10"), "Pix", "Concluída", "", [(1, 2, D("50")), (2, 1, D("20"))]),
        (2, None, None, D("4"), "Pix", "Pendente", "", []),
        (3, 1, 1, D("0"), "Pix", "Concluída", "", [(1, 1, D("5")), (99, 1, D("5"))]),
        (4, 7, 1, D("0"), "Pix", "Concluída", "", [(1, 1, D("5"))]),
    ])
    change = postings.post_sales(t, reqs, NOW)
    out = {r.seq: r for r in change.outcomes.collect()}
    assert (out[1].aceito, out[1].valor_total, out[1].n_itens) == (True, D("110.00"), 2)
    assert (out[2].aceito, out[2].valor_total, out[2].n_itens) == (True, D("-4.00"), 0)
    assert (out[3].aceito, out[3].valor_total) == (False, None)
    assert out[3].motivo == "produto inexistente"
    assert out[4].motivo == "funcionario_id inexistente"
    new = apply(t, change)
    assert sorted((r.id, r.valor_total) for r in new.vendas.collect()) == [
        (1, D("110.00")), (2, D("-4.00"))]
    lines = sorted((r.id, r.venda_id, r.subtotal) for r in new.itens_venda.collect())
    assert lines == [(1, 1, D("100.00")), (2, 1, D("20.00"))]
    stock = {r.id: r.estoque_atual for r in new.produtos.collect()}
    assert stock == {1: 8, 2: 4}
    month = sales.sales_by_month(new.with_tables(vendas=new.vendas.withColumn(
        "data_venda", F.lit(datetime(2026, 7, 1)).cast("timestamp_ntz"))), 2026).collect()
    assert [(r.total_vendas, r.valor_total, r.valor_liquido) for r in month] == [
        (2, D("106.00"), D("92.00"))]


def test_cancel_restocks_once_and_rejects_repeats(spark):
    t = bundle(spark, vendas=[], itens_venda=[], funcionarios=[], clientes=[],
               produtos=[{"id": 1, "nome": "p", "estoque_atual": 10}])
    posted = postings.post_sales(t, sale_requests(spark, [
        (1, None, None, None, "Pix", "Pendente", "", [(1, 3, D("1"))])]), NOW)
    t = apply(t, posted)
    assert t.produtos.first().estoque_atual == 10
    reqs = spark.createDataFrame([(1, 1), (2, 1), (3, 42)], "seq bigint, venda_id bigint")
    first = postings.cancel_sales(t, reqs)
    out = {r.seq: (r.aceito, r.motivo) for r in first.outcomes.collect()}
    assert out == {1: (True, None), 2: (False, "já cancelada"), 3: (False, "não encontrada")}
    t = apply(t, first)
    assert t.produtos.first().estoque_atual == 13
    again = postings.cancel_sales(t, spark.createDataFrame([(1, 1)], "seq bigint, venda_id bigint"))
    assert again.outcomes.first().motivo == "já cancelada"
    assert apply(t, again).produtos.first().estoque_atual == 13


def test_post_then_cancel_completed_sale_restores_stock(spark):
    t = bundle(spark, vendas=[], itens_venda=[], funcionarios=[], clientes=[],
               produtos=[{"id": 1, "nome": "p", "estoque_atual": 10},
                         {"id": 2, "nome": "q", "estoque_atual": None}])
    posted = postings.post_sales(t, sale_requests(spark, [
        (5, None, None, None, "Pix", "Concluída", "", [(1, 3, D("1")), (1, 2, D("1")), (2, 1, D("1"))])]),
        NOW)
    t = apply(t, posted)
    assert {r.id: r.estoque_atual for r in t.produtos.collect()} == {1: 5, 2: None}
    t = apply(t, postings.cancel_sales(t, spark.createDataFrame([(1, 1)], "seq bigint, venda_id bigint")))
    assert {r.id: r.estoque_atual for r in t.produtos.collect()} == {1: 10, 2: None}


def test_deduct_stock_adds_up_repeated_products(spark):
    t = bundle(spark, produtos=[{"id": 1, "nome": "p", "estoque_atual": 1},
                                {"id": 2, "nome": "q", "estoque_atual": None},
                                {"id": 3, "nome": "r", "estoque_atual": 4}],
               vendas=[{"id": 1, "status": "Concluída"}, {"id": 2, "status": "Concluída "},
                       {"id": 3, "status": "Concluída"}],
               itens_venda=[{"id": 1, "venda_id": 1, "produto_id": 1, "quantidade": 2},
                            {"id": 2, "venda_id": 3, "produto_id": 1, "quantidade": 1},
                            {"id": 3, "venda_id": 2, "produto_id": 3, "quantidade": 9},
                            {"id": 4, "venda_id": 1, "produto_id": 2, "quantidade": 1},
                            {"id": 5, "venda_id": 1, "produto_id": None, "quantidade": 1},
                            {"id": 6, "venda_id": 1, "produto_id": 3, "quantidade": None}])
    stock = {r.id: r.estoque_atual for r in postings.deduct_stock(t).collect()}
    assert stock == {1: -2, 2: None, 3: 4}


def test_ticket_resolution_is_stamped_by_any_resolving_request(spark):
    t = bundle(spark, tickets=[{"id": 1, "titulo": "t", "status": "Aberto"},
                               {"id": 2, "titulo": "u", "status": "Resolvido",
                                "data_resolucao": datetime(2025, 1, 1)}])
    reqs = spark.createDataFrame(
        [(1, 1, "t", "Resolvido"), (2, 1, "t", "Aberto"), (3, 2, "u", "Fechado"), (4, 9, "z", "Aberto")],
        "seq bigint, id bigint, titulo string, status string")
    change = postings.update_tickets(t, reqs, NOW)
    rows = {r.id: (r.status, r.data_resolucao) for r in change.tables["tickets"].collect()}
    assert rows == {1: ("Aberto", NOW), 2: ("Fechado", datetime(2025, 1, 1))}
    assert {r.seq: r.aceito for r in change.outcomes.collect()} == {1: True, 2: True, 3: True, 4: False}


def test_lead_moves_set_stage_probability(spark):
    t = bundle(spark, leads=[{"id": i, "titulo": "l", "probabilidade": 55} for i in (1, 2, 3)])
    moves = spark.createDataFrame([(1, 1, "Ganho"), (2, 2, "negociação"), (3, 1, "Proposta"),
                                   (4, 3, None)], "seq bigint, id bigint, estagio string")
    new = postings.move_leads(t, moves, NOW).tables["leads"]
    rows = {r.id: (r.estagio, r.probabilidade, r.data_atualizacao) for r in new.collect()}
    assert rows == {1: ("Proposta", 60, NOW), 2: ("negociação", 20, NOW), 3: (None, 20, NOW)}


def test_onboarding_is_all_or_nothing_per_record(spark):
    t = bundle(spark, clientes=[{"id": 5, "nome": "x"}], servicos=[{"id": 9, "titulo": "s"}],
               financeiro=[{"id": 2}])
    schema = ("seq bigint, cliente struct<nome:string,documento:string,whatsapp:string,email:string>, "
              "servico struct<titulo:string,descricao:string,valor_total:decimal(10,2),"
              "prazo_entrega:date,status:string>, "
              "financeiro struct<valor_recebido:decimal(10,2),metodo_pagamento:string>")
    recs = spark.createDataFrame([
        (1, ("Ana", "1", "9", "a@x.test"), ("Site", "", D("100"), date(2026, 1, 1), None), (D("50"), "Pix")),
        (2, ("Bia", "2", None, "b@x.test"), ("Site", "", D("100"), None, "Pendente"), (D("50"), "Pix")),
        (3, ("Caio", "3", "9", "c@x.test"), ("App", "", D("10"), None, "Pendente"), (D("0"), "Pix")),
        (4, ("Duda", "4", "9", "d@x.test"), ("Loja", "", D("10"), None, "Pendente"), None),
    ], schema)
    change = postings.onboard_customers(t, recs, NOW)
    out = {r.seq: (r.aceito, r.cria_pagamento) for r in change.outcomes.collect()}
    assert out == {1: (True, True), 2: (False, False), 3: (True, False), 4: (True, False)}
    jobs = {r.id: (r.cliente_id, r.status) for r in change.applied_to(t).servicos.collect()}
    assert jobs == {9: (None, None), 10: (6, "Pendente"), 11: (7, "Pendente"), 12: (8, "Pendente")}
    pays = {r.id: r.servico_id for r in change.applied_to(t).financeiro.collect()}
    assert pays == {2: None, 3: 10}


def test_every_request_is_applied_or_rejected(spark):
    t = bundle(spark, leads=[{"id": 1, "titulo": "l"}])
    moves = spark.createDataFrame([(i, i % 3, "Ganho") for i in range(1, 30)],
                                  "seq bigint, id bigint, estagio string")
    out = postings.move_leads(t, moves, NOW).outcomes
    assert out.count() == 29
    assert out.filter(F.col("aceito")).count() == len([i for i in range(1, 30) if i % 3 == 1])
    assert table(spark, "leads", []).count() == 0
