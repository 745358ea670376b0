"""Requests that tables can't hold are rejected with a reason; all requests are made up."""

import time
from datetime import datetime

from carteira.operators import engagement, postings
from tests.rows import bundle

NOW = datetime(2026, 7, 1)


def reasons(change):
    return {r.seq: r.motivo for r in change.outcomes.collect()}


def test_ticket_changes_keep_the_rules_of_the_table(spark):
    t = bundle(spark, tickets=[{"id": i, "titulo": "old", "status": "Aberto"} for i in range(1, 6)],
               funcionarios=[{"id": 1, "nome": "Um"}])
    rows = spark.createDataFrame([(1, 1, None, 1, "4"), (2, 2, "t", 9, "4"), (3, 3, "t", 1, "soon"), (4, 4, "new", 1, "4"),
                                  (5, 8, "t", 1, "4")],
                                 "seq bigint, id bigint, titulo string, funcionario_id bigint, sla_horas string")
    change = postings.update_tickets(t, rows, NOW)
    assert reasons(change) == {1: "titulo obrigatório", 2: "funcionario_id inexistente", 3: "sla_horas inválido",
                               4: None, 5: "id não encontrado"}
    assert {r.id: r.titulo for r in change.tables["tickets"].collect()} == {1: "old", 2: "old", 3: "old", 4: "new", 5: "old"}


def test_sales_with_unreadable_or_long_fields_are_rejected(spark):
    t = bundle(spark, vendas=[], itens_venda=[], funcionarios=[], clientes=[], produtos=[{"id": 1, "nome": "p"}])
    rows = spark.createDataFrame(
        [(1, "abc", "Pendente", [(1, "2", "5.00")]), (2, "1.00", "x" * 80, [(1, "2", "5.00")]),
         (3, "1.00", "Pendente", [(1, "two", "5.00")]), (4, "1.00", "Pendente", [(1, "2", "5.00")])],
        "seq bigint, desconto string, status string, "
        "itens array<struct<produto_id: bigint, quantidade: string, preco_unitario: string>>")
    change = postings.post_sales(t, rows, NOW)
    found = reasons(change)
    assert found[1] == "desconto inválido" and found[2].startswith("status excede")
    assert found[3] == "item sem quantidade" and found[4] is None
    assert [str(r.valor_total) for r in change.appended["vendas"].collect()] == ["9.00"]


def test_deadlines_do_not_depend_on_the_machine_time_zone(spark, monkeypatch):
    t = bundle(spark, tickets=[{"id": 1, "titulo": "t", "status": "Aberto", "data_criacao": datetime(2026, 6, 30, 1),
                                "sla_horas": 24}])
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        row = engagement.ticket_sla_report(t, NOW).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert (row.em_curso, row.violados) == (1, 0)
