"""Listings, lookups and schema conforming on small made-up tables.

Customers, addresses, password hashes and amounts in these tests are made up.
"""

from datetime import date, datetime

from carteira.operators import engagement, inventory, users
from carteira.sources.tables import conform_table
from tests.rows import bundle

NOW = datetime(2026, 7, 1)


def test_conform_fills_columns_added_later(spark):
    old_jobs = spark.createDataFrame([(1, 5, "Site", "2.50", "extra")],
                                     "id bigint, cliente_id int, titulo string, valor_total string, x string")
    jobs = conform_table(old_jobs, "servicos", NOW)
    assert jobs.columns == ["id", "cliente_id", "titulo", "descricao", "valor_total", "prazo_entrega",
                            "status", "criado_em"]
    row = jobs.first()
    assert (row.cliente_id, str(row.valor_total), row.status, row.criado_em) == (5, "2.50", None, NOW)
    old_customers = spark.createDataFrame([(1, "Ana")], "id bigint, nome string")
    assert conform_table(old_customers, "clientes", NOW).first().email is None


def test_email_probe_is_normalised_but_stored_side_is_not(spark):
    t = bundle(spark, usuarios=[{"id": 1, "nome": "a", "email": "a@x.test", "senha_hash": "h"},
                                {"id": 2, "nome": "b", "email": "B@X.TEST", "senha_hash": "h"}])
    probes = spark.createDataFrame([(" A@x.test\t",), ("b@x.test",), ("B@X.TEST",), ("c@x.test",)],
                                   "email string")
    got = {r.email: r.disponivel for r in users.email_availability(t, probes).collect()}
    assert got == {" A@x.test\t": False, "b@x.test": True, "B@X.TEST": True, "c@x.test": True}


def test_lookup_returns_each_product_once_inactive_included(spark):
    t = bundle(spark, produtos=[{"id": 1, "nome": "a", "ativo": False}, {"id": 2, "nome": "b", "ativo": True},
                                {"id": 3, "nome": "c", "ativo": True}])
    ids = spark.createDataFrame([(1,), (1,), (3,), (9,), (None,)], "id bigint")
    assert sorted(r.id for r in inventory.lookup_products(t, ids).collect()) == [1, 3]


def test_departments_appointments_and_campaigns(spark):
    t = bundle(spark,
               departamentos=[{"id": 1, "nome": "Vendas", "ativo": True},
                              {"id": 2, "nome": "Apoio", "ativo": False},
                              {"id": 3, "nome": "Contas", "ativo": None}],
               compromissos=[{"id": 1, "titulo": "b", "data_inicio": datetime(2026, 1, 2), "status": "Pendente",
                              "cliente_id": 1, "funcionario_id": None},
                             {"id": 2, "titulo": "a", "data_inicio": datetime(2026, 1, 1), "status": "Pendente",
                              "cliente_id": 9, "funcionario_id": 1},
                             {"id": 3, "titulo": "c", "data_inicio": datetime(2026, 1, 1), "status": "Concluído"}],
               campanhas=[{"id": 1, "nome": "x", "data_inicio": date(2025, 1, 1)},
                          {"id": 2, "nome": "y", "data_inicio": None},
                          {"id": 3, "nome": "z", "data_inicio": date(2026, 1, 1)}],
               clientes=[{"id": 1, "nome": "Ana"}], funcionarios=[{"id": 1, "nome": "Um"}])
    assert [r.nome for r in engagement.list_departments(t).collect()] == ["Vendas"]
    assert [r.nome for r in engagement.list_departments(t, include_inactive=True).collect()] == [
        "Apoio", "Contas", "Vendas"]
    appts = engagement.list_appointments(t, "Pendente").collect()
    assert [(r.id, r.cliente_nome, r.funcionario_nome) for r in appts] == [(2, None, "Um"), (1, "Ana", None)]
    assert [r.id for r in engagement.list_campaigns(t).collect()] == [2, 3, 1]
