"""Reports stay right on heavily skewed tables, with and without the salted join path.

The tables are made up for the test: one customer holds about 70% of sales, jobs and
contacts, one employee most sales and one product half of the sale lines.
"""

import pathlib
import random
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from carteira.plans import jobs
from tests.duck import assert_same_rows
from tests.rows import table

SQL = {p.stem: p.read_text()
       for p in (pathlib.Path(__file__).resolve().parents[1] / "carteira").rglob("*.sql")}


def _ts(rng, start=datetime(2024, 1, 1), days=900):
    return start + timedelta(seconds=rng.randint(0, days * 86400))


@pytest.fixture(scope="module")
def skewed_dir(spark):
    rng = random.Random(31)
    out = tempfile.mkdtemp(prefix="carteira-skew-")

    def hot(share, other):
        return 1 if rng.random() < share else other

    rows = {
        "clientes": [{"id": i, "nome": rng.choice(["Ana Araújo", "SARA", "Bia", "Caio"]),
                      "documento": f"{i:011d}", "email": f"c{i}@x.test"} for i in range(1, 101)],
        "funcionarios": [{"id": i, "nome": f"F{i}", "cargo": "Vendedor", "ativo": i != 5}
                         for i in range(1, 6)],
        "produtos": [{"id": i, "nome": f"P{i}", "unidade": "un", "estoque_atual": 100}
                     for i in range(1, 21)],
        "vendas": [{"id": i, "cliente_id": hot(0.7, rng.randint(2, 120)),
                    "funcionario_id": 3 if rng.random() < 0.6 else rng.choice([1, 2, 4, 5, None]),
                    "data_venda": _ts(rng, datetime(2025, 6, 1), 400),
                    "valor_total": D(rng.randint(1, 99999)) / 100, "desconto": D("1.00"),
                    "status": rng.choice(["Concluída", "Pendente", "Cancelada", None])}
                   for i in range(1, 8001)],
        "servicos": [{"id": i, "cliente_id": hot(0.7, rng.randint(2, 120)), "titulo": "S",
                      "valor_total": D(rng.randint(1, 99999)) / 100, "criado_em": _ts(rng),
                      "status": rng.choice(["Finalizado", "Pendente", "Cancelado"])}
                     for i in range(1, 3001)],
        "contatos": [{"id": i, "cliente_id": hot(0.7, rng.randint(2, 120)), "tipo": "Email",
                      "data_contato": _ts(rng), "funcionario_id": rng.choice([1, 3, None])}
                     for i in range(1, 2001)],
    }
    rows["contatos"] += rows["contatos"][:200]
    rows["leads"] = [{"id": i, "cliente_id": hot(0.7, rng.randint(2, 120)), "titulo": "L",
                      "estagio": rng.choice(["Ganho", "Perdido", "Proposta", None]),
                      "responsavel_id": rng.choice([3, 1, None]), "data_criacao": _ts(rng)}
                     for i in range(1, 601)]
    rows["tickets"] = [{"id": i, "cliente_id": hot(0.7, rng.randint(2, 120)), "titulo": "T",
                        "status": rng.choice(["Aberto", "Em Andamento", "Fechado"]),
                        "data_criacao": _ts(rng)} for i in range(1, 401)]
    rows["itens_venda"] = [{"id": i, "venda_id": rng.randint(1, 8000),
                            "produto_id": 17 if rng.random() < 0.5 else rng.randint(1, 25),
                            "quantidade": rng.randint(1, 5), "preco_unitario": D("2.50"),
                            "subtotal": D("5.00")} for i in range(1, 12001)]
    rows["financeiro"] = [{"id": i, "servico_id": rng.randint(1, 3000),
                           "valor_recebido": D(rng.randint(1, 9999)) / 100,
                           "metodo_pagamento": rng.choice(["Pix", "Boleto"]),
                           "data_pagamento": _ts(rng, datetime(2025, 1, 1), 200)}
                          for i in range(1, 3001)]
    for name, data in rows.items():
        table(spark, name, data).write.parquet(f"{out}/{name}.parquet")
    return out


QUERIES = ["list_leads", "list_tickets", "sales_by_employee", "customer_360", "customer_services", "customer_contacts",
           "recent_contacts", "services_report", "service_summary", "payments_report",
           "list_sales", "sale_detail", "deduct_stock", "top_customers", "customer_payments"]


@pytest.mark.parametrize("salted", [True, False])
@pytest.mark.parametrize("name", QUERIES)
def test_skewed_tables(spark, skewed_dir, name, salted):
    from carteira.plans import batch

    run = getattr(batch, name, None) if name == "deduct_stock" else getattr(jobs, name)
    # With AQE skew splitting off, the customer lookups salt keys above 500 rows.
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false" if salted else "true")
    spark.conf.set("carteira.skew.hotKeyRows", "500")
    try:
        assert_same_rows(run(spark, skewed_dir), SQL[name], skewed_dir)
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
        spark.conf.unset("carteira.skew.hotKeyRows")
