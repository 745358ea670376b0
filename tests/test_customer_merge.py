"""Merging customers registered more than once. Names, documents and addresses are made up."""

from carteira.plans import batch
from tests.rows import table


def test_merge_keeps_one_record_and_every_reference(spark, tmp_path):
    rows = {
        "clientes": [
            {"id": 1, "nome": "Ana", "documento": "", "email": " ANA@exemplo.br"},
            {"id": 2, "nome": "Ana B.", "documento": "12-3", "email": "ana@exemplo.br ", "whatsapp": ""},
            {"id": 3, "nome": "A. B.", "documento": "1.2.3", "whatsapp": "99"},
            {"id": 4, "nome": "Ana", "documento": "--", "email": ""},
            {"id": 5, "nome": "Eva", "documento": None}],
        "servicos": [{"id": 1, "titulo": "a", "cliente_id": 3}, {"id": 2, "titulo": "b", "cliente_id": None}],
        "vendas": [{"id": 1, "cliente_id": 2}, {"id": 2, "cliente_id": 1}, {"id": 3, "cliente_id": 77}],
        "leads": [{"id": 1, "titulo": "x", "cliente_id": 4}],
        "contatos": [{"id": 9, "tipo": "Email", "cliente_id": 2}] * 2,
        "tickets": [],
        "compromissos": [],
    }
    for name, values in rows.items():
        table(spark, name, values).write.parquet(f"{tmp_path}/in/{name}")
    out = f"{tmp_path}/out"
    got = {r.id: r for r in batch.merge_duplicate_customers(spark, f"{tmp_path}/in", out).collect()}
    assert sorted(got) == [1, 4, 5]
    assert got[1][1:] == ("Ana", "12-3", "99", " ANA@exemplo.br", 3, 1, 2, 0, 1, 0, 0)
    assert got[4][1:] == ("Ana", "--", None, "", 1, 0, 0, 1, 0, 0, 0)
    assert got[5].registros == 1
    assert {tuple(r) for r in spark.read.parquet(f"{out}/mapa_clientes").collect()} == {(2, 1), (3, 1)}
    assert [r.cliente_id for r in spark.read.parquet(f"{out}/vendas").orderBy("id").collect()] == [1, 1, 77]
    assert spark.read.parquet(f"{out}/contatos").count() == 2
