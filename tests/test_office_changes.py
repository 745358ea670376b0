"""Changes to departments, appointments and campaigns, also before any was stored."""

from datetime import datetime

import pytest

from carteira.plans import batch
from carteira.sources.tables import load_table

REQUIRED = {"departamentos": {"nome": "x"}, "campanhas": {"nome": "x"},
            "compromissos": {"titulo": "x", "data_inicio": datetime(2026, 1, 1)}}


@pytest.mark.parametrize("name", sorted(REQUIRED))
def test_insert_update_and_remove_in_a_table_not_stored_yet(spark, tmp_path, name):
    fields = REQUIRED[name]
    for parent in ("clientes", "funcionarios"):
        load_table(spark, "departamentos", "/none").select("id").write.parquet(f"{tmp_path}/in/{parent}")
    new = spark.createDataFrame([{"seq": i, **fields} for i in (1, 2, 3)])
    changed = spark.createDataFrame([{"seq": i, "id": i, **fields, "descricao": "y"} for i in (1, 9)])
    gone = spark.createDataFrame([(1, 2), (2, 8)], "seq bigint, id bigint")
    out = f"{tmp_path}/out"
    rows = batch.apply_changes(spark, f"{tmp_path}/in", name, new, changed, gone, out).orderBy("id").collect()
    if name == "departamentos":
        assert [(r.id, r.descricao, r.ativo) for r in rows] == [(1, "y", True), (2, "", False), (3, "", True)]
    else:
        assert [(r.id, r.descricao) for r in rows] == [(1, "y"), (3, "")]
    refused = spark.read.parquet(f"{out}/resultado/{name}").filter("not aceito").orderBy("operacao").collect()
    assert [(r.operacao, r.id, r.motivo) for r in refused] == [
        ("alteração", 9, "id não encontrado"), ("remoção", 8, "id não encontrado")]
