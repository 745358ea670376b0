"""Amounts, stock and shares beyond those of everyday tables; all values are made up."""

import random
from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from carteira.functions.predicates import whole_percent
from carteira.operators import postings, quality
from carteira.plans import batch, jobs
from carteira.sources.tables import load_table
from carteira.streaming import sales as streams
from tests.rows import bundle
from tests.test_changes import sale_requests


def test_large_sales_are_accepted_and_load_again(spark, tmp_path):
    t = bundle(spark, vendas=[], itens_venda=[], funcionarios=[], clientes=[],
               produtos=[{"id": 1, "nome": "p", "estoque_atual": -2_000_000_000}])
    line = (1, 1_500_000_000, D("0.10"))
    change = postings.post_sales(t, sale_requests(spark, [(1, None, None, None, "Pix", "Concluída", "x" * 900, [line])]),
                                 datetime(2026, 7, 1))
    assert [(r.aceito, r.valor_total) for r in change.outcomes.collect()] == [(True, D("150000000.00"))]
    new = change.applied_to(t)
    for name in ("produtos", "vendas", "itens_venda"):
        getattr(new, name).write.parquet(f"{tmp_path}/{name}")
    assert load_table(spark, "produtos", str(tmp_path)).first().estoque_atual == -3_500_000_000
    assert load_table(spark, "vendas", str(tmp_path)).first().valor_total == D("150000000.00")
    assert load_table(spark, "itens_venda", str(tmp_path)).first().subtotal == D("150000000.00")


def test_whole_percentages_are_exact(spark):
    rng = random.Random(1)
    rows = [(100_000, 20_000_001), (1, 200), (0, 0)]
    rows += [(rng.randrange(w + 1), w) for w in (rng.randrange(1, 10**12) for _ in range(500))]
    got = spark.createDataFrame(rows, "p long, w long").select("p", "w", whole_percent(F.col("p"), F.col("w")).alias("x"))
    assert all(r.x == ((200 * r.p + r.w) // (2 * r.w) if r.w else 0) for r in got.collect())


@pytest.mark.parametrize("stream", [streams.run_stream_sales_by_month, streams.run_stream_stock_levels,
                                    streams.run_stream_contacts_dedup])
def test_streams_read_any_file_system(spark, data_root, stream):
    folder = f"{data_root}/sf0.001"
    assert stream(spark, f"file://{folder}").count() == stream(spark, folder).count() > 0


def test_conformed_tables_are_written(spark, data_root, tmp_path):
    old = jobs.tables(spark, f"{data_root}/sf0.001").servicos.drop("criado_em")
    now = datetime(2026, 7, 1)
    report = batch.conform_tables(spark, {"servicos": old}, str(tmp_path), now).collect()
    written = load_table(spark, "servicos", str(tmp_path))
    assert [tuple(r) for r in report] == [("servicos", old.count(), "criado_em")]
    assert [tuple(r) for r in written.select("criado_em").distinct().collect()] == [(now,)]


def test_rankings_do_not_gather_all_rows_in_one_window(spark, data_root):
    for job in (jobs.employee_ranking, jobs.active_goal_ranking):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert "row_number()" not in plan


def test_office_tables_are_listed_whole(spark, data_root):
    folder = f"{data_root}/sf0.001"
    t = jobs.tables(spark, folder)
    assert jobs.list_departments(spark, folder, include_inactive=True).count() == t.departamentos.count()
    assert jobs.list_appointments(spark, folder, None).count() == t.compromissos.count()
    starts = [r.data_inicio for r in jobs.list_campaigns(spark, folder).collect()]
    dated = [s for s in starts if s]
    assert starts == [None] * (len(starts) - len(dated)) + sorted(dated, reverse=True)
