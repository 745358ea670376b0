"""Numbering, duplicate groups, table checks, files, approximations and the lead model.

Customers, addresses, password hashes and amounts in these tests are made up.
"""

import glob
import os
import random
import tempfile
from datetime import datetime
from decimal import Decimal as D

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from carteira.operators import identity, leadscore, quality, sales
from carteira.plans import batch, jobs
from carteira.sources import files
from carteira.sources.tables import Tables
from tests.rows import bundle


def scratch() -> str:
    return tempfile.mkdtemp(prefix="carteira-test-")


def test_duplicate_groups_follow_chains_of_documents_and_emails(spark):
    t = bundle(spark, clientes=[
        {"id": 1, "nome": "a", "documento": "123.456.789-01", "email": None},
        {"id": 2, "nome": "b", "documento": "12345678901", "email": " B@X.test"},
        {"id": 3, "nome": "c", "documento": None, "email": "b@x.test\t"},
        {"id": 4, "nome": "d", "documento": "", "email": ""},
        {"id": 5, "nome": "e", "documento": "---", "email": None},
        {"id": 6, "nome": "f", "documento": "999", "email": "z@x.test"},
        {"id": 7, "nome": "g", "documento": "9-9-9", "email": None},
        {"id": 8, "nome": "h", "documento": None, "email": "Z@X.TEST"}])
    got = {r.cliente_id: (r.grupo, r.tamanho)
           for r in identity.customer_duplicate_groups(t).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 6: (6, 3), 7: (6, 3), 8: (6, 3)}


def test_duplicate_groups_on_a_long_chain(spark):
    n = 40
    rows = [{"id": i, "nome": "x", "documento": f"{i // 2}" if i % 2 == 0 else f"{(i - 1) // 2}",
             "email": f"m{(i + 1) // 2}@x.test"} for i in range(1, n + 1)]
    t = bundle(spark, clientes=rows)
    got = identity.customer_duplicate_groups(t).collect()
    assert {r.grupo for r in got} == {1} and len(got) == n


def test_table_check_counts_each_rule(spark):
    t = bundle(spark,
               clientes=[{"id": 1, "nome": "a"}, {"id": 1, "nome": "b"}, {"id": 2, "nome": None},
                         {"id": 3, "nome": "x" * 256}],
               servicos=[{"id": 1, "cliente_id": 9, "titulo": "t"}, {"id": 2, "cliente_id": 1,
                                                                      "titulo": "u"}],
               contatos=[{"id": 1, "cliente_id": 1, "tipo": "Email"},
                         {"id": 1, "cliente_id": 1, "tipo": "Email"}],
               funcionarios=[])
    report, checks = quality.validate_tables(t, ("clientes", "servicos", "contatos"))
    got = {(r.tabela, r.coluna, r.regra): r.linhas for r in report.collect()}
    assert got == {("clientes", "id", "unique"): 2, ("clientes", "nome", "not_null"): 1,
                   ("clientes", "nome", "length"): 1, ("servicos", "cliente_id", "foreign_key"): 1}
    by_name = {c.name: c for c in checks}
    assert by_name["contatos"].clean.count() == 2
    assert by_name["clientes"].clean.count() == 0


def test_customer_csv_round_trip_keeps_awkward_values(spark):
    t = bundle(spark, clientes=[
        {"id": 2, "nome": " Ana; \"A\" ", "documento": None, "whatsapp": "", "email": "a@x.test"},
        {"id": 1, "nome": "Bia\nSegunda linha", "documento": "1", "whatsapp": None, "email": None}])
    out = scratch()
    files.export_customers_csv(t, f"{out}/csv")
    back = files.read_csv(spark, f"{out}/csv", files.CUSTOMER_HEADER).collect()
    assert [tuple(r) for r in back] == [("2", " Ana; \"A\" ", "", "", "a@x.test"),
                                        ("1", "Bia\nSegunda linha", "1", "", "")]
    text = "".join(open(os.path.join(f"{out}/csv", f), encoding="utf-8").read()
                   for f in sorted(os.listdir(f"{out}/csv")) if f.endswith(".csv"))
    assert text.startswith("ID;Nome;Documento;WhatsApp;Email\n")
    assert '" Ana; ""A"" "' in text


def test_copy_is_a_full_refresh_on_rerun(spark, data_root):
    src = f"{data_root}/sf0.001"
    out = scratch()
    first = {r.tabela: (r.linhas, r.max_id) for r in batch.copy_service_tables(spark, src, out).collect()}
    again = {r.tabela: (r.linhas, r.max_id) for r in batch.copy_service_tables(spark, src, out).collect()}
    t = Tables(spark, src)
    assert first == again == {n: (t[n].count(), t[n].agg(F.max("id")).first()[0])
                              for n in ("clientes", "servicos", "financeiro")}


def test_backfill_is_repeatable_and_in_range(spark, data_root):
    src = f"{data_root}/odd"
    a = {r.id: r.criado_em for r in batch.backfill_service_dates(spark, src, seed=5).collect()}
    b = {r.id: r.criado_em for r in batch.backfill_service_dates(spark, src, seed=5).collect()}
    stored = {r.id: r.criado_em for r in Tables(spark, src).servicos.collect()}
    assert a == b and len(a) == len(stored)
    for i, ts in a.items():
        old = stored[i]
        if old is not None and old >= datetime(2020, 1, 1):
            assert ts == old
        else:
            assert datetime(2020, 1, 1) <= ts <= datetime(2026, 12, 31) and ts.time() == datetime.min.time()


def test_approximations_stay_within_their_error(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    live = t.vendas.filter((F.col("status").isNotNull()) & (F.col("status") != "Cancelada")
                           & F.col("data_venda").isNotNull())
    exact = {r.mes: r.n for r in live.groupBy(F.date_format("data_venda", "yyyy-MM").alias("mes"))
             .agg(F.countDistinct("cliente_id").alias("n")).collect()}
    approx = {r.mes: r.compradores_aprox for r in sales.approx_buyers_per_month(t).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    values = {}
    for r in live.filter((F.col("data_venda") >= "2025-01-01") & (F.col("data_venda") < "2026-01-01")
                         & F.col("valor_total").isNotNull()).select(
            F.month("data_venda").alias("m"), "valor_total").collect():
        values.setdefault(r.m, []).append(float(r.valor_total))
    for r in sales.approx_sale_value_quantiles(t, 2025).collect():
        vals = values[r.mes]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in vals) / len(vals) >= q - 0.01
            assert sum(x < v for x in vals) / len(vals) <= q + 0.01


def test_lead_model_beats_chance_on_held_out_leads(spark):
    rng = random.Random(11)
    # Made-up leads: referrals mostly win, cold calls mostly lose.
    rows = []
    for i in range(1, 801):
        origin = rng.choice(["Indicação", "Telefone"])
        won = rng.random() < (0.8 if origin == "Indicação" else 0.2)
        stage = ("Ganho" if won else "Perdido") if i <= 700 else "Proposta"
        rows.append({"id": i, "titulo": "l", "valor": D(str(rng.randint(100, 5000))),
                     "estagio": stage, "origem": origin, "cliente_id": None})
    t = bundle(spark, leads=rows, funcionarios=[])
    model = leadscore.train_lead_model(leadscore.lead_features(t), holdout=0.3)
    assert model.auc is not None and model.auc > 0.7
    scored = leadscore.lead_win_model(t).collect()
    assert len(scored) == 100 and all(0.0 <= r.chance_ganho <= 1.0 for r in scored)


def test_dashboard_parts_reconcile(spark, data_root):
    d = f"{data_root}/sf0.01"
    dash = jobs.service_dashboard(spark, d).first()
    assert sum(s.quantidade for s in dash.por_status) == dash.total_servicos
    assert sum(m.total for m in dash.por_metodo) == dash.total_recebido
    assert len(dash.top_clientes) <= 10
    sd = jobs.sales_dashboard(spark, d).first()
    assert sum(s["count"] for s in sd.status_vendas) >= sd.total_vendas_mes
    assert sum(e.total for e in sd.vendas_por_funcionario) <= sd.total_vendas_mes


def brute_force_groups(rows):
    """Union-find over customers sharing a normalised document or e-mail."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, doc, mail in rows:
        parent.setdefault(cid, cid)
        keys = []
        digits = "".join(ch for ch in (doc or "") if ch.isdigit())
        if digits:
            keys.append(("d", digits))
        email = (mail or "").strip().lower()
        if email:
            keys.append(("e", email))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    return {c: (min(g), len(g)) for g in members.values() if len(g) > 1 for c in g}


def test_duplicate_groups_match_a_brute_force_union_find(spark, data_root):
    for folder in ("sf0.01", "odd"):
        t = Tables(spark, f"{data_root}/{folder}")
        rows = [(r.id, r.documento, r.email) for r in t.clientes.collect()]
        got = {r.cliente_id: (r.grupo, r.tamanho)
               for r in identity.customer_duplicate_groups(t).collect()}
        assert got == brute_force_groups(rows)


def test_organized_tables_keep_rows_and_let_filters_skip_files(spark, data_root):
    src = f"{data_root}/sf0.01"
    out = scratch()
    report = {r.tabela: r.linhas for r in batch.organize_tables(spark, src, out).collect()}
    t = Tables(spark, src)
    assert report == {n: t[n].count() for n in files.LAYOUT_KEYS}
    organized = Tables(spark, out)
    assert sorted(map(tuple, organized.vendas.collect()), key=str) == sorted(
        map(tuple, t.vendas.collect()), key=str)
    month = jobs.month_sales_kpis(spark, out).first()
    assert month == jobs.month_sales_kpis(spark, src).first()
    ranges = []
    for path in sorted(glob.glob(f"{out}/vendas/*.parquet")):
        col = pq.read_table(path, columns=["data_venda"]).column(0).drop_null()
        if len(col):
            ranges.append((min(col.to_pylist()), max(col.to_pylist())))
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
