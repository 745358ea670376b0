"""Streams fed in two waves with a restart in between end equal to the batch answers."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from carteira.operators import engagement, postings, sales
from carteira.sources.tables import Tables
from carteira.streaming import sales as streams
from carteira.streaming import tickets
from tests.rows import table


def waves(df, folder, cut_col="id", parts=4):
    """Splits ``df`` at the median of ``cut_col`` and returns two writers for the halves."""
    cut = df.approxQuantile(cut_col, [0.5], 0.0)[0]

    def write(first: bool):
        half = df.filter(F.col(cut_col) <= cut) if first else df.filter(F.col(cut_col) > cut)
        half.repartitionByRange(parts, cut_col).write.mode("append").parquet(folder)
    return lambda: write(True), lambda: write(False)


def test_monthly_sales_stream_survives_a_restart(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    work = tempfile.mkdtemp(prefix="carteira-stream-")
    first, second = waves(t.vendas, f"{work}/in")
    first()
    streams.stream_sales_by_month(spark, f"{work}/in", f"{work}/out", 2025, files_per_batch=1)
    second()
    got = streams.stream_sales_by_month(spark, f"{work}/in", f"{work}/out", 2025,
                                        files_per_batch=1)
    want = sales.sales_by_month(t, 2025)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stock_stream_equals_batch_deduction(spark, data_root):
    d = f"{data_root}/odd"
    t = Tables(spark, d)
    work = tempfile.mkdtemp(prefix="carteira-stream-")
    first, second = waves(t.itens_venda, f"{work}/in")
    first()
    streams.stream_stock_levels(spark, f"{work}/in", d, f"{work}/out", files_per_batch=2)
    second()
    got = streams.stream_stock_levels(spark, f"{work}/in", d, f"{work}/out", files_per_batch=2)
    want = postings.deduct_stock(t).select("id", "estoque_atual")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_contact_stream_keeps_each_id_once_across_batches(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    work = tempfile.mkdtemp(prefix="carteira-stream-")
    contacts = t.contatos
    # Each wave holds every row once, so every repeated id arrives again in the second wave.
    contacts.repartition(3).write.parquet(f"{work}/in")
    streams.stream_contacts_dedup(spark, f"{work}/in", f"{work}/out", files_per_batch=1)
    contacts.dropDuplicates(["id"]).repartition(2).write.mode("append").parquet(f"{work}/in")
    got = streams.stream_contacts_dedup(spark, f"{work}/in", f"{work}/out", files_per_batch=1)
    assert got.count() == contacts.select("id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, contacts.distinct().collect()))


def test_each_ticket_breach_is_reported_once(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    work = tempfile.mkdtemp(prefix="carteira-stream-")
    first, second = waves(t.tickets, f"{work}/in")

    def run(as_of):
        rows = tickets.stream_ticket_breaches(spark, f"{work}/in", f"{work}/out", as_of, files_per_batch=2).collect()
        assert len({r.id for r in rows}) == len(rows)
        return {r.id for r in rows}

    first()
    earlier = run(datetime(2026, 6, 28))
    second()
    assert earlier <= run(datetime(2026, 6, 30))
    # No new tickets, but the clock goes on.
    later = run(datetime(2026, 7, 1))
    report = engagement.ticket_sla_report(t, datetime(2026, 7, 1)).agg(F.sum("violados")).first()[0]
    assert len(later) == report and run(datetime(2026, 7, 1)) == later


def test_a_waiting_ticket_that_is_solved_in_time_is_no_breach(spark):
    work = tempfile.mkdtemp(prefix="carteira-stream-")
    opened = datetime(2026, 1, 1)
    rows = [{"id": i, "titulo": "x", "status": "Aberto", "data_criacao": opened, "sla_horas": 24} for i in (1, 2)]

    def run(new, as_of):
        table(spark, "tickets", new).write.mode("append").parquet(f"{work}/in")
        found = tickets.stream_ticket_breaches(spark, f"{work}/in", f"{work}/out", as_of)
        return sorted(r.id for r in found.collect())

    assert run(rows, datetime(2026, 1, 1, 5)) == []
    solved = {**rows[0], "status": "Resolvido", "data_resolucao": datetime(2026, 1, 1, 9)}
    assert run([solved], datetime(2026, 1, 3)) == [2]
