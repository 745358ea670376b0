"""The command line lists runnable jobs and runs one by name."""

import contextlib
import io
import sys

from carteira import __main__ as cli
from tests.rows import table


def test_job_list_holds_jobs_only():
    names = dict(cli.job_names())
    assert {"sales_by_month", "validate_tables", "stream_sales_by_month", "post_sales"} <= set(names)
    assert "write_change_set" not in names and "tables" not in names


def test_runs_a_job_by_name(spark, data_root, monkeypatch):
    monkeypatch.setattr(sys, "argv", ["carteira", "operational_counts", f"{data_root}/sf0.001"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cli.main()
    assert "produtos_estoque_baixo" in out.getvalue()


def run(monkeypatch, *arguments) -> str:
    monkeypatch.setattr(sys, "argv", ["carteira", *map(str, arguments)])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cli.main()
    return out.getvalue()


def test_exports_land_in_the_named_folder(spark, data_root, tmp_path, monkeypatch):
    run(monkeypatch, "export_customers_csv", f"{data_root}/sf0.001", "--out", tmp_path / "out")
    assert list((tmp_path / "out" / "clientes_csv").glob("*.csv"))


def test_a_stream_goes_on_from_where_it_stopped(spark, tmp_path, monkeypatch):
    def deliver(*ids):
        table(spark, "contatos", [{"id": i, "tipo": "Email"} for i in ids]).write.mode("append").parquet(
            f"{tmp_path}/in/contatos")
        run(monkeypatch, "stream_contacts_dedup", tmp_path / "in", "--out", tmp_path / "out")
        return sorted(r.id for r in spark.read.parquet(f"{tmp_path}/out/contatos").collect())

    assert deliver(1, 2, 2) == [1, 2]
    assert deliver(2, 3) == [1, 2, 3]
