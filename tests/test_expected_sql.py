"""Every query that has a DuckDB SQL file beside its code returns the same rows as that SQL."""

import pathlib

import pytest

from carteira.plans import batch, jobs
from carteira.streaming import sales as streams
from carteira.streaming import tickets
from tests.duck import assert_same_rows

ROOT = pathlib.Path(__file__).resolve().parents[1] / "carteira"
SQL = {p.stem: p.read_text() for p in ROOT.rglob("*.sql")}

RUNNERS = {
    "deduct_stock": batch.deduct_stock,
    "service_display_table": batch.service_display_table,
    "export_customers_csv": batch.export_customers_csv,
    "export_sales_csv": batch.export_sales_csv,
    "copy_service_tables": batch.copy_service_tables,
    "validate_tables": batch.validate_tables,
    "best_sellers": batch.best_sellers,
    "reconcile_job_payments": batch.reconcile_job_payments,
    "stream_sales_by_month": streams.run_stream_sales_by_month,
    "stream_stock_levels": streams.run_stream_stock_levels,
    "stream_contacts_dedup": streams.run_stream_contacts_dedup,
    "stream_ticket_breaches": tickets.run_stream_ticket_breaches,
}


def runner(name):
    return RUNNERS.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(runner(name)(spark, data_dir), SQL[name], data_dir)
