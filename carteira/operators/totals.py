"""Stored sales totals that are brought up to date from changed sales alone.

Every change is written as signed rows: the sale as it was counts -1, the sale as it
is now +1. Their sums, added to the stored totals, give the new ones, so a refresh
reads the stored totals and the changed sales, but not the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.sources.schema import MONEY_SUM

GROUPS = ["mes", "funcionario_id", "status"]


def signed_totals(sales: DataFrame, sign: int = 1) -> DataFrame:
    """Number and value of sales per month, employee and exact status, times ``sign``."""
    return (sales.groupBy(F.date_format("data_venda", "yyyy-MM").alias("mes"), "funcionario_id", "status")
            .agg((sign * F.count(F.lit(1))).alias("total_vendas"),
                 (sign * F.coalesce(F.sum("valor_total"), F.lit(0))).cast(MONEY_SUM).alias("valor_total")))


def latest_versions(changes: DataFrame) -> DataFrame:
    """The last version of each changed sale; ``changes`` holds whole sales with a ``seq``."""
    columns = [c for c in changes.columns if c not in ("seq", "id")]
    return changes.groupBy("id").agg(F.max_by(F.struct(*columns), "seq").alias("_v")).select("id", "_v.*")


def refreshed_totals(totals: DataFrame, stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``totals`` of the ``stored`` sales after ``changes``, which insert or replace sales by id.

    Of several versions of a sale the one with the highest ``seq`` counts. Groups that
    have no sales any more disappear.
    """
    new = latest_versions(changes)
    replaced = stored.join(new.select("id"), "id", "left_semi")
    return (totals.unionByName(signed_totals(replaced, -1)).unionByName(signed_totals(new))
            .groupBy(*GROUPS).agg(F.sum("total_vendas").alias("total_vendas"),
                                  F.sum("valor_total").cast(MONEY_SUM).alias("valor_total"))
            .filter("total_vendas > 0"))
