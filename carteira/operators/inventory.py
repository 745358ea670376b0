"""Products and stock (``produtos``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.predicates import active, by_name, contains_ci, filter_active
from carteira.functions.shapes import combine_rows
from carteira.sources.tables import Tables


def list_products(t: Tables, q: str | None = None, category: str | None = None,
                  active_flag=True) -> DataFrame:
    """Product search on name or barcode plus a category substring, by name then id."""
    products = filter_active(t.produtos, active_flag)
    if q:
        products = products.filter(contains_ci("nome", q) | contains_ci("codigo_barras", q))
    if category:
        products = products.filter(contains_ci("categoria", category))
    return products.orderBy(by_name("nome").asc_nulls_last(), F.col("id").asc())


def lookup_products(t: Tables, ids: DataFrame) -> DataFrame:
    """Products whose id is in the one-column DataFrame ``ids``, inactive ones included.

    A semi join: each product appears once however often its id is listed, and
    the ids never leave the cluster.
    """
    wanted = ids.select(F.col(ids.columns[0]).alias("_pick"))
    return t.produtos.join(wanted, F.col("id") == F.col("_pick"), "left_semi")


def _low_stock() -> F.Column:
    return F.coalesce(F.col("estoque_atual") <= F.col("estoque_minimo"), F.lit(False))


def low_stock_products(t: Tables) -> DataFrame:
    """Active products at or below their minimum stock, lowest stock first."""
    low = t.produtos.filter(active() & _low_stock())
    return (low.select("id", "nome", "categoria", "estoque_atual", "estoque_minimo", "unidade")
            .orderBy(F.col("estoque_atual").asc(), F.col("id").asc()))


def product_categories(t: Tables) -> DataFrame:
    """Distinct exact categories of active products, without NULL and ''."""
    cats = (t.produtos.filter(active() & F.col("categoria").isNotNull()
                              & (F.col("categoria") != F.lit("")))
            .select("categoria").distinct())
    return cats.orderBy(by_name("categoria").asc())


def inventory_summary(t: Tables) -> DataFrame:
    """Per exact category of active products: count, stock, stock value at sale price, alerts.

    The stock value multiplies stock by ``preco`` (the sale price, not the
    cost); negative stock subtracts and a NULL factor skips the product.
    """
    products = t.produtos.filter(active())
    return (products.groupBy("categoria")
            .agg(F.count(F.lit(1)).alias("total_produtos"),
                 F.coalesce(F.sum("estoque_atual"), F.lit(0)).cast("bigint").alias("estoque_total"),
                 F.coalesce(F.sum(F.col("estoque_atual") * F.col("preco")), F.lit(0))
                 .cast("decimal(38,2)").alias("valor_estoque"),
                 F.count_if(_low_stock()).alias("alertas"))
            .orderBy(F.col("categoria").asc_nulls_first()))


def operational_counts(t: Tables) -> DataFrame:
    """One row: active low-stock products and active employees."""
    low = t.produtos.agg(F.count_if(active() & _low_stock()).alias("produtos_estoque_baixo"))
    staff = t.funcionarios.agg(F.count_if(active()).alias("funcionarios_ativos"))
    return combine_rows(low, staff)
