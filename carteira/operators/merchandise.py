"""Margin, best sellers and customer loyalty from live sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.predicates import is_live_sale, sum0
from carteira.functions.skew import salted_lookup
from carteira.sources.schema import MONEY_SUM
from carteira.sources.tables import Tables

WIDE_SUM = "decimal(30,2)"


def margin_report(t: Tables) -> DataFrame:
    """Revenue less cost of sold products by category, employee and month, with all subtotals.

    ``total_*`` is true where a row sums over that column, which tells totals from
    groups of missing values. Lines without amount, quantity or a product with a cost
    only count in ``itens`` and ``sem_custo``. The lines are summed once; the subtotals
    are built from those sums.
    """
    groups = ["categoria", "funcionario_id", "mes"]
    sales = (t.vendas.filter(is_live_sale())
             .select(F.col("id").alias("_vid"), "funcionario_id", F.date_format("data_venda", "yyyy-MM").alias("mes")))
    products = t.produtos.select(F.col("id").alias("_pid"), "categoria", F.col("custo").alias("_unitario"))
    lines = t.itens_venda.select("venda_id", "produto_id", "quantidade", "subtotal")
    sold = salted_lookup(lines.join(sales, lines["venda_id"] == sales["_vid"]), "produto_id", products, "_pid")
    cost = F.col("quantidade") * F.col("_unitario")
    known = F.col("subtotal").isNotNull() & cost.isNotNull()
    summed = sold.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("itens"), F.count_if(~known).alias("sem_custo"),
        sum0(F.when(known, F.col("subtotal")), WIDE_SUM).alias("receita"),
        sum0(F.when(known, cost), WIDE_SUM).alias("custo"))
    return (summed.cube(*groups)
            .agg(*[(F.grouping(g) == 1).alias(f"total_{g.removesuffix('_id')}") for g in groups],
                 *[F.sum(c).alias(c) for c in ("itens", "sem_custo")],
                 *[F.sum(c).cast(WIDE_SUM).alias(c) for c in ("receita", "custo")])
            .withColumn("margem", (F.col("receita") - F.col("custo")).cast(WIDE_SUM))
            .select("total_categoria", "total_funcionario", "total_mes", *groups,
                    "itens", "sem_custo", "receita", "custo", "margem"))


def customer_cohorts(t: Tables) -> DataFrame:
    """Customers by month of their first purchase, and how many of them bought in each later month.

    Purchases are first summed per customer and month, so even the walk-in customer
    has no more rows than there are months.
    """
    month = F.year("data_venda") * 12 + F.month("data_venda") - 1
    monthly = (t.vendas.filter(is_live_sale() & F.col("cliente_id").isNotNull() & F.col("data_venda").isNotNull())
               .groupBy("cliente_id", month.alias("_mes")).agg(sum0("valor_total").alias("_valor")))
    first = F.min("_mes").over(Window.partitionBy("cliente_id"))
    by_cohort = (monthly.withColumn("_coorte", first)
                 .groupBy("_coorte", (F.col("_mes") - F.col("_coorte")).alias("meses"))
                 .agg(F.count(F.lit(1)).alias("clientes"), F.sum("_valor").cast(MONEY_SUM).alias("valor_total")))
    size = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("_coorte"))
    name = F.format_string("%04d-%02d", F.expr("_coorte div 12"), F.expr("_coorte % 12 + 1"))
    return by_cohort.select(name.alias("coorte"), "meses", size.alias("tamanho"), "clientes", "valor_total")


def monthly_product_sales(t: Tables) -> DataFrame:
    """Quantity of each product in live sales per month: ``mes, produto_id, quantidade``.

    Sums of months add up, so these rows answer any period without the sale lines.
    """
    sales = (t.vendas.filter(is_live_sale() & F.col("data_venda").isNotNull())
             .select(F.col("id").alias("venda_id"), F.date_format("data_venda", "yyyy-MM").alias("mes")))
    return (t.itens_venda.filter(F.col("produto_id").isNotNull() & F.col("quantidade").isNotNull())
            .join(sales, "venda_id").groupBy("mes", "produto_id").agg(F.sum("quantidade").alias("quantidade")))


def best_sellers(monthly: DataFrame, periods: list[tuple[str, str]], k: int = 20) -> DataFrame:
    """The ``k`` products sold most in each period of whole months, from :func:`monthly_product_sales`.

    ``periods`` holds first and last months as 'yyyy-MM'. Products without a positive
    sum have no row; equal sums are ranked by product id.
    """
    asked = monthly.sparkSession.createDataFrame(periods, "inicio string, fim string").distinct()
    months = F.sequence(F.to_date("inicio", "yyyy-MM"), F.to_date("fim", "yyyy-MM"), F.expr("INTERVAL 1 MONTH"))
    asked = (asked.select("inicio", "fim", F.explode(months).alias("_mes"))
             .select("inicio", "fim", F.date_format("_mes", "yyyy-MM").alias("mes")))
    best = Window.partitionBy("inicio", "fim").orderBy(F.desc("quantidade"), "produto_id")
    return (monthly.join(asked, "mes").groupBy("inicio", "fim", "produto_id").agg(F.sum("quantidade").alias("quantidade"))
            .filter("quantidade > 0").withColumn("posicao", F.row_number().over(best)).filter(F.col("posicao") <= k)
            .select("inicio", "fim", "posicao", "produto_id", "quantidade"))
