"""Sales reports over ``vendas`` and ``itens_venda``.

Pattern used throughout: filter the sales fact table first (the predicates
reach the Parquet scan), aggregate it per employee, month or status with a
map-side partial aggregate, and only then join the small result to the
employee table. The fact table is never joined before it is reduced, so one
very busy seller or the walk-in customer cannot skew a join.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.ordinal import number_rows
from carteira.functions.predicates import (
    active,
    in_period,
    in_range,
    is_completed_sale,
    is_live_sale,
    month_range,
    months_before,
    ratio,
    sum0,
)
from carteira.functions.shapes import or_empty
from carteira.functions.skew import salted_lookup
from carteira.session import materialize
from carteira.sources.schema import MONEY_SUM
from carteira.sources.tables import Tables


def _year_range(year: int) -> tuple[datetime, datetime]:
    return datetime(year, 1, 1), datetime(year + 1, 1, 1)


def _per_seller(sales: DataFrame, count_name: str = "total_vendas",
                value_name: str = "valor_total") -> DataFrame:
    return (sales.groupBy("funcionario_id")
            .agg(F.count(F.lit(1)).alias(count_name), sum0("valor_total").alias(value_name)))


def _with_seller_totals(employees: DataFrame, per_seller: DataFrame, count_name: str,
                        value_name: str) -> DataFrame:
    """Employees left-joined to pre-aggregated sales; employees without sales get zeros."""
    joined = employees.join(per_seller, employees["id"] == per_seller["funcionario_id"], "left")
    return (joined.drop("funcionario_id")
            .withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint"))
            .withColumn(value_name, F.coalesce(F.col(value_name), F.lit(0)).cast(MONEY_SUM)))


def sales_by_month(t: Tables, year: int) -> DataFrame:
    """Live sales of ``year`` per calendar month.

    ``valor_liquido`` subtracts ``desconto`` from ``valor_total`` although the
    stored total is already net of the discount; the report has always shown
    it that way, so the double subtraction is kept on purpose. A sale with
    either amount NULL adds nothing to it. Months without sales are absent.
    """
    lo, hi = _year_range(year)
    sales = t.vendas.filter(in_range("data_venda", lo, hi) & is_live_sale())
    return (sales.groupBy(F.month("data_venda").cast("int").alias("mes"))
            .agg(F.count(F.lit(1)).alias("total_vendas"),
                 sum0("valor_total").alias("valor_total"),
                 sum0(F.col("valor_total") - F.col("desconto"), "decimal(21,2)").alias("valor_liquido"))
            .orderBy("mes"))


def month_sales(t: Tables, as_of: date) -> DataFrame:
    """Sales (any status) whose ``data_venda`` falls in the calendar month of ``as_of``."""
    lo, hi = month_range(as_of)
    return t.vendas.filter(in_range("data_venda", lo, hi))


def month_sales_kpis(t: Tables, as_of: date) -> DataFrame:
    """One row: live sales count, revenue and average ticket of the month of ``as_of``."""
    live = month_sales(t, as_of).filter(is_live_sale())
    return (live.agg(F.count(F.lit(1)).alias("total_vendas_mes"),
                     sum0("valor_total").alias("receita_mes"))
            .withColumn("ticket_medio", ratio(F.col("receita_mes"), F.col("total_vendas_mes"))))


def trailing_monthly_sales(t: Tables, as_of: date) -> DataFrame:
    """Live sales per 'yyyy-MM' from midnight twelve months before ``as_of``, no upper bound.

    The window starts mid-month and has no end, so it spans thirteen calendar
    months plus any later ones.
    """
    since = months_before(as_of, 12)
    live = t.vendas.filter(in_range("data_venda", since, None) & is_live_sale())
    return (live.groupBy(F.date_format("data_venda", "yyyy-MM").alias("mes"))
            .agg(F.count(F.lit(1)).alias("total"), sum0("valor_total").alias("receita"))
            .orderBy("mes"))


def monthly_groups(t: Tables, as_of: date) -> DataFrame:
    """Sales since twelve months before ``as_of``, reduced in one pass and stored.

    One row per ``mes`` ('yyyy-MM'), ``funcionario_id`` and ``status``, with count ``_n`` and value ``_v``.
    """
    recent = t.vendas.filter(in_range("data_venda", months_before(as_of, 12), None))
    return materialize(recent.groupBy(F.date_format("data_venda", "yyyy-MM").alias("mes"), "funcionario_id", "status")
                       .agg(F.count(F.lit(1)).alias("_n"), F.sum("valor_total").alias("_v")), "monthly-sales")


def month_sales_by_status(t: Tables, as_of: date) -> DataFrame:
    """Count of the month's sales per exact status, cancelled and NULL included."""
    return (month_sales(t, as_of).groupBy("status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("status").asc_nulls_first()))


def month_sales_by_employee_name(t: Tables, as_of: date) -> DataFrame:
    """Live month sales per active employee name; namesakes merge, zeros kept."""
    per_seller = _per_seller(month_sales(t, as_of).filter(is_live_sale()), "total", "valor")
    staff = _with_seller_totals(t.funcionarios.filter(active()).select("id", "nome"), per_seller,
                                "total", "valor")
    return (staff.groupBy("nome")
            .agg(F.sum("total").cast("bigint").alias("total"), sum0("valor").alias("valor"))
            .orderBy(F.col("valor").desc(), F.col("nome").asc()))


def employee_performance(t: Tables, as_of: date) -> DataFrame:
    """Every active employee with the month's live sales, ranked by value."""
    per_seller = _per_seller(month_sales(t, as_of).filter(is_live_sale()))
    staff = t.funcionarios.filter(active()).select("id", "nome", "cargo", "foto_url")
    return (_with_seller_totals(staff, per_seller, "total_vendas", "valor_total")
            .withColumn("ticket_medio", ratio(F.col("valor_total"), F.col("total_vendas")))
            .withColumn("mes_atual", F.lit(as_of.month).cast("int"))
            .withColumn("ano_atual", F.lit(as_of.year).cast("int"))
            .orderBy(F.col("valor_total").desc(), F.col("id").asc()))


def employee_of_month(t: Tables, as_of: date) -> DataFrame:
    """The active employee with the greatest completed sales value this month.

    Someone is returned even when nobody sold (value 0, lowest id wins ties);
    no row only when no employee is active.
    """
    per_seller = _per_seller(month_sales(t, as_of).filter(is_completed_sale()),
                             "total_vendas", "valor_total_vendas")
    staff = t.funcionarios.filter(active()).select("id", "nome", "cargo", "foto_url")
    return (_with_seller_totals(staff, per_seller, "total_vendas", "valor_total_vendas")
            .orderBy(F.col("valor_total_vendas").desc(), F.col("id").asc()).limit(1))


def top_seller_of_month(t: Tables, as_of: date) -> DataFrame:
    """The active employee with the greatest live sales value this month.

    Live sales include pending ones, so this can differ from
    :func:`employee_of_month`, which counts completed sales only.
    """
    per_seller = _per_seller(month_sales(t, as_of).filter(is_live_sale()))
    staff = t.funcionarios.filter(active()).select("id", "nome")
    return (_with_seller_totals(staff, per_seller, "total_vendas", "valor_total")
            .select("id", "nome", "valor_total")
            .orderBy(F.col("valor_total").desc(), F.col("id").asc()).limit(1))


def sales_by_employee(t: Tables) -> DataFrame:
    """Every active employee with all-time live sales count and value."""
    per_seller = _per_seller(t.vendas.filter(is_live_sale()))
    staff = t.funcionarios.filter(active()).select("id", "nome")
    return (_with_seller_totals(staff, per_seller, "total_vendas", "valor_total")
            .orderBy(F.col("valor_total").desc(), F.col("id").asc()))


def employee_sales_stats(t: Tables) -> DataFrame:
    """Per employee, inactive included: all-time completed sales count, value, average ticket.

    The average divides by the number of sales, so a sale with a NULL amount
    lowers it.
    """
    per_seller = _per_seller(t.vendas.filter(is_completed_sale()), "total_vendas",
                             "valor_total_vendas")
    staff = t.funcionarios.select("id")
    return (_with_seller_totals(staff, per_seller, "total_vendas", "valor_total_vendas")
            .withColumnRenamed("id", "funcionario_id")
            .withColumn("ticket_medio", ratio(F.col("valor_total_vendas"), F.col("total_vendas"))))


def employee_ranking(t: Tables, start: str | date | None, end: str | date | None) -> DataFrame:
    """Active employees ranked by completed sales value in a day range.

    The sale predicates are applied to the sales before they meet the
    employees, so employees without sales in the range stay, with zeros.
    """
    sales = t.vendas.filter(is_completed_sale() & in_period("data_venda", start, end, False))
    per_seller = _per_seller(sales, "total_vendas", "valor_total_vendas")
    staff = t.funcionarios.filter(active()).select("id", "nome", "cargo", "foto_url")
    ranked = (_with_seller_totals(staff, per_seller, "total_vendas", "valor_total_vendas")
              .withColumn("ticket_medio", ratio(F.col("valor_total_vendas"), F.col("total_vendas"))))
    order = [F.col("valor_total_vendas").desc(), F.col("id").asc()]
    return number_rows(ranked, order).orderBy("posicao")


def monthly_commissions(t: Tables) -> DataFrame:
    """What each employee earned on completed sales, per month of sale.

    The rate applies to the month's sum, exactly, and the result is rounded once
    to cents. Sales without a date or a known employee are left out.
    """
    month = F.date_format("data_venda", "yyyy-MM").alias("mes")
    sums = (t.vendas.filter(is_completed_sale() & F.col("data_venda").isNotNull())
            .groupBy("funcionario_id", month)
            .agg(F.count(F.lit(1)).alias("total_vendas"), sum0("valor_total").alias("valor_total")))
    staff = t.funcionarios.select(F.col("id").alias("_fid"), "nome", "comissao_pct")
    rate = F.coalesce(F.col("comissao_pct"), F.lit(0).cast("decimal(5,2)"))
    earned = F.round(F.col("valor_total") * rate * F.lit("0.01").cast("decimal(3,2)"), 2).cast("decimal(20,2)")
    return (sums.join(staff, F.col("funcionario_id") == F.col("_fid"))
            .select("funcionario_id", "mes", "nome", "total_vendas",
                    F.col("valor_total").cast("decimal(20,2)").alias("valor_total"), "comissao_pct",
                    earned.alias("comissao")))


def _names(sales: DataFrame, t: Tables) -> DataFrame:
    customers = t.clientes.select(F.col("id").alias("_cid"), F.col("nome").alias("cliente_nome"))
    staff = t.funcionarios.select(F.col("id").alias("_fid"), F.col("nome").alias("funcionario_nome"))
    return (salted_lookup(sales, "cliente_id", customers, "_cid", "left")
            .join(staff, F.col("funcionario_id") == staff["_fid"], "left")
            .drop("_cid", "_fid"))


def list_sales(t: Tables, employee_id: int | None = None, customer_id: int | None = None,
               status: str | None = None, start: str | date | None = None,
               end: str | date | None = None, method: str | None = None) -> DataFrame:
    """Sales with customer and employee names, newest first.

    Filters left at None, '' or 0 are not applied; status and method compare
    exactly, the day range is inclusive of the whole end day.
    """
    sales = t.vendas
    if employee_id:
        sales = sales.filter(F.col("funcionario_id") == F.lit(employee_id))
    if customer_id:
        sales = sales.filter(F.col("cliente_id") == F.lit(customer_id))
    if status:
        sales = sales.filter(F.col("status") == F.lit(status))
    if method:
        sales = sales.filter(F.col("metodo_pagamento") == F.lit(method))
    if start or end:
        sales = sales.filter(in_period("data_venda", start, end, False))
    return (_names(sales, t)
            .orderBy(F.col("data_venda").desc_nulls_first(), F.col("id").desc()))


LINE_ITEM_TYPE = ("array<struct<id:bigint,produto_id:bigint,quantidade:int,"
                  "preco_unitario:decimal(10,2),subtotal:decimal(10,2),produto_nome:string,"
                  "unidade:string>>")


def sale_detail(t: Tables) -> DataFrame:
    """Each sale header with both names and its lines that name an existing product.

    Lines are collected per sale (a sale's lines are few), sorted by line id.
    Stored totals are shown as they are, even when they disagree with the lines.
    """
    products = t.produtos.select(F.col("id").alias("_pid"), F.col("nome").alias("produto_nome"),
                                 "unidade")
    lines = t.itens_venda.join(products, F.col("produto_id") == F.col("_pid"), "inner")
    items = (lines.groupBy("venda_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "id", "produto_id", "quantidade", "preco_unitario", "subtotal", "produto_nome",
                 "unidade"))).alias("itens")))
    headers = _names(t.vendas.select("id", "data_venda", "valor_total", "desconto", "status",
                                     "cliente_id", "funcionario_id"), t)
    detail = headers.join(items, headers["id"] == items["venda_id"], "left")
    return detail.select("id", "data_venda", "valor_total", "desconto", "status", "cliente_nome",
                         "funcionario_nome",
                         or_empty(F.col("itens"), LINE_ITEM_TYPE).alias("itens"))


def sale_total_mismatches(t: Tables) -> DataFrame:
    """Sales whose stored total is NULL or differs from line subtotals minus discount.

    Lines are summed per sale before the join, so a sale's header meets one
    pre-aggregated row. Status does not matter.
    """
    sums = t.itens_venda.groupBy("venda_id").agg(F.sum("subtotal").alias("_soma"))
    sales = t.vendas.select("id", "valor_total", "desconto")
    joined = sales.join(sums, sales["id"] == sums["venda_id"], "left")
    soma = F.coalesce(F.col("_soma"), F.lit(0)).cast(MONEY_SUM)
    expected = soma - F.coalesce(F.col("desconto"), F.lit(0))
    out = joined.select(
        F.col("id").alias("venda_id"), "valor_total", soma.alias("soma_itens"), "desconto",
        (F.col("valor_total") - expected).cast("decimal(22,2)").alias("diferenca"))
    return out.filter(F.col("valor_total").isNull() | (F.col("diferenca") != 0))


def approx_buyers_per_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers with live sales per 'yyyy-MM' (HyperLogLog++).

    Each month is one mergeable sketch, so a customer that buys in many
    partitions, or holds a large share of all sales, is still counted once per
    month without shuffling its rows together.
    """
    live = t.vendas.filter(is_live_sale() & F.col("data_venda").isNotNull())
    return (live.groupBy(F.date_format("data_venda", "yyyy-MM").alias("mes"))
            .agg(F.approx_count_distinct("cliente_id", rsd).cast("double").alias("compradores_aprox"))
            .orderBy("mes"))


def approx_sale_value_quantiles(t: Tables, year: int, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of live sale values per month.

    Rank error is at most 1/``accuracy`` of the month's sales.
    """
    lo, hi = _year_range(year)
    live = t.vendas.filter(in_range("data_venda", lo, hi) & is_live_sale()
                           & F.col("valor_total").isNotNull())
    q = F.percentile_approx("valor_total", [0.5, 0.9, 0.99], accuracy)
    agg = (live.groupBy(F.month("data_venda").cast("int").alias("mes"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("mes", "n", *[F.col("_q")[i].cast("double").alias(name)
                                    for i, name in enumerate(["p50", "p90", "p99"])]).orderBy("mes")


#: Products of a sale that one task pairs with each other.
PAIRED_PRODUCTS = 1000


def _product_pairs(baskets: DataFrame) -> DataFrame:
    """Every two products ``a < b`` of a sale, once.

    The products of a large sale are dealt to blocks, and each two blocks meet in a
    task of their own.
    """
    large = (baskets.groupBy("venda_id").agg(F.ceil(F.count(F.lit(1)) / PAIRED_PRODUCTS).cast("int").alias("_blocos"))
             .filter("_blocos > 1"))
    dealt = (baskets.join(large, "venda_id", "left").withColumn("_blocos", F.coalesce("_blocos", F.lit(1)))
             .withColumn("_bloco", F.pmod(F.xxhash64("produto_id"), F.col("_blocos")).cast("int"))
             .withColumn("_outro", F.explode(F.sequence(F.lit(0), F.col("_blocos") - 1))))
    first = dealt.select("venda_id", F.col("_bloco").alias("_i"), F.col("_outro").alias("_j"), F.col("produto_id").alias("a"))
    second = dealt.select("venda_id", F.col("_outro").alias("_i"), F.col("_bloco").alias("_j"), F.col("produto_id").alias("b"))
    return first.join(second, ["venda_id", "_i", "_j"]).filter("a < b").select("a", "b")


def product_companions(t: Tables, companions: int = 5, min_together: int = 3) -> DataFrame:
    """For each product, the ``companions`` products that most distinctly sell together with it.

    ``lift`` is how many times more often two products share a live sale than they
    would by chance; pairs in fewer than ``min_together`` sales are left out.
    Products in fewer sales than that can't form a pair and are dropped before lines
    of a sale meet. Each pair is counted once, then listed for both products.
    """
    live = t.vendas.filter(is_live_sale()).select(F.col("id").alias("venda_id"))
    lines = t.itens_venda.filter(F.col("produto_id").isNotNull()).select("venda_id", "produto_id").distinct()
    baskets = materialize(lines.join(live, "venda_id", "left_semi"), "baskets")
    total = baskets.select("venda_id").distinct().count()
    sold = materialize(baskets.groupBy("produto_id").agg(F.count(F.lit(1)).alias("_n"))
                       .filter(F.col("_n") >= min_together), "sold-products")
    usual = baskets.join(sold.select("produto_id"), "produto_id", "left_semi")
    pairs = (_product_pairs(usual).groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("vendas_juntas")).filter(F.col("vendas_juntas") >= min_together))
    both = pairs.select("vendas_juntas", F.explode(F.array(
        F.struct(F.col("a").alias("produto_id"), F.col("b").alias("companheiro_id")),
        F.struct(F.col("b").alias("produto_id"), F.col("a").alias("companheiro_id")))).alias("_p")
        ).select("_p.*", "vendas_juntas")
    counts = sold.select(F.col("produto_id").alias("companheiro_id"), F.col("_n").alias("_m"))
    scored = (both.join(sold, "produto_id").join(counts, "companheiro_id")
              # For one product lift grows with this share; whole numbers keep equal ratios equal.
              .withColumn("_share", F.expr("vendas_juntas * 1000000000000000000BD div _m")))
    best = Window.partitionBy("produto_id").orderBy(F.desc("_share"), F.desc("vendas_juntas"), "companheiro_id")
    top = scored.withColumn("posicao", F.row_number().over(best)).filter(F.col("posicao") <= companions)
    lift = (F.col("vendas_juntas").cast("double") * total) / (F.col("_n").cast("double") * F.col("_m"))
    return top.select("produto_id", "posicao", "companheiro_id", "vendas_juntas", lift.alias("lift"))
