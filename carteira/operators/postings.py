"""Business change sets: onboarding, sales and stock, cancellations, lead moves, tickets.

Built on the generic steps of :mod:`carteira.operators.changes`: requests are
validated as whole records, ids are numbered in one ordered pass, and stock
moves are summed per product before they meet the product table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.keys import flag_keys, orphan_keys
from carteira.functions.ordinal import max_ids, running_totals
from carteira.functions.predicates import SALE_CANCELLED, SALE_COMPLETED, ntz
from carteira.operators.changes import (
    ALREADY_CANCELLED, NOT_FOUND, REQUIRED, ChangeSet, _apply_winners, _checked_updates,
    _latest_per_id, _only, _outcomes, _unknown_ids, column_checks, first_reason, type_checks,
    with_defaults,
)
from carteira.session import materialize
from carteira.sources.schema import spec
from carteira.sources.tables import Tables


# --- customers -------------------------------------------------------------

CUSTOMER_FIELDS = ("nome", "documento", "whatsapp", "email")


def onboard_customers(t: Tables, records: DataFrame, now: datetime) -> ChangeSet:
    """Each record makes a customer, a job and, when paid, a payment; all or nothing.

    ``records`` has ``seq``, ``cliente`` struct (all four fields required),
    ``servico`` struct and a nullable ``financeiro`` struct. The payment is
    made only when a method is given (not NULL or '') and the amount is
    positive. Customers are not de-duplicated. The whole record is validated
    before any id is assigned, so a rejected record makes nothing.
    """
    clientes, servicos, financeiro = spec("clientes"), spec("servicos"), spec("financeiro")
    flat = records.select(
        "seq",
        *[F.col("cliente")[c].alias(f"c_{c}") for c in CUSTOMER_FIELDS],
        *[F.col("servico")[c].alias(f"s_{c}") for c in
          ("titulo", "descricao", "valor_total", "prazo_entrega", "status")],
        F.col("financeiro")["valor_recebido"].alias("f_valor_recebido"),
        F.col("financeiro")["metodo_pagamento"].alias("f_metodo_pagamento"))
    checks = [(F.col(f"c_{c}").isNull(), REQUIRED) for c in CUSTOMER_FIELDS]
    checks.append((F.col("s_titulo").isNull(), REQUIRED))
    for table, prefix, names in ((clientes, "c_", CUSTOMER_FIELDS),
                                 (servicos, "s_", ("titulo", "status")),
                                 (financeiro, "f_", ("metodo_pagamento",))):
        for c in names:
            n = table.column(c).max_len
            checks.append((F.coalesce(F.length(F.col(f"{prefix}{c}")) > n, F.lit(False)),
                           f"{c} excede {n} caracteres"))
    pays = (F.col("motivo").isNull() & F.col("f_metodo_pagamento").isNotNull()
            & (F.col("f_metodo_pagamento") != F.lit(""))
            & F.coalesce(F.col("f_valor_recebido") > 0, F.lit(False)))
    checked = (flat.withColumn("motivo", first_reason(*checks))
               .withColumn("cria_pagamento", pays).persist())
    # One ordered pass numbers the accepted records and, among them, the payments.
    ok = running_totals(checked.filter(F.col("motivo").isNull()), [F.col("seq").asc()],
                        {"_antes": F.lit(1), "_pagos_antes": F.col("cria_pagamento").cast("int")})
    top = max_ids({"clientes": t.clientes, "servicos": t.servicos, "financeiro": t.financeiro})
    # Stored once: the rows of all three tables are built from it.
    ok = materialize(ok.withColumn("cliente_id", F.lit(top["clientes"]) + F.col("_antes") + 1)
                     .withColumn("servico_id", F.lit(top["servicos"]) + F.col("_antes") + 1)
                     .withColumn("pagamento_id", F.lit(top["financeiro"]) + F.col("_pagos_antes") + 1),
                     "accepted-records")
    paying = ok.filter("cria_pagamento")
    new_customers = ok.select(F.col("cliente_id").alias("id"),
                              *[F.col(f"c_{c}").alias(c) for c in CUSTOMER_FIELDS])
    new_jobs = ok.select(
        F.col("servico_id").alias("id"), "cliente_id", F.col("s_titulo").alias("titulo"),
        F.col("s_descricao").alias("descricao"),
        F.col("s_valor_total").cast("decimal(10,2)").alias("valor_total"),
        F.col("s_prazo_entrega").cast("date").alias("prazo_entrega"),
        F.coalesce(F.col("s_status"), F.lit("Pendente")).alias("status"),
        ntz(now).alias("criado_em"))
    new_payments = paying.select(
        F.col("pagamento_id").alias("id"), "servico_id",
        F.col("f_valor_recebido").cast("decimal(10,2)").alias("valor_recebido"),
        F.col("f_metodo_pagamento").alias("metodo_pagamento"),
        ntz(now).alias("data_pagamento"))
    outcomes = checked.select("seq", F.col("motivo").isNull().alias("aceito"), "motivo",
                              "cria_pagamento")
    return ChangeSet({}, outcomes, appended={
        "clientes": new_customers, "servicos": new_jobs, "financeiro": new_payments,
    }, cached=[checked])


# --- sales and stock -------------------------------------------------------

def stock_after(products: DataFrame, deltas: DataFrame, sign: int) -> DataFrame:
    """Products with ``estoque_atual`` moved by ``sign`` times the summed ``quantidade`` deltas.

    ``deltas`` has ``produto_id`` and ``quantidade``; it is summed per product
    (map-side partial sums, so a best-selling product is not one hot group)
    before the join. NULL stored stock stays NULL; stock may go negative. It
    becomes a bigint, as the sum of many lines can leave the integer range.
    """
    products = products.withColumn("estoque_atual", F.col("estoque_atual").cast("bigint"))
    sums = (deltas.filter(F.col("produto_id").isNotNull() & F.col("quantidade").isNotNull())
            .groupBy("produto_id").agg(F.sum("quantidade").alias("_delta")))
    joined = products.join(sums, products["id"] == sums["produto_id"], "left")
    moved = F.col("estoque_atual") + F.lit(sign) * F.coalesce(F.col("_delta"), F.lit(0))
    return joined.select(*[moved.alias("estoque_atual") if c == "estoque_atual" else F.col(c)
                           for c in products.columns])


def completed_lines(t: Tables) -> DataFrame:
    """Lines of sales whose status is exactly 'Concluída'."""
    done = t.vendas.filter(F.col("status") == F.lit(SALE_COMPLETED)).select(
        F.col("id").alias("_vid"))
    return t.itens_venda.join(done, F.col("venda_id") == F.col("_vid"), "left_semi")


def deduct_stock(t: Tables) -> DataFrame:
    """``produtos`` with the line quantities of every completed sale subtracted."""
    return stock_after(t.produtos, completed_lines(t), -1)


def post_sales(t: Tables, sales: DataFrame, now: datetime) -> ChangeSet:
    """Posts sales with their lines, then deducts stock for completed ones.

    ``sales`` has ``seq``, the header fields and ``itens`` =
    array<struct<produto_id, quantidade, preco_unitario>>. One bad line (no
    product, unknown product, no quantity, no price), an unknown employee or
    customer, or a header field of a wrong type or length rejects the whole sale;
    the reason given is that of the first bad line. Line subtotal = quantity times the
    request's unit price; header total = sum of subtotals minus the discount
    (NULL discount counts 0), which may be negative; a sale without lines
    totals minus the discount.
    """
    vendas = spec("vendas")
    requests = with_defaults(sales, vendas, now, keep=("seq", "itens"))
    lines = requests.select("seq", F.posexplode("itens").alias("pos", "item")).select(
        "seq", "pos", F.col("item")["produto_id"].alias("produto_id"),
        F.col("item")["quantidade"].try_cast("int").alias("quantidade"),
        F.col("item")["preco_unitario"].try_cast("decimal(10,2)").alias("preco_unitario"))
    products = t.produtos.select(F.col("id").alias("_pid"))
    lines = (lines.join(products, F.col("produto_id") == F.col("_pid"), "left")
             .withColumn("subtotal", (F.col("quantidade") * F.col("preco_unitario"))
                         .cast("decimal(20,2)"))
             .persist())
    line_bad = first_reason(
        (F.col("produto_id").isNull(), "item sem produto"),
        (F.col("_pid").isNull(), "produto inexistente"),
        (F.col("quantidade").isNull(), "item sem quantidade"),
        (F.col("preco_unitario").isNull(), "item sem preço"))
    per_sale = (lines.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n_itens"),
        F.min(F.when(line_bad.isNotNull(), F.struct(F.col("pos"), line_bad.alias("r"))))["r"]
        .alias("_linha_ruim"),
        F.sum("subtotal").alias("_soma")))
    checked = requests.drop("itens").join(per_sale, "seq", "left")
    checked = flag_keys(checked, {
        "_sem_func": ("funcionario_id", orphan_keys(requests, "funcionario_id", t.funcionarios)),
        "_sem_cli": ("cliente_id", orphan_keys(requests, "cliente_id", t.clientes))})
    total = (F.coalesce(F.col("_soma"), F.lit(0)).cast("decimal(20,2)")
             - F.coalesce(F.col("desconto"), F.lit(0))).cast("decimal(20,2)")
    checked = checked.withColumn("_total", total)
    checks = [(F.col("_linha_ruim").isNotNull(), F.col("_linha_ruim")),
              (F.col("_sem_func"), F.lit("funcionario_id inexistente")),
              (F.col("_sem_cli"), F.lit("cliente_id inexistente")),
              *[(c, F.lit(r)) for c, r in type_checks(checked) + column_checks(vendas)]]
    motivo = F.coalesce(*[F.when(c, r) for c, r in checks], F.lit(None).cast("string"))
    checked = (checked.withColumn("motivo", motivo)
               .withColumn("n_itens", F.coalesce(F.col("n_itens"), F.lit(0)).cast("bigint"))
               .persist())
    # One ordered pass gives each accepted sale its id and the id of its first line.
    accepted = running_totals(checked.filter(F.col("motivo").isNull()), [F.col("seq").asc()],
                              {"_vendas_antes": F.lit(1), "_linhas_antes": F.col("n_itens")})
    top = max_ids({"vendas": t.vendas, "itens_venda": t.itens_venda})
    # Stored once: the sales, their lines and the stock are all built from it.
    accepted = materialize(accepted
                           .withColumn("id", F.lit(top["vendas"]) + F.col("_vendas_antes") + 1)
                           .withColumn("_linha_base", F.lit(top["itens_venda"]) + F.col("_linhas_antes")),
                           "accepted-sales")
    new_sales = accepted.withColumn("valor_total", F.col("_total")) \
        .select(*vendas.names)
    ok_lines = lines.join(accepted.select("seq", F.col("id").alias("venda_id"), "status",
                                          "_linha_base"), "seq", "inner")
    new_lines = ok_lines.select(
        (F.col("_linha_base") + F.col("pos") + 1).cast("bigint").alias("id"), "venda_id",
        "produto_id", "quantidade", "preco_unitario", "subtotal")
    sold = ok_lines.filter(F.col("status") == F.lit(SALE_COMPLETED))
    outcomes = checked.select(
        "seq", F.col("motivo").isNull().alias("aceito"), "motivo", "n_itens",
        F.when(F.col("motivo").isNull(), F.col("_total")).cast("decimal(20,2)").alias("valor_total"))
    return ChangeSet({"produtos": stock_after(t.produtos, sold, -1)}, outcomes,
                     appended={"vendas": new_sales, "itens_venda": new_lines},
                     cached=[checked, lines])


def cancel_sales(t: Tables, requests: DataFrame) -> ChangeSet:
    """Cancels sales and puts their lines back in stock.

    ``requests`` has ``seq`` and ``venda_id``. Unknown sales are rejected
    ('não encontrada'), sales already 'Cancelada' too ('já cancelada'); a
    repeated id is applied by its first request and later copies find it
    cancelled. Every line of an accepted sale is restocked, even for a
    pending sale that never deducted stock.
    """
    sales = t.vendas.select(F.col("id").alias("_vid"), F.col("status").alias("_status"))
    first = requests.groupBy("venda_id").agg(F.min("seq").alias("_first"))
    joined = (requests.join(sales, F.col("venda_id") == F.col("_vid"), "left")
              .join(first, "venda_id", "left"))
    motivo = first_reason((F.col("_vid").isNull(), NOT_FOUND),
                          (F.col("_status") == F.lit(SALE_CANCELLED), ALREADY_CANCELLED),
                          (F.col("seq") != F.col("_first"), ALREADY_CANCELLED))
    checked = joined.select("seq", "venda_id", motivo.alias("motivo")).persist()
    accepted = checked.filter(F.col("motivo").isNull()).select(F.col("venda_id").alias("_hit"))
    current = t.vendas
    marked = current.join(accepted, current["id"] == accepted["_hit"], "left")
    new_sales = marked.select(*[
        (F.when(F.col("_hit").isNotNull(), F.lit(SALE_CANCELLED)).otherwise(F.col("status"))
         .alias("status") if c == "status" else F.col(c)) for c in current.columns])
    back = t.itens_venda.join(accepted, F.col("venda_id") == F.col("_hit"), "left_semi")
    outcomes = checked.select("seq", "venda_id", F.col("motivo").isNull().alias("aceito"),
                              "motivo")
    return ChangeSet({"vendas": new_sales,
                      "produtos": stock_after(t.produtos, back, 1)},
                     outcomes, cached=[checked])


# --- leads and tickets -----------------------------------------------------

# Win probability (percent) that a lead takes when it moves to each stage;
# any other stage gets 20.
STAGE_PROBABILITY = {
    "Prospecção": 20,
    "Qualificação": 40,
    "Proposta": 60,
    "Negociação": 80,
    "Fechamento": 95,
    "Ganho": 100,
    "Perdido": 0,
}
DEFAULT_PROBABILITY = 20


def stage_probability(stage: Column) -> Column:
    table = F.create_map(*[x for k, v in STAGE_PROBABILITY.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(table, stage), F.lit(DEFAULT_PROBABILITY)).cast("int")


def move_leads(t: Tables, moves: DataFrame, now: datetime) -> ChangeSet:
    """Moves leads to a stage: stamps ``data_atualizacao`` and sets the stage's probability.

    ``moves`` has ``seq``, ``id`` and ``estagio``. Any move is allowed; the
    highest ``seq`` per lead wins; unknown ids are rejected.
    """
    outcome = _unknown_ids(moves, t.leads)
    winners = _latest_per_id(moves, ["estagio"])
    new = _apply_winners(t.leads, winners, ["estagio"], {
        "probabilidade": stage_probability(F.col("_new_estagio")),
        "data_atualizacao": ntz(now),
    })
    return ChangeSet({"leads": new}, _outcomes(outcome, "id"))


TICKET_FIELDS = ["titulo", "descricao", "prioridade", "status", "funcionario_id", "sla_horas"]
RESOLVED = "Resolvido"


def update_tickets(t: Tables, changes: DataFrame, now: datetime) -> ChangeSet:
    """Applies ticket changes; the last ``seq`` per ticket sets the fields.

    ``data_resolucao`` becomes ``now`` when any accepted request of the batch
    for the ticket set status exactly 'Resolvido', even if a later one reopened
    it; otherwise the stored value stays. Requests for unknown ids, or whose new
    values break a rule of the table, are rejected.
    """
    spec_t = spec("tickets")
    filled = _only(with_defaults(changes, spec_t, now, keep=("seq", "id")), TICKET_FIELDS)
    checked = _checked_updates(t, "tickets", filled, TICKET_FIELDS).persist()
    packed = F.struct(*[F.col(c) for c in TICKET_FIELDS])
    winners = (checked.filter(F.col("motivo").isNull()).groupBy("id")
               .agg(F.max_by(packed, F.col("seq")).alias("_w"),
                    F.bool_or(F.coalesce(F.col("status") == F.lit(RESOLVED), F.lit(False)))
                    .alias("_x_resolved"))
               .select("id", "_x_resolved", *[F.col("_w")[c].alias(c) for c in TICKET_FIELDS]))
    new = _apply_winners(t.tickets, winners, TICKET_FIELDS, {
        "data_resolucao": F.when(F.col("_x_resolved"), ntz(now))
        .otherwise(F.col("data_resolucao")),
    })
    return ChangeSet({"tickets": new}, _outcomes(checked, "id"), cached=[checked])
