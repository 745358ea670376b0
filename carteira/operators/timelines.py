"""What happened last before something else, along each customer's history.

Contacts, sales and decided leads of a customer are merged in order of time and
spread over tasks by ranges of that order, so a customer with a large share of all
rows doesn't end up in one task. What a range needs to know from earlier ones, such
as the last contact, is carried over (``functions/ordinal.py``).
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.ordinal import running_totals
from carteira.functions.skew import salted_lookup
from carteira.sources.tables import Tables


def full_days(start: Column, end: Column) -> Column:
    """Full 24-hour periods from ``start`` to ``end``, whatever the session's time zone."""
    return F.extract(F.lit("DAY"), end - start).cast("int")


def sale_last_contact(t: Tables) -> DataFrame:
    """Every sale with the last contact with its customer at or before the sale.

    Of contacts at the same time the one with the largest id counts. Sales without
    a customer, a time or an earlier contact have NULLs.
    """
    found = ["contato_id", "tipo", "funcionario_id", "data_contato"]
    sales = t.vendas.select("id", "cliente_id", "data_venda")
    dated = F.col("cliente_id").isNotNull() & F.col("data_venda").isNotNull()
    contacts = (t.contatos.filter(F.col("cliente_id").isNotNull() & F.col("data_contato").isNotNull())
                .select("cliente_id", F.col("data_contato").alias("_hora"), F.lit(0).alias("_venda"), "id",
                        F.struct(F.col("id").alias("contato_id"), *found[1:]).alias("_contato")))
    moments = contacts.unionByName(
        sales.filter(dated).select("cliente_id", F.col("data_venda").alias("_hora"), F.lit(1).alias("_venda"), "id"),
        allowMissingColumns=True)
    carried = running_totals(moments, [F.col("_hora"), F.col("_venda"), F.col("id")], {}, ["cliente_id"],
                             last={"_ultimo": F.col("_contato")})
    matched = (carried.filter("_venda = 1")
               .select("id", "cliente_id", F.col("_hora").alias("data_venda"), *[f"_ultimo.{c}" for c in found])
               .withColumn("dias", full_days(F.col("data_contato"), F.col("data_venda"))))
    return matched.unionByName(sales.filter(~dated), allowMissingColumns=True)


def contact_sessions(t: Tables, gap: timedelta = timedelta(days=30)) -> DataFrame:
    """Contacts of a customer that follow each other within ``gap``, joined into numbered sessions.

    A contact more than ``gap`` after the one before it starts a new session. Copies
    of a contact count once; those without a customer or a time are left out.
    """
    contacts = (t.contatos.filter(F.col("cliente_id").isNotNull() & F.col("data_contato").isNotNull())
                .select("id", "cliente_id", "data_contato").distinct())
    order, customer = [F.col("data_contato"), F.col("id")], ["cliente_id"]
    after = running_totals(contacts, order, {}, customer, last={"_anterior": F.col("data_contato")})
    starts = F.col("_anterior").isNull() | (F.col("data_contato") - F.col("_anterior") > F.lit(gap))
    marked = after.withColumn("_nova", starts.cast("int"))
    return (running_totals(marked, order, {"_sessoes": F.col("_nova")}, customer)
            .groupBy("cliente_id", (F.col("_sessoes") + F.col("_nova")).cast("int").alias("sessao"))
            .agg(F.min("data_contato").alias("inicio"), F.max("data_contato").alias("fim"),
                 F.count(F.lit(1)).alias("contatos")))


def channel_steps(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Steps between contact types on the way to decided leads, and the leads that saw each type.

    A lead's way leads from its start over its customer's contacts until the decision
    to 'Ganho' or 'Perdido'. Ways aren't built one by one: a contact lies on those of
    all leads of the customer that were decided later, which a running count gives.

    Returns ``de, para, ganho, passos`` (``de`` is NULL at the start, ``para`` at the
    end, where ``ganho`` tells which) and ``tipo, leads``.
    """
    leads = (t.leads.filter(F.col("estagio").isin("Ganho", "Perdido") & F.col("cliente_id").isNotNull()
                            & F.col("data_atualizacao").isNotNull())
             .select("cliente_id", "id", F.col("data_atualizacao").alias("_hora"),
                     (F.col("estagio") == "Ganho").alias("ganho"), F.lit(1).alias("_lead")))
    decided = leads.groupBy(F.col("cliente_id").alias("_cid")).agg(F.count(F.lit(1)).alias("_leads"),
                                                                  F.max("_hora").alias("_fim"))
    contacts = (t.contatos.select("cliente_id", "id", F.col("data_contato").alias("_hora"), "tipo").distinct()
                .withColumn("_lead", F.lit(0)))
    before = salted_lookup(contacts, "cliente_id", decided, "_cid", "inner").filter("_hora <= _fim").drop("_cid", "_fim")
    moments = running_totals(leads.unionByName(before, allowMissingColumns=True),
                             [F.col("_hora"), F.col("_lead"), F.col("id")], {"_antes": F.col("_lead")}, ["cliente_id"],
                             last={"de": F.col("tipo")})
    ways = F.when(F.col("_lead") == 1, 1).otherwise(F.col("_leads") - F.col("_antes"))
    steps = (moments.withColumn("_passos", ways).groupBy("de", F.col("tipo").alias("para"), "ganho")
             .agg(F.sum("_passos").alias("passos")))
    seen = (moments.filter("_lead = 0").groupBy("cliente_id", "tipo").agg(F.max(F.col("_leads") - F.col("_antes")).alias("_n"))
            .groupBy("tipo").agg(F.sum("_n").alias("leads")))
    return steps, seen


def chance_of_winning(steps: np.ndarray, won: np.ndarray, lost: np.ndarray) -> np.ndarray:
    """Chance that a walk from each state ends in won.

    ``steps[i, j]`` counts the steps from state ``i`` to ``j``, ``won`` and ``lost``
    those that end there.
    """
    leaving = steps.sum(axis=1) + won + lost
    return np.linalg.solve(np.diag(leaving) - steps, won)


def contact_channel_effect(t: Tables) -> DataFrame:
    """Per contact type, how much the chance to win a lead falls if all contacts of the type fail.

    Contacts are the steps of a Markov chain from a lead's start to 'Ganho' or
    'Perdido' (see :func:`channel_steps`). Its counted steps, one row per pair of
    types, are solved on the driver. No rows if no lead is won.
    """
    found, seen = channel_steps(t)
    rows, leads = found.collect(), {r.tipo: r.leads for r in seen.collect()}
    types = sorted(leads)
    # State 0 is the start.
    at = {None: 0} | {tipo: i + 1 for i, tipo in enumerate(types)}
    steps, ends = np.zeros((len(at), len(at))), np.zeros((2, len(at)))
    for r in rows:
        if r.ganho is None:
            steps[at[r.de], at[r.para]] = r.passos
        else:
            ends[int(r.ganho), at[r.de]] = r.passos
    lost, won = ends
    result = []
    if won.any():
        chance = chance_of_winning(steps, won, lost)[0]
        leads_to_won = won > 0
        for _ in at:
            leads_to_won |= (steps[:, leads_to_won] > 0).any(axis=1)
        for tipo in types:
            into = steps[:, at[tipo]].copy()
            without = steps.copy()
            without[:, at[tipo]] = 0
            left = chance_of_winning(without, won, lost + into)[0] if leads_to_won[at[tipo]] else chance
            result.append((tipo, leads[tipo], float(left), float(1 - left / chance)))
    return t.spark.createDataFrame(result, "tipo string, leads bigint, chance_sem double, efeito double")
