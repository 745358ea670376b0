"""When open leads are likely to be decided, and what revenue to expect from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.predicates import ntz
from carteira.operators.timelines import full_days
from carteira.session import materialize
from carteira.sources.tables import Tables


def leads_by_age(t: Tables, as_of: datetime) -> DataFrame:
    """Leads per age in days: ``idade, leads, decididos, abertos, peso``.

    The age of a decided lead is the time it took, that of an open one the time since
    its creation, NULL if unknown. ``peso`` sums value times probability of open leads.
    Leads created after ``as_of`` and decided ones with impossible times are left out.
    """
    now = ntz(as_of)
    decided = F.coalesce(F.col("estagio").isin("Ganho", "Perdido"), F.lit(False))
    created, end = F.col("data_criacao"), F.when(decided, F.col("data_atualizacao")).otherwise(now)
    weight = F.coalesce(F.col("valor") * F.col("probabilidade") / 100, F.lit(0)).cast("double")
    return (t.leads.filter((created <= end) & (end <= now) | created.isNull() & ~decided)
            .groupBy(full_days(created, end).alias("idade"))
            .agg(F.count(F.lit(1)).alias("leads"), F.count_if(decided).alias("decididos"),
                 F.count_if(~decided).alias("abertos"),
                 F.coalesce(F.sum(F.when(~decided, weight)), F.lit(0.0)).alias("peso")))


def undecided_curve(by_age: DataFrame) -> DataFrame:
    """Share of leads still undecided after each day of age: ``idade, restante``.

    Of the leads that reach an age, open ones included, some are decided at it; the
    rest goes on. An open lead so counts as undecided up to its age and says nothing
    about later ones. The table has one row per day, up to the highest age.
    """
    by_day = Window.orderBy("idade")
    reached = F.sum("leads").over(Window.orderBy(F.desc("idade")))
    curve = (by_age.filter("idade IS NOT NULL").withColumn("_alcancam", reached)
             .select("idade", F.product(1 - F.col("decididos") / F.col("_alcancam")).over(by_day).alias("restante"),
                     F.lead("idade").over(by_day).alias("_proxima")))
    days = F.sequence("idade", F.coalesce(F.col("_proxima") - 1, F.col("idade")))
    return curve.select(F.explode(days).alias("idade"), "restante")


def lead_revenue_forecast(t: Tables, as_of: datetime) -> DataFrame:
    """Expected revenue of open leads per month of their decision, from ``as_of`` on.

    The chance that a lead is decided in a month is the fall of the undecided share
    over that month's ages, relative to the share at its present age. The row without
    a month holds what remains beyond the highest known age, and leads of unknown age.
    """
    by_age = materialize(leads_by_age(t, as_of), "leads-by-age")
    curve = materialize(undecided_curve(by_age), "undecided-leads")
    oldest = curve.agg(F.max("idade").alias("_max"), F.min("restante").alias("_fim")).first()
    today = F.lit(as_of.date())
    highest = F.lit(oldest["_max"]).cast("int")
    waiting = by_age.filter("abertos > 0").join(curve, "idade", "left").select("idade", "peso", "restante")
    months = F.sequence(F.trunc(today, "month"), F.date_add(today, highest - F.col("idade")),
                        F.expr("INTERVAL 1 MONTH"))

    def share_at(age: str, name: str) -> DataFrame:
        return curve.select(F.col("idade").alias(age), F.col("restante").alias(name))

    spread = (waiting.filter("idade IS NOT NULL").withColumn("_mes", F.explode(months))
              .withColumn("_de", F.col("idade") + F.greatest(F.lit(0), F.date_diff("_mes", today) - 1))
              .withColumn("_ate", F.least(highest, F.col("idade") + F.date_diff(F.last_day("_mes"), today)))
              .join(share_at("_de", "_antes"), "_de").join(share_at("_ate", "_depois"), "_ate")
              .filter("_antes > _depois"))
    expected = F.col("peso") * (F.col("_antes") - F.col("_depois")) / F.col("restante")
    by_month = (spread.groupBy(F.date_format("_mes", "yyyy-MM").alias("mes"))
                .agg(F.sum(expected).alias("receita_esperada")))
    rest = F.sum(F.col("peso") * F.coalesce(F.lit(oldest["_fim"]) / F.col("restante"), F.lit(1.0)))
    return by_month.unionByName(waiting.agg(F.lit(None).cast("string").alias("mes"),
                                            F.coalesce(rest, F.lit(0.0)).alias("receita_esperada")))
