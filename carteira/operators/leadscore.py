"""Win-chance model for open leads, trained on closed ones with Spark MLlib.

Closed leads (stage exactly 'Ganho' or 'Perdido') are the training set; the
label is "won". Features are built with DataFrame expressions: the log of
the lead value, its origin, responsible employee and role hashed into a fixed number
of columns, whether a customer is attached and the customer's number of leads.
A logistic regression is fitted by MLlib (distributed gradient steps over
the partitions) and every open lead is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import materialize
from carteira.sources.tables import Tables

WON, LOST = "Ganho", "Perdido"
#: Columns for all categories together, so the model keeps its size as employees are added.
CATEGORY_COLUMNS = 1 << 12


def _category(col: F.Column, missing: str) -> F.Column:
    """Category label for one-hot encoding; NULL and blank become ``missing``."""
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit(missing)).otherwise(col)


def lead_features(t: Tables) -> DataFrame:
    """Leads with model features and ``ganho`` (1.0 won, 0.0 lost, NULL open)."""
    leads = t.leads
    # Stored first, so that the join can split the leads of one busy customer, or of none.
    per_customer = materialize(leads.filter(F.col("cliente_id").isNotNull()).groupBy("cliente_id")
                               .agg(F.count(F.lit(1)).alias("_leads_cliente")), "leads-per-customer")
    staff = t.funcionarios.select(F.col("id").alias("_fid"), F.col("cargo").alias("_cargo"))
    feats = (leads.join(per_customer, "cliente_id", "left")
             .join(staff, F.col("responsavel_id") == F.col("_fid"), "left"))
    return feats.select(
        "id", "titulo", "estagio", "probabilidade", "cliente_id", "valor", "origem",
        F.log1p(F.greatest(F.coalesce(F.col("valor").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_valor"),
        _category(F.col("origem"), "(sem origem)").alias("origem_cat"),
        F.coalesce(F.col("responsavel_id").cast("string"), F.lit("(sem responsável)"))
        .alias("responsavel_cat"),
        _category(F.col("_cargo"), "(sem cargo)").alias("cargo_cat"),
        F.col("cliente_id").isNotNull().cast("double").alias("tem_cliente"),
        F.log1p(F.coalesce(F.col("_leads_cliente"), F.lit(0)).cast("double")).alias("log_leads_cliente"),
        F.when(F.col("estagio") == WON, F.lit(1.0))
        .when(F.col("estagio") == LOST, F.lit(0.0)).alias("ganho"))


def _win_model() -> Pipeline:
    cats = ["origem_cat", "responsavel_cat", "cargo_cat"]
    hashed = FeatureHasher(inputCols=cats, outputCol="categorias", numFeatures=CATEGORY_COLUMNS)
    assemble = VectorAssembler(
        inputCols=["log_valor", "tem_cliente", "log_leads_cliente", "categorias"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="ganho", maxIter=50,
                               regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[hashed, assemble, model])


@dataclass
class LeadModel:
    model: PipelineModel
    auc: float | None

    def score(self, leads: DataFrame) -> DataFrame:
        scored = self.model.transform(leads)
        return scored.withColumn("chance_ganho", vector_to_array("probability")[1])


def train_lead_model(features: DataFrame, holdout: float = 0.0, seed: int = 7) -> LeadModel:
    """Fits the model stages on closed leads; with ``holdout`` > 0 reports held-out ROC AUC."""
    # Every model stage and optimiser step scans the training rows: keep them in memory.
    closed = features.filter(F.col("ganho").isNotNull()).persist()
    try:
        auc = None
        if holdout > 0:
            train, test = closed.randomSplit([1 - holdout, holdout], seed)
            fitted = _win_model().fit(train)
            auc = BinaryClassificationEvaluator(labelCol="ganho").evaluate(fitted.transform(test))
        fitted = _win_model().fit(closed)
    finally:
        closed.unpersist()
    return LeadModel(fitted, auc)


def lead_win_model(t: Tables) -> DataFrame:
    """Every open lead (stage not 'Ganho' or 'Perdido', NULL included) with ``chance_ganho``."""
    feats = lead_features(t)
    model = train_lead_model(feats)
    open_leads = feats.filter(F.col("ganho").isNull())
    return (model.score(open_leads)
            .select("id", "titulo", "estagio", "origem", "valor", "probabilidade",
                    F.col("chance_ganho").cast("double").alias("chance_ganho"))
            .orderBy(F.col("chance_ganho").desc(), F.col("id").asc()))
