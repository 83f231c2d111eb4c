"""Models learned on the registry with Spark ML.

Feature preparation, training and scoring are Spark jobs: the training set
is never collected, and scoring is a distributed ``transform``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.plans.companies import one_per_company
from cadastro.plans.establishments import distinct_frame
from cadastro.plans.feed import events_frame
from cadastro.plans.hazards import TRAITS, declared_traits
from cadastro.session import ensure_checkpoint_dir
from cadastro.sources import tables

SIZE_LABELS = ["01", "03", "05"]
SEED = 42


def size_features(companies: DataFrame) -> DataFrame:
    capital = F.col("capital_social_da_empresa")
    return companies.select(
        "cnpj_basico",
        "porte_da_empresa",
        F.coalesce(F.log10(F.greatest(capital, F.lit(0.0)) + 1.0), F.lit(-1.0)).alias("log_capital"),
        capital.isNull().cast("double").alias("sem_capital"),
        F.coalesce("natureza_juridica", F.lit("?")).alias("natureza_juridica"),
        F.coalesce("qualificacao_do_responsavel", F.lit("?")).alias("qualificacao_do_responsavel"),
    )


def porte_imputation_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn the size class from capital, legal form and responsible role.

    Held out: labelled companies whose root ends in 0 or 1; the rest train a
    random forest.  Returns held-out companies with their true class and
    companies with unknown size ('00' or null), each with a predicted class.
    """
    comp = size_features(
        one_per_company(
            tables.companies(spark, base_dir),
            ["porte_da_empresa", "capital_social_da_empresa", "natureza_juridica", "qualificacao_do_responsavel"],
        )
    )
    labelled = comp.where(F.col("porte_da_empresa").isin(SIZE_LABELS) & (F.col("sem_capital") == 0.0))
    held = F.col("cnpj_basico").rlike("[01]\\z")
    train = labelled.where(~held)
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
        for c in ("natureza_juridica", "qualificacao_do_responsavel")
    ]
    indexed = Pipeline(stages=indexers).fit(train)
    # A tree needs a bin for each code, and one for codes it has not seen.
    bins = max(64, *(len(m.labels) + 1 for m in indexed.stages))
    label = StringIndexer(inputCol="porte_da_empresa", outputCol="label", handleInvalid="error")
    # Indexed (not one-hot) categories: the trees split them as categorical.
    assembler = VectorAssembler(
        inputCols=["log_capital", "natureza_juridica_idx", "qualificacao_do_responsavel_idx"], outputCol="features"
    )
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=100, maxDepth=6, maxBins=bins, seed=SEED
    )
    model = Pipeline(stages=[indexed, label, assembler, forest]).fit(train)
    back = IndexToString(inputCol="prediction", outputCol="porte_previsto", labels=model.stages[1].labels)
    unknown = comp.where(F.col("porte_da_empresa").isNull() | (F.col("porte_da_empresa") == "00"))
    scored_held = back.transform(model.transform(labelled.where(held))).select(
        "cnpj_basico", F.col("porte_da_empresa").alias("porte_real"), "porte_previsto"
    )
    scored_unknown = back.transform(model.transform(unknown)).select(
        "cnpj_basico", F.lit(None).cast("string").alias("porte_real"), "porte_previsto"
    )
    return scored_held.unionByName(scored_unknown)


def closure_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per active or closed establishment with company and feed features,
    and with what it declared at the end of its first year.

    Feed features count the establishment's distinct events other than
    closures (suspensions, unfit status, reactivations), so the label does
    not leak into them.
    """
    est = distinct_frame(
        tables.establishments(spark, base_dir),
        [
            "uf",
            "situacao_cadastral",
            "data_de_inicio_atividade",
            "identificador_matriz_filial",
            "cnae_fiscal_secundaria",
            "correio_eletronico",
            "cnae_fiscal_principal",
        ],
    ).where(F.col("situacao_cadastral").isin("02", "08"))
    comp = one_per_company(
        tables.companies(spark, base_dir), ["capital_social_da_empresa", "porte_da_empresa", "natureza_juridica"]
    )
    ev = (
        events_frame(tables.read_table(spark, base_dir, "atualizacoes_cadastrais"), ["cnpj_basico", "cnpj_ordem", "situacao_cadastral"])
        .where(F.col("situacao_cadastral").isNotNull() & (F.col("situacao_cadastral") != "08"))
        .groupBy("cnpj_basico", "cnpj_ordem")
        .agg(
            F.count(F.lit(1)).alias("eventos"),
            F.count_if(F.col("situacao_cadastral").isin("03", "04")).alias("suspensoes"),
        )
    )
    declared = tables.read_table(spark, base_dir, "declaracoes_iniciais").select("cnpj_basico", "cnpj_ordem", *declared_traits(), "tipo_de_imovel").distinct()
    declared = declared.withColumn("declarou", F.lit(1.0))
    secundarias = F.size(F.filter(F.split("cnae_fiscal_secundaria", ","), lambda x: F.trim(x) != ""))
    return (
        est.join(comp, "cnpj_basico", "left")
        .join(ev, ["cnpj_basico", "cnpj_ordem"], "left")
        .join(declared, ["cnpj_basico", "cnpj_ordem"], "left")
        .select(
            "cnpj_basico",
            "cnpj_ordem",
            "uf",
            (F.col("situacao_cadastral") == "08").cast("double").alias("label"),
            F.coalesce(F.year("data_de_inicio_atividade"), F.lit(0)).cast("double").alias("ano_inicio"),
            F.coalesce(F.log10(F.greatest("capital_social_da_empresa", F.lit(0.0)) + 1.0), F.lit(-1.0)).alias("log_capital"),
            (F.col("identificador_matriz_filial") == "1").cast("double").alias("matriz"),
            F.coalesce(secundarias.cast("double"), F.lit(0.0)).alias("n_secundarias"),
            F.col("correio_eletronico").isNotNull().cast("double").alias("tem_email"),
            F.coalesce(F.col("eventos"), F.lit(0)).cast("double").alias("eventos"),
            F.coalesce(F.col("suspensoes"), F.lit(0)).cast("double").alias("suspensoes"),
            *[F.coalesce(c, F.lit(0.0)).alias(c) for c in [*TRAITS, "declarou"]],
            F.coalesce("tipo_de_imovel", F.lit("?")).alias("imovel_cat"),
            F.coalesce("uf", F.lit("?")).alias("uf_cat"),
            F.coalesce("porte_da_empresa", F.lit("?")).alias("porte_cat"),
            F.coalesce(F.substring("cnae_fiscal_principal", 1, 2), F.lit("?")).alias("divisao_cat"),
        )
    )


def closure_risk(data: DataFrame) -> DataFrame:
    """Score the active rows of :func:`closure_features` by their risk of closure.

    A logistic regression learns closed (``label`` 1) against active (0) on 80%
    of establishments (seeded hash split); the held-out 20% give the area
    under the ROC curve reported beside each score.
    """
    ensure_checkpoint_dir(data.sparkSession)
    data = data.checkpoint()
    categories = [c for c in data.columns if c.endswith("_cat")]
    indexed, vectors = [f"{c}_idx" for c in categories], [f"{c}_vec" for c in categories]
    numeric = [c for c, kind in data.dtypes if kind == "double" and c != "label"]
    stages = [
        StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, *vectors], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    held = F.xxhash64(F.lit(SEED), "cnpj_basico", "cnpj_ordem") % 5 == 0
    model = Pipeline(stages=stages).fit(data.where(~held))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    auc = evaluator.evaluate(model.transform(data.where(held)))
    return model.transform(data.where("label = 0")).select(
        "cnpj_basico",
        "cnpj_ordem",
        "uf",
        vector_to_array("probability")[1].alias("risco_baixa"),
        F.lit(float(auc)).alias("auc_validacao"),
    )


def closure_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk of closure for every active establishment (see :func:`closure_risk`)."""
    return closure_risk(closure_features(spark, base_dir))
