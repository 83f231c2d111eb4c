"""One row per company with its establishment, activity and partner counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.sources import tables


def company_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, establishments, active establishments, partners and head-office state.

    Establishments and partners are each reduced to one row per root before
    joining, so every join meets at most one row per key on each side.
    """
    comp = tables.read_table(spark, base_dir, "empresas").select("cnpj_basico", "razao_social_nome_empresarial")
    comp = comp.distinct()
    est = (
        tables.read_table(spark, base_dir, "estabelecimentos")
        .select("cnpj_basico", "cnpj_ordem", "situacao_cadastral", "uf")
        .distinct()
        .groupBy("cnpj_basico")
        .agg(
            F.count(F.lit(1)).alias("estabelecimentos"),
            F.count_if(F.col("situacao_cadastral") == "02").alias("ativos"),
            F.max(F.when(F.col("cnpj_ordem") == "0001", F.col("uf"))).alias("uf_matriz"),
        )
    )
    soc = tables.read_table(spark, base_dir, "socios").distinct().groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("socios"))
    return comp.join(est, "cnpj_basico", "left").join(soc, "cnpj_basico", "left").select(
        "cnpj_basico",
        "razao_social_nome_empresarial",
        F.coalesce("estabelecimentos", F.lit(0)).cast("long").alias("estabelecimentos"),
        F.coalesce("ativos", F.lit(0)).cast("long").alias("ativos"),
        F.coalesce("socios", F.lit(0)).cast("long").alias("socios"),
        "uf_matriz",
    )


COMPANY_PROFILE_SQL = (
    "WITH c AS (SELECT DISTINCT ON (cnpj_basico) cnpj_basico, razao_social_nome_empresarial FROM empresas), "
    "e AS (SELECT cnpj_basico, count(*) AS estabelecimentos, count(*) FILTER (WHERE situacao_cadastral = '02') AS ativos, "
    "max(CASE WHEN cnpj_ordem = '0001' THEN uf END) AS uf_matriz FROM (SELECT DISTINCT ON (cnpj_basico, cnpj_ordem) * "
    "FROM estabelecimentos) GROUP BY cnpj_basico), s AS (SELECT cnpj_basico, count(*) AS socios FROM "
    "(SELECT DISTINCT * FROM socios) GROUP BY cnpj_basico) SELECT c.cnpj_basico, c.razao_social_nome_empresarial, "
    "coalesce(e.estabelecimentos, 0)::BIGINT AS estabelecimentos, coalesce(e.ativos, 0)::BIGINT AS ativos, "
    "coalesce(s.socios, 0)::BIGINT AS socios, e.uf_matriz FROM c LEFT JOIN e USING (cnpj_basico) LEFT JOIN s USING (cnpj_basico)"
)
