"""Companies that take over where a closed one left off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators.pairs import followed_within
from cadastro.plans.establishments import CLOSED, distinct_establishments_frame
from cadastro.plans.oracle import ESTABELECIMENTOS_D, ESTABELECIMENTOS_T
from cadastro.plans.partners import persons_frame
from cadastro.session import ensure_checkpoint_dir


def successor_companies(spark: SparkSession, base_dir: str, dias: int = 365) -> DataFrame:
    """Companies started up to ``dias`` days after another one closed, by the same people.

    A company is closed when all its establishments are, and it started with
    its first one.  ``socios_em_comum`` counts the persons in both.
    """
    ensure_checkpoint_dir(spark)
    dates = ["situacao_cadastral", "data_situacao_cadastral", "data_de_inicio_atividade"]
    companies = (
        distinct_establishments_frame(spark, base_dir, dates)
        .groupBy("cnpj_basico")
        .agg(
            F.bool_and(F.coalesce(F.col("situacao_cadastral") == CLOSED, F.lit(False))).alias("encerrada"),
            F.max("data_situacao_cadastral").alias("encerrada_em"),
            F.min("data_de_inicio_atividade").alias("iniciada_em"),
        )
    )
    people = persons_frame(spark, base_dir).distinct().join(companies, "cnpj_basico").checkpoint()
    closed = people.where("encerrada and encerrada_em is not null").select("nome", "documento", F.col("cnpj_basico").alias("encerrada"), "encerrada_em")
    started = people.where("iniciada_em is not null").select("nome", "documento", F.col("cnpj_basico").alias("sucessora"), "iniciada_em")
    return (
        followed_within(closed, started, ["nome", "documento"], "encerrada_em", "iniciada_em", dias)
        .where("encerrada <> sucessora")
        .groupBy("encerrada", "sucessora", "encerrada_em", "iniciada_em")
        .agg(F.count(F.lit(1)).alias("socios_em_comum"))
    )


SUCCESSOR_COMPANIES_SQL = (
    f"WITH {ESTABELECIMENTOS_T}, {ESTABELECIMENTOS_D}, c AS (SELECT cnpj_basico, bool_and(coalesce(situacao_cadastral = '08', false)) AS fim, "
    "max(data_situacao_cadastral) AS encerrada_em, min(data_de_inicio_atividade) AS iniciada_em FROM estabelecimentos_d GROUP BY 1), "
    "p AS (SELECT DISTINCT upper(regexp_replace(regexp_replace(nome_do_socio_ou_razao_social, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS nome, "
    "cnpj_ou_cpf_do_socio AS documento, cnpj_basico FROM socios WHERE identificador_de_socio = '2' AND nome_do_socio_ou_razao_social IS NOT NULL "
    "AND cnpj_ou_cpf_do_socio IS NOT NULL) "
    "SELECT a.cnpj_basico, b.cnpj_basico, x.encerrada_em, y.iniciada_em, count(*) FROM p a JOIN p b USING (nome, documento) "
    "JOIN c x ON x.cnpj_basico = a.cnpj_basico JOIN c y ON y.cnpj_basico = b.cnpj_basico "
    "WHERE a.cnpj_basico <> b.cnpj_basico AND x.fim AND y.iniciada_em - x.encerrada_em BETWEEN 0 AND 365 GROUP BY 1, 2, 3, 4"
)
