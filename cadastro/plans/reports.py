"""The batch's standard reports, computed from typed tables (DataFrames)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators.profile import null_counts
from cadastro.plans.companies import capital_by_size_frame, capital_equals_frame, capital_summary_frame, name_contains_frame
from cadastro.plans.joined import starts_per_year_frame, with_total_frame
from cadastro.plans.partners import entry_years_frame


def registry_reports(spark: SparkSession, companies: DataFrame, establishments: DataFrame, partners: DataFrame) -> dict[str, DataFrame]:
    """Name -> report, each a lazy DataFrame; the SQL ones go through registered views."""
    years = entry_years_frame(partners)
    per_year = starts_per_year_frame(establishments, companies)
    companies.createOrReplaceTempView("empresas_tipadas")
    per_year.createOrReplaceTempView("inicios_por_ano")
    return {
        "empresas_capital_50": capital_equals_frame(companies, 50.0),
        "empresas_restaurante": name_contains_frame(companies, "RESTAURANTE"),
        "capital_por_porte": capital_by_size_frame(companies),
        "capital_resumo": capital_summary_frame(companies),
        "estabelecimentos_inicio": establishments.select(
            "nome_fantasia",
            "municipio",
            F.year("data_de_inicio_atividade").alias("ano_de_inicio_atividade"),
            F.month("data_de_inicio_atividade").alias("mes_de_inicio_atividade"),
        ),
        "socios_ano_entrada": years,
        "socios_nulos": null_counts(partners),
        "socios_recentes_top3": years.orderBy(F.desc_nulls_last("ano_de_entrada"), F.desc_nulls_last("faixa_etaria")).limit(3),
        "socios_lorena_dias": partners.where(
            F.col("nome_do_socio_ou_razao_social").startswith("LORENA") & F.col("nome_do_socio_ou_razao_social").endswith("DIAS")
        ).select("nome_do_socio_ou_razao_social"),
        "socios_entradas_por_ano": years.where(F.col("ano_de_entrada") >= 2010).groupBy("ano_de_entrada").count().orderBy("ano_de_entrada"),
        "inicios_por_ano": per_year,
        "inicios_com_total": with_total_frame(per_year, "frequencia"),
        "sql_capital_media_por_porte": spark.sql(
            "SELECT porte_da_empresa, MEAN(capital_social_da_empresa) AS Media FROM empresas_tipadas GROUP BY porte_da_empresa"
        ),
        "sql_inicios_com_total": spark.sql(
            "SELECT CAST(data_de_inicio AS STRING) AS data_de_inicio, frequencia AS count FROM inicios_por_ano "
            "UNION ALL SELECT 'Total', SUM(frequencia) FROM inicios_por_ano"
        ),
    }
