"""Companies as nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators.lookup import join_reference
from cadastro.plans.establishments import distinct_establishments_frame
from cadastro.session import work_dir
from cadastro.sources import tables

COMPANY = ["cnpj_basico", "razao_social_nome_empresarial", "natureza_juridica", "porte_da_empresa", "capital_social_da_empresa"]
PARTNER = ["nome_do_socio_ou_razao_social", "cnpj_ou_cpf_do_socio", "qualificacao_do_socio", "data_de_entrada_sociedade"]


def company_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One document per registered company with its establishments and partners inside.

    Establishments are in the order of their number, partners (each different
    one once) in that of their values; a company without any has an empty list.
    Written as JSON, one document per line, for a search service to load, and
    returned as read back.  A rerun replaces the documents in ``out_dir``.
    """
    columns = ["cnpj_dv", "nome_fantasia", "situacao_cadastral", "data_de_inicio_atividade", "cnae_fiscal_principal", "uf", "municipio"]
    activities = tables.activity_codes(spark, base_dir).select(F.col("codigo").alias("cnae_fiscal_principal"), F.col("descricao").alias("atividade"))
    described = join_reference(distinct_establishments_frame(spark, base_dir, columns), activities, "cnae_fiscal_principal")
    establishment = F.struct(
        F.concat("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj"), *columns[1:5], "atividade", "uf", "municipio"
    )
    listed = lambda rows, item, name: rows.groupBy("cnpj_basico").agg(F.sort_array(F.collect_list(item)).alias(name))
    establishments = listed(described, establishment, "estabelecimentos")
    partners = listed(tables.partners(spark, base_dir).select("cnpj_basico", *PARTNER).distinct(), F.struct(*PARTNER), "socios")
    companies = tables.companies(spark, base_dir).select(*COMPANY).distinct()
    documents = companies.join(establishments, "cnpj_basico", "left").join(partners, "cnpj_basico", "left")
    documents = documents.withColumns({c: F.coalesce(c, F.array()) for c in ("estabelecimentos", "socios")})
    target = out_dir or work_dir(spark, "documentos")
    documents.write.mode("overwrite").json(target)
    return spark.read.schema(documents.schema).json(target)
