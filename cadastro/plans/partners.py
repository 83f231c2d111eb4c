"""Partner reports: entry years, null profile, name filters, group counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.parse import compact_date_from_year
from cadastro.functions.text import squeeze_upper
from cadastro.operators.typed import type_partners
from cadastro.operators.profile import null_counts
from cadastro.plans.oracle import SOCIOS_T
from cadastro.sources import tables


def entry_years_frame(partners: DataFrame) -> DataFrame:
    return partners.select(
        "nome_do_socio_ou_razao_social",
        "faixa_etaria",
        F.year("data_de_entrada_sociedade").alias("ano_de_entrada"),
    )


def partner_entry_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, age band and entry year of every partner row."""
    return entry_years_frame(tables.partners(spark, base_dir))


PARTNER_ENTRY_YEARS_SQL = (
    f"WITH {SOCIOS_T} SELECT nome_do_socio_ou_razao_social, faixa_etaria, "
    "CAST(year(data_de_entrada_sociedade) AS INTEGER) AS ano_de_entrada FROM socios_t"
)


def partner_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count of each typed partner column, in one pass."""
    return null_counts(tables.partners(spark, base_dir))


def _null_count_sql(table: str, columns: list[str]) -> str:
    return "SELECT " + ", ".join(f"count(*) - count({c}) AS {c}" for c in columns) + f" FROM {table}"


PARTNER_NULL_PROFILE_SQL = f"WITH {SOCIOS_T} " + _null_count_sql(
    "socios_t",
    [
        "cnpj_basico",
        "identificador_de_socio",
        "nome_do_socio_ou_razao_social",
        "cnpj_ou_cpf_do_socio",
        "qualificacao_do_socio",
        "data_de_entrada_sociedade",
        "pais",
        "representante_legal",
        "nome_do_representante",
        "qualificacao_do_representante_legal",
        "faixa_etaria",
    ],
)


def partner_latest_top3(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` partners with the latest entry year, then highest age band.

    ``orderBy`` + ``limit`` plans as a top-k (``TakeOrderedAndProject``):
    each task keeps only its best ``k`` rows, no full sort.
    """
    return (
        entry_years_frame(tables.partners(spark, base_dir))
        .orderBy(F.desc_nulls_last("ano_de_entrada"), F.desc_nulls_last("faixa_etaria"))
        .limit(k)
    )


def partner_name_prefix_suffix(spark: SparkSession, base_dir: str, prefix: str = "LORENA", suffix: str = "DIAS") -> DataFrame:
    """Partner names that start with ``prefix`` and end with ``suffix``, exactly as written."""
    name = F.col("nome_do_socio_ou_razao_social")
    return (
        tables.read_table(spark, base_dir, "socios")
        .where(name.startswith(prefix))
        .where(name.endswith(suffix))
        .select("nome_do_socio_ou_razao_social")
    )


PARTNER_NAME_PREFIX_SUFFIX_SQL = (
    "SELECT nome_do_socio_ou_razao_social FROM socios WHERE starts_with(nome_do_socio_ou_razao_social, 'LORENA') "
    "AND suffix(nome_do_socio_ou_razao_social, 'DIAS')"
)


def partner_entries_per_year(spark: SparkSession, base_dir: str, from_year: int = 2010) -> DataFrame:
    """Partner rows per entry year from ``from_year`` on, ascending."""
    raw = tables.read_table(spark, base_dir, "socios").where(compact_date_from_year("data_de_entrada_sociedade", from_year))
    return (
        entry_years_frame(type_partners(raw))
        .where(F.col("ano_de_entrada") >= from_year)
        .groupBy("ano_de_entrada")
        .count()
        .orderBy("ano_de_entrada")
    )


PARTNER_ENTRIES_PER_YEAR_SQL = (
    f"WITH {SOCIOS_T} SELECT CAST(year(data_de_entrada_sociedade) AS INTEGER) AS ano_de_entrada, count(*) AS count "
    "FROM socios_t WHERE year(data_de_entrada_sociedade) >= 2010 GROUP BY 1 ORDER BY 1"
)


def partners_per_company_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many companies have 0, 1, 2, ... distinct partner rows.

    Partners are first reduced to a count per root (partial aggregation keeps
    a root with thousands of partners cheap), then joined to the one-row-per-
    root company list.
    """
    roots = tables.read_table(spark, base_dir, "empresas").select("cnpj_basico").distinct()
    per_root = (
        tables.read_table(spark, base_dir, "socios")
        .distinct()
        .groupBy("cnpj_basico")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        roots.join(per_root, "cnpj_basico", "left")
        .select(F.coalesce("n", F.lit(0)).cast("long").alias("n_socios"))
        .groupBy("n_socios")
        .agg(F.count(F.lit(1)).alias("empresas"))
    )


PARTNERS_PER_COMPANY_DISTRIBUTION_SQL = (
    "WITH r AS (SELECT DISTINCT cnpj_basico FROM empresas), s AS (SELECT cnpj_basico, count(*) AS n FROM "
    "(SELECT DISTINCT * FROM socios) GROUP BY cnpj_basico) SELECT CAST(coalesce(n, 0) AS BIGINT) AS n_socios, "
    "count(*) AS empresas FROM r LEFT JOIN s USING (cnpj_basico) GROUP BY 1"
)


def persons_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """``nome``, ``documento`` and ``cnpj_basico`` of every row naming a natural
    person by name and number."""
    s = tables.read_table(spark, base_dir, "socios")
    return s.where(
        (F.col("identificador_de_socio") == "2")
        & F.col("nome_do_socio_ou_razao_social").isNotNull()
        & F.col("cnpj_ou_cpf_do_socio").isNotNull()
    ).select(
        squeeze_upper("nome_do_socio_ou_razao_social").alias("nome"),
        F.col("cnpj_ou_cpf_do_socio").alias("documento"),
        "cnpj_basico",
    )


def multi_company_partners(spark: SparkSession, base_dir: str, min_companies: int = 2) -> DataFrame:
    """Natural persons (normalised name + masked number) in several companies."""
    return (
        persons_frame(spark, base_dir)
        .groupBy("nome", "documento")
        .agg(F.countDistinct("cnpj_basico").alias("empresas"))
        .where(F.col("empresas") >= min_companies)
    )


MULTI_COMPANY_PARTNERS_SQL = (
    "SELECT upper(regexp_replace(regexp_replace(nome_do_socio_ou_razao_social, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) "
    "AS nome, cnpj_ou_cpf_do_socio AS documento, count(DISTINCT cnpj_basico) AS empresas FROM socios "
    "WHERE identificador_de_socio = '2' AND nome_do_socio_ou_razao_social IS NOT NULL AND cnpj_ou_cpf_do_socio IS NOT NULL "
    "GROUP BY 1, 2 HAVING count(DISTINCT cnpj_basico) >= 2"
)


def foreign_partners_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign partners and the companies they hold, per country code."""
    s = tables.read_table(spark, base_dir, "socios").distinct()
    foreign = s.where((F.col("identificador_de_socio") == "3") | F.col("pais").isNotNull())
    return foreign.groupBy("pais").agg(
        F.count(F.lit(1)).alias("socios"), F.countDistinct("cnpj_basico").alias("empresas")
    )


FOREIGN_PARTNERS_BY_COUNTRY_SQL = (
    "SELECT pais, count(*) AS socios, count(DISTINCT cnpj_basico) AS empresas FROM (SELECT DISTINCT * FROM socios) "
    "WHERE identificador_de_socio = '3' OR pais IS NOT NULL GROUP BY pais"
)
