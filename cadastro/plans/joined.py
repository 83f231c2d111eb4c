"""Establishments joined with their companies, and the yearly start series.

Each report exists twice: built with the DataFrame API and written as SQL
text over registered views.  Both must give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.parse import compact_date, compact_date_from_year
from cadastro.operators.skew import join_splitting_hot_keys
from cadastro.plans.oracle import EMPRESAS_T, ESTABELECIMENTOS_T
from cadastro.schemas import EMPRESAS_COLUMNS, ESTABELECIMENTOS_COLUMNS
from cadastro.sources import tables

JOINED_VIEW = "estabelecimentos_com_empresa"
PER_YEAR_VIEW = "inicios_por_ano"
COMPANIES_VIEW = "empresas_tipadas"
FROM_YEAR = 2010


def type_establishments_dates(df: DataFrame) -> DataFrame:
    """Parse whichever compact date columns ``df`` carries."""
    dates = [c for c in ("data_situacao_cadastral", "data_de_inicio_atividade", "data_da_situacao_especial") if c in df.columns]
    return df.withColumns({c: compact_date(c) for c in dates})


def with_company_frame(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner join on the root number: the key once and first, then the other
    29 establishment columns, then the other 6 company columns.

    Both sides grow with the registry, so nothing is broadcast wholesale.
    Roots with a very large share of the establishments (a company with
    branches everywhere) are found from a sample and joined against their
    few company rows by broadcast; the remaining roots are shuffled.
    """
    columns = ESTABELECIMENTOS_COLUMNS + [c for c in EMPRESAS_COLUMNS if c != "cnpj_basico"]
    return join_splitting_hot_keys(establishments, companies, "cnpj_basico", "inner").select(*columns)


def establishments_with_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_company_frame(tables.establishments(spark, base_dir), tables.companies(spark, base_dir))


_JOINED = f"WITH {ESTABELECIMENTOS_T}, {EMPRESAS_T}, j AS (SELECT e.*, c.* EXCLUDE (cnpj_basico) FROM estabelecimentos_t e JOIN empresas_t c USING (cnpj_basico)) "
ESTABLISHMENTS_WITH_COMPANY_SQL = _JOINED + "SELECT * FROM j"


def starts_per_year_frame(establishments: DataFrame, companies: DataFrame, from_year: int = FROM_YEAR) -> DataFrame:
    """Joined rows per start year from ``from_year``, ascending.

    Equal to counting the rows of the join, but each side is first reduced to
    counts per root (and year), so the join meets one row per root and a root
    with a huge number of branches weighs nothing: a root's joined rows in a
    year are its establishment rows in that year times its company rows.
    """
    per_root_year = (
        establishments.select("cnpj_basico", F.year("data_de_inicio_atividade").alias("data_de_inicio"))
        .where(F.col("data_de_inicio") >= from_year)
        .groupBy("cnpj_basico", "data_de_inicio")
        .agg(F.count(F.lit(1)).alias("_e"))
    )
    per_root = companies.where(F.col("cnpj_basico").isNotNull()).groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_root_year.join(per_root, "cnpj_basico")
        .groupBy("data_de_inicio")
        .agg(F.sum(F.col("_e") * F.col("_c")).cast("long").alias("frequencia"))
        .orderBy("data_de_inicio")
    )


def establishment_starts_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined establishment rows per activity start year from 2010 on."""
    raw = tables.read_table(spark, base_dir, "estabelecimentos").select("cnpj_basico", "data_de_inicio_atividade")
    started = type_establishments_dates(raw.where(compact_date_from_year("data_de_inicio_atividade", FROM_YEAR)))
    return starts_per_year_frame(started, tables.read_table(spark, base_dir, "empresas").select("cnpj_basico"))


ESTABLISHMENT_STARTS_PER_YEAR_SQL = _JOINED + (
    "SELECT CAST(year(data_de_inicio_atividade) AS INTEGER) AS data_de_inicio, count(cnpj_basico) AS frequencia "
    "FROM j WHERE year(data_de_inicio_atividade) >= 2010 GROUP BY 1 ORDER BY 1"
)


def with_total_frame(per_year: DataFrame, count_column: str) -> DataFrame:
    """Year rows as text followed by ('Total', sum); ('Total', null) alone when empty."""
    years = per_year.select(
        F.col("data_de_inicio").cast("string").alias("data_de_inicio"),
        F.col(count_column),
        F.lit(0).alias("_ordem"),
        F.col("data_de_inicio").alias("_ano"),
    )
    total = per_year.agg(F.sum(count_column).cast("long").alias(count_column)).select(
        F.lit("Total").alias("data_de_inicio"), F.col(count_column), F.lit(1).alias("_ordem"), F.lit(None).cast("int").alias("_ano")
    )
    return years.unionByName(total).orderBy("_ordem", "_ano").drop("_ordem", "_ano")


def establishment_starts_with_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_total_frame(establishment_starts_per_year(spark, base_dir), "frequencia")


ESTABLISHMENT_STARTS_WITH_TOTAL_SQL = _JOINED + (
    ", y AS (SELECT CAST(year(data_de_inicio_atividade) AS INTEGER) AS ano, count(cnpj_basico) AS frequencia "
    "FROM j WHERE year(data_de_inicio_atividade) >= 2010 GROUP BY 1) "
    "SELECT CAST(ano AS VARCHAR) AS data_de_inicio, frequencia FROM y UNION ALL "
    "SELECT 'Total', CAST(sum(frequencia) AS BIGINT) FROM y"
)


def register_companies_view(spark: SparkSession, base_dir: str, name: str = COMPANIES_VIEW) -> str:
    """Register the typed companies under ``name`` (replacing an earlier one)."""
    tables.companies(spark, base_dir).createOrReplaceTempView(name)
    return name


def sql_companies_all(spark: SparkSession, base_dir: str) -> DataFrame:
    view = register_companies_view(spark, base_dir)
    return spark.sql(f"SELECT * FROM {view}")


SQL_COMPANIES_ALL_SQL = f"WITH {EMPRESAS_T} SELECT * FROM empresas_t"


def sql_capital_equals_50(spark: SparkSession, base_dir: str) -> DataFrame:
    view = register_companies_view(spark, base_dir)
    return spark.sql(f"SELECT * FROM {view} WHERE capital_social_da_empresa = 50")


SQL_CAPITAL_EQUALS_50_SQL = f"WITH {EMPRESAS_T} SELECT * FROM empresas_t WHERE capital_social_da_empresa = 50"


def sql_mean_capital_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    view = register_companies_view(spark, base_dir)
    return spark.sql(f"SELECT porte_da_empresa, MEAN(capital_social_da_empresa) AS Media FROM {view} GROUP BY porte_da_empresa")


SQL_MEAN_CAPITAL_BY_SIZE_SQL = (
    f"WITH {EMPRESAS_T} SELECT porte_da_empresa, avg(capital_social_da_empresa) AS Media FROM empresas_t "
    "GROUP BY porte_da_empresa"
)


def register_joined_view(spark: SparkSession, base_dir: str, name: str = JOINED_VIEW) -> str:
    establishments_with_company(spark, base_dir).createOrReplaceTempView(name)
    return name


def sql_starts_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    view = register_joined_view(spark, base_dir)
    return spark.sql(
        f"SELECT YEAR(data_de_inicio_atividade) AS data_de_inicio, COUNT(cnpj_basico) AS count FROM {view} "
        f"WHERE YEAR(data_de_inicio_atividade) >= {FROM_YEAR} GROUP BY data_de_inicio ORDER BY data_de_inicio"
    )


SQL_STARTS_PER_YEAR_SQL = _JOINED + (
    "SELECT CAST(year(data_de_inicio_atividade) AS INTEGER) AS data_de_inicio, count(cnpj_basico) AS count "
    "FROM j WHERE year(data_de_inicio_atividade) >= 2010 GROUP BY 1 ORDER BY 1"
)


def sql_starts_with_total(spark: SparkSession, base_dir: str) -> DataFrame:
    sql_starts_per_year(spark, base_dir).createOrReplaceTempView(PER_YEAR_VIEW)
    return spark.sql(
        "SELECT data_de_inicio, count FROM ("
        f"SELECT CAST(data_de_inicio AS STRING) AS data_de_inicio, count, 0 AS ordem, data_de_inicio AS ano FROM {PER_YEAR_VIEW} "
        f"UNION ALL SELECT 'Total', SUM(count), 1, NULL FROM {PER_YEAR_VIEW}"
        ") ORDER BY ordem, ano"
    )


SQL_STARTS_WITH_TOTAL_SQL = ESTABLISHMENT_STARTS_WITH_TOTAL_SQL.replace("frequencia", "count")
