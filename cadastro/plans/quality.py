"""Data-quality reports on the raw registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.parse import compact_date_class, format_thousands
from cadastro.operators.profile import inferred_types, null_blank_profile
from cadastro.plans.oracle import date_sql
from cadastro.schemas import ESTABELECIMENTO_DATE_COLUMNS, RAW_COLUMNS, SOCIO_DATE_COLUMNS
from cadastro.sources import tables

REGISTRY_TABLES = ["empresas", "estabelecimentos", "socios"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per registry table, also written with dots between thousands."""
    parts = [
        tables.read_table(spark, base_dir, t).agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(t).alias("tabela"), "linhas")
        for t in REGISTRY_TABLES
    ]
    return _union(parts).withColumn("linhas_formatadas", format_thousands("linhas"))


LOAD_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, count(*) AS linhas, replace(format('{{:,}}', count(*)), ',', '.') AS linhas_formatadas FROM {t}"
    for t in REGISTRY_TABLES
)


def null_profile_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null and blank counts for every raw column of the three tables (48 rows)."""
    return _union([null_blank_profile(tables.read_table(spark, base_dir, t), t) for t in REGISTRY_TABLES])


# Blank: only spaces, tabs, carriage returns, line feeds and no-break spaces.
_BLANK = "regexp_full_match({c}, '[ \\t\\r\\n\\x{{00A0}}]*')"
NULL_PROFILE_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, count(*) AS linhas, count(*) - count({c}) AS nulos, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_BLANK.format(c=c)}) AS vazios FROM {t}"
    for t in REGISTRY_TABLES
    for c in RAW_COLUMNS[t]
)


def _date_validity(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        cls = compact_date_class(c)
        for label in ("nulo", "zero", "invalido", "valido", "antigo"):
            cond = cls.isin("valido", "antigo") if label == "valido" else cls == label
            aggs.append(F.count_if(cond).alias(f"_{label}{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(table).alias("tabela"),
            F.lit(c).alias("coluna"),
            F.col(f"_nulo{i}").cast("long").alias("nulos"),
            F.col(f"_zero{i}").cast("long").alias("zeros"),
            F.col(f"_invalido{i}").cast("long").alias("invalidos"),
            F.col(f"_valido{i}").cast("long").alias("validos"),
            F.col(f"_antigo{i}").cast("long").alias("antigos"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*entries)))


def compact_date_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date column: null, zero, invalid, valid and ancient (pre-1582) values."""
    return _date_validity(
        tables.read_table(spark, base_dir, "estabelecimentos"), "estabelecimentos", ESTABELECIMENTO_DATE_COLUMNS
    ).unionByName(_date_validity(tables.read_table(spark, base_dir, "socios"), "socios", SOCIO_DATE_COLUMNS))


def _validity_sql(table: str, c: str) -> str:
    d = date_sql(c)
    return (
        f"SELECT '{table}' AS tabela, '{c}' AS coluna, count(*) - count({c}) AS nulos, "
        f"count(*) FILTER (WHERE regexp_full_match({c}, '0+')) AS zeros, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '0+') AND ({d}) IS NULL) AS invalidos, "
        f"count({d}) AS validos, count(*) FILTER (WHERE ({d}) < DATE '1582-10-15') AS antigos FROM {table}"
    )


COMPACT_DATE_VALIDITY_SQL = " UNION ALL ".join(
    [_validity_sql("estabelecimentos", c) for c in ESTABELECIMENTO_DATE_COLUMNS]
    + [_validity_sql("socios", c) for c in SOCIO_DATE_COLUMNS]
)


def orphan_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishment rows whose root has no company row (null roots included)."""
    e = tables.read_table(spark, base_dir, "estabelecimentos").select("cnpj_basico", "cnpj_ordem", "cnpj_dv", "uf")
    roots = tables.read_table(spark, base_dir, "empresas").select("cnpj_basico").distinct()
    return e.join(roots, "cnpj_basico", "left_anti")


ORPHAN_ESTABLISHMENTS_SQL = (
    "SELECT cnpj_basico, cnpj_ordem, cnpj_dv, uf FROM estabelecimentos e WHERE NOT EXISTS "
    "(SELECT 1 FROM empresas c WHERE c.cnpj_basico = e.cnpj_basico)"
)


def companies_without_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies with no establishment row at all."""
    c = tables.read_table(spark, base_dir, "empresas").select("cnpj_basico", "razao_social_nome_empresarial")
    roots = tables.read_table(spark, base_dir, "estabelecimentos").select("cnpj_basico").distinct()
    return c.join(roots, "cnpj_basico", "left_anti").distinct()


COMPANIES_WITHOUT_ESTABLISHMENTS_SQL = (
    "SELECT DISTINCT cnpj_basico, razao_social_nome_empresarial FROM empresas c WHERE NOT EXISTS "
    "(SELECT 1 FROM estabelecimentos e WHERE e.cnpj_basico = c.cnpj_basico)"
)


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table: rows, distinct rows and surplus copies (null equals null)."""
    parts = []
    for t in REGISTRY_TABLES + ["atualizacoes_cadastrais"]:
        df = tables.read_table(spark, base_dir, t)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(F.sum("_n").alias("linhas"), F.count(F.lit(1)).alias("linhas_distintas")).select(
                F.lit(t).alias("tabela"),
                F.coalesce(F.col("linhas"), F.lit(0)).cast("long").alias("linhas"),
                F.col("linhas_distintas").cast("long").alias("linhas_distintas"),
            )
        )
    return _union(parts).withColumn("copias_excedentes", F.col("linhas") - F.col("linhas_distintas"))


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, (SELECT count(*) FROM {t}) AS linhas, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS linhas_distintas, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS copias_excedentes"
    for t in REGISTRY_TABLES + ["atualizacoes_cadastrais"]
)


def csv_type_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type a CSV reader would infer for every raw column, and leading-zero loss."""
    return _union([inferred_types(tables.read_table(spark, base_dir, t), t) for t in REGISTRY_TABLES])
