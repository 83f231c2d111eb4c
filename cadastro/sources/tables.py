"""Reading the registry tables and typing them.

Tables are stored as one Parquet dataset per name under a base folder
(``<base>/<name>.parquet``).  Readers select only the columns a query needs so
the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastro.operators.typed import type_companies, type_establishments, type_feed, type_partners


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Raw table as stored (registry columns are all text)."""
    return spark.read.parquet(table_path(base_dir, name))


def companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed companies (share capital as double)."""
    return type_companies(read_table(spark, base_dir, "empresas"))


def establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed establishments (three compact dates as dates)."""
    return type_establishments(read_table(spark, base_dir, "estabelecimentos"))


def partners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed partners (entry date as date)."""
    return type_partners(read_table(spark, base_dir, "socios"))


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status-change feed with its status date typed."""
    return type_feed(read_table(spark, base_dir, "atualizacoes_cadastrais"))


def activity_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cnaes")


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "linhas_exportacao")
