"""Export files: raw-line validation, upserts from a delivery, file round trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.parse import GREGORIAN_START
from cadastro.operators.typed import type_companies, type_establishments, type_partners
from cadastro.plans.establishments import distinct_establishments_frame
from cadastro.plans.oracle import EMPRESAS_T, ESTABELECIMENTOS_D, ESTABELECIMENTOS_T, capital_sql
from cadastro.schemas import EMPRESAS_COLUMNS, EMPRESAS_TYPED, RAW_COLUMNS
from cadastro.session import run_concurrently, work_dir
from cadastro.sources import dialect, tables
from cadastro.sources.export_lines import fields_to_columns, parse_export_lines
from cadastro.sources.layouts import read_parquet, write_parquet
from cadastro.sources.records import read_export

TYPERS = {"empresas": type_companies, "estabelecimentos": type_establishments, "socios": type_partners}


def publish_parsed_lines(parsed: DataFrame, out_dir: str) -> dict[str, str]:
    """Write valid lines as typed rows per file kind and invalid ones to quarantine."""
    out = out_dir.rstrip("/")
    outputs = {}
    for kind, columns in RAW_COLUMNS.items():
        rows = fields_to_columns(parsed.where(F.col("valido") & (F.col("tipo") == kind)), columns)
        outputs[kind] = (TYPERS[kind](rows), f"{out}/validas/{kind}")
    outputs["quarentena"] = (
        parsed.where(~F.col("valido")).select("arquivo", "numero_linha", "tipo", "motivo", "linha"),
        f"{out}/quarentena",
    )
    # Independent writes over the same stored parse: run them side by side.
    run_concurrently({name: partial(write_parquet, df, path) for name, (df, path) in outputs.items()})
    return {name: path for name, (_, path) in outputs.items()}


def raw_export_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every export line, publish valid rows per kind and quarantine the rest.

    The parse is persisted once (as Parquet) and both the publication and the
    returned rows read it, so lines are parsed a single time.
    """
    target = out_dir or work_dir(spark, "linhas-exportacao")
    parsed_path = f"{target.rstrip('/')}/linhas"
    parsed = parse_export_lines(tables.export_lines(spark, base_dir), keep_line=True)
    write_parquet(parsed, parsed_path)
    stored = read_parquet(spark, parsed_path, parsed.schema)
    publish_parsed_lines(stored, target)
    return stored.drop("linha")


# The dialect in DuckDB's regular expressions: one field after its ';', and a
# whole line made only of well-formed fields.
_FIELD_SQL = """';("(?:[^"]|"")*"|[^;"][^;]*|)'"""
_LINE_SQL = """'(?:;(?:"(?:[^"]|"")*"|[^;"][^;]*)?)*'"""
PARSED_LINES_SQL = (
    "parsed AS (SELECT arquivo, numero_linha, split_part(arquivo, '_', 1) AS tipo, t, "
    f"CASE WHEN regexp_full_match(';' || t, {_LINE_SQL}) THEN list_transform(regexp_extract_all(';' || t, {_FIELD_SQL}, 1), "
    "lambda f: CASE WHEN f = '' THEN NULL WHEN f[1] = '\"' THEN replace(f[2:-2], '\"\"', '\"') ELSE f END) END AS campos "
    "FROM (SELECT arquivo, numero_linha, regexp_replace(linha, '\r$', '') AS t FROM linhas_exportacao) WHERE t <> ''), "
    "checked AS (SELECT *, CASE WHEN campos IS NULL THEN 'aspas' WHEN contains(t, chr(65533)) THEN 'codificacao' "
    "WHEN len(campos) IS DISTINCT FROM (CASE tipo WHEN 'empresas' THEN 7 WHEN 'estabelecimentos' THEN 30 "
    "WHEN 'socios' THEN 11 END) THEN 'campos' END AS motivo FROM parsed)"
)
RAW_EXPORT_PARSE_SQL = (
    f"WITH {PARSED_LINES_SQL} SELECT arquivo, numero_linha, tipo, CAST(len(campos) AS INTEGER) AS n_campos, campos, "
    "motivo IS NULL AS valido, motivo FROM checked"
)


def export_company_rows(lines: DataFrame) -> DataFrame:
    """Typed company rows from valid ``empresas`` lines with a non-empty root,
    keeping the file and line they came from."""
    parsed = parse_export_lines(lines).where(F.col("valido") & (F.col("tipo") == "empresas"))
    rows = parsed.select(
        "arquivo", "numero_linha", *[F.col("campos")[i].alias(c) for i, c in enumerate(EMPRESAS_COLUMNS)]
    ).where(F.col("cnpj_basico").isNotNull() & (F.col("cnpj_basico") != ""))
    return type_companies(rows)


def upsert_companies(target: DataFrame, source: DataFrame) -> DataFrame:
    """Newest source row per root (greatest file, then line) replaces the
    target row; new roots are inserted.  Deterministic, so rerunning with the
    same source changes nothing.  Both sides are reduced to one row per root
    first (a combinable ``max_by``), so the outer join meets no hot key."""
    winner = (
        source.groupBy("cnpj_basico")
        .agg(F.max_by(F.struct(*EMPRESAS_COLUMNS[1:]), F.struct("arquivo", "numero_linha")).alias("_s"))
        .select("cnpj_basico", "_s.*", F.lit("exportacao").alias("origem"))
    )
    current = target.select(*EMPRESAS_COLUMNS).distinct().withColumn("origem", F.lit("tabela"))
    kept = current.join(winner.select("cnpj_basico"), "cnpj_basico", "left_anti")
    return winner.unionByName(kept)


def companies_upsert_from_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the company lines of the export delivery into the typed company table and write it."""
    merged = upsert_companies(tables.companies(spark, base_dir), export_company_rows(tables.export_lines(spark, base_dir)))
    target = out_dir or work_dir(spark, "empresas-atualizadas")
    write_parquet(merged, target)
    return read_parquet(spark, target, merged.schema)


COMPANIES_UPSERT_FROM_EXPORT_SQL = (
    f"WITH {PARSED_LINES_SQL}, src AS (SELECT arquivo, numero_linha, campos[1] AS cnpj_basico, campos[2] AS r, "
    "campos[3] AS n, campos[4] AS q, campos[5] AS c, campos[6] AS p, campos[7] AS e FROM checked "
    "WHERE motivo IS NULL AND tipo = 'empresas' AND campos[1] IS NOT NULL AND campos[1] <> ''), "
    "win AS (SELECT DISTINCT ON (cnpj_basico) * FROM src ORDER BY cnpj_basico, arquivo DESC, numero_linha DESC), "
    f"{EMPRESAS_T}, cur AS (SELECT DISTINCT * FROM empresas_t) "
    f"SELECT cnpj_basico, r, n, q, {capital_sql('c')}, p, e, 'exportacao' FROM win "
    "UNION ALL SELECT *, 'tabela' FROM cur WHERE cnpj_basico NOT IN (SELECT cnpj_basico FROM win)"
)


def csv_roundtrip_companies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed companies as headerless ``;`` CSV and read them back unchanged."""
    target = out_dir or work_dir(spark, "empresas-csv")
    dialect.write_csv(tables.companies(spark, base_dir), target, header=False)
    return read_export(spark, target, EMPRESAS_TYPED)


CSV_ROUNDTRIP_COMPANIES_SQL = f"WITH {EMPRESAS_T} SELECT * FROM empresas_t"


def companies_by_size_partitions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish companies split by size class, read the folders back, count rows per folder."""
    target = out_dir or work_dir(spark, "empresas-por-porte")
    write_parquet(tables.companies(spark, base_dir), target, partition_by="porte_da_empresa")
    back = read_parquet(spark, target, EMPRESAS_TYPED)
    return back.groupBy("porte_da_empresa").agg(F.count(F.lit(1)).alias("linhas"))


COMPANIES_BY_SIZE_PARTITIONS_SQL = "SELECT porte_da_empresa, count(*) AS linhas FROM empresas GROUP BY porte_da_empresa"


def ancient_dates_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows with a date before 1582-10-15, as read back from Parquet (never shifted)."""
    typed = tables.establishments(spark, base_dir)
    target = out_dir or work_dir(spark, "datas-antigas")
    write_parquet(typed, target)
    back = read_parquet(spark, target, typed.schema)
    dates = ["data_situacao_cadastral", "data_de_inicio_atividade", "data_da_situacao_especial"]
    # A plain disjunction of comparisons: Parquet can test it against each
    # row group's date statistics (a null date compares to null and drops out).
    old = (F.col(dates[0]) < F.lit(GREGORIAN_START)) | (F.col(dates[1]) < F.lit(GREGORIAN_START)) | (
        F.col(dates[2]) < F.lit(GREGORIAN_START)
    )
    return back.where(old).select("cnpj_basico", "cnpj_ordem", "cnpj_dv", *dates)


ANCIENT_DATES_ROUNDTRIP_SQL = (
    f"WITH {ESTABELECIMENTOS_T} SELECT cnpj_basico, cnpj_ordem, cnpj_dv, data_situacao_cadastral, "
    "data_de_inicio_atividade, data_da_situacao_especial FROM estabelecimentos_t "
    "WHERE data_situacao_cadastral < DATE '1582-10-15' OR data_de_inicio_atividade < DATE '1582-10-15' "
    "OR data_da_situacao_especial < DATE '1582-10-15'"
)


def establishments_by_state_partitions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish deduplicated establishments split by state and count rows per state folder."""
    d = distinct_establishments_frame(spark, base_dir)
    target = out_dir or work_dir(spark, "estabelecimentos-por-uf")
    write_parquet(d, target, partition_by="uf")
    back = read_parquet(spark, target, d.schema)
    return back.groupBy("uf").agg(F.count(F.lit(1)).alias("linhas"))


ESTABLISHMENTS_BY_STATE_PARTITIONS_SQL = (
    f"WITH {ESTABELECIMENTOS_T}, {ESTABELECIMENTOS_D} SELECT uf, count(*) AS linhas FROM estabelecimentos_d GROUP BY uf"
)


def read_state_folder(spark: SparkSession, path: str, schema, uf: str) -> DataFrame:
    """Rows of one state from the split layout; the filter prunes the other folders."""
    return read_parquet(spark, path, schema).where(F.col("uf") == uf)
