"""What a new export delivery would change in the registry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.parse import compact_date, decimal_comma_double
from cadastro.plans.exports import PARSED_LINES_SQL
from cadastro.plans.oracle import capital_sql
from cadastro.schemas import CAPITAL_COLUMN, EMPRESAS_COLUMNS, ESTABELECIMENTO_DATE_COLUMNS, ESTABELECIMENTOS_COLUMNS, RAW_COLUMNS
from cadastro.session import ensure_checkpoint_dir
from cadastro.sources import tables
from cadastro.sources.export_lines import fields_to_columns, parse_export_lines

KEYS = {"empresas": ["cnpj_basico"], "estabelecimentos": ["cnpj_basico", "cnpj_ordem"]}
# How columns that hold numbers or dates are read; equal values are no change.
TYPES = {CAPITAL_COLUMN: decimal_comma_double, **dict.fromkeys(ESTABELECIMENTO_DATE_COLUMNS, compact_date)}


def latest_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The delivery's last valid line for every key, as columns of ``table``;
    lines without a whole key are skipped."""
    columns, keys = RAW_COLUMNS[table], KEYS[table]
    fields = F.struct(*[F.col("campos")[i].alias(c) for i, c in enumerate(columns)]).alias("linha")
    lines = parsed.where(F.col("valido") & (F.col("tipo") == table)).select("arquivo", "numero_linha", fields)
    for key in keys:
        lines = lines.where(F.col(f"linha.{key}") != "")
    last = lines.groupBy(F.concat(*[F.col(f"linha.{k}") for k in keys]).alias("chave")).agg(F.max_by("linha", F.struct("arquivo", "numero_linha")).alias("linha"))
    return last.select("chave", "linha.*")


def differs(column: str, old: Column, new: Column) -> Column:
    """Whether two texts of a column stand for different values."""
    same = old.eqNullSafe(new)
    if column in TYPES:
        same = same | F.coalesce(TYPES[column](old) == TYPES[column](new), F.lit(False))
    return ~same


def table_changes(registry: DataFrame, delivery: DataFrame, table: str) -> DataFrame:
    """One row per changed field, and one (``cnpj_basico``) per new key.

    Both sides have one row per key when they meet: repeated registry rows are
    combined before the shuffle.
    """
    keys = KEYS[table]
    others = [c for c in RAW_COLUMNS[table] if c not in keys]
    old = registry.select(*keys, F.struct(*others).alias("antes")).distinct()
    new = delivery.select("chave", *keys, F.struct(*others).alias("depois"))
    change = lambda column, before, after: F.struct(F.lit(column).alias("campo"), before.alias("valor_anterior"), after.alias("valor_novo"))
    fields = [F.when(differs(c, F.col(f"antes.{c}"), F.col(f"depois.{c}")), change(c, F.col(f"antes.{c}"), F.col(f"depois.{c}"))) for c in others]
    inserted = F.array(change("cnpj_basico", F.lit(None).cast("string"), F.col("cnpj_basico")))
    changes = F.when(F.col("antes").isNull(), inserted).otherwise(F.array_compact(F.array(*fields)))
    return new.join(old, keys, "left").select(F.lit(table).alias("tabela"), "chave", F.inline(changes))


def export_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field that the delivered export lines change in companies and
    establishments, and every new company or establishment.

    Texts that mean the same number or date are no change; null and an empty
    text are different values.
    """
    ensure_checkpoint_dir(spark)
    parsed = parse_export_lines(tables.export_lines(spark, base_dir)).where(F.col("tipo").isin(*KEYS)).checkpoint()
    companies, establishments = (table_changes(tables.read_table(spark, base_dir, t), latest_rows(parsed, t), t) for t in KEYS)
    return companies.unionByName(establishments)


def _changes_sql(table: str, columns: list[str]) -> str:
    keys = KEYS[table]
    fields = ", ".join(f"campos[{i + 1}] AS {c}" for i, c in enumerate(columns))
    whole = " AND ".join(f"{k} <> ''" for k in keys)
    chave = " || ".join(f"{k}" for k in keys)
    same_key = " AND ".join(f"r.{k} = d.{k}" for k in keys)
    out = [f"SELECT '{table}', chave, 'cnpj_basico', NULL, cnpj_basico FROM {table}_d d WHERE NOT EXISTS (SELECT 1 FROM {table} r WHERE {same_key})"]
    for c in columns:
        if c not in keys:
            same = f"r.{c} IS NOT DISTINCT FROM d.{c}"
            if c == CAPITAL_COLUMN:
                same += f" OR coalesce({capital_sql(f'r.{c}')} = {capital_sql(f'd.{c}')}, false)"
            out.append(f"SELECT DISTINCT '{table}', chave, '{c}', r.{c}, d.{c} FROM {table}_d d JOIN {table} r ON {same_key} WHERE NOT ({same})")
    source = (
        f"{table}_l AS (SELECT arquivo, numero_linha, {fields} FROM checked WHERE motivo IS NULL AND tipo = '{table}'), "
        f"{table}_d AS (SELECT DISTINCT ON (chave) * FROM (SELECT {chave} AS chave, * FROM {table}_l WHERE {whole}) ORDER BY chave, arquivo DESC, numero_linha DESC)"
    )
    return source, " UNION ALL ".join(out)


_COMPANY_SOURCE, _COMPANY_CHANGES = _changes_sql("empresas", EMPRESAS_COLUMNS)
_ESTABLISHMENT_SOURCE, _ESTABLISHMENT_CHANGES = _changes_sql("estabelecimentos", ESTABELECIMENTOS_COLUMNS)
# A compact date has one spelling, so only capital needs typed comparison here.
EXPORT_CHANGE_LOG_SQL = f"WITH {PARSED_LINES_SQL}, {_COMPANY_SOURCE}, {_ESTABLISHMENT_SOURCE} {_COMPANY_CHANGES} UNION ALL {_ESTABLISHMENT_CHANGES}"


def _column_values(rows: DataFrame, table: str, side: str) -> DataFrame:
    """Every value of every column, counted in ``registro`` or ``entrega``."""
    cells = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor")) for c in RAW_COLUMNS[table]])
    counts = [F.lit(int(side == s)).cast("bigint").alias(s) for s in ("registro", "entrega")]
    return rows.select(F.lit(table).alias("tabela"), F.inline(cells), *counts)


def delivery_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every column of the delivered export lines is from the registry's.

    ``distancia`` is 0 for equal shares of all values and 1 for no value in
    common, which points at a shifted column; ``valores_novos`` counts the values
    that the registry column lacks, such as unknown codes.  Shares of a side
    without rows are null.
    """
    ensure_checkpoint_dir(spark)
    parsed = parse_export_lines(tables.export_lines(spark, base_dir)).where("valido").select("tipo", "campos").checkpoint()
    delivered = {r["tipo"]: r["count"] for r in parsed.groupBy("tipo").count().collect()}  # three kinds at most
    sides, sizes = [], []
    for table, columns in RAW_COLUMNS.items():
        registry = tables.read_table(spark, base_dir, table)
        sides += [_column_values(registry, table, "registro"), _column_values(fields_to_columns(parsed.where(F.col("tipo") == table), columns), table, "entrega")]
        sizes += [(table, c, registry.count(), delivered.get(table, 0)) for c in columns]
    expected = F.broadcast(spark.createDataFrame(sizes, "tabela string, coluna string, no_registro bigint, na_entrega bigint"))  # one row per column
    values = reduce(DataFrame.unionByName, sides).groupBy("tabela", "coluna", "valor").agg(F.sum("registro").alias("registro"), F.sum("entrega").alias("entrega"))
    share = lambda side, size: F.col(side) / F.nullif(F.col(size), F.lit(0))
    old, new = share("registro", "no_registro"), share("entrega", "na_entrega")
    found = values.join(expected, ["tabela", "coluna"]).groupBy("tabela", "coluna").agg(
        F.max(F.when(F.col("valor").isNull(), F.col("registro"))).alias("nulos"),
        F.max(F.when(F.col("valor").isNull(), F.col("entrega"))).alias("nulos_novos"),
        F.count_if(F.col("valor").isNotNull() & (F.col("registro") == 0)).alias("valores_novos"),
        (F.sum(F.abs(old - new)) / 2).alias("distancia"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    return expected.join(found, ["tabela", "coluna"], "left").select(
        "tabela",
        "coluna",
        (zero("nulos") / F.nullif("no_registro", F.lit(0))).alias("nulos_registro"),
        (zero("nulos_novos") / F.nullif("na_entrega", F.lit(0))).alias("nulos_entrega"),
        zero("valores_novos").alias("valores_novos"),
        "distancia",
    )


def _drift_sql(table: str, number: int, column: str) -> str:
    return (
        f"SELECT '{table}', '{column}', (SELECT avg(CAST({column} IS NULL AS INTEGER)) FROM {table}), "
        f"(SELECT avg(CAST(campos[{number}] IS NULL AS INTEGER)) FROM {table}_e), "
        f"(SELECT count(DISTINCT campos[{number}]) FROM {table}_e WHERE campos[{number}] NOT IN (SELECT {column} FROM {table} WHERE {column} IS NOT NULL)), "
        f"(SELECT sum(abs(coalesce(a.p, 0) - coalesce(b.p, 0))) / 2 FROM "
        f"(SELECT {column} AS v, count(*) / (SELECT count(*) FROM {table}) AS p FROM {table} GROUP BY 1) a FULL JOIN "
        f"(SELECT campos[{number}] AS v, count(*) / (SELECT count(*) FROM {table}_e) AS p FROM {table}_e GROUP BY 1) b ON a.v IS NOT DISTINCT FROM b.v)"
    )


DELIVERY_DRIFT_REPORT_SQL = (
    f"WITH {PARSED_LINES_SQL}, "
    + ", ".join(f"{t}_e AS (SELECT campos FROM checked WHERE motivo IS NULL AND tipo = '{t}')" for t in RAW_COLUMNS)
    + " "
    + " UNION ALL ".join(_drift_sql(t, i, c) for t, columns in RAW_COLUMNS.items() for i, c in enumerate(columns, 1))
)
