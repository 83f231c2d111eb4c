"""Establishment reports: dates, states, activities, contacts, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.cnpj import with_expected_check_digits
from cadastro.functions.contacts import clean_cep, clean_email, clean_phone
from cadastro.functions.text import squeeze_upper
from cadastro.operators.lookup import join_reference
from cadastro.operators.ranking import top_k_per_group_with_ties, top_k_with_ties
from cadastro.plans.oracle import ESTABELECIMENTOS_D, ESTABELECIMENTOS_T
from cadastro.session import work_dir
from cadastro.sources import tables
from cadastro.sources.layouts import read_parquet, write_parquet

KEY = ["cnpj_basico", "cnpj_ordem"]
ACTIVE = "02"
CLOSED = "08"
_D = f"WITH {ESTABELECIMENTOS_T}, {ESTABELECIMENTOS_D} "


def distinct_frame(establishments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per establishment number, keeping ``columns`` (default all).

    Rows sharing an establishment number are copies, so distinct rows of the
    projection are distinct establishments.  Projecting first keeps the scan
    narrow, and a plain ``distinct`` is a hash aggregation that combines
    repeated rows inside each task before the shuffle.
    """
    keep = [c for c in (columns or establishments.columns) if c not in KEY]
    return establishments.select(*KEY, *keep).distinct()


def distinct_establishments_frame(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return distinct_frame(tables.establishments(spark, base_dir), columns)


def distinct_establishments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated, typed establishment table and return it as read back."""
    target = out_dir or work_dir(spark, "estabelecimentos-distintos")
    df = distinct_establishments_frame(spark, base_dir)
    write_parquet(df, target)
    return read_parquet(spark, target, df.schema)


DISTINCT_ESTABLISHMENTS_SQL = _D + "SELECT * FROM estabelecimentos_d"


def establishment_start_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade name, municipality and start year and month of every establishment row."""
    e = tables.establishments(spark, base_dir)
    return e.select(
        "nome_fantasia",
        "municipio",
        F.year("data_de_inicio_atividade").alias("ano_de_inicio_atividade"),
        F.month("data_de_inicio_atividade").alias("mes_de_inicio_atividade"),
    )


ESTABLISHMENT_START_DATES_SQL = (
    f"WITH {ESTABELECIMENTOS_T} SELECT nome_fantasia, municipio, CAST(year(data_de_inicio_atividade) AS INTEGER) "
    "AS ano_de_inicio_atividade, CAST(month(data_de_inicio_atividade) AS INTEGER) AS mes_de_inicio_atividade "
    "FROM estabelecimentos_t"
)


def active_establishments_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishments, active and closed ones, and the active share per state."""
    d = distinct_establishments_frame(spark, base_dir, ["uf", "situacao_cadastral"])
    sit = F.col("situacao_cadastral")
    return (
        d.groupBy("uf")
        .agg(
            F.count(F.lit(1)).alias("estabelecimentos"),
            F.count_if(sit == ACTIVE).alias("ativos"),
            F.count_if(sit == CLOSED).alias("baixados"),
        )
        .withColumn("proporcao_ativos", F.col("ativos") / F.col("estabelecimentos"))
    )


ACTIVE_ESTABLISHMENTS_BY_STATE_SQL = _D + (
    "SELECT uf, count(*) AS estabelecimentos, count(*) FILTER (WHERE situacao_cadastral = '02') AS ativos, "
    "count(*) FILTER (WHERE situacao_cadastral = '08') AS baixados, "
    "(count(*) FILTER (WHERE situacao_cadastral = '02')) / count(*) AS proporcao_ativos "
    "FROM estabelecimentos_d GROUP BY uf"
)


def top_municipalities_per_state(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per state, the ``k`` municipalities with most active establishments, ties kept."""
    d = distinct_establishments_frame(spark, base_dir, ["uf", "municipio", "situacao_cadastral"]).where(
        (F.col("situacao_cadastral") == ACTIVE) & F.col("uf").isNotNull() & F.col("municipio").isNotNull()
    )
    counts = d.groupBy("uf", "municipio").agg(F.count(F.lit(1)).alias("ativos"))
    return top_k_per_group_with_ties(counts, ["uf"], "ativos", k).select("uf", "municipio", "ativos", "posicao")


TOP_MUNICIPALITIES_PER_STATE_SQL = _D + (
    "SELECT * FROM (SELECT uf, municipio, ativos, CAST(rank() OVER (PARTITION BY uf ORDER BY ativos DESC) AS INTEGER) "
    "AS posicao FROM (SELECT uf, municipio, count(*) AS ativos FROM estabelecimentos_d WHERE situacao_cadastral = '02' "
    "AND uf IS NOT NULL AND municipio IS NOT NULL GROUP BY uf, municipio)) WHERE posicao <= 5"
)


def main_activity_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active establishments per state and main activity, with its description."""
    d = distinct_establishments_frame(spark, base_dir, ["uf", "cnae_fiscal_principal", "situacao_cadastral"]).where(
        (F.col("situacao_cadastral") == ACTIVE) & F.col("cnae_fiscal_principal").isNotNull()
    )
    counts = d.groupBy("uf", "cnae_fiscal_principal").agg(F.count(F.lit(1)).alias("ativos"))
    codes = tables.activity_codes(spark, base_dir).select(
        F.col("codigo").alias("cnae_fiscal_principal"), "descricao"
    )
    return join_reference(counts, codes, "cnae_fiscal_principal").select(
        "uf", "cnae_fiscal_principal", "descricao", "ativos"
    )


MAIN_ACTIVITY_BY_STATE_SQL = _D + (
    "SELECT c.uf, c.cnae_fiscal_principal, n.descricao, c.ativos FROM (SELECT uf, cnae_fiscal_principal, "
    "count(*) AS ativos FROM estabelecimentos_d WHERE situacao_cadastral = '02' AND cnae_fiscal_principal IS NOT NULL "
    "GROUP BY uf, cnae_fiscal_principal) c LEFT JOIN cnaes n ON n.codigo = c.cnae_fiscal_principal"
)


def secondary_activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishments per secondary activity code, with its description.

    Each list is split and de-duplicated inside its own row, so the only
    shuffle carries (code, partial count) pairs.
    """
    d = distinct_establishments_frame(spark, base_dir, ["cnae_fiscal_secundaria"])
    items = F.transform(
        F.split(F.col("cnae_fiscal_secundaria"), ","), lambda x: F.regexp_replace(x, r"^\s+|\s+\z", "")
    )
    codes = F.array_distinct(F.filter(items, lambda x: x != F.lit("")))
    per_code = (
        d.select(F.explode(codes).alias("codigo"))
        .groupBy("codigo")
        .agg(F.count(F.lit(1)).alias("estabelecimentos"))
    )
    return join_reference(per_code, tables.activity_codes(spark, base_dir), "codigo").select(
        "codigo", "descricao", "estabelecimentos"
    )


SECONDARY_ACTIVITY_COUNTS_SQL = _D + (
    "SELECT i.codigo, n.descricao, count(DISTINCT (i.cnpj_basico, i.cnpj_ordem)) AS estabelecimentos FROM "
    "(SELECT cnpj_basico, cnpj_ordem, regexp_replace(unnest(string_split(cnae_fiscal_secundaria, ',')), "
    "'^\\s+|\\s+$', '', 'g') AS codigo FROM estabelecimentos_d) i LEFT JOIN cnaes n ON n.codigo = i.codigo "
    "WHERE i.codigo <> '' GROUP BY i.codigo, n.descricao"
)


def openings_closures_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar month, establishments opened and establishments closed."""
    d = distinct_establishments_frame(
        spark, base_dir, ["situacao_cadastral", "data_situacao_cadastral", "data_de_inicio_atividade"]
    )
    opened = d.where(F.col("data_de_inicio_atividade").isNotNull()).select(
        F.trunc("data_de_inicio_atividade", "month").alias("mes"), F.lit(1).alias("a"), F.lit(0).alias("b")
    )
    closed = d.where((F.col("situacao_cadastral") == CLOSED) & F.col("data_situacao_cadastral").isNotNull()).select(
        F.trunc("data_situacao_cadastral", "month").alias("mes"), F.lit(0).alias("a"), F.lit(1).alias("b")
    )
    return (
        opened.unionByName(closed)
        .groupBy("mes")
        .agg(F.sum("a").cast("long").alias("aberturas"), F.sum("b").cast("long").alias("baixas"))
    )


OPENINGS_CLOSURES_MONTHLY_SQL = _D + (
    "SELECT mes, sum(a)::BIGINT AS aberturas, sum(b)::BIGINT AS baixas FROM ("
    "SELECT date_trunc('month', data_de_inicio_atividade)::DATE AS mes, 1 AS a, 0 AS b FROM estabelecimentos_d "
    "WHERE data_de_inicio_atividade IS NOT NULL UNION ALL "
    "SELECT date_trunc('month', data_situacao_cadastral)::DATE, 0, 1 FROM estabelecimentos_d "
    "WHERE situacao_cadastral = '08' AND data_situacao_cadastral IS NOT NULL) GROUP BY mes"
)


def survival_by_start_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per start year, establishments and the share still active."""
    d = distinct_establishments_frame(spark, base_dir, ["situacao_cadastral", "data_de_inicio_atividade"]).where(
        F.col("data_de_inicio_atividade").isNotNull()
    )
    return (
        d.groupBy(F.year("data_de_inicio_atividade").alias("ano_inicio"))
        .agg(F.count(F.lit(1)).alias("estabelecimentos"), F.count_if(F.col("situacao_cadastral") == ACTIVE).alias("ativos"))
        .withColumn("taxa_ativos", F.col("ativos") / F.col("estabelecimentos"))
    )


SURVIVAL_BY_START_COHORT_SQL = _D + (
    "SELECT CAST(year(data_de_inicio_atividade) AS INTEGER) AS ano_inicio, count(*) AS estabelecimentos, "
    "count(*) FILTER (WHERE situacao_cadastral = '02') AS ativos, "
    "(count(*) FILTER (WHERE situacao_cadastral = '02')) / count(*) AS taxa_ativos "
    "FROM estabelecimentos_d WHERE data_de_inicio_atividade IS NOT NULL GROUP BY 1"
)


def closure_age_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, closed establishments and their mean and longest life in days."""
    d = distinct_establishments_frame(
        spark, base_dir, ["uf", "situacao_cadastral", "data_situacao_cadastral", "data_de_inicio_atividade"]
    )
    start, end = F.col("data_de_inicio_atividade"), F.col("data_situacao_cadastral")
    closed = d.where((F.col("situacao_cadastral") == CLOSED) & start.isNotNull() & end.isNotNull() & (end >= start))
    return (
        closed.withColumn("dias", F.datediff(end, start))
        .groupBy("uf")
        .agg(F.count(F.lit(1)).alias("baixados"), F.avg("dias").alias("dias_medio"), F.max("dias").cast("int").alias("dias_maximo"))
    )


CLOSURE_AGE_BY_STATE_SQL = _D + (
    "SELECT uf, count(*) AS baixados, avg(data_situacao_cadastral - data_de_inicio_atividade) AS dias_medio, "
    "CAST(max(data_situacao_cadastral - data_de_inicio_atividade) AS INTEGER) AS dias_maximo FROM estabelecimentos_d "
    "WHERE situacao_cadastral = '08' AND data_de_inicio_atividade IS NOT NULL AND data_situacao_cadastral IS NOT NULL "
    "AND data_situacao_cadastral >= data_de_inicio_atividade GROUP BY uf"
)


def contacts_frame(establishments_raw: DataFrame) -> DataFrame:
    d = distinct_frame(establishments_raw, ["correio_eletronico", "ddd_1", "telefone_1", "cep"])
    return d.select(
        *KEY,
        clean_email("correio_eletronico").alias("email"),
        clean_phone("ddd_1", "telefone_1").alias("telefone"),
        clean_cep("cep").alias("cep"),
    )


def establishment_contacts_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised e-mail, first phone and postal code per establishment."""
    return contacts_frame(tables.read_table(spark, base_dir, "estabelecimentos"))


_CONTACTS = (
    "c AS (SELECT cnpj_basico, cnpj_ordem, "
    "lower(regexp_replace(correio_eletronico, '^\\s+|[\\s;]+$', '', 'g')) AS e, ddd_1, telefone_1, cep "
    "FROM (SELECT DISTINCT cnpj_basico, cnpj_ordem, correio_eletronico, ddd_1, telefone_1, cep FROM estabelecimentos)), "
    "k AS (SELECT cnpj_basico, cnpj_ordem, "
    "CASE WHEN regexp_full_match(e, '[^@\\s]+@[^@\\s]+') AND regexp_full_match(split_part(e, '@', 2), '.+[.].+') "
    "THEN e END AS email, "
    "CASE WHEN regexp_full_match(ddd_1, '[0-9]{2}') AND regexp_full_match(telefone_1, '[0-9]{8,9}') "
    "AND NOT regexp_full_match(telefone_1, '0+') THEN ddd_1 || telefone_1 END AS telefone, "
    "CASE WHEN regexp_full_match(cep, '[0-9]{1,8}') AND lpad(cep, 8, '0') <> '00000000' THEN lpad(cep, 8, '0') END AS cep "
    "FROM c)"
)
ESTABLISHMENT_CONTACTS_CLEAN_SQL = f"WITH {_CONTACTS} SELECT * FROM k"


def email_domains_top(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` e-mail domains used by most establishments, ties kept."""
    c = establishment_contacts_clean(spark, base_dir).where(F.col("email").isNotNull())
    counts = c.groupBy(F.substring_index("email", "@", -1).alias("dominio")).agg(
        F.count(F.lit(1)).alias("estabelecimentos")
    )
    return top_k_with_ties(counts, "estabelecimentos", k).select("dominio", "estabelecimentos", "posicao")


EMAIL_DOMAINS_TOP_SQL = (
    f"WITH {_CONTACTS}, d AS (SELECT split_part(email, '@', 2) AS dominio, count(*) AS estabelecimentos FROM k "
    "WHERE email IS NOT NULL GROUP BY 1) SELECT * FROM (SELECT dominio, estabelecimentos, "
    "CAST(rank() OVER (ORDER BY estabelecimentos DESC) AS INTEGER) AS posicao FROM d) WHERE posicao <= 20"
)


def shared_phone_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phones used by establishments of two or more companies."""
    c = establishment_contacts_clean(spark, base_dir).where(F.col("telefone").isNotNull())
    return (
        c.groupBy("telefone")
        .agg(F.countDistinct("cnpj_basico").alias("empresas"), F.count(F.lit(1)).alias("estabelecimentos"))
        .where(F.col("empresas") >= 2)
    )


SHARED_PHONE_NUMBERS_SQL = (
    f"WITH {_CONTACTS} SELECT telefone, count(DISTINCT cnpj_basico) AS empresas, count(*) AS estabelecimentos "
    "FROM k WHERE telefone IS NOT NULL GROUP BY telefone HAVING count(DISTINCT cnpj_basico) >= 2"
)


def head_office_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies whose establishments do not include exactly one head office."""
    e = distinct_frame(tables.read_table(spark, base_dir, "estabelecimentos"), ["identificador_matriz_filial"])
    return (
        e.groupBy("cnpj_basico")
        .agg(
            F.count(F.lit(1)).alias("estabelecimentos"),
            F.count_if(F.col("identificador_matriz_filial") == "1").alias("matrizes"),
        )
        .where(F.col("matrizes") != 1)
    )


HEAD_OFFICE_CHECK_SQL = (
    "SELECT cnpj_basico, count(*) AS estabelecimentos, count(*) FILTER (WHERE identificador_matriz_filial = '1') "
    "AS matrizes FROM (SELECT DISTINCT ON (cnpj_basico, cnpj_ordem) * FROM estabelecimentos) GROUP BY cnpj_basico "
    "HAVING count(*) FILTER (WHERE identificador_matriz_filial = '1') <> 1"
)


def cnpj_check_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishment numbers whose check digits are wrong or cannot be computed."""
    e = tables.read_table(spark, base_dir, "estabelecimentos").select(*KEY, "cnpj_dv").distinct()
    expected = with_expected_check_digits(e, "cnpj_basico", "cnpj_ordem")
    return expected.where(F.col("dv_esperado").isNull() | ~F.col("cnpj_dv").eqNullSafe(F.col("dv_esperado")))


def _dv_sql(weights: list[int], digits: str) -> str:
    terms = " + ".join(f"CAST(substr({digits}, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(weights))
    return f"(CASE WHEN ({terms}) % 11 < 2 THEN 0 ELSE 11 - ({terms}) % 11 END)"


_N12 = "(cnpj_basico || cnpj_ordem)"
_DV1 = _dv_sql([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], _N12)
_DV2 = _dv_sql([6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], f"({_N12} || CAST({_DV1} AS VARCHAR))")
CNPJ_CHECK_DIGITS_SQL = (
    "WITH t AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv FROM estabelecimentos), "
    "x AS (SELECT *, CASE WHEN regexp_full_match(cnpj_basico, '[0-9]{8}') AND regexp_full_match(cnpj_ordem, '[0-9]{4}') "
    f"THEN CAST({_DV1} AS VARCHAR) || CAST({_DV2} AS VARCHAR) END AS dv_esperado FROM t) "
    "SELECT * FROM x WHERE dv_esperado IS NULL OR cnpj_dv IS DISTINCT FROM dv_esperado"
)


def approx_distinct_companies_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct companies per state (about 1% error).

    Sketches are merged across tasks, so only a few kilobytes per state and
    task are shuffled however many rows a state holds.
    """
    e = tables.read_table(spark, base_dir, "estabelecimentos")
    return e.groupBy("uf").agg(F.approx_count_distinct("cnpj_basico", rsd=0.01).alias("empresas_aprox"))


def frequent_trade_names(spark: SparkSession, base_dir: str, support: float = 0.005) -> DataFrame:
    """Trade names carried by at least ``support`` of establishments.

    One pass over the establishments: name counts are combined inside each
    task before the shuffle; the total comes from the same counts.  Counts
    are exact, which is within any allowed approximation.
    """
    d = distinct_frame(tables.read_table(spark, base_dir, "estabelecimentos"), ["nome_fantasia"])
    names = d.select(squeeze_upper("nome_fantasia").alias("nome")).where(
        F.col("nome").isNotNull() & (F.col("nome") != "")
    )
    counts = names.groupBy("nome").agg(F.count(F.lit(1)).alias("estabelecimentos_aprox"))
    total = counts.agg(F.sum("estabelecimentos_aprox").alias("_n"))
    return (
        counts.join(F.broadcast(total), F.col("estabelecimentos_aprox") >= F.col("_n") * F.lit(support))
        .select("nome", "estabelecimentos_aprox")
    )


def stratified_sample_frame(establishments: DataFrame, strata: str, fraction: float, seed: int) -> DataFrame:
    """Reproducible sample of about ``fraction`` of each stratum, at least one row per non-empty stratum.

    Every establishment draws a uniform number from a seeded hash of its key
    and is kept when it falls below ``fraction`` (a Bernoulli sample, so a
    huge stratum is sampled by all tasks in parallel).  A stratum that draws
    no row keeps its row with the smallest number, found by a combinable
    minimum; every row of a stratum stays equally likely.
    """
    keyed = establishments.select(*KEY, strata).withColumn(
        "_u",
        (F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(2.0**63)),
    )
    chosen = keyed.where(F.col("_u") < F.lit(fraction)).select(*KEY, strata)
    fallback = (
        keyed.groupBy(strata)
        .agg(F.min("_u").alias("_m"), F.min_by(F.struct(*KEY), F.col("_u")).alias("_k"))
        .where(F.col("_m") >= F.lit(fraction))
        .select(*[F.col(f"_k.{k}").alias(k) for k in KEY], strata)
    )
    return chosen.unionByName(fallback)


def stratified_sample_establishments(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """One-percent sample of establishments within each state."""
    d = distinct_frame(tables.read_table(spark, base_dir, "estabelecimentos"), ["uf"])
    return stratified_sample_frame(d, "uf", fraction, seed)


def activity_concentration_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How concentrated each municipality's economy is in few main activities.

    Over active establishments with a main activity code: per (uf,
    municipio), the number of establishments, of distinct activities, the
    largest activity's share and the Herfindahl index (sum of squared
    activity shares, 1 when one activity holds everything).  Counts per
    (municipality, activity) are combined inside each task, so a dominant
    municipality costs no more than the others.
    """
    d = distinct_establishments_frame(spark, base_dir, ["uf", "municipio", "situacao_cadastral", "cnae_fiscal_principal"])
    per_activity = (
        d.where((F.col("situacao_cadastral") == ACTIVE) & F.col("cnae_fiscal_principal").isNotNull())
        .groupBy("uf", "municipio", "cnae_fiscal_principal")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_activity.groupBy("uf", "municipio").agg(
        F.sum("n").alias("ativos"),
        F.count(F.lit(1)).alias("atividades"),
        F.max("n").alias("_maior"),
        F.sum(F.col("n") * F.col("n")).alias("_quadrados"),
    )
    return totals.select(
        "uf",
        "municipio",
        F.col("ativos").cast("long").alias("ativos"),
        F.col("atividades").cast("long").alias("atividades"),
        (F.col("_maior") / F.col("ativos")).alias("maior_participacao"),
        (F.col("_quadrados") / (F.col("ativos") * F.col("ativos"))).alias("indice_herfindahl"),
    )


ACTIVITY_CONCENTRATION_BY_MUNICIPALITY_SQL = _D + (
    "SELECT uf, municipio, sum(n)::BIGINT AS ativos, count(*)::BIGINT AS atividades, max(n) / sum(n) AS maior_participacao, "
    "sum(n * n) / (sum(n) * sum(n)) AS indice_herfindahl FROM (SELECT uf, municipio, cnae_fiscal_principal, count(*) AS n "
    "FROM estabelecimentos_d WHERE situacao_cadastral = '02' AND cnae_fiscal_principal IS NOT NULL "
    "GROUP BY uf, municipio, cnae_fiscal_principal) GROUP BY uf, municipio"
)
