"""Company reports: previews, filters, capital statistics and name search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastro.functions.parse import decimal_comma_double
from cadastro.functions.text import fold_accents_upper, fold_accents_upper_py
from cadastro.plans.oracle import EMPRESAS_T, capital_sql
from cadastro.session import ensure_checkpoint_dir
from cadastro.sources import tables

CAPITAL = "capital_social_da_empresa"


def companies_preview(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """A quick look at ``n`` typed company rows (legal form, size, capital)."""
    return tables.companies(spark, base_dir).select("natureza_juridica", "porte_da_empresa", CAPITAL).limit(n)


def capital_equals_frame(companies: DataFrame, value: float = 50.0) -> DataFrame:
    return companies.where(F.col(CAPITAL) == F.lit(float(value)))


def companies_capital_equals_50(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every company row whose typed share capital is exactly 50."""
    return capital_equals_frame(tables.companies(spark, base_dir), 50.0)


COMPANIES_CAPITAL_EQUALS_50_SQL = f"WITH {EMPRESAS_T} SELECT * FROM empresas_t WHERE capital_social_da_empresa = 50.0"


def name_contains_frame(companies: DataFrame, word: str) -> DataFrame:
    """Rows whose legal name, upper-cased by Unicode rules, contains ``word``
    (case-insensitive, accent-sensitive)."""
    return companies.where(F.upper("razao_social_nome_empresarial").contains(word.upper())).select(
        "razao_social_nome_empresarial", "natureza_juridica", "porte_da_empresa", CAPITAL
    )


def companies_name_contains_restaurante(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_contains_frame(tables.companies(spark, base_dir), "RESTAURANTE")


COMPANIES_NAME_CONTAINS_RESTAURANTE_SQL = (
    f"WITH {EMPRESAS_T} SELECT razao_social_nome_empresarial, natureza_juridica, porte_da_empresa, "
    "capital_social_da_empresa FROM empresas_t WHERE contains(upper(razao_social_nome_empresarial), 'RESTAURANTE')"
)


def capital_by_size_frame(companies: DataFrame) -> DataFrame:
    return (
        companies.groupBy("porte_da_empresa")
        .agg(F.avg(CAPITAL).alias("capital_social_medio"), F.count("cnpj_basico").alias("frequencia"))
        .orderBy(F.asc_nulls_first("porte_da_empresa"))
    )


def capital_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean capital and row count per size class, null class first."""
    return capital_by_size_frame(tables.companies(spark, base_dir))


CAPITAL_BY_SIZE_SQL = (
    f"WITH {EMPRESAS_T} SELECT porte_da_empresa, avg(capital_social_da_empresa) AS capital_social_medio, "
    "count(cnpj_basico) AS frequencia FROM empresas_t GROUP BY porte_da_empresa ORDER BY porte_da_empresa NULLS FIRST"
)

# Relative rank error of the approximate quartiles: below one in ten thousand.
SUMMARY_ACCURACY = 20000


def capital_summary_frame(companies: DataFrame, accuracy: int = SUMMARY_ACCURACY) -> DataFrame:
    """count, mean, stddev, min, 25%, 50%, 75%, max of capital as typed rows.

    One aggregation pass (partial aggregates and quantile sketches merge
    across tasks), then the single row is turned into eight.
    """
    v = F.col(CAPITAL)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    stats = companies.agg(
        F.count(v).cast("double").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        q.alias("q"),
        F.max(v).alias("max"),
    )
    return stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("estatistica"), expr.cast("double").alias("valor"))
                    for label, expr in [
                        ("count", F.col("count")),
                        ("mean", F.col("mean")),
                        ("stddev", F.col("stddev")),
                        ("min", F.col("min")),
                        ("25%", F.col("q")[0]),
                        ("50%", F.col("q")[1]),
                        ("75%", F.col("q")[2]),
                        ("max", F.col("max")),
                    ]
                ]
            )
        )
    )


def capital_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return capital_summary_frame(tables.companies(spark, base_dir))


def exact_quantiles_frame(values: DataFrame, column: str, probabilities: dict[str, float]) -> DataFrame:
    """Smallest value v with at least a share p of all values <= v, per p.

    Exact and distributed: equal values are combined before the shuffle, so a
    value that most rows share is one row.  The distinct values are then put
    in order over all tasks, and a running count tells which ones hold the
    wanted positions.
    """
    counts = values.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_v").isNotNull())
    ensure_checkpoint_dir(values.sparkSession)
    ranged = counts.repartitionByRange("_v").withColumn("_p", F.spark_partition_id()).checkpoint()
    # One row per partition.
    parts = ranged.groupBy("_p").agg(F.sum("_c").alias("_s"))
    every = Window.orderBy("_p")
    parts = parts.select("_p", (F.sum("_s").over(every) - F.col("_s")).alias("_before"), F.sum("_s").over(Window.partitionBy()).alias("_n"))
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy("_p").orderBy("_v"))
    ordered = ranged.join(F.broadcast(parts), "_p").withColumn("_upto", upto)
    return ordered.agg(*[F.min(F.when(F.col("_upto") >= F.ceil(F.col("_n") * F.lit(p)), F.col("_v"))).alias(name) for name, p in probabilities.items()])


def capital_quartiles_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact lower quartile, median and upper quartile of typed capital."""
    return exact_quantiles_frame(tables.companies(spark, base_dir), CAPITAL, {"p25": 0.25, "p50": 0.5, "p75": 0.75})


CAPITAL_QUARTILES_EXACT_SQL = (
    f"WITH {EMPRESAS_T} SELECT quantile_disc(capital_social_da_empresa, 0.25) AS p25, "
    "quantile_disc(capital_social_da_empresa, 0.5) AS p50, quantile_disc(capital_social_da_empresa, 0.75) AS p75 "
    "FROM empresas_t"
)


def capital_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose capital text is present but is not a number under the typing rule."""
    raw = tables.read_table(spark, base_dir, "empresas")
    return raw.where(F.col(CAPITAL).isNotNull() & decimal_comma_double(CAPITAL).isNull()).select("cnpj_basico", CAPITAL)


CAPITAL_PARSE_FAILURES_SQL = (
    "SELECT cnpj_basico, capital_social_da_empresa FROM empresas "
    f"WHERE capital_social_da_empresa IS NOT NULL AND ({capital_sql()}) IS NULL"
)


def one_per_company(companies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per company root, keeping ``columns`` (default all).

    Rows sharing a root are copies, so distinct rows of the projection are
    distinct companies; the hash aggregation combines copies inside each
    task before the shuffle.
    """
    keep = [c for c in (columns or companies.columns) if c != "cnpj_basico"]
    return companies.select("cnpj_basico", *keep).distinct()


def capital_by_legal_nature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies, companies with capital, total and mean capital per legal form."""
    comp = one_per_company(tables.companies(spark, base_dir), ["natureza_juridica", CAPITAL])
    return comp.groupBy("natureza_juridica").agg(
        F.count(F.lit(1)).alias("empresas"),
        F.count(CAPITAL).alias("com_capital"),
        F.sum(CAPITAL).alias("capital_total"),
        F.avg(CAPITAL).alias("capital_medio"),
    )


CAPITAL_BY_LEGAL_NATURE_SQL = (
    f"WITH {EMPRESAS_T}, d AS (SELECT DISTINCT * FROM empresas_t) SELECT natureza_juridica, count(*) AS empresas, "
    "count(capital_social_da_empresa) AS com_capital, sum(capital_social_da_empresa) AS capital_total, "
    "avg(capital_social_da_empresa) AS capital_medio FROM d GROUP BY natureza_juridica"
)

# Relative rank error 1/1000, well inside the 1% the size-class quantiles allow.
QUANTILE_ACCURACY = 1000


def approx_capital_quantiles_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of capital per size class.

    Mergeable quantile sketches: each task summarises its rows, so a size
    class holding most companies costs no more than the others.
    """
    comp = one_per_company(tables.companies(spark, base_dir), ["porte_da_empresa", CAPITAL]).where(F.col(CAPITAL).isNotNull())
    q = F.percentile_approx(CAPITAL, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        comp.groupBy("porte_da_empresa")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("porte_da_empresa", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def name_search_frame(companies: DataFrame, term: str) -> DataFrame:
    needle = fold_accents_upper_py(term)
    return one_per_company(companies, ["razao_social_nome_empresarial"]).where(
        fold_accents_upper("razao_social_nome_empresarial").contains(needle)
    )


def company_name_search_accent_insensitive(spark: SparkSession, base_dir: str, termo: str = "ACAO") -> DataFrame:
    """Companies whose legal name contains ``termo`` ignoring case and accents."""
    return name_search_frame(tables.read_table(spark, base_dir, "empresas"), termo)


COMPANY_NAME_SEARCH_ACCENT_INSENSITIVE_SQL = (
    "SELECT DISTINCT cnpj_basico, razao_social_nome_empresarial FROM empresas "
    "WHERE contains(upper(strip_accents(razao_social_nome_empresarial)), 'ACAO')"
)


def company_size_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies and total capital per head-office state and size class.

    Both sides are reduced to one row per root before the join, so a root
    with many branches does not skew it.
    """
    comp = one_per_company(tables.companies(spark, base_dir), ["porte_da_empresa", CAPITAL])
    head = (
        tables.read_table(spark, base_dir, "estabelecimentos")
        .where(F.col("cnpj_ordem") == "0001")
        .select("cnpj_basico", "uf")
        .distinct()
    )
    return (
        comp.join(head, "cnpj_basico", "left")
        .groupBy("uf", "porte_da_empresa")
        .agg(F.count(F.lit(1)).alias("empresas"), F.sum(CAPITAL).alias("capital_total"))
    )


COMPANY_SIZE_BY_STATE_SQL = (
    f"WITH {EMPRESAS_T}, c AS (SELECT DISTINCT cnpj_basico, porte_da_empresa, capital_social_da_empresa FROM empresas_t), "
    "h AS (SELECT DISTINCT cnpj_basico, uf FROM estabelecimentos WHERE cnpj_ordem = '0001') "
    "SELECT h.uf, c.porte_da_empresa, count(*) AS empresas, sum(c.capital_social_da_empresa) AS capital_total "
    "FROM c LEFT JOIN h USING (cnpj_basico) GROUP BY h.uf, c.porte_da_empresa"
)

