"""Activities that establishments register together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.parse import strip_surrounding_space
from cadastro.operators.lookup import join_reference
from cadastro.operators.pairs import pair_counts
from cadastro.plans.establishments import distinct_establishments_frame
from cadastro.plans.oracle import ESTABELECIMENTOS_D, ESTABELECIMENTOS_T
from cadastro.session import ensure_checkpoint_dir
from cadastro.sources import tables


def activity_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often two activity codes occur in one establishment, against chance.

    An establishment's codes are its main and its secondary ones.  ``confianca_ab``
    is the share of establishments with code a that also have b, and ``lift``
    how many times more often the two meet than independent codes would.
    Establishments with the same codes are counted first and paired once.
    """
    ensure_checkpoint_dir(spark)
    d = distinct_establishments_frame(spark, base_dir, ["cnae_fiscal_principal", "cnae_fiscal_secundaria"])
    secondary = F.coalesce(F.split("cnae_fiscal_secundaria", ","), F.array().cast("array<string>"))
    items = F.transform(F.concat(F.array("cnae_fiscal_principal"), secondary), strip_surrounding_space)
    codes = F.array_sort(F.array_distinct(F.filter(items, lambda x: x != "")))
    lists = d.groupBy(codes.alias("codigos")).agg(F.count(F.lit(1)).alias("n")).where(F.size("codigos") > 0).checkpoint()
    total = lists.agg(F.sum("n")).first()[0] or 0
    per_code = lists.select(F.explode("codigos").alias("codigo"), "n").groupBy("codigo").agg(F.sum("n").alias("com"))
    described = join_reference(per_code, tables.activity_codes(spark, base_dir), "codigo").select("codigo", "descricao", "com").checkpoint()

    pairs = pair_counts(lists, "codigos", "n")
    for side in ("a", "b"):
        names = [F.col("codigo").alias(side), F.col("descricao").alias(f"descricao_{side}"), F.col("com").alias(f"com_{side}")]
        pairs = join_reference(pairs, described.select(*names), side, "inner")
    n = F.col("n").cast("double")
    return pairs.select(
        F.col("a").alias("codigo_a"),
        F.col("b").alias("codigo_b"),
        "descricao_a",
        "descricao_b",
        F.col("n").alias("estabelecimentos"),
        (n / F.col("com_a")).alias("confianca_ab"),
        (n / F.col("com_b")).alias("confianca_ba"),
        (n * F.lit(total) / (F.col("com_a").cast("double") * F.col("com_b"))).alias("lift"),
    )


ACTIVITY_ASSOCIATIONS_SQL = (
    f"WITH {ESTABELECIMENTOS_T}, {ESTABELECIMENTOS_D}, items AS (SELECT cnpj_basico, cnpj_ordem, cnae_fiscal_principal AS c "
    "FROM estabelecimentos_d UNION ALL SELECT cnpj_basico, cnpj_ordem, unnest(string_split(cnae_fiscal_secundaria, ',')) FROM estabelecimentos_d), "
    "codes AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, regexp_replace(c, '^\\s+|\\s+$', '', 'g') AS c FROM items "
    "WHERE regexp_replace(c, '^\\s+|\\s+$', '', 'g') <> ''), per AS (SELECT c, count(*) AS n FROM codes GROUP BY c), "
    "total AS (SELECT count(*) AS n FROM (SELECT DISTINCT cnpj_basico, cnpj_ordem FROM codes)), "
    "pairs AS (SELECT a.c AS a, b.c AS b, count(*) AS n FROM codes a JOIN codes b USING (cnpj_basico, cnpj_ordem) WHERE a.c < b.c GROUP BY 1, 2) "
    "SELECT p.a, p.b, da.descricao, db.descricao, p.n, p.n / pa.n, p.n / pb.n, p.n * total.n / (pa.n * pb.n) FROM pairs p, total "
    "JOIN per pa ON pa.c = p.a JOIN per pb ON pb.c = p.b LEFT JOIN cnaes da ON da.codigo = p.a LEFT JOIN cnaes db ON db.codigo = p.b"
)
