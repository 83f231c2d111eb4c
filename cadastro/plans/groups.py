"""Corporate groups and ultimate controllers from shareholdings between companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators.graph import connected_components, reachable
from cadastro.operators.skew import join_splitting_hot_keys
from cadastro.session import ensure_checkpoint_dir
from cadastro.sources import tables


def holdings(partners_raw: DataFrame) -> DataFrame:
    """(held company, holder root) for partner rows naming a legal entity by a
    14-digit number; the holder root is its first 8 digits."""
    return (
        partners_raw.where(
            (F.col("identificador_de_socio") == "1") & F.col("cnpj_ou_cpf_do_socio").rlike("^[0-9]{14}\\z")
        )
        .select(F.col("cnpj_basico").alias("src"), F.substring("cnpj_ou_cpf_do_socio", 1, 8).alias("dst"))
        .distinct()
    )


def corporate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of companies linked by shareholdings, with their size."""
    nodes = tables.read_table(spark, base_dir, "empresas").select(F.col("cnpj_basico").alias("node")).distinct()
    links = holdings(tables.read_table(spark, base_dir, "socios"))
    labels = connected_components(nodes, links).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    # A giant group makes its label a hot key; its single size row is broadcast.
    return join_splitting_hot_keys(labels, sizes, "component", "inner").select(
        F.col("node").alias("cnpj_basico"), F.col("component").alias("grupo"), "tamanho"
    )


def ultimate_controllers(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each company, the top holders reached through chains of corporate shareholders.

    A company without holders controls itself (level 0); chains that only
    loop reach no top and give no row.
    """
    ensure_checkpoint_dir(spark)
    edges = holdings(tables.read_table(spark, base_dir, "socios")).where(F.col("src") != F.col("dst")).checkpoint()
    companies = tables.read_table(spark, base_dir, "empresas").select(F.col("cnpj_basico").alias("origem")).distinct()
    held = edges.select(F.col("src").alias("node")).distinct().checkpoint()
    # Most companies have no holder and need no search.
    starts = companies.withColumn("node", F.col("origem"))
    alone = starts.join(held, "node", "left_anti").withColumn("niveis", F.lit(0))
    seen = reachable(starts.join(held, "node", "left_semi"), edges)
    tops = seen.join(held, "node", "left_anti").unionByName(alone)
    return tops.select(
        F.col("origem").alias("cnpj_basico"), F.col("node").alias("controlador_final"), F.col("niveis").cast("int")
    )


_LINKS = (
    "links AS (SELECT DISTINCT cnpj_basico AS a, substr(cnpj_ou_cpf_do_socio, 1, 8) AS b FROM socios "
    "WHERE identificador_de_socio = '1' AND regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}'))"
)
CORPORATE_GROUPS_SQL = (
    f"WITH RECURSIVE {_LINKS}, edges AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b), "
    "nodes AS (SELECT cnpj_basico AS n FROM empresas UNION SELECT a FROM links UNION SELECT b FROM links), "
    "reach(n, m) AS (SELECT n, n FROM nodes UNION SELECT r.n, e.b FROM reach r JOIN edges e ON e.a = r.m) "
    "SELECT n AS cnpj_basico, min(m) AS grupo, count(*) AS tamanho FROM reach GROUP BY n"
)
# Walks keep their path, so a loop is never entered twice; the shortest walk
# to each top gives the number of levels.
ULTIMATE_CONTROLLERS_SQL = (
    f"WITH RECURSIVE {_LINKS}, h AS (SELECT a AS x, b AS y FROM links WHERE a <> b), "
    "walk(o, n, d, p) AS (SELECT DISTINCT cnpj_basico, cnpj_basico, 0, [cnpj_basico] FROM empresas "
    "UNION ALL SELECT w.o, h.y, w.d + 1, list_append(w.p, h.y) FROM walk w JOIN h ON h.x = w.n "
    "WHERE NOT list_contains(w.p, h.y)) "
    "SELECT o AS cnpj_basico, n AS controlador_final, CAST(min(d) AS INTEGER) AS niveis FROM walk "
    "WHERE n NOT IN (SELECT x FROM h) GROUP BY o, n"
)
