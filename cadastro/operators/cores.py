"""How deeply each node of a graph is interwoven with others (k-cores)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro.operators.skew import join_splitting_hot_keys
from cadastro.session import ensure_checkpoint_dir

# Rounds between two checkpoints.
ROUNDS_STORED = 3


def core_numbers(links: DataFrame) -> DataFrame:
    """``node``, ``ligacoes`` (its number of links) and ``nucleo``: the greatest k
    for which the node belongs to a set whose members all have k links inside it.

    ``links`` has undirected links ``a``, ``b`` in any order; repeats, loops and
    nulls are ignored.  Every node starts with its number of links, and in each
    round takes the greatest k for which k neighbours claim at least k, until no
    claim changes.  Neighbours are counted by claim before they are gathered, so
    a hub with millions of them costs a short list.  A node with a single link has
    core number 1 and lifts no other above that, so it takes no part in the rounds,
    in which nodes go by numbers.
    """
    ensure_checkpoint_dir(links.sparkSession)
    one_way = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    nodes = one_way.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("ligacoes"))
    nodes = nodes.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    rest, size = one_way, one_way.count()
    for end in ("a", "b"):
        several = nodes.where("ligacoes > 1").select(F.col("node").alias(end), F.col("id").alias(f"id_{end}"))
        rest = join_splitting_hot_keys(rest, several, end, rows=size).drop(end)
    both = rest.select(F.explode(F.array(F.struct(F.col("id_a").alias("a"), F.col("id_b").alias("b")), F.struct(F.col("id_b").alias("a"), F.col("id_a").alias("b")))).alias("l"))
    both = both.select("l.*").checkpoint()
    size = both.count()
    claims, before = both.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("k")).checkpoint(), None
    most = lambda s, c: F.struct((s["n"] + c["n"]).alias("n"), F.greatest(s["k"], F.least(c["k"], s["n"] + c["n"])).alias("k"))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("k"))
    while (total := claims.agg(F.sum("k")).first()[0]) != before:
        before = total
        for _ in range(ROUNDS_STORED):
            heard = join_splitting_hot_keys(both, claims.withColumnRenamed("node", "b"), "b", rows=size)
            counted = heard.groupBy("a", "k").agg(F.count(F.lit(1)).alias("n"))
            lists = counted.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("k", "n")), asc=False).alias("claims"))
            claims = lists.select(F.col("a").alias("node"), F.aggregate("claims", start, most)["k"].alias("k"))
        claims = claims.checkpoint()
    found = nodes.join(claims.select(F.col("node").alias("id"), "k"), "id", "left")
    return found.select("node", "ligacoes", F.coalesce("k", F.lit(1)).cast("int").alias("nucleo"))
