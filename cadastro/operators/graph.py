"""Graph operators on DataFrames: connected components and reachability.

Both are iterative joins and aggregations.  Every round is checkpointed to
the shared checkpoint folder, which keeps plans short and lets a lost
executor cost one round, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro.operators.skew import join_splitting_hot_keys
from cadastro.session import ensure_checkpoint_dir


def _canonical(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
        .where(F.col("hi").isNotNull() & F.col("lo").isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct()
    )


def _large_star(e: DataFrame, rows: int | None = None) -> DataFrame:
    # Every edge (hi, lo) becomes (hi, m(lo)), m(u) the least of u and its neighbours.
    # A hub (a node on very many edges) is a hot join key; its single
    # minimum is broadcast instead of shuffling the hub's edges together.
    smaller = e.groupBy("hi").agg(F.min("lo").alias("_m")).withColumnRenamed("hi", "lo")
    j = join_splitting_hot_keys(e, smaller, "lo", "left", rows=rows)
    return j.select("hi", F.coalesce(F.least("lo", "_m"), F.col("lo")).alias("lo")).distinct()


def _small_star(e: DataFrame, rows: int | None = None) -> DataFrame:
    # Each node's smaller neighbours (and the node) attach to the least of them.
    smaller = e.groupBy("hi").agg(F.min("lo").alias("_m"))
    j = join_splitting_hot_keys(e, smaller, "hi", "inner", rows=rows)
    to_min = j.select("hi", F.col("_m").alias("lo"))
    others = j.where(F.col("lo") != F.col("_m")).select(F.col("lo").alias("hi"), F.col("_m").alias("lo"))
    return to_min.unionByName(others).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the least node of its connected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    converge in a logarithmic number of rounds; each round is a few joins
    and combinable aggregations.  ``nodes`` has a column ``node``; nodes
    that only appear in ``edges`` are included.  Returns ``node``,
    ``component``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    e = _canonical(edges, src, dst).checkpoint()
    signature = None
    edges_now = e.count()
    while True:
        # Large-star never adds edges, so this round's count bounds both steps.
        e = _small_star(_large_star(e, edges_now), edges_now).checkpoint()
        current = tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
        if current == signature:
            break
        signature = current
        edges_now = current[0]
    label = e.groupBy("hi").agg(F.min("lo").alias("component")).withColumnRenamed("hi", "node")
    all_nodes = (
        nodes.select("node")
        .unionByName(e.select(F.col("hi").alias("node")))
        .unionByName(e.select(F.col("lo").alias("node")))
        .distinct()
    )
    return all_nodes.join(label, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def reachable(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first reachability from many origins at once.

    ``starts`` has ``origem`` and ``node`` (usually equal); ``edges`` has
    ``src`` and ``dst``.  Returns every (``origem``, ``node``) reachable with
    the fewest steps ``niveis``.  Already visited pairs are never expanded
    again, so cycles terminate.
    """
    ensure_checkpoint_dir(starts.sparkSession)
    visited = starts.select("origem", "node", F.lit(0).alias("niveis")).distinct().checkpoint()
    frontier = visited
    for depth in count(1):
        # Many origins can reach the same node (a holder of many companies):
        # such hot nodes meet their few outgoing edges by broadcast.
        step = (
            join_splitting_hot_keys(frontier, edges.withColumnRenamed("src", "node"), "node", "inner")
            .select("origem", F.col("dst").alias("node"), F.lit(depth).alias("niveis"))
            .distinct()
            .join(visited, ["origem", "node"], "left_anti")
            .checkpoint()
        )
        if step.isEmpty():
            return visited
        visited = visited.unionByName(step)
        if depth % 10 == 0:  # keep the plan of a long chain short
            visited = visited.checkpoint()
        frontier = step
