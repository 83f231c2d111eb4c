"""Ranking with ties, without funnelling the whole table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, position: str = "posicao") -> DataFrame:
    """Rows whose ``position`` (1 + number of rows with a strictly larger
    ``value``) is at most ``k``; ties at the boundary are all kept.

    A global ``rank()`` window would move every row to one task.  Instead the
    ``k`` largest values are found with a distributed top-k (each task keeps
    ``k`` rows), which fixes the cut-off value; every row with a strictly
    larger value is among those ``k``, so their ranks come from that small
    table and are broadcast back.
    """
    top = df.select(value).orderBy(F.desc(value)).limit(k)
    threshold = top.agg(F.min(value).alias("_limiar"))
    ranks = (
        top.groupBy(value)
        .agg(F.count(F.lit(1)).alias("_iguais"))
        .withColumn(
            "_acima",
            F.coalesce(
                F.sum("_iguais").over(Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
    )
    cut = df.join(F.broadcast(threshold), F.col(value) >= F.col("_limiar")).drop("_limiar")
    return cut.join(F.broadcast(ranks.select(value, (F.col("_acima") + 1).cast("int").alias(position))), value)


def top_k_per_group_with_ties(df: DataFrame, group: list[str], value: str, k: int, position: str = "posicao") -> DataFrame:
    """Per group, rows with ``1 + #(larger values in the group) <= k``.

    Meant for already aggregated input whose groups are small by nature
    (municipalities of a state): one window per group is then cheap.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(value))
    return df.withColumn(position, F.rank().over(w).cast("int")).where(F.col(position) <= k)
