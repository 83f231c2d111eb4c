"""Pairs of rows or items that belong together, without one huge task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.operators.lookup import join_reference

# Items of a list that are paired with each other in one row's work.
BLOCK_ITEMS = 64
# Later rows of one key and period that are joined together.
GROUP_ROWS = 1000


def pair_counts(lists: DataFrame, items: str, weight: str) -> DataFrame:
    """``a`` < ``b`` and ``n``, the summed ``weight`` of the lists holding both.

    ``items`` must be sorted arrays without repeats or nulls.  The pairs of a
    long list are made block by block, and its pairs of blocks are dealt out to
    all tasks, so a list of thousands costs no task more than others do.
    """
    size = F.size(items)
    last = F.floor((size - 1) / BLOCK_ITEMS)
    block = lambda i: F.slice(items, (i * BLOCK_ITEMS + 1).cast("int"), F.lit(BLOCK_ITEMS))
    short = lists.where((size > 1) & (size <= BLOCK_ITEMS)).select(F.col(items).alias("xs"), F.col(items).alias("ys"), weight)
    long = (
        lists.where(size > BLOCK_ITEMS)
        .select(items, weight, last.alias("last"), F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("i"))
        .select(block(F.col("i")).alias("xs"), items, weight, F.explode(F.sequence("i", "last")).alias("j"))
        .select("xs", block(F.col("j")).alias("ys"), weight)
    )
    units = short.unionByName(long.repartition(F.xxhash64("xs", "ys")))
    return (
        units.select("ys", weight, F.explode("xs").alias("a"))
        .select("a", weight, F.explode(F.filter("ys", lambda y: y > F.col("a"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum(weight).alias("n"))
    )


def followed_within(earlier: DataFrame, later: DataFrame, keys: list[str], earlier_day: str, later_day: str, days: int) -> DataFrame:
    """Join the rows with equal ``keys`` whose ``later_day`` comes 0 to ``days``
    days after ``earlier_day``; null keys and days match nothing.

    Both sides are dealt by key and period of ``days`` + 1 days, so only rows
    near in time meet.  Where a key still has many later rows in one period,
    these are split into groups, and the earlier rows go to each of them.
    """
    period = lambda day: F.floor(F.unix_date(day) / (days + 1))
    later = later.withColumn("_period", period(later_day))
    group = [*keys, "_period"]
    crowded = later.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > GROUP_ROWS)
    crowded = crowded.select(*group, F.ceil(F.col("_n") / GROUP_ROWS).alias("_parts")).checkpoint()
    parts = F.coalesce("_parts", F.lit(1))
    row = F.xxhash64(*[F.col(c) for c in later.columns])
    spread = join_reference(later, crowded, group).withColumn("_part", F.pmod(row, parts)).drop("_parts")
    near = earlier.withColumn("_period", F.explode(F.array(period(earlier_day), period(earlier_day) + 1)))
    near = join_reference(near, crowded, group).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("_parts")
    gap: Column = F.datediff(later_day, earlier_day)
    return near.join(spread, [*group, "_part"]).where(gap.between(0, days)).drop("_period", "_part")
