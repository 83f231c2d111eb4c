"""Order-dependent operators that stay parallel on skewed data.

Spark's window functions put every row of one ``partitionBy`` key into one
task.  When a single key can hold a large share of all rows (an establishment
with a long event history, one value dominating a sort), that task becomes
the whole job.  These operators instead range-partition on the full ordering,
which splits any hot key across many tasks, and repair the partition
boundaries with a table whose size is the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastro.session import ensure_checkpoint_dir

_PID = "_seq_pid"
_MID = "_seq_mid"


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_global_position(df: DataFrame, order: list, position: str = "posicao_global") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    A global sort (range-partitioned, so no task holds more than its range)
    followed by per-partition offsets.  Rows tied on ``order`` get distinct
    consecutive positions in unspecified order, so results that depend only
    on the values at given positions (quantiles) are deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*_cols(order)).sortWithinPartitions(*_cols(order))
    # Materialised once in the shared checkpoint folder: the sort runs a single
    # time, and every later use (offsets, neighbour joins) reads the same rows.
    tagged = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id()).checkpoint()
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_seq_n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = counts.select(
        _PID,
        (F.sum("_seq_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_seq_n")).alias(
            "_seq_off"
        ),
    )
    within = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(position, F.col("_seq_off") + within + F.lit(1))
        .drop(_PID, _MID, "_seq_off")
    )


def with_neighbors(
    df: DataFrame,
    keys: list[str],
    order: list,
    carry: list[str],
    previous: str | None = "anterior_",
    following: str | None = "seguinte_",
    position: str = "posicao_global",
) -> DataFrame:
    """Attach columns ``carry`` of the previous and/or next row of the same
    ``keys`` in ``order`` (null at a key's first/last row), plus the row's
    global position.

    ``keys + order`` must identify rows uniquely, which makes positions
    deterministic.  Equivalent to ``lag``/``lead`` over ``partition by keys``,
    but a key with a huge history is spread over many tasks: rows are
    numbered in one global order and joined to the rows numbered one less
    and one more (equi-joins on a unique number, so no join key is hot).
    """
    numbered = with_global_position(df, [*keys, *order], position)
    out = numbered
    for prefix, step in ((previous, 1), (following, -1)):
        if prefix is None:
            continue
        other = numbered.select(
            (F.col(position) + F.lit(step)).alias(position),
            *[F.col(k).alias(f"_nb_{k}") for k in keys],
            *[F.col(c).alias(f"_nb_{c}") for c in carry],
        )
        joined = out.join(other, position, "left")
        same_key = F.lit(True)
        for k in keys:
            same_key = same_key & F.col(k).eqNullSafe(F.col(f"_nb_{k}"))
        out = joined.select(
            *out.columns,
            *[F.when(same_key, F.col(f"_nb_{c}")).alias(f"{prefix}{c}") for c in carry],
        )
    return out


def pair_in_order(starts: DataFrame, ends: DataFrame, position: str) -> DataFrame:
    """Pair the i-th start with the i-th end in global position order.

    For runs that are contiguous and disjoint in one global order (sessions,
    status periods), the i-th run start and the i-th run end belong to the
    same run, so a join on the rank replaces any per-key window.
    """
    s = with_global_position(starts, [F.col(position)], "_par").withColumnRenamed(position, "_pos_inicio")
    e = with_global_position(ends.select(F.col(position).alias("_pos_fim")), [F.col("_pos_fim")], "_par")
    return s.join(e, "_par").drop("_par")
