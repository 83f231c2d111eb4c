"""Joins that stay parallel when one key holds a large share of the rows.

Adaptive execution splits an oversized shuffle partition, but it replicates
the whole matching partition of the other side for every split.  When a key
is hot on one side and has few rows on the other, it is cheaper to send just
those few rows to every task: the hot keys are found from a sample, their
rows on the small side are broadcast (after a size check), and only the
remaining keys are shuffled.  The sample only decides which keys take which
path; every row is joined either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the rows (so at most
# 1 / HOT_SHARE keys qualify) and at least HOT_ROWS rows (below that an
# ordinary shuffle partition copes).
HOT_SHARE = 0.001
HOT_ROWS = 1_000_000
# Rows of the key column to sample when looking for hot keys.
SAMPLE_ROWS = 200_000
# The other side's rows for the hot keys are broadcast only up to this many.
BROADCAST_ROW_LIMIT = 1_000_000


def hot_keys(
    df: DataFrame, key: str, share: float | None = None, min_rows: int | None = None, seed: int = 17, rows: int | None = None
) -> list:
    """Keys estimated to hold at least ``share`` of ``df`` and ``min_rows`` rows.

    The row count needs no column data (``rows`` may pass a known upper
    bound instead); when the table is smaller than ``min_rows`` no key can
    qualify and nothing else runs.  Otherwise about ``SAMPLE_ROWS`` key
    values are sampled (a seeded Bernoulli sample of the key column) and
    counted; at most 1/share keys are returned.
    """
    share = HOT_SHARE if share is None else share
    min_rows = HOT_ROWS if min_rows is None else min_rows
    n = df.count() if rows is None else rows
    if n < min_rows:
        return []
    if rows is not None:
        n = df.count()
    if n < min_rows:
        return []
    fraction = min(1.0, SAMPLE_ROWS / n)
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    cutoff = max(share * n, min_rows) * fraction
    limit = int(1 / share)
    return [r[0] for r in counts.where(F.col("c") >= cutoff).orderBy(F.desc("c")).limit(limit).collect()]


def join_splitting_hot_keys(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    share: float | None = None,
    min_rows: int | None = None,
    row_limit: int = BROADCAST_ROW_LIMIT,
    rows: int | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` (inner or left) with hot keys of ``big``
    joined by broadcasting ``small``'s rows for those keys.  ``rows`` may
    give a known upper bound of ``big``'s row count."""
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins keep every row when split this way")
    hot = hot_keys(big, key, share, min_rows, rows=rows)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    small_hot = small.where(is_hot)
    if small_hot.limit(row_limit + 1).count() > row_limit:
        return big.join(small, key, how)
    hot_part = big.where(is_hot).join(F.broadcast(small_hot), key, how)
    cold_part = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
