"""Bounded samples of labelled rows that models are trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(id_col: str) -> Column:
    """Rows kept out of training: a quarter, by the CRC-32 of the id as text.

    A row without an id is not held out, but no sample takes it either.
    """
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def sample_per_class(rows: DataFrame, label_col: str, id_col: str, most: int, classes: int) -> tuple[DataFrame, dict]:
    """Up to ``most`` rows of each of the ``classes`` most frequent labels, spread by
    a hash of the id, and how many rows each of those labels has in all."""
    known = rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label_col).count().orderBy(F.desc("count"), label_col).limit(classes).collect()}
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    keep = F.lit(False)
    for label, n in counts.items():
        # A little more than needed is let through before the exact limit.
        keep = keep | ((F.col(label_col) == label) & (place < min(1_000_000, int(1_200_000 * most / n) + 50)))
    chosen = known.where(keep)
    parts = [chosen.where(F.col(label_col) == label).orderBy(F.xxhash64(id_col), id_col).limit(most) for label in counts]
    out = parts[0] if parts else known.limit(0)
    for part in parts[1:]:
        out = out.unionByName(part)
    return out, counts
