"""Carrying a table's own columns through an operator without name clashes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text handled together by one call of a grouped function.
GROUP_BYTES = 4_000_000


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` (bigint), ``text`` (string) and the input's other columns, by position, in ``row``."""
    named = [F.col(_quoted(c)).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]
    return docs.select(
        F.col(_quoted(id_col)).cast("bigint").alias("id"),
        F.col(_quoted(text_col)).cast("string").alias("text"),
        F.struct(*named).alias("row"),
    )


def unpacked(columns: list[str], text_col: str, text_from: str, added: dict[str, str]) -> list:
    """Select list that restores ``columns``, the text taken from ``text_from``,
    and adds columns (name -> where its values are).  An added column that the
    input already has replaces it."""
    out = []
    for i, c in enumerate(columns):
        if c == text_col:
            out.append(F.col(text_from).alias(c))
        elif c not in added:
            out.append(F.col(f"row.c{i}").alias(c))
    return out + [F.col(v).alias(k) for k, v in added.items()]


def group_count(docs: DataFrame, text_col: str, group_bytes: int = GROUP_BYTES) -> int:
    """How many groups of about ``group_bytes`` the texts make."""
    total = docs.agg(F.sum(F.octet_length(F.col(_quoted(text_col))))).first()[0] or 0
    return max(1, math.ceil(total / group_bytes))


def group_of(groups: int):
    """A row's group, spread evenly whatever repeats."""
    return F.pmod(F.xxhash64("text", "id"), F.lit(groups)).cast("int").alias("home")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
