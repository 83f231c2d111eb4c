"""Profiling operators: null and blank counts, summary statistics, type inference.

All of them are one aggregation pass with one output column per input column,
so the work is spread over every task and only a row of counters is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.functions.text import is_blank


def null_counts(df: DataFrame) -> DataFrame:
    """One row: for each column, the number of rows where it is null (0 on empty input)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])


def null_blank_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, nulls, and blank (empty or white-space) values."""
    aggs = [F.count(F.lit(1)).alias("_linhas")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(is_blank(c)).alias(f"_b{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(table).alias("tabela"),
            F.lit(c).alias("coluna"),
            F.col("_linhas").cast("long").alias("linhas"),
            F.col(f"_n{i}").cast("long").alias("nulos"),
            F.col(f"_b{i}").cast("long").alias("vazios"),
        )
        for i, c in enumerate(df.columns)
    ]
    return one.select(F.inline(F.array(*entries)))


_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^([0-9]+\.[0-9]*|\.[0-9]+)\z"
# Value classes ordered from most to least specific numeric type.
_CLASS_NAMES = {1: "int", 2: "bigint", 3: "double"}


def _unpivot(df: DataFrame) -> DataFrame:
    """One row per (column index, value): a narrow stream that a handful of
    aggregates per column can summarise, instead of hundreds of aggregates
    side by side."""
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("v")) for i, c in enumerate(df.columns)])
    return df.select(F.inline(cells))


def _fits(digits: Column, negative: Column, positive_limit: str, negative_limit: str) -> Column:
    """Digit text (no sign, no leading zeros) within a signed range, compared
    as text: shorter numbers fit, equally long ones compare digit by digit."""
    limit = F.when(negative, F.lit(negative_limit)).otherwise(F.lit(positive_limit))
    return (F.length(digits) < F.length(limit)) | ((F.length(digits) == F.length(limit)) & (digits <= limit))


def inferred_types(df: DataFrame, table: str) -> DataFrame:
    """Type every text column would get from its non-null values.

    ``int`` if all are optionally negative digits in 32 bits, else ``bigint``
    in 64 bits, else ``double`` if all are such integers or digits with one
    point, else ``boolean`` if all are true/false, else ``string`` (also when
    there is no value).  ``perde_zeros`` flags numeric columns with a value
    like ``0001`` whose leading zero a number would drop.
    """
    v = F.col("v")
    is_int = v.rlike(_INTEGER)
    negative = v.startswith("-")
    digits = F.regexp_replace(v, "^-?0*(?=[0-9])", "")
    value_class = (
        F.when(is_int & _fits(digits, negative, str(2**31 - 1), str(2**31)), F.lit(1))
        .when(is_int & _fits(digits, negative, str(2**63 - 1), str(2**63)), F.lit(2))
        .when(is_int | v.rlike(_DECIMAL), F.lit(3))
        .otherwise(F.lit(9))
    )
    per_column = (
        _unpivot(df)
        .where(v.isNotNull())
        .groupBy("i")
        .agg(
            F.max(value_class).alias("classe"),
            F.bool_and(v.rlike("^(?i)(true|false)\\z")).alias("booleano"),
            F.bool_or(v.rlike("^0[0-9]")).alias("zeros"),
        )
    )
    names = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(i), F.lit(c))])
    numeric = F.col("classe") <= 3
    tipo = (
        F.when(numeric, F.element_at(F.create_map(*[x for k, n in _CLASS_NAMES.items() for x in (F.lit(k), F.lit(n))]), F.col("classe")))
        .when(F.col("booleano"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    columns = df.sparkSession.createDataFrame([(i,) for i in range(len(df.columns))], "i int")
    return (
        columns.join(F.broadcast(per_column), "i", "left")
        .select(
            F.lit(table).alias("tabela"),
            F.element_at(names, F.col("i")).alias("coluna"),
            F.coalesce(tipo, F.lit("string")).alias("tipo"),
            F.coalesce(numeric & F.col("zeros"), F.lit(False)).alias("perde_zeros"),
            "i",
        )
        .orderBy("i")
        .drop("i")
    )
