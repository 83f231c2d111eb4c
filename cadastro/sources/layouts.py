"""Publishing a table in several file layouts and reading each one back.

Layouts: ``csv_multi`` (CSV with header, one file per task), ``csv_single``
(one CSV file), ``parquet_multi`` (one Parquet file per task),
``parquet_single`` (one Parquet file) and ``parquet_by_<column>`` (one folder
per value of a column).  Every write replaces its target.

Single-file layouts funnel all rows through one writing task; they suit small
tables only.  They are produced from the already written Parquet copy, so the
CSV input is parsed once, not once per layout.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastro.session import run_concurrently
from cadastro.sources import dialect
from cadastro.sources.records import export_records

CSV_MULTI = "csv_multi"
CSV_SINGLE = "csv_single"
PARQUET_MULTI = "parquet_multi"
PARQUET_SINGLE = "parquet_single"


PARQUET_BY_PREFIX = "parquet_by_"


_REBASE_KEY = "spark.sql.parquet.datetimeRebaseModeInWrite"
_rebase_lock = threading.Lock()
_rebase_users = 0
_rebase_previous: str | None = None


@contextmanager
def proleptic_parquet_dates(spark: SparkSession):
    """Write Parquet dates as written (proleptic Gregorian), so days before
    1582 are never shifted, whatever the session's default.

    Writes may run from several threads at once: the setting is switched by
    the first writer and restored when the last one finishes.
    """
    global _rebase_users, _rebase_previous
    with _rebase_lock:
        if _rebase_users == 0:
            _rebase_previous = spark.conf.get(_REBASE_KEY, None)
            spark.conf.set(_REBASE_KEY, "CORRECTED")
        _rebase_users += 1
    try:
        yield
    finally:
        with _rebase_lock:
            _rebase_users -= 1
            if _rebase_users == 0 and _rebase_previous is not None:
                spark.conf.set(_REBASE_KEY, _rebase_previous)


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "overwrite") -> None:
    with proleptic_parquet_dates(df.sparkSession):
        writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet back with declared types and column order.

    With an explicit schema, partition folder values keep their text
    (``01`` stays ``01``) and the default folder reads as null.
    """
    df = spark.read.schema(schema).option("datetimeRebaseMode", "CORRECTED").parquet(path)
    return df.select(*schema.fieldNames())


def publish(
    df: DataFrame, out_dir: str, layouts: list[str], schema: T.StructType, partition_columns: dict[str, str] | None = None
) -> dict[str, str]:
    """Write ``df`` to each layout under ``out_dir``; returns layout -> path.

    A layout named ``parquet_by_<label>`` is split into one folder per value
    of ``partition_columns[<layout>]`` (default: the column ``<label>``).

    The multi-file Parquet copy is written first from ``df``; every other
    layout is derived from that copy (a columnar, pushdown-capable scan).
    """
    spark = df.sparkSession
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in layouts}
    base_path = paths.get(PARQUET_MULTI, f"{out}/{PARQUET_MULTI}")
    write_parquet(df, base_path)
    base = read_parquet(spark, base_path, schema)
    writers = {}
    for name, path in paths.items():
        if name == PARQUET_MULTI:
            continue
        if name == CSV_MULTI:
            writers[name] = partial(dialect.write_csv, base, path, header=True)
        elif name == CSV_SINGLE:
            writers[name] = partial(dialect.write_csv, base.coalesce(1), path, header=True)
        elif name == PARQUET_SINGLE:
            writers[name] = partial(write_parquet, base.coalesce(1), path)
        elif name.startswith(PARQUET_BY_PREFIX):
            column = (partition_columns or {}).get(name, name[len(PARQUET_BY_PREFIX) :])
            # No repartition by the column: a dominant value would funnel into
            # one task.  Each task writes its own rows into the value folders.
            writers[name] = partial(write_parquet, base, path, partition_by=column)
        else:
            raise ValueError(f"unknown layout {name}")
    # The derived layouts only read the Parquet copy: write them side by side.
    with proleptic_parquet_dates(spark):
        run_concurrently(writers)
    return paths


def read_layout(spark: SparkSession, path: str, layout: str, schema: T.StructType) -> DataFrame:
    """Read one published layout back with the declared schema."""
    if layout in (CSV_MULTI, CSV_SINGLE):
        return dialect.read_csv(spark, path, schema, multi_line=True, header=True)
    return read_parquet(spark, path, schema)


def _stored_rows(spark: SparkSession, path: str, layout: str, schema: T.StructType) -> DataFrame:
    """``linhas``: the rows of one published layout; many tasks read a large CSV file."""
    if layout in (CSV_MULTI, CSV_SINGLE):
        # Every file begins with a header.
        headers = len(spark.read.text(path).inputFiles())
        return export_records(spark, path).agg((F.count(F.lit(1)) - headers).alias("linhas"))
    return read_layout(spark, path, layout, schema).agg(F.count(F.lit(1)).alias("linhas"))


def count_layouts(spark: SparkSession, paths: dict[str, str], schema: T.StructType, label: str) -> DataFrame:
    """One row per layout with the number of rows read back."""
    parts = [
        _stored_rows(spark, path, layout, schema).select(F.lit(label).alias("tabela"), F.lit(layout).alias("layout"), "linhas")
        for layout, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
