"""The registry batch: load export files, type them, publish every layout, run the reports.

Input is the monthly delivery: headerless ``;`` files with ``"`` as quote and
escape, one glob per table.  Each table is parsed once; its multi-file
Parquet copy is written first and every other layout and every report reads
that copy.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.parse import format_thousands
from cadastro.plans.exports import TYPERS
from cadastro.plans.reports import registry_reports
from cadastro.schemas import RAW_COLUMNS, TYPED_SCHEMAS, raw_schema
from cadastro.session import run_concurrently
from cadastro.sources.layouts import (
    CSV_MULTI,
    CSV_SINGLE,
    PARQUET_MULTI,
    PARQUET_SINGLE,
    count_layouts,
    proleptic_parquet_dates,
    publish,
    read_parquet,
)
from cadastro.sources.records import read_export

BY_SIZE = "parquet_by_porte"
PARTITION_COLUMNS = {BY_SIZE: "porte_da_empresa"}
LAYOUTS = {
    "empresas": [PARQUET_MULTI, CSV_MULTI, CSV_SINGLE, BY_SIZE, PARQUET_SINGLE],
    "estabelecimentos": [PARQUET_MULTI, CSV_MULTI, CSV_SINGLE, PARQUET_SINGLE],
    "socios": [PARQUET_MULTI, CSV_MULTI, CSV_SINGLE, PARQUET_SINGLE],
}


def load_export(spark: SparkSession, kind: str, path: str | list[str]) -> DataFrame:
    """Read one table's export files and name its columns (all text).

    Large files are read by many tasks, line breaks in quoted fields included.
    """
    return read_export(spark, path, raw_schema(RAW_COLUMNS[kind]))


def etl_table(spark: SparkSession, kind: str, path: str | list[str], out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Load, type and publish one table; returns the typed rows (read back) and layout paths."""
    typed = TYPERS[kind](load_export(spark, kind, path))
    paths = publish(typed, f"{out_dir.rstrip('/')}/{kind}", LAYOUTS[kind], TYPED_SCHEMAS[kind], PARTITION_COLUMNS)
    return read_parquet(spark, paths[PARQUET_MULTI], TYPED_SCHEMAS[kind]), paths


def etl_companies(spark: SparkSession, path: str | list[str], out_dir: str) -> DataFrame:
    """Companies: decimal-comma capital to double; five layouts."""
    return etl_table(spark, "empresas", path, out_dir)[0]


def etl_establishments(spark: SparkSession, path: str | list[str], out_dir: str) -> DataFrame:
    """Establishments: three compact dates to dates; four layouts."""
    return etl_table(spark, "estabelecimentos", path, out_dir)[0]


def etl_partners(spark: SparkSession, path: str | list[str], out_dir: str) -> DataFrame:
    """Partners: entry date to date; four layouts."""
    return etl_table(spark, "socios", path, out_dir)[0]


def run_registry_batch(spark: SparkSession, inputs: dict[str, str], out_dir: str) -> DataFrame:
    """The whole batch from one entry point.

    ``inputs`` maps ``empresas``, ``estabelecimentos`` and ``socios`` to their
    export files.  Loads each table (printing its row count with thousands
    separators), writes the thirteen outputs, then writes every report under
    ``<out_dir>/relatorios``.  Every output is replaced on rerun.  Returns one
    row per output with the number of rows read back from it.
    """
    out = out_dir.rstrip("/")
    kinds = ("empresas", "estabelecimentos", "socios")

    def load(kind: str):
        typed_rows, paths = etl_table(spark, kind, inputs[kind], out)
        # Counted on the Parquet copy just written (row-group metadata), not
        # by parsing the export files a second time.
        n = typed_rows.agg(format_thousands(F.count(F.lit(1))).alias("n")).first()["n"]
        print(f"{kind}: {n} linhas carregadas", flush=True)
        return typed_rows, paths

    # The three tables are independent: load and publish them side by side.
    loaded = run_concurrently({kind: partial(load, kind) for kind in kinds})
    typed = {kind: loaded[kind][0] for kind in kinds}
    reports = registry_reports(spark, typed["empresas"], typed["estabelecimentos"], typed["socios"])
    with proleptic_parquet_dates(spark):
        run_concurrently({name: partial(report.write.mode("overwrite").parquet, f"{out}/relatorios/{name}") for name, report in reports.items()})
    counts = list(run_concurrently({kind: partial(count_layouts, spark, loaded[kind][1], TYPED_SCHEMAS[kind], kind) for kind in kinds}).values())
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.select("tabela", "layout", F.col("linhas").cast("long"))
