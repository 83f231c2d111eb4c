import math
import os
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = [
    "empresas",
    "estabelecimentos",
    "socios",
    "atualizacoes_cadastrais",
    "linhas_exportacao",
    "cnaes",
    "declaracoes_iniciais",
    "fichas_de_socios",
    "empresas_em_papel",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cadastro-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def registry(spark, data_root, tmp_path):
    """Writes made-up tables, given as lists of dicts, to a folder of their own;
    columns left out are null and tables left out are empty."""

    def write(**rows: list[dict]) -> str:
        for table in TABLES:
            schema = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").schema
            values = [tuple(r.get(c) for c in schema.names) for r in rows.get(table, [])]
            spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)

    return write


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else FloatCell(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


class FloatCell(float):
    """A double compared with a relative tolerance (summation order differs
    between engines) and sorted by a coarse rounding."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"{float(self):.6g}"


def multiset(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
