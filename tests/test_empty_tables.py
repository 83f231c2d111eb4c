"""Every report runs on empty registry tables and honours its empty-input rules."""

import inspect
import tempfile

import pytest

from cadastro.plans import (
    activities,
    cards,
    companies,
    deliveries,
    documents,
    establishments,
    exports,
    feed,
    groups,
    joined,
    matching,
    networks,
    partners,
    profiles,
    quality,
    releases,
    staff,
    successors,
)
from tests.conftest import TABLES

MODULES = [
    activities,
    cards,
    companies,
    deliveries,
    documents,
    establishments,
    exports,
    feed,
    groups,
    joined,
    matching,
    networks,
    partners,
    profiles,
    quality,
    releases,
    staff,
    successors,
]


def reports():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "base_dir"] and "DataFrame" in str(signature.return_annotation):
                out.append(fn)
    return out


@pytest.fixture(scope="module")
def empty_base(spark, data_root):
    folder = tempfile.mkdtemp(prefix="cadastro-empty-")
    for t in TABLES:
        schema = spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").schema
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("report", reports(), ids=lambda f: f.__name__)
def test_report_runs_on_empty_tables(spark, empty_base, report):
    rows = report(spark, empty_base).collect()
    name = report.__name__
    if name in ("establishment_starts_with_total", "sql_starts_with_total"):
        assert [tuple(r) for r in rows] == [("Total", None)]
    elif name == "capital_quartiles_exact":
        assert [tuple(r) for r in rows] == [(None, None, None)]
    elif name == "capital_summary":
        assert dict(tuple(r) for r in rows) == {"count": 0.0, **{k: None for k in ("mean", "stddev", "min", "25%", "50%", "75%", "max")}}
    elif name == "partner_null_profile":
        assert [tuple(r) for r in rows] == [(0,) * 11]
    elif name in ("load_row_counts",):
        assert sorted(tuple(r) for r in rows) == [("empresas", 0, "0"), ("estabelecimentos", 0, "0"), ("socios", 0, "0")]
    elif name in ("null_profile_raw_tables", "csv_type_inference", "delivery_drift_report"):
        assert len(rows) == 48
    elif name in ("compact_date_validity",):
        assert len(rows) == 4
    elif name == "duplicate_rows_report":
        assert len(rows) == 4 and all(r[1] == 0 for r in rows)
    else:
        assert rows == []
