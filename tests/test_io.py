"""Writers and readers: round trips, layouts, partition pruning, ancient dates."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cadastro.plans import exports, pipelines
from cadastro.schemas import EMPRESAS_COLUMNS, EMPRESAS_TYPED, raw_schema
from cadastro.sources import dialect, tables
from cadastro.sources.layouts import count_layouts, read_parquet, write_parquet

# Made-up company rows with every awkward text the export can hold.
ODD_COMPANIES = [
    ("00000001", 'BAR "X"; LTDA', "2062", "49", 50.0, "01", None),
    ("00000002", "  espaços  ", "2062", "49", 0.1 + 0.2, "03", ""),
    ("00000003", "linha\nquebrada", "2135", "50", None, None, None),
    ("00000004", "", "2062", None, 1e-7, "05", "UNIAO"),
    ("00000005", "AÇÃO", "2062", "49", 123456789.123, "00", '"'),
    ("00000006", "\0", "\0\0", "x\0", None, None, None),
]


def test_csv_round_trip_keeps_everything(spark):
    df = spark.createDataFrame(ODD_COMPANIES, EMPRESAS_TYPED)
    path = tempfile.mkdtemp(prefix="cadastro-csv-") + "/out"
    dialect.write_csv(df, path)
    back = dialect.read_csv(spark, path, EMPRESAS_TYPED, multi_line=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD_COMPANIES, key=repr)


def test_csv_round_trip_query(spark, data_root):
    base = f"{data_root}/odd"
    got = sorted(map(tuple, exports.csv_roundtrip_companies(spark, base).collect()), key=repr)
    assert got == sorted(map(tuple, tables.companies(spark, base).collect()), key=repr)


def test_size_partitions_keep_codes_and_prune(spark, data_root):
    base = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="cadastro-porte-") + "/t"
    got = {r[0]: r[1] for r in exports.companies_by_size_partitions(spark, base, out).collect()}
    raw = spark.read.parquet(f"{base}/empresas.parquet")
    assert got == {r[0]: r[1] for r in raw.groupBy("porte_da_empresa").count().collect()}
    assert "01" in got and None in got
    assert sorted(os.listdir(out))[0].startswith("_") or any(d == "porte_da_empresa=__HIVE_DEFAULT_PARTITION__" for d in os.listdir(out))
    one = read_parquet(spark, out, EMPRESAS_TYPED).where(F.col("porte_da_empresa") == "03")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(porte_da_empresa" in plan and "= 03" in plan
    assert one.count() == got["03"]


def test_ancient_dates_survive_parquet(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = exports.ancient_dates_roundtrip(spark, base).collect()
    assert rows, "the data holds dates before 1582"
    spark.conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "LEGACY")
    try:
        df = spark.createDataFrame([(dt.date(1200, 3, 1),)], "d date")
        path = tempfile.mkdtemp(prefix="cadastro-old-") + "/t"
        write_parquet(df, path)
        assert read_parquet(spark, path, df.schema).first()[0] == dt.date(1200, 3, 1)
        assert spark.conf.get("spark.sql.parquet.datetimeRebaseModeInWrite") == "LEGACY"
    finally:
        spark.conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")


def test_etl_from_export_files(spark, data_root):
    base = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="cadastro-etl-")
    raw = spark.read.parquet(f"{base}/empresas.parquet")
    dialect.write_csv(raw, f"{work}/in/empresas")
    typed, paths = pipelines.etl_table(spark, "empresas", f"{work}/in/empresas/*.csv", f"{work}/out")
    expected = sorted(map(tuple, tables.companies(spark, base).collect()), key=repr)
    assert sorted(map(tuple, typed.collect()), key=repr) == expected
    assert set(paths) == {"parquet_multi", "csv_multi", "csv_single", "parquet_by_porte", "parquet_single"}
    assert len([f for f in os.listdir(paths["csv_single"]) if f.endswith(".csv")]) == 1
    assert len([f for f in os.listdir(paths["parquet_single"]) if f.endswith(".parquet")]) == 1
    counts = pipelines.count_layouts(spark, paths, EMPRESAS_TYPED, "empresas").collect()
    assert {r["linhas"] for r in counts} == {raw.count()}
    # A second run replaces every output.
    typed2, _ = pipelines.etl_table(spark, "empresas", f"{work}/in/empresas/*.csv", f"{work}/out")
    assert typed2.count() == raw.count()


def test_large_csv_file_is_counted_by_many_tasks(spark):
    df = spark.createDataFrame(ODD_COMPANIES * 50, EMPRESAS_TYPED)
    path = tempfile.mkdtemp(prefix="cadastro-count-") + "/csv_single"
    dialect.write_csv(df.coalesce(1), path, header=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        counted = count_layouts(spark, {"csv_single": path}, EMPRESAS_TYPED, "empresas")
        assert counted.first()["linhas"] == df.count()
        # The CSV reader takes a whole file in one task if fields may hold line breaks.
        assert "FileScan csv" not in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_raw_schema_reads_headerless_lines(spark):
    path = tempfile.mkdtemp(prefix="cadastro-lines-") + "/f.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('00000002;"BAR ""X""; LTDA";2062;49;0000150,00;01;\n00000006;;1244;05;;05;UNIAO\n')
    df = dialect.read_csv(spark, path, raw_schema(EMPRESAS_COLUMNS))
    assert [tuple(r) for r in df.collect()] == [
        ("00000002", 'BAR "X"; LTDA', "2062", "49", "0000150,00", "01", None),
        ("00000006", None, "1244", "05", None, "05", "UNIAO"),
    ]


def test_state_folders_prune_and_match_the_input(spark, data_root):
    from cadastro.plans.establishments import distinct_establishments_frame

    base = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="cadastro-uf-") + "/t"
    counts = {r[0]: r[1] for r in exports.establishments_by_state_partitions(spark, base, out).collect()}
    d = distinct_establishments_frame(spark, base)
    assert counts == {r[0]: r[1] for r in d.groupBy("uf").count().collect()}
    one = exports.read_state_folder(spark, out, d.schema, "SP")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(uf" in plan and "= SP" in plan
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, d.where(F.col("uf") == "SP").select(*one.columns).collect()))


def test_concurrent_writes_keep_ancient_dates(spark):
    from cadastro.session import run_concurrently

    spark.conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "LEGACY")
    try:
        df = spark.createDataFrame([(dt.date(1200, 3, 1),)], "d date")
        root = tempfile.mkdtemp(prefix="cadastro-conc-")
        paths = [f"{root}/t{i}" for i in range(6)]
        run_concurrently({p: (lambda p=p: write_parquet(df, p)) for p in paths})
        assert all(read_parquet(spark, p, df.schema).first()[0] == dt.date(1200, 3, 1) for p in paths)
        assert spark.conf.get("spark.sql.parquet.datetimeRebaseModeInWrite") == "LEGACY"
    finally:
        spark.conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")


def test_reader_modes_for_malformed_lines(spark):
    from cadastro.schemas import raw_schema

    # Made-up lines: one short, one with a surplus field, one well formed.
    path = tempfile.mkdtemp(prefix="cadastro-modes-") + "/f.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a;b\n1;2;3;4\nx;y;z\n")
    schema = raw_schema(["c1", "c2", "c3"])
    permissive = [tuple(r) for r in dialect.read_csv(spark, path, schema).collect()]
    assert permissive == [("a", "b", None), ("1", "2", "3"), ("x", "y", "z")]
    dropped = [tuple(r) for r in dialect.read_csv(spark, path, schema, mode="DROPMALFORMED").collect()]
    assert ("x", "y", "z") in dropped and ("a", "b", None) not in dropped
