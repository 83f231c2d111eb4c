"""Export text that is hard to read, and values that many rows share."""

import random

from pyspark.sql import functions as F

from cadastro.plans import companies, exports, models, pipelines
from cadastro.schemas import EMPRESAS_COLUMNS
from cadastro.sources import dialect


def test_line_breaks_in_names_pass_the_batch(spark, tmp_path):
    # Made-up companies whose names hold every kind of line break.
    names = ["A\nB", "A\rB", "A\r\nB", "\n", "plain", "end\r"]
    rows = [(f"{i:08d}", n, "2062", "49", "1,00", "01", None) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EMPRESAS_COLUMNS))
    dialect.write_csv(df, f"{tmp_path}/in")
    out = pipelines.etl_companies(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [r[1] for r in out.orderBy("cnpj_basico").collect()] == names


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    r = random.Random(6)
    # Made-up fields with every mark of the dialect, some over very many lines.
    field = lambda: r.choice([None, "", "x", '"', ";", "a\nb", '\n"\n', "\r\n", "\0", '";"', "\n" * 40, "e\r", "lines\n" * 300, "long" * 50])
    rows = [(f"{i:08d}", *(field() for _ in range(6))) for i in range(3000)]
    write = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    text = "\n".join(";".join(map(write, row)) for row in rows) + "\n\n"
    (tmp_path / "one.csv").write_bytes(text.encode())
    (tmp_path / "two.csv").write_bytes(b'"9";"A";;;;;\n\n"8";"open\n"";;\nend')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        lines = spark.read.text(f"{tmp_path}/one.csv")
        assert lines.rdd.getNumPartitions() > 8
        got = pipelines.load_export(spark, "empresas", f"{tmp_path}/*.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    last = [tuple(x) for x in got if x[0] in ("8", "9")]
    assert sorted((tuple(x) for x in got if len(x[0]) == 8), key=lambda x: x[0]) == rows
    assert ("9", "A", None, None, None, None, None) in last and len(got) == 3002


def test_bad_lines_are_kept_unchanged(spark, data_root, tmp_path):
    exports.raw_export_parse(spark, f"{data_root}/sf0.01", str(tmp_path))
    bad = spark.read.parquet(f"{tmp_path}/quarentena").select("arquivo", "numero_linha", "linha")
    given = spark.read.parquet(f"{data_root}/sf0.01/linhas_exportacao.parquet").select(bad.columns)
    assert bad.count() > 0 and bad.exceptAll(given).count() == 0


def test_quantiles_when_most_values_are_equal(spark):
    r = random.Random(1)
    values = [5.0] * 9000 + [r.random() * 10 for _ in range(1000)]
    r.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").repartition(7)
    out = companies.exact_quantiles_frame(df, "v", {"a": 0.01, "b": 0.5, "c": 0.97, "d": 1.0})
    ordered = sorted(values)
    assert tuple(out.first()) == (ordered[99], 5.0, ordered[9699], ordered[-1])
    none = companies.exact_quantiles_frame(df.where(F.lit(False)), "v", {"a": 0.5})
    assert none.first()[0] is None


def test_size_model_takes_any_number_of_legal_forms(spark, tmp_path):
    r = random.Random(2)
    rows = [(f"{i:08d}", "X", str(1000 + i % 90), "49", f"{r.randrange(9999)},00", r.choice(["01", "03", "05"]), None) for i in range(2000)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EMPRESAS_COLUMNS)).write.parquet(f"{tmp_path}/empresas.parquet")
    assert models.porte_imputation_model(spark, str(tmp_path)).count() > 0
