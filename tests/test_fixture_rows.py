"""Query functions on the small hand-made registry described in FIXTURES.md.

The rows are invented for the test.  They are written as Parquet tables in a
fresh folder so the same query functions that read the registry read them.
"""

import datetime as dt
import tempfile

import pytest

from cadastro.plans import companies, establishments, joined, partners, quality
from cadastro.schemas import EMPRESAS_COLUMNS, ESTABELECIMENTOS_COLUMNS, SOCIOS_COLUMNS, raw_schema

EMPRESAS = [
    ("00000001", "Restaurante Sol", "2062", "49", "50,00", "01", None),
    ("00000002", 'BAR "X"; LTDA', "2062", "49", "0000150,00", "01", None),
    ("00000003", "AÇÃO RESTAURANTES SA", "2054", "10", "1000,50", "05", None),
    ("00000004", "SEM PORTE", "2135", "50", "0,00", None, None),
    ("00000005", "MILHAR LTDA", "2062", "49", "1.234,56", "03", None),
    ("00000006", None, "1244", "05", None, "05", "UNIAO"),
]


def _est(basico, ordem, nome, situacao_data, inicio, municipio, especial=None):
    row = dict.fromkeys(ESTABELECIMENTOS_COLUMNS)
    row.update(cnpj_basico=basico, cnpj_ordem=ordem, nome_fantasia=nome, data_situacao_cadastral=situacao_data,
               data_de_inicio_atividade=inicio, municipio=municipio, data_da_situacao_especial=especial)
    return tuple(row[c] for c in ESTABELECIMENTOS_COLUMNS)


ESTABELECIMENTOS = [
    _est("00000001", "0001", "SOL", "20100101", "20100101", "7107"),
    _est("00000001", "0002", None, "0", "20100615", "7107"),
    _est("00000002", "0001", "BAR X", "20091231", "20091231", "6001"),
    _est("00000003", "0001", "ACAO", "12000301", "20200229", "6001", "20210105"),
    _est("00000004", "0001", None, "20200230", "0", "4123"),
    _est("00000099", "0001", "ORFAO", "20150101", "20150101", "4123"),
]

SOCIOS = [
    ("00000001", "2", "LORENA SOUZA DIAS", "***111111**", "49", "20100101", None, "***000000**", None, "00", "4"),
    ("00000001", "2", "Lorena Dias", "***222222**", "22", "20200310", None, "***000000**", None, "00", "3"),
    ("00000002", "2", "LORENADIAS", "***333333**", "22", "20200704", None, "***000000**", None, "00", "6"),
    ("00000003", "1", "HOLDING SA", "00000002000100", "22", "20091231", "105", "***444444**", "ANA LIMA", "05", "0"),
    ("00000004", "2", None, None, "49", "0", None, "***000000**", None, "00", None),
]


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi_mode(spark, request):
    """Every fixture check runs with ANSI mode on and off: malformed input
    must give null either way, never an error."""
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="cadastro-fixture-")
    for name, rows, cols in [("empresas", EMPRESAS, EMPRESAS_COLUMNS), ("estabelecimentos", ESTABELECIMENTOS, ESTABELECIMENTOS_COLUMNS), ("socios", SOCIOS, SOCIOS_COLUMNS)]:
        spark.createDataFrame(rows, raw_schema(cols)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_capital(spark, base):
    got = dict((r[0], r[4]) for r in rows(companies.tables.companies(spark, base)))
    assert [got[f"0000000{i}"] for i in range(1, 7)] == [50.0, 150.0, 1000.5, 0.0, None, None]
    assert [r[0] for r in rows(companies.companies_capital_equals_50(spark, base))] == ["00000001"]
    assert sorted(r[0] for r in rows(companies.companies_name_contains_restaurante(spark, base))) == ["AÇÃO RESTAURANTES SA", "Restaurante Sol"]


def test_capital_by_size_orders_null_first(spark, base):
    assert rows(companies.capital_by_size(spark, base)) == [(None, 0.0, 1), ("01", 100.0, 2), ("03", None, 1), ("05", 1000.5, 2)]


def test_capital_summary(spark, base):
    got = dict(rows(companies.capital_summary(spark, base)))
    assert got["count"] == 4 and got["mean"] == 300.125 and round(got["stddev"], 4) == 471.0627
    assert (got["min"], got["25%"], got["50%"], got["75%"], got["max"]) == (0.0, 0.0, 50.0, 150.0, 1000.5)
    assert rows(companies.capital_quartiles_exact(spark, base)) == [(0.0, 50.0, 150.0)]


def test_dates_and_years(spark, base):
    est = {(r[0], r[1]): r[6] for r in rows(establishments.tables.establishments(spark, base))}
    assert est[("00000003", "0001")] == dt.date(1200, 3, 1) and est[("00000004", "0001")] is None
    assert rows(partners.partner_entries_per_year(spark, base)) == [(2010, 1), (2020, 2)]


def test_partner_reports(spark, base):
    assert sorted(r[0] for r in rows(partners.partner_name_prefix_suffix(spark, base))) == ["LORENA SOUZA DIAS", "LORENADIAS"]
    assert [r[0] for r in rows(partners.partner_latest_top3(spark, base))] == ["LORENADIAS", "Lorena Dias", "LORENA SOUZA DIAS"]
    assert rows(partners.partner_null_profile(spark, base)) == [(0, 0, 1, 1, 0, 1, 4, 0, 4, 0, 1)]


def test_join_and_totals(spark, base):
    j = joined.establishments_with_company(spark, base)
    assert len(j.columns) == 36 and j.count() == 5
    assert rows(joined.establishment_starts_per_year(spark, base)) == [(2010, 2), (2020, 1)]
    assert rows(joined.establishment_starts_with_total(spark, base)) == [("2010", 2), ("2020", 1), ("Total", 3)]
    assert rows(joined.sql_starts_with_total(spark, base)) == [("2010", 2), ("2020", 1), ("Total", 3)]


def test_quality(spark, base):
    assert [r[0] for r in rows(quality.orphan_establishments(spark, base))] == ["00000099"]
    assert sorted(r[0] for r in rows(quality.companies_without_establishments(spark, base))) == ["00000005", "00000006"]
    counts = {r[0]: (r[1], r[2]) for r in rows(quality.load_row_counts(spark, base))}
    assert counts == {"empresas": (6, "6"), "estabelecimentos": (6, "6"), "socios": (5, "5")}
