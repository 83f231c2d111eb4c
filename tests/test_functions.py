"""Column functions on small rows built here, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from cadastro.functions.cnpj import with_expected_check_digits
from cadastro.functions.contacts import clean_cep, clean_email, clean_phone
from cadastro.functions.parse import compact_date, compact_date_class, decimal_comma_double, format_thousands
from cadastro.functions.text import fold_accents_upper, fold_accents_upper_py, squeeze_upper


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_comma(spark):
    values = ["50,00", "0000150,00", "1000,50", "0,00", "1.234,56", None, "abc", "-", "N/D", "  1000,00 ", "1000.50", "", "+5", "1e5", "50,01"]
    expected = [50.0, 150.0, 1000.5, 0.0, None, None, None, None, None, 1000.0, 1000.5, None, 5.0, None, 50.01]
    assert one_column(spark, values, decimal_comma_double) == expected


def test_compact_date(spark):
    values = ["20100101", "0", "20091231", "12000301", "20200230", "20150101", "00000000", "2020011", " 20200101", None, "20240229"]
    expected = [
        dt.date(2010, 1, 1), None, dt.date(2009, 12, 31), dt.date(1200, 3, 1), None, dt.date(2015, 1, 1),
        None, None, None, None, dt.date(2024, 2, 29),
    ]
    assert one_column(spark, values, compact_date) == expected
    classes = one_column(spark, ["0", "00000000", None, "20200230", "12000301", "20100101", "abc"], compact_date_class)
    assert classes == ["zero", "zero", "nulo", "invalido", "antigo", "valido", "invalido"]


def test_format_thousands(spark):
    assert one_column(spark, [0, 999, 1000, 1234567], format_thousands, "long") == ["0", "999", "1.000", "1.234.567"]


def test_contacts(spark):
    emails = [" Contato@Empresa.COM.BR ;", "semarroba.com", "a@b@c.com", "x@.com", "x@dominio.", "x@dominio", "a b@c.com", "ok@x.io", None]
    assert one_column(spark, emails, clean_email) == [
        "contato@empresa.com.br", None, None, None, None, None, None, "ok@x.io", None,
    ]
    df = spark.createDataFrame(
        [("11", "33334444"), ("1", "33334444"), ("11", "00000000"), ("11", "912345678"), ("11", "1234567"), (None, "33334444")],
        "d string, t string",
    )
    assert [r[0] for r in df.select(clean_phone("d", "t")).collect()] == ["1133334444", None, None, "11912345678", None, None]
    assert one_column(spark, ["1234567", "01234567", "00000000", "12-345", "", None, "123456789"], clean_cep) == [
        "01234567", "01234567", None, None, None, None, None,
    ]


def test_check_digits(spark):
    # 11.222.333/0001-81 is the usual published example of a valid number.
    df = spark.createDataFrame([("11222333", "0001"), ("1122233", "0001"), ("11222333", "01")], "b string, o string")
    assert [r[0] for r in with_expected_check_digits(df, "b", "o").select("dv_esperado").collect()] == ["81", None, None]


def test_name_normalisation(spark):
    assert one_column(spark, ["Ação", "AÇÃO", "acao", "Ré sumé", None], fold_accents_upper) == ["ACAO", "ACAO", "ACAO", "RE SUME", None]
    assert fold_accents_upper_py("ação") == "ACAO"
    assert one_column(spark, [" Lorena  Dias ", "LORENA\tDIAS", "LORENADIAS"], squeeze_upper) == ["LORENA DIAS", "LORENA DIAS", "LORENADIAS"]


def test_trailing_line_breaks_are_not_ignored(spark):
    # A line terminator at the very end must not be read as "end of text".
    assert one_column(spark, ["20200101\n"], compact_date) == [None]
    assert one_column(spark, ["1234567\n", "12\r"], clean_cep) == [None, None]
    assert one_column(spark, ["50,00\n"], decimal_comma_double) == [50.0]
    assert one_column(spark, ["x@y.com\n"], clean_email) == ["x@y.com"]


def test_blank_is_spaces_tabs_breaks_and_no_break_space(spark):
    from cadastro.functions.text import is_blank

    values = ["", " ", "\t\r\n", " ", "\f", "0", "null", None, " a "]
    assert one_column(spark, values, is_blank) == [True, True, True, True, False, False, False, False, False]


def test_year_prefilter_never_drops_a_qualifying_date(spark):
    import random

    from cadastro.functions.parse import compact_date_from_year

    rnd = random.Random(3)
    values = [f"{rnd.randrange(0, 10**8):08d}" for _ in range(3000)]
    values += ["20100101", "20091231", "2010", "201", "0", "", "99991231", "10000101", "x2010101"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    parsed = compact_date(F.col("v"))
    bad = df.where((F.year(parsed) >= 2010) & ~compact_date_from_year("v", 2010)).count()
    assert bad == 0
