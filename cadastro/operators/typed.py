"""Typing of the raw registry tables.

Only share capital and the compact dates change type; every other column
keeps its text exactly (leading zeros, case, accents, white space).  Column
order is preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadastro.functions.parse import compact_date, decimal_comma_double
from cadastro.schemas import CAPITAL_COLUMN, ESTABELECIMENTO_DATE_COLUMNS, SOCIO_DATE_COLUMNS


def type_companies(raw: DataFrame) -> DataFrame:
    return raw.withColumns({CAPITAL_COLUMN: decimal_comma_double(CAPITAL_COLUMN)})


def type_establishments(raw: DataFrame) -> DataFrame:
    return raw.withColumns({c: compact_date(c) for c in ESTABELECIMENTO_DATE_COLUMNS})


def type_partners(raw: DataFrame) -> DataFrame:
    return raw.withColumns({c: compact_date(c) for c in SOCIO_DATE_COLUMNS})


def type_feed(raw: DataFrame) -> DataFrame:
    return raw.withColumns({"data_situacao_cadastral": compact_date("data_situacao_cadastral")})
