"""Tables published without telling who is in them."""

from __future__ import annotations

import secrets
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.text import squeeze_upper
from cadastro.session import work_dir
from cadastro.sources import tables
from cadastro.sources.layouts import read_parquet, write_parquet

_BLOCK_BYTES = 64  # of SHA-256


def keyed_digest(keys: DataFrame, message: Column) -> Column:
    """HMAC-SHA-256 of a text, with the columns of :func:`digest_keys` in the row."""
    inner = F.unhex(F.sha2(F.concat(keys["chave_interna"], F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(keys["chave_externa"], inner), 256)


def digest_keys(spark: SparkSession, secret: str) -> DataFrame:
    """The two keys that HMAC makes of a secret, as one row.

    They travel as data: literals would show in query plans and event logs.
    """
    raw = secret.encode()
    if len(raw) > _BLOCK_BYTES:
        raw = sha256(raw).digest()
    raw = raw.ljust(_BLOCK_BYTES, b"\0")
    pads = tuple(bytearray(b ^ pad for b in raw) for pad in (0x36, 0x5C))
    return spark.createDataFrame([pads], "chave_interna binary, chave_externa binary")


def partners_research_release(spark: SparkSession, base_dir: str, segredo: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Partner rows with a pseudonym for every natural person and foreigner.

    The same name and number have the same pseudonym in every release made with
    the same ``segredo``, so people can be followed across companies; without
    the secret nobody can work a pseudonym out.  When none is given a new one is
    drawn and forgotten: that release can be joined with no other.  The rows are
    written and returned as read back, and hold no name or number of a person.
    """
    socios = tables.partners(spark, base_dir)
    keys = digest_keys(spark, segredo or secrets.token_hex(32))
    rows = socios.crossJoin(F.broadcast(keys))  # one row
    company = F.coalesce(F.col("identificador_de_socio") == "1", F.lit(False))
    number = F.col("cnpj_ou_cpf_do_socio")
    # JSON keeps null, empty and quoted texts apart.
    person = F.to_json(F.struct(squeeze_upper("nome_do_socio_ou_razao_social").alias("n"), number.alias("d")))
    known = F.col("nome_do_socio_ou_razao_social").isNotNull() | number.isNotNull()
    released = rows.select(
        "cnpj_basico",
        "identificador_de_socio",
        F.when(~company & known, keyed_digest(keys, person)).alias("pseudonimo"),
        F.when(company & number.rlike("^[0-9]{14}\\z"), number).alias("empresa_socia"),
        "qualificacao_do_socio",
        F.year("data_de_entrada_sociedade").alias("ano_de_entrada"),
        "pais",
        "faixa_etaria",
    )
    target = out_dir or work_dir(spark, "socios-para-pesquisa")
    write_parquet(released, target)
    return read_parquet(spark, target, released.schema)
