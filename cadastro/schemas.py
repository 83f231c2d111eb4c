"""Column names and Spark schemas of the registry tables.

The export files carry no header, so the column order below is what names
their fields: the i-th field of a line is the i-th name.  Every raw column is
text; typed tables convert only share capital (to double) and the compact
``yyyyMMdd`` dates (to date).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Companies: root number, legal name, legal form, role of the responsible
# person, share capital, size class, responsible government body.
EMPRESAS_COLUMNS = [
    "cnpj_basico",
    "razao_social_nome_empresarial",
    "natureza_juridica",
    "qualificacao_do_responsavel",
    "capital_social_da_empresa",
    "porte_da_empresa",
    "ente_federativo_responsavel",
]

# Establishments (head offices and branches), thirty columns in file order.
ESTABELECIMENTOS_COLUMNS = [
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "identificador_matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_da_cidade_no_exterior",
    "pais",
    "data_de_inicio_atividade",
    "cnae_fiscal_principal",
    "cnae_fiscal_secundaria",
    "tipo_de_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "ddd_do_fax",
    "fax",
    "correio_eletronico",
    "situacao_especial",
    "data_da_situacao_especial",
]

# Partners, eleven columns in file order.
SOCIOS_COLUMNS = [
    "cnpj_basico",
    "identificador_de_socio",
    "nome_do_socio_ou_razao_social",
    "cnpj_ou_cpf_do_socio",
    "qualificacao_do_socio",
    "data_de_entrada_sociedade",
    "pais",
    "representante_legal",
    "nome_do_representante",
    "qualificacao_do_representante_legal",
    "faixa_etaria",
]

# Status-change feed.
FEED_COLUMNS = [
    "id_evento",
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "evento_em",
    "recebido_em",
]

CAPITAL_COLUMN = "capital_social_da_empresa"
ESTABELECIMENTO_DATE_COLUMNS = [
    "data_situacao_cadastral",
    "data_de_inicio_atividade",
    "data_da_situacao_especial",
]
SOCIO_DATE_COLUMNS = ["data_de_entrada_sociedade"]

# Field count of a well-formed export line, per file kind.
EXPECTED_FIELDS = {
    "empresas": len(EMPRESAS_COLUMNS),
    "estabelecimentos": len(ESTABELECIMENTOS_COLUMNS),
    "socios": len(SOCIOS_COLUMNS),
}

RAW_COLUMNS = {
    "empresas": EMPRESAS_COLUMNS,
    "estabelecimentos": ESTABELECIMENTOS_COLUMNS,
    "socios": SOCIOS_COLUMNS,
}


def raw_schema(columns: list[str]) -> T.StructType:
    """All-text schema, as the export files deliver every field."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _typed(columns: list[str], doubles=(), dates=()) -> T.StructType:
    fields = []
    for c in columns:
        if c in doubles:
            fields.append(T.StructField(c, T.DoubleType(), True))
        elif c in dates:
            fields.append(T.StructField(c, T.DateType(), True))
        else:
            fields.append(T.StructField(c, T.StringType(), True))
    return T.StructType(fields)


EMPRESAS_TYPED = _typed(EMPRESAS_COLUMNS, doubles=[CAPITAL_COLUMN])
ESTABELECIMENTOS_TYPED = _typed(ESTABELECIMENTOS_COLUMNS, dates=ESTABELECIMENTO_DATE_COLUMNS)
SOCIOS_TYPED = _typed(SOCIOS_COLUMNS, dates=SOCIO_DATE_COLUMNS)

TYPED_SCHEMAS = {
    "empresas": EMPRESAS_TYPED,
    "estabelecimentos": ESTABELECIMENTOS_TYPED,
    "socios": SOCIOS_TYPED,
}

FEED_RAW = T.StructType(
    [
        T.StructField("id_evento", T.LongType(), True),
        T.StructField("cnpj_basico", T.StringType(), True),
        T.StructField("cnpj_ordem", T.StringType(), True),
        T.StructField("cnpj_dv", T.StringType(), True),
        T.StructField("situacao_cadastral", T.StringType(), True),
        T.StructField("data_situacao_cadastral", T.StringType(), True),
        T.StructField("motivo_situacao_cadastral", T.StringType(), True),
        T.StructField("evento_em", T.TimestampNTZType(), True),
        T.StructField("recebido_em", T.TimestampNTZType(), True),
    ]
)

EXPORT_LINES_RAW = T.StructType(
    [
        T.StructField("arquivo", T.StringType(), True),
        T.StructField("numero_linha", T.LongType(), True),
        T.StructField("linha", T.StringType(), True),
    ]
)
