"""DuckDB SQL fragments used by the reference SQL of the queries.

They restate the typing rules in DuckDB's dialect so each query's reference
SQL can be run over the raw tables registered as views under their names.
"""

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def capital_sql(col: str = "capital_social_da_empresa") -> str:
    text = _TRIM.format(x=f"replace({col}, ',', '.')")
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN CAST({text} AS DOUBLE) END"
    )


def date_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) END"


EMPRESAS_T = (
    "empresas_t AS (SELECT cnpj_basico, razao_social_nome_empresarial, natureza_juridica, "
    "qualificacao_do_responsavel, " + capital_sql() + " AS capital_social_da_empresa, porte_da_empresa, "
    "ente_federativo_responsavel FROM empresas)"
)

ESTABELECIMENTOS_T = (
    "estabelecimentos_t AS (SELECT * REPLACE ("
    + date_sql("data_situacao_cadastral")
    + " AS data_situacao_cadastral, "
    + date_sql("data_de_inicio_atividade")
    + " AS data_de_inicio_atividade, "
    + date_sql("data_da_situacao_especial")
    + " AS data_da_situacao_especial) FROM estabelecimentos)"
)

SOCIOS_T = (
    "socios_t AS (SELECT * REPLACE ("
    + date_sql("data_de_entrada_sociedade")
    + " AS data_de_entrada_sociedade) FROM socios)"
)

# One row per establishment number (rows sharing it are copies).
ESTABELECIMENTOS_D = "estabelecimentos_d AS (SELECT DISTINCT * FROM estabelecimentos_t)"
