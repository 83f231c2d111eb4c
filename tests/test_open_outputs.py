"""Queries whose exact rows are not fixed: checked by the properties they promise."""

import pandas as pd
from pyspark.sql import functions as F

from cadastro.plans import companies, models, partners
from cadastro.sources import tables


def test_preview_rows_come_from_distinct_input_rows(spark, data_root):
    base = f"{data_root}/odd"
    rows = [tuple(r) for r in companies.companies_preview(spark, base).collect()]
    assert len(rows) == 3
    typed = [tuple(r) for r in tables.companies(spark, base).select("natureza_juridica", "porte_da_empresa", "capital_social_da_empresa").collect()]
    for r in set(rows):
        assert typed.count(r) >= rows.count(r)


def test_latest_partners_against_a_full_sort(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = [tuple(r) for r in partners.partner_latest_top3(spark, base).collect()]
    years = partners.entry_years_frame(tables.partners(spark, base)).toPandas()
    years["ano"] = years["ano_de_entrada"].astype("float")
    ordered = years.sort_values(["ano", "faixa_etaria"], ascending=[False, False], na_position="last")
    want = [(int(a) if not pd.isna(a) else None, b) for a, b in ordered[["ano", "faixa_etaria"]].head(3).itertuples(index=False)]
    assert [(r[2], r[1]) for r in got] == want


def test_closure_risk_scores_every_active_establishment(spark, data_root):
    base = f"{data_root}/sf0.01"
    out = models.closure_risk_model(spark, base)
    rows = out.collect()
    active = (
        tables.establishments(spark, base)
        .select("cnpj_basico", "cnpj_ordem", "situacao_cadastral")
        .distinct()
        .where(F.col("situacao_cadastral") == "02")
        .count()
    )
    assert len(rows) == active == len({(r[0], r[1]) for r in rows})
    assert all(0.0 <= r["risco_baixa"] <= 1.0 for r in rows)
    assert len({r["auc_validacao"] for r in rows}) == 1 and 0.7 < rows[0]["auc_validacao"] <= 1.0


def test_closure_risk_learns_a_planted_effect(spark):
    # Made-up establishments: suspended ones are closed far more often.
    rows = spark.range(4000).selectExpr(
        "lpad(id, 8, '0') AS cnpj_basico", "'0001' AS cnpj_ordem", "'SP' AS uf", "id % 2 AS s", "abs(xxhash64(id)) % 10 AS r"
    )
    data = rows.selectExpr(
        "cnpj_basico", "cnpj_ordem", "uf", "double(r < IF(s = 1, 8, 2)) AS label", "2000D AS ano_inicio", "3D AS log_capital",
        "1D AS matriz", "0D AS n_secundarias", "1D AS tem_email", "double(s) AS eventos", "double(s) AS suspensoes",
        "uf AS uf_cat", "'01' AS porte_cat", "'47' AS divisao_cat",
    )
    scored = models.closure_risk(data).join(data.select("cnpj_basico", "suspensoes"), "cnpj_basico")
    assert scored.agg({"auc_validacao": "min"}).first()[0] > 0.7
    averages = {r[0]: r[1] for r in scored.groupBy("suspensoes").agg({"risco_baixa": "avg"}).collect()}
    assert averages[1.0] > 0.7 and averages[0.0] < 0.3
