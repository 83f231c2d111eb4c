"""Approximate and sampled queries stay within their stated bounds."""

import math

import pandas as pd
from pyspark.sql import functions as F

from cadastro.plans import companies, establishments, feed, models
from cadastro.sources import tables


def rank_ok(values, got, p, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    return got in values and lo - tol * n <= p * n <= hi + tol * n


def test_approx_distinct_by_state(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r[0]: r[1] for r in establishments.approx_distinct_companies_by_state(spark, base).collect()}
    exact = pd.read_parquet(f"{base}/estabelecimentos.parquet").groupby("uf", dropna=False).cnpj_basico.nunique()
    for uf, n in exact.items():
        key = None if isinstance(uf, float) else uf
        assert abs(got[key] - n) <= (2 if n < 20 else 0.1 * n)


def test_capital_quantiles_by_size(spark, data_root):
    base = f"{data_root}/sf0.01"
    comp = companies.one_per_company(tables.companies(spark, base)).where(F.col("capital_social_da_empresa").isNotNull())
    values = {}
    for r in comp.select("porte_da_empresa", "capital_social_da_empresa").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in companies.approx_capital_quantiles_by_size(spark, base).collect():
        assert r["n"] == len(values[r[0]])
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(values[r[0]], r[col], p, 0.01)


def test_capital_summary_quartiles(spark, data_root):
    base = f"{data_root}/sf0.01"
    vals = [r[0] for r in tables.companies(spark, base).where(F.col("capital_social_da_empresa").isNotNull()).select("capital_social_da_empresa").collect()]
    got = dict(tuple(r) for r in companies.capital_summary(spark, base).collect())
    assert got["count"] == len(vals) and got["min"] == min(vals) and got["max"] == max(vals)
    for label, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert rank_ok(vals, got[label], p, 0.0001)


def test_lag_quantiles(spark, data_root):
    base = f"{data_root}/sf0.01"
    ev = pd.read_parquet(f"{base}/atualizacoes_cadastrais.parquet").drop_duplicates("id_evento")
    ev["lag"] = (ev.recebido_em - ev.evento_em).dt.total_seconds()
    ev["mes"] = ev.evento_em.dt.to_period("M").dt.to_timestamp().dt.date
    groups = dict(list(ev.groupby("mes").lag))
    for r in feed.feed_arrival_lag_quantiles(spark, base).collect():
        vals = list(groups[r["mes"]])
        assert r["n"] == len(vals)
        for p, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert rank_ok(vals, r[col], p, 0.005)


def test_frequent_trade_names(spark, data_root):
    base = f"{data_root}/sf0.01"
    d = pd.read_parquet(f"{base}/estabelecimentos.parquet").drop_duplicates(["cnpj_basico", "cnpj_ordem"])
    names = d.nome_fantasia.dropna().str.strip().str.replace(r"\s+", " ", regex=True).str.upper()
    names = names[names != ""]
    n, counts = len(names), names.value_counts()
    got = {r[0]: r[1] for r in establishments.frequent_trade_names(spark, base).collect()}
    for name, c in counts.items():
        if c >= 0.005 * n:
            assert name in got
        if c < 0.004 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - counts[name]) <= 0.001 * n


def test_stratified_sample(spark, data_root):
    base = f"{data_root}/sf0.1"
    sample = establishments.stratified_sample_establishments(spark, base)
    rows = sample.collect()
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    d = pd.read_parquet(f"{base}/estabelecimentos.parquet").drop_duplicates(["cnpj_basico", "cnpj_ordem"])
    sizes = d.groupby(d.uf.fillna("<null>")).size()
    k = pd.Series([r[2] if r[2] is not None else "<null>" for r in rows]).value_counts()
    for uf, n in sizes.items():
        got = int(k.get(uf, 0))
        assert abs(got - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1 and got >= 1
    again = sorted(map(tuple, establishments.stratified_sample_establishments(spark, base).collect()))
    assert again == sorted(map(tuple, rows))


def test_size_model_beats_majority_at_scale(spark, data_root):
    base = f"{data_root}/sf0.1"
    out = models.porte_imputation_model(spark, base).cache()
    held = out.where(F.col("porte_real").isNotNull())
    acc = held.agg(F.avg((F.col("porte_real") == F.col("porte_previsto")).cast("double"))).first()[0]
    comp = companies.one_per_company(tables.companies(spark, base))
    train = comp.where(
        F.col("porte_da_empresa").isin("01", "03", "05") & F.col("capital_social_da_empresa").isNotNull() & ~F.col("cnpj_basico").rlike("[01]$")
    )
    majority = train.groupBy("porte_da_empresa").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert acc >= majority + 0.01
    assert {r[0] for r in out.select("porte_previsto").distinct().collect()} <= {"01", "03", "05"}
