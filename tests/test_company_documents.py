"""Nested company documents against lists gathered in plain Python."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from cadastro.plans.documents import PARTNER, company_documents
from cadastro.sources import tables


def in_order(values: tuple) -> tuple:
    """Sorting key that puts nulls first."""
    return tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_hold_everything_once(spark, data_root, tmp_path, folder):
    base = f"{data_root}/{folder}"
    names = {r["codigo"]: r["descricao"] for r in tables.activity_codes(spark, base).collect()}
    establishments, partners = defaultdict(set), defaultdict(set)
    for r in tables.establishments(spark, base).collect():
        code = r["cnae_fiscal_principal"]
        values = (r["nome_fantasia"], r["situacao_cadastral"], r["data_de_inicio_atividade"], code, names.get(code), r["uf"], r["municipio"])
        establishments[r["cnpj_basico"]].add((r["cnpj_basico"] + r["cnpj_ordem"] + r["cnpj_dv"], *values))
    for r in tables.partners(spark, base).collect():
        partners[r["cnpj_basico"]].add(tuple(r[c] for c in PARTNER))
    companies = {r["cnpj_basico"]: r for r in tables.companies(spark, base).collect()}
    for _ in range(2):  # the second run replaces the first one's documents
        got = company_documents(spark, base, f"{tmp_path}/out").collect()
    assert len(got) == len(companies)
    for r in got:
        root = r["cnpj_basico"]
        assert tuple(r)[1:5] == tuple(companies[root][c] for c in r.__fields__[1:5])
        assert [tuple(e) for e in r["estabelecimentos"]] == sorted(establishments[root], key=in_order)
        assert [tuple(p) for p in r["socios"]] == sorted(partners[root], key=in_order)
    lines = [x for f in Path(tmp_path, "out").glob("*.json") for x in f.read_text().splitlines()]
    assert {json.loads(x)["cnpj_basico"] for x in lines} == set(companies) and len(lines) == len(companies)
