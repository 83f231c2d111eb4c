"""Reports on made-up tables with one very large group, against plain Python."""

import datetime as dt
import hashlib
import hmac
import itertools
from collections import Counter
from pathlib import Path

from cadastro.plans.activities import activity_associations
from cadastro.plans.deliveries import export_change_log
from cadastro.plans.releases import partners_research_release
from cadastro.plans.successors import successor_companies


def establishment(root: str, order: str = "0001", **values) -> dict:
    fixed = {"cnpj_basico": root, "cnpj_ordem": order, "cnpj_dv": "00", "identificador_matriz_filial": "1", "situacao_cadastral": "02", "uf": "SP", "municipio": "7107"}
    return fixed | values


def test_activities_with_one_very_long_list(spark, registry):
    long = [f"{i:07d}" for i in range(1500)]
    lists = [long, ["0000001", "0000003"], ["0000003", "0000001", " 0000001 ", ""], ["0000009"], [], ["0000700", "x"]]
    rows = [establishment(f"{i:08d}", cnae_fiscal_principal=c[0] if c else None, cnae_fiscal_secundaria=",".join(c[1:]) or None) for i, c in enumerate(lists)]
    base = registry(estabelecimentos=rows + rows[:2], cnaes=[{"codigo": "0000001", "descricao": "Um"}])
    sets = [sorted({x.strip() for x in c} - {""}) for c in lists]
    alone = Counter(x for s in sets for x in s)
    both = Counter(p for s in sets for p in itertools.combinations(s, 2))
    total = sum(map(bool, sets))
    got = activity_associations(spark, base).collect()
    assert len(got) == len(both)
    for a, b, name, _, n, ab, ba, lift in got:
        assert n == both[a, b] and abs(ab - n / alone[a]) + abs(ba - n / alone[b]) < 1e-12
        assert abs(lift - n * total / (alone[a] * alone[b])) < 1e-9 and name == ("Um" if a == "0000001" else None)


def test_successors_of_a_person_with_very_many_companies(spark, registry):
    day = lambda n: (dt.date(2020, 1, 1) + dt.timedelta(n)).strftime("%Y%m%d")
    companies = {f"{i:08d}": ("08" if i % 3 == 0 else "02", i * 7 % 900, i * 11 % 900) for i in range(2600)}
    rows = [
        establishment(root, situacao_cadastral=status, data_situacao_cadastral=day(end), data_de_inicio_atividade=day(start))
        for root, (status, end, start) in companies.items()
    ]
    partner = lambda root, name: {"cnpj_basico": root, "identificador_de_socio": "2", "nome_do_socio_ou_razao_social": name, "cnpj_ou_cpf_do_socio": "***1**"}
    partners = [partner(r, "Ana  Lima") for r in companies] + [partner(r, "ANA LIMA") for r in list(companies)[:9]] + [partner(r, "Rui") for r in list(companies)[:60]]
    base = registry(estabelecimentos=rows + rows[:5], socios=partners)
    first = set(list(companies)[:60])
    expected = {
        (a, b): 2 if a in first and b in first else 1
        for a, (status, end, _) in companies.items()
        if status == "08"
        for b, (_, _, start) in companies.items()
        if a != b and 0 <= start - end <= 30
    }
    got = successor_companies(spark, base, dias=30)
    assert {(r["encerrada"], r["sucessora"]): r["socios_em_comum"] for r in got.collect()} == expected and got.count() == len(expected)


def test_changes_between_delivery_and_registry(spark, registry):
    line = lambda n, text, file="empresas_1.csv": {"arquivo": file, "numero_linha": n, "linha": text}
    company = {"cnpj_basico": "00000001", "razao_social_nome_empresarial": "SOL", "natureza_juridica": "2062", "capital_social_da_empresa": "0000050,00"}
    lines = [
        line(1, '"00000001";"OLD";"2062";;"1,00";;'),
        line(2, '"00000001";"SOL";"2135";"";"50,00";;'),
        line(3, '"00000002";"NEW";;;;;'),
        line(4, ';"NO KEY";;;;;'),
        line(1, ";".join(['"00000001"', '"0001"', *[""] * 28]), "estabelecimentos_1.csv"),
    ]
    existing = {"cnpj_basico": "00000001", "cnpj_ordem": "0001", "data_de_inicio_atividade": "20200101"}
    base = registry(empresas=[company, company], linhas_exportacao=lines, estabelecimentos=[establishment("00000001") | existing])
    assert sorted(map(tuple, export_change_log(spark, base).collect()), key=str) == sorted(
        [
            ("empresas", "00000001", "natureza_juridica", "2062", "2135"),
            ("empresas", "00000001", "qualificacao_do_responsavel", None, ""),
            ("empresas", "00000002", "cnpj_basico", None, "00000002"),
            *(
                ("estabelecimentos", "000000010001", c, v, None)
                for c, v in (establishment("") | existing).items()
                if c not in ("cnpj_basico", "cnpj_ordem")
            ),
        ],
        key=str,
    )


def test_research_release_keeps_people_unnamed(spark, registry, tmp_path):
    # Made-up names and numbers.
    named = [("2", "Lia  Mota", "***111111**"), ("2", "LIA MOTA ", "***111111**"), ("2", "LIA MOTA", None), ("3", "LIA MOTA", ""), ("2", None, "***111111**"), ("2", None, None), ("1", "MOTA SA", "00000001000100"), ("1", "X", "12"), (None, "Rui", None)]
    keys = ("identificador_de_socio", "nome_do_socio_ou_razao_social", "cnpj_ou_cpf_do_socio")
    rows = [dict(zip(keys, n)) | {"cnpj_basico": f"{i}", "nome_do_representante": "Eva Reis", "representante_legal": "***999999**"} for i, n in enumerate(named)]
    base = registry(socios=[r | {"identificador_de_socio": r["identificador_de_socio"] or "9"} for r in rows])
    secret = "made up for this test"
    release = lambda s, name: {r["cnpj_basico"]: r for r in partners_research_release(spark, base, s, f"{tmp_path}/{name}").collect()}
    first, again, other, long = release(secret, "a"), release(secret, "b"), release("another", "c"), release("x" * 100, "d")
    names = {i: r["pseudonimo"] for i, r in first.items()}
    assert names == {i: r["pseudonimo"] for i, r in again.items()}
    known = set(filter(None, names.values()))
    assert names["0"] == names["1"] and len(known) == 5 and names["5"] is names["6"] is names["7"] is None
    assert not known & {r["pseudonimo"] for r in other.values()}
    message = b'{"n":"LIA MOTA","d":"***111111**"}'
    assert names["0"] == hmac.new(secret.encode(), message, hashlib.sha256).hexdigest()
    assert long["0"]["pseudonimo"] == hmac.new(b"x" * 100, message, hashlib.sha256).hexdigest()
    assert [first[i]["empresa_socia"] for i in "0678"] == [None, "00000001000100", None, None]
    written = spark.read.parquet(f"{tmp_path}/a").toPandas().to_csv() + "".join(map(str, Path(tmp_path, "a").iterdir()))
    assert not any(x in written.upper() for x in ("LIA", "MOTA", "RUI", "EVA", "111111", "999999", secret.upper()))
