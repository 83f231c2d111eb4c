"""Cores, name matches and hazards against plain versions on made-up tables."""

import collections
import itertools
import math
import random

import numpy as np

from cadastro.operators import cores
from cadastro.operators.cores import core_numbers
from cadastro.plans.hazards import TRAITS, closure_hazard_model, proportional_hazards
from cadastro.plans.matching import company_name_key, paper_company_matches
from cadastro.plans.networks import partner_network_cores
from cadastro.sources.tables import read_table


def plain_cores(links: set[tuple]) -> dict:
    """Remove the nodes with the fewest links one after the other."""
    near = collections.defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    cores, k = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        cores[node] = k = max(k, len(near[node]))
        for other in near.pop(node):
            near[other].discard(node)
    return cores


def test_cores_equal_plain_peeling(spark):
    rng = random.Random(4)
    links = {("hub", f"n{i}") for i in range(3000)} | {(f"n{i}", f"n{i + 1}") for i in range(40)}
    links |= set(itertools.combinations([f"c{i}" for i in range(12)], 2)) | {("c1", "hub")}
    links |= {(f"n{rng.randrange(300)}", f"r{rng.randrange(80)}") for _ in range(1500)}
    rows = [*links, *[(b, a) for a, b in list(links)[:50]], ("alone", "alone"), ("x", None)]
    got = core_numbers(spark.createDataFrame(rows, "a string, b string")).collect()
    assert {r["node"]: r["nucleo"] for r in got} == plain_cores(links)
    assert [r["ligacoes"] for r in got if r["node"] == "hub"] == [3001]


def test_core_rounds_carry_only_numbers_of_nodes_with_several_links(spark, monkeypatch):
    joined, join = [], cores.join_splitting_hot_keys
    monkeypatch.setattr(cores, "join_splitting_hot_keys", lambda big, *a, **k: joined.append(big) or join(big, *a, **k))
    links = [("x", "y"), ("y", "z"), ("z", "x"), *[("x", f"only-{i}") for i in range(50)], ("p", "q")]
    got = {r["node"]: (r["ligacoes"], r["nucleo"]) for r in core_numbers(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {"x": (52, 2), "y": (2, 2), "z": (2, 2), "p": (1, 1), "q": (1, 1)} | {f"only-{i}": (1, 1) for i in range(50)}
    rounds = [big for big in joined if dict(big.dtypes) == {"a": "bigint", "b": "bigint"}]
    assert len(rounds) >= 3 and {big.count() for big in rounds} == {6}


def test_network_of_partners(spark, data_root):
    base = f"{data_root}/odd"
    links = set()
    companies = {r[0] for r in read_table(spark, base, "empresas").select("cnpj_basico").collect()}
    for r in read_table(spark, base, "socios").collect():
        name, number = r["nome_do_socio_ou_razao_social"], r["cnpj_ou_cpf_do_socio"]
        here = (r["cnpj_basico"], None, None)
        if r["identificador_de_socio"] == "2" and name is not None and number is not None:
            links.add((here, (None, " ".join(name.split()).upper(), number)))
        if r["identificador_de_socio"] == "1" and number and len(number) == 14 and number.isdigit() and number[:8] != r["cnpj_basico"]:
            links.add((here, (number[:8], None, None)))
    expected = {(c, None, None): 0 for c in companies} | plain_cores(links)
    got = partner_network_cores(spark, base).collect()
    assert {tuple(r)[:3]: r["nucleo"] for r in got} == expected and len(got) == len(expected)


def test_paper_companies_equal_all_pairs(spark, data_root):
    base = f"{data_root}/sf0.001"
    keys = lambda t, c: {(r[0], r[1]) for r in read_table(spark, base, t).select("cnpj_basico", company_name_key(c)).collect() if r[1]}
    paper, registered = keys("empresas_em_papel", "razao_social"), keys("empresas", "razao_social_nome_empresarial")
    pieces = lambda t: {f" {t} "[i : i + 3] for i in range(len(t))}
    names = collections.Counter(n for _, n in registered)
    holding = collections.Counter(p for n in names for p in pieces(n))
    weigh = lambda some: sum(math.log(1 + len(names) / max(1, holding[p])) for p in some)
    expected = {}
    for root, a in paper:
        for b in names:
            similar = weigh(pieces(a) & pieces(b)) / weigh(pieces(a) | pieces(b))
            if similar >= 0.6:
                expected[root, b] = (round(similar, 9), names[b])
    got = {(r[0], r[1]): (round(r[2], 9), r[3]) for r in paper_company_matches(spark, base).collect()}
    assert got == expected and len(got) > 20


def test_short_names_meet_through_one_piece(spark, registry):
    names = ["Q", "AB", "ABC", "XYZ", "XYZW", "QUARTZO"]
    registered = [{"cnpj_basico": f"{i}", "razao_social_nome_empresarial": n} for i, n in enumerate(names)]
    base = registry(empresas=registered + registered, empresas_em_papel=[{"cnpj_basico": f"p{n}", "razao_social": n} for n in [*names, None, "LTDA"]])
    got = {(r[0], r[1]) for r in paper_company_matches(spark, base).collect()}
    assert {(f"p{n}", n) for n in names} <= got and not {r for r in got if r[0] in ("pNone", "pLTDA")}


def plain_hazards(days: np.ndarray, event: np.ndarray, x: np.ndarray) -> np.ndarray:
    b = np.zeros(x.shape[1])
    for _ in range(30):
        slope, information = np.zeros(len(b)), np.zeros((len(b), len(b)))
        risk = np.exp(x @ b)
        for i in np.flatnonzero(event):
            left = days >= days[i]
            share = risk[left] / risk[left].sum()
            mean = share @ x[left]
            slope += x[i] - mean
            information += (x[left] * share[:, None]).T @ x[left] - np.outer(mean, mean)
        b = b + np.linalg.solve(information, slope)
    return b, np.sqrt(np.diag(np.linalg.inv(information)))


def test_hazards_equal_a_plain_version_and_find_planted_ones(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(5, 2, 600), rng.integers(0, 13, 600)])
    life = rng.exponential(300 / np.exp(x @ [0.5, -0.2] - 1.5))
    days, event = np.minimum(np.ceil(life), 400).astype(int), life <= 400
    rows = [(int(d), bool(e), *map(float, v)) for d, e, v in zip(days, event, x)]
    frame = spark.createDataFrame(rows, "dias int, fechou boolean, a double, b double")
    effects, errors = proportional_hazards(frame, ["a", "b"])
    expected, expected_errors = plain_hazards(days, event, x)
    assert np.allclose(effects, expected, rtol=1e-6) and np.allclose(errors, expected_errors, rtol=1e-6)
    assert (np.abs(effects - [0.5, -0.2]) < 4 * errors).all()


def test_hazards_without_a_single_answer(spark, registry):
    twice = spark.range(50).selectExpr("int(id) dias", "id % 2 = 0 fechou", "double(id % 7) a", "double(id % 7) * 2 b", "1d c", "double(id) d")
    assert proportional_hazards(twice, ["a", "b"]) is None  # one follows from the other
    assert proportional_hazards(twice, ["c"]) is None
    assert proportional_hazards(twice.where("not fechou"), ["a"]) is None
    assert proportional_hazards(twice.where("fechou"), ["d"]) is None  # perfect order: no finite answer
    assert [tuple(r) for r in closure_hazard_model(spark, registry()).collect()] == [(t, None, None) for t in TRAITS]
