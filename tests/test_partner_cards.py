"""Partner cards with planted errors (all names made up) and the persons they denote."""

import random

from cadastro.operators.linkage import learn_weights
from cadastro.plans import matching
from cadastro.plans.cards import partner_card_matches

FIRST = ["LORENA", "PEDRO", "MARCOS", "HELENA", "OTAVIO", "SABRINA", "THIAGO", "WAGNER", "JULIANA", "FERNANDA"]
LAST = ["DIAS", "RIBEIRO", "MONTEIRO", "CARVALHO", "TEIXEIRA", "GUIMARAES", "BARBOSA", "NUNES", "FALCAO", "PINTO"]


def test_planted_errors_find_their_persons(spark, registry):
    people = [(f"{a} {FIRST[(i + j) % 10]} {b}", f"***{i}{j}0000**") for i, a in enumerate(FIRST) for j, b in enumerate(LAST)]
    # Two persons with one number, who share a last name, and two whom an initial cannot tell apart.
    people += [("BRUNO ALVES DIAS", "***000000**"), ("PATRICIA MOTA", "***555555**"), ("PAMELA MOTA", "***555555**")]
    partners = [{"cnpj_basico": str(i), "identificador_de_socio": "2", "nome_do_socio_ou_razao_social": n, "cnpj_ou_cpf_do_socio": d} for i, (n, d) in enumerate(people)]
    rng, cards = random.Random(1), []
    for name, number in people[:101]:
        first, middle, last = name.split()
        at = rng.randrange(1, len(first))
        cards += [(f"{first}  {middle} {last.lower()}", number, name), (f"{first[0]}. {middle} {last}", number, name), (f"{first} {last}", number, name), (f"{first[:at]}{first[at - 1:]} {middle} {last}", number, name)]
    cards += [("P. MOTA", "***555555**", None), ("PATRICIA MOTA", "***555555**", "PATRICIA MOTA"), ("OUTRA PESSOA", "***555555**", None), (None, "***000000**", None), (None, None, None), ("LORENA DIAS", "***999999**", None)]
    rows = [{"id_ficha": i, "cnpj_basico": "1", "nome_do_socio": n, "cpf_do_socio": d} for i, (n, d, _) in enumerate(cards)]
    got = {r["id_ficha"]: r for r in partner_card_matches(spark, registry(socios=partners + partners[:3], fichas_de_socios=rows)).collect()}
    assert {i: got[i]["pessoa"] for i in got} == {i: person for i, (_, _, person) in enumerate(cards)}
    for i, (_, number, person) in enumerate(cards):
        assert (got[i]["documento"], got[i]["probabilidade"] is None) == ((number, False) if person else (None, True))
    assert all(got[i]["probabilidade"] == 1.0 for i in range(0, 404, 4)) and all(0.5 <= r["probabilidade"] <= 1 for r in got.values() if r["pessoa"])


def test_weights_tell_chance_from_identity(spark):
    rng = random.Random(3)
    pair = lambda a, b: tuple("same" if rng.random() < p else "other" for p in (a, b))
    strangers = [pair(0.1, 0.3) for _ in range(4000)]
    candidates = [pair(0.95, 0.8) for _ in range(1500)] + [pair(0.1, 0.3) for _ in range(1500)]
    frame = lambda rows: spark.createDataFrame(rows, "x string, y string")
    weights, share = learn_weights(frame(candidates), frame(strangers), ["x", "y"])
    assert abs(share - 0.5) < 0.1 and abs(weights["x"]["same"] - 2.25) < 0.3 and weights["y"]["other"] < -0.7
    assert learn_weights(frame([]), frame([]), ["x", "y"])[0] == {"x": {}, "y": {}}


def test_forms_of_names_travel_as_numbers(spark, registry, monkeypatch):
    # Made-up people; each name has dozens of forms, so texts beside them would be copied as often.
    people = ["LORENA DIAS", "LORENNA DIAS", "PAULO MENDES"]
    partners = [{"cnpj_basico": f"{i}", "identificador_de_socio": "2", "nome_do_socio_ou_razao_social": n, "cnpj_ou_cpf_do_socio": "***111222**"} for i, n in enumerate(people)]
    base = registry(socios=partners, fichas_de_socios=[{"id_ficha": 1, "cnpj_basico": "0", "nome_do_socio": "PAULO MENDES", "cpf_do_socio": "***111222**"}])
    linked, dealt = [], []
    components, join = matching.connected_components, type(spark.range(1)).join
    monkeypatch.setattr(matching, "connected_components", lambda nodes, edges, *ends: linked.append(edges) or components(nodes, edges, *ends))
    monkeypatch.setattr(type(spark.range(1)), "join", lambda a, b, on=None, how=None: dealt.extend([a, b] if "forma" in a.columns and "numero" in b.columns else []) or join(a, b, on, how))
    got = partner_card_matches(spark, base).collect()
    assert [(r["id_ficha"], r["pessoa"]) for r in got] == [(1, "PAULO MENDES")]
    assert linked and {t for e in linked for _, t in e.dtypes} == {"bigint"}
    assert dealt and {t for d in dealt for _, t in d.dtypes} == {"bigint"}
