"""Queries without reference SQL, checked against plain-Python versions."""

import collections
import re

import pandas as pd
from pyspark.sql import functions as F

from cadastro.operators.sequence import with_global_position, with_neighbors
from cadastro.plans import exports, groups

EXPECTED = {"empresas": 7, "estabelecimentos": 30, "socios": 11}


def scan(line: str):
    """Reference scanner of the export dialect, one character at a time."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i < n and line[i] != ";":
                return None
        else:
            j = line.find(";", i)
            j = n if j < 0 else j
            fields.append(line[i:j] or None)
            i = j
        if i >= n:
            return fields
        i += 1


def expected_parse(arquivo, numero, linha):
    text = linha[:-1] if linha.endswith("\r") else linha
    if text == "":
        return None
    tipo = arquivo.split("_", 1)[0]
    campos = scan(text)
    if campos is None:
        motivo = "aspas"
    elif "�" in text:
        motivo = "codificacao"
    elif len(campos) != EXPECTED.get(tipo, -1):
        motivo = "campos"
    else:
        motivo = None
    return (arquivo, numero, tipo, None if campos is None else len(campos), campos, motivo is None, motivo)


def holdings_py(folder):
    soc = pd.read_parquet(f"{folder}/socios.parquet")
    hold = collections.defaultdict(set)
    for b, i, d in zip(soc.cnpj_basico, soc.identificador_de_socio, soc.cnpj_ou_cpf_do_socio):
        if i == "1" and isinstance(d, str) and re.fullmatch("[0-9]{14}", d):
            hold[b].add(d[:8])
    return hold


def test_corporate_groups(spark, data_root):
    folder = f"{data_root}/sf0.001"
    emp = pd.read_parquet(f"{folder}/empresas.parquet")
    nodes, adj = set(emp.cnpj_basico), collections.defaultdict(set)
    for b, hs in holdings_py(folder).items():
        for h in hs:
            nodes |= {b, h}
            if h != b:
                adj[b].add(h)
                adj[h].add(b)
    want = {}
    for n in nodes:
        if n in want:
            continue
        seen, stack = {n}, [n]
        while stack:
            for y in adj[stack.pop()]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            want[x] = (min(seen), len(seen))
    got = {r[0]: (r[1], r[2]) for r in groups.corporate_groups(spark, folder).collect()}
    assert got == want


def test_ultimate_controllers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    hold = {k: {h for h in v if h != k} for k, v in holdings_py(folder).items()}
    want = []
    for x in set(pd.read_parquet(f"{folder}/empresas.parquet").cnpj_basico):
        dist, queue = {x: 0}, collections.deque([x])
        while queue:
            u = queue.popleft()
            for h in hold.get(u, ()):
                if h not in dist:
                    dist[h] = dist[u] + 1
                    queue.append(h)
        want += [(x, n, d) for n, d in dist.items() if not hold.get(n)]
    got = sorted(tuple(r) for r in groups.ultimate_controllers(spark, folder).collect())
    assert got == sorted(want)


def test_neighbors_on_a_hot_key(spark):
    # Made-up history: one key holds most rows, spread over many range partitions.
    rows = [("hot", i, i % 3) for i in range(3000)] + [(f"k{j}", i, (i + j) % 2) for j in range(50) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t int, s int").repartition(7)
    got = with_neighbors(df, ["k"], ["t"], ["s"], previous="p_", following="n_")
    got = {(r["k"], r["t"]): (r["p_s"], r["n_s"]) for r in got.collect()}
    by_key = collections.defaultdict(list)
    for k, t, s in rows:
        by_key[k].append((t, s))
    for k, items in by_key.items():
        items.sort()
        for i, (t, s) in enumerate(items):
            prev = items[i - 1][1] if i else None
            nxt = items[i + 1][1] if i + 1 < len(items) else None
            assert got[(k, t)] == (prev, nxt)


def test_global_position_is_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("v")).repartition(9)
    pos = sorted(r[0] for r in with_global_position(df, ["v"], "p").select("p").collect())
    assert pos == list(range(1, 5001))


def test_upsert_prefers_latest_line(spark):
    cols = ["cnpj_basico", "razao_social_nome_empresarial", "natureza_juridica", "qualificacao_do_responsavel", "capital_social_da_empresa", "porte_da_empresa", "ente_federativo_responsavel"]
    target = spark.createDataFrame([("1", "OLD", "2062", "49", 1.0, "01", None), ("2", "KEEP", "2062", "49", 2.0, "01", None)], ", ".join(f"{c} {'double' if c.startswith('capital') else 'string'}" for c in cols))
    lines = spark.createDataFrame(
        [
            ("empresas_000001.csv", 1, '"1";"NEW A";"2062";"49";"5,00";"03";'),
            ("empresas_000002.csv", 1, '"1";"NEW B";"2062";"49";"6,00";"05";'),
            ("empresas_000002.csv", 2, '"3";"INSERTED";"2062";"49";"7,00";"01";'),
        ],
        "arquivo string, numero_linha long, linha string",
    )
    merged = exports.upsert_companies(target, exports.export_company_rows(lines))
    got = {r[0]: (r[1], r[4], r[7]) for r in merged.collect()}
    assert got == {"1": ("NEW B", 6.0, "exportacao"), "2": ("KEEP", 2.0, "tabela"), "3": ("INSERTED", 7.0, "exportacao")}
    again = exports.upsert_companies(merged.drop("origem"), exports.export_company_rows(lines))
    assert {r[0]: r[1] for r in again.collect()} == {k: v[0] for k, v in got.items()}


def dv_py(basico, ordem):
    if not (isinstance(basico, str) and re.fullmatch("[0-9]{8}", basico) and isinstance(ordem, str) and re.fullmatch("[0-9]{4}", ordem)):
        return None
    digits = [int(c) for c in basico + ordem]
    out = []
    for weights in ([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]):
        r = sum(d * w for d, w in zip(digits, weights)) % 11
        d = 0 if r < 2 else 11 - r
        digits.append(d)
        out.append(str(d))
    return "".join(out)


def test_check_digits_against_python(spark, data_root):
    from cadastro.plans import establishments

    base = f"{data_root}/odd"
    est = pd.read_parquet(f"{base}/estabelecimentos.parquet")[["cnpj_basico", "cnpj_ordem", "cnpj_dv"]].drop_duplicates()
    want = set()
    for b, o, dv in est.itertuples(index=False):
        expected = dv_py(b, o)
        if expected is None or dv != expected:
            want.add((b, o, dv, expected))
    got = {tuple(r) for r in establishments.cnpj_check_digits(spark, base).collect()}
    assert got == want


def infer_py(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string", False

    def integer(v):
        return re.fullmatch(r"-?[0-9]+", v) is not None

    if all(integer(v) and -(2**31) <= int(v) < 2**31 for v in vals):
        tipo = "int"
    elif all(integer(v) and -(2**63) <= int(v) < 2**63 for v in vals):
        tipo = "bigint"
    elif all(integer(v) or re.fullmatch(r"[0-9]+\.[0-9]*|\.[0-9]+", v) for v in vals):
        tipo = "double"
    elif all(v.lower() in ("true", "false") for v in vals):
        tipo = "boolean"
    else:
        tipo = "string"
    zeros = tipo in ("int", "bigint", "double") and any(re.match("0[0-9]", v) for v in vals)
    return tipo, zeros


def test_type_inference_against_python(spark, data_root):
    from cadastro.operators.profile import inferred_types

    df = spark.createDataFrame(
        [(a, b, c, d, e) for a, b, c, d, e in [
            ("1", "2147483648", "1.5", "TRUE", "x"),
            ("-2147483648", "-9223372036854775808", "7", "false", "00"),
            ("0001", "9223372036854775807", ".5", None, " 1"),
            (None, "12", "99999999999999999999", "False", "1"),
        ]],
        "a string, b string, c string, d string, e string",
    )
    got = {r[1]: (r[2], r[3]) for r in inferred_types(df, "t").collect()}
    pdf = df.toPandas()
    assert got == {c: infer_py([None if pd.isna(v) else v for v in pdf[c]]) for c in df.columns}
    base = f"{data_root}/sf0.01"
    for t in ("empresas", "socios"):
        raw = spark.read.parquet(f"{base}/{t}.parquet")
        got = {r[1]: (r[2], r[3]) for r in inferred_types(raw, t).collect()}
        pdf = pd.read_parquet(f"{base}/{t}.parquet")
        assert got == {c: infer_py([None if pd.isna(v) else v for v in pdf[c]]) for c in raw.columns}


def test_partner_resolution_links_name_variants(spark, tmp_path):
    from cadastro.plans import matching
    from cadastro.schemas import SOCIOS_COLUMNS, raw_schema

    # Made-up partners: variants of one person share a masked number.
    people = [
        ("00000001", "2", "LORENA CUNHA SILVA", "***024035**"),
        ("00000002", "2", "LORENASILVA", "***024035**"),
        ("00000003", "2", "Lorena  Silva ", "***024035**"),
        ("00000004", "2", "LORENA SILVA", "***999999**"),
        ("00000005", "2", "MARIA SILVA", "***024035**"),
        ("00000006", "2", "Lorena Vieira", "***018368**"),
        ("00000007", "2", "LORENA ARAÚJO VIEIRA", "***018368**"),
        ("00000008", "2", "LORENA VIEIRA", None),
    ]
    rows = [p + (None,) * (len(SOCIOS_COLUMNS) - 4) for p in people]
    spark.createDataFrame(rows, raw_schema(SOCIOS_COLUMNS)).write.parquet(str(tmp_path / "socios.parquet"))
    got = {r[0]: r[3] for r in matching.partner_entity_resolution(spark, str(tmp_path)).collect()}
    assert got["00000001"] == got["00000002"] == got["00000003"]
    assert got["00000006"] == got["00000007"]
    others = [got["00000004"], got["00000005"], got["00000006"], got["00000008"], got["00000001"]]
    assert len(set(others)) == len(others)


def test_partner_resolution_matches_pairwise_union(spark, data_root):
    from cadastro.plans import matching

    base = f"{data_root}/sf0.01"
    out = matching.partner_entity_resolution(spark, base).collect()
    rows = [(r[0], r[1], r[2]) for r in out]

    def words(name):
        import unicodedata

        folded = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).upper()
        return [w for w in re.sub("[^A-Z0-9]+", " ", folded).split(" ") if w]

    keys = {}
    for r in rows:
        ks = set()
        if r[2] is not None:
            w = words(r[1])
            ks.add(r[2] + "|" + "".join(w))
            if len(w) >= 2:
                ks.add(r[2] + "|" + w[0] + w[-1])
            if w and len(w[0]) >= 3:
                ending, joined = w[0][-1] if w[0][-1] in "AO" else "", "".join(w)
                ks |= {f"{r[2]}|{ending}-{v}" for v in [joined, *(joined[:i] + joined[i + 1 :] for i in range(len(joined)))]}
        keys[r] = ks
    parent = {r: r for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for r, ks in keys.items():
        for k in ks:
            by_key[k].append(r)
    for members in by_key.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    # Groups that only know an initial join the one person it fits.
    initial = lambda r: (r[2], words(r[1])[0][0], words(r[1])[-1])
    spelt = [r for r in rows if r[2] is not None and len(words(r[1])) >= 2]
    full = [r for r in spelt if len(words(r[1])[0]) > 1]
    fits, known = collections.defaultdict(set), {find(r) for r in full}
    for r in full:
        fits[initial(r)].add(find(r))
    for r in spelt:
        if find(r) not in known and len(fits[initial(r)]) == 1:
            parent[find(r)] = next(iter(fits[initial(r)]))
    want = collections.defaultdict(set)
    for r in rows:
        want[find(r)].add(r)
    got = collections.defaultdict(set)
    for r in out:
        got[r[3]].add((r[0], r[1], r[2]))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_partner_typos_and_initials(spark, tmp_path):
    from cadastro.plans import matching
    from cadastro.schemas import SOCIOS_COLUMNS, raw_schema

    # Made-up partners: company root, kind, name, masked number.
    people = [
        ("00000001", "2", "LORENA DIAS", "***111111**"),
        ("00000002", "2", "LORENNA DIAS", "***111111**"),
        ("00000003", "2", "L. DIAS", "***111111**"),
        ("00000004", "2", "MARIO COSTA", "***111111**"),
        ("00000005", "2", "MARIA COSTA", "***111111**"),
        ("00000006", "2", "M. COSTA", "***111111**"),
        ("00000007", "2", "LORENA DIAS", "***222222**"),
        ("00000008", "2", "LORENA DIAS", None),
        ("00000009", "2", "...", "***111111**"),
    ]
    rows = [p + (None,) * (len(SOCIOS_COLUMNS) - 4) for p in people]
    spark.createDataFrame(rows, raw_schema(SOCIOS_COLUMNS)).write.parquet(str(tmp_path / "socios.parquet"))
    got = {int(r[0]): (r[3], r[4]) for r in matching.partner_entity_resolution(spark, str(tmp_path)).collect()}
    assert got[1] == got[2] == got[3] and got[1][1] == 3
    assert len({got[i][0] for i in (1, 4, 5, 6, 7, 8, 9)}) == 7


def test_company_near_duplicates_are_real_pairs(spark, tmp_path):
    from cadastro.plans import matching
    from cadastro.schemas import EMPRESAS_COLUMNS, raw_schema

    # Made-up companies: four spellings of one name, a plural, and a chain of typos.
    names = [
        ("00000005", " ACADEMIA PEDRA BRANCA LTDA.  "),
        ("00000002", "Academia Pedra Branca S/A"),
        ("00000009", "ACADEMIA PEDRA BRANCA LTDA - ME"),
        ("00000003", "AÇADEMIA PEDRA BRANCA 12345678901"),
        ("00000004", "PADARIA PEDRA BRANCA LTDA"),
        ("00000006", None),
        ("00000007", "RESTAURANTE SOL NASCENTE LTDA"),
        ("00000008", "RESTAURANTES SOL NASCENTE"),
        ("00000011", "BRASIL"),
        ("00000012", "BRASIM"),
        ("00000013", "BRATIM"),
        ("00000014", "CRATIM"),
        ("00000015", "CRATEM"),
    ]
    rows = [(k, n) + (None,) * (len(EMPRESAS_COLUMNS) - 2) for k, n in names]
    spark.createDataFrame(rows, raw_schema(EMPRESAS_COLUMNS)).write.parquet(str(tmp_path / "empresas.parquet"))
    got = sorted((int(r[0]), int(r[1]), *r[4:]) for r in matching.company_name_near_duplicates(spark, str(tmp_path)).collect())
    same = [(2, 3, 4, 4, 0), (2, 5, 4, 4, 0), (2, 9, 4, 4, 0)]
    assert got == same + [(7, 8, 1, 1, 1)] + [(i, i + 1, 1, 1, 1) for i in range(11, 15)]


def test_status_merge_is_order_and_batch_independent(spark, data_root):
    from cadastro.plans import feed as feed_plans
    from cadastro.sources import tables

    base = f"{data_root}/odd"
    target = feed_plans.status_table_from_establishments(tables.establishments(spark, base))
    events = tables.feed(spark, base)
    once = feed_plans.apply_status_events(target, events)
    twice = feed_plans.apply_status_events(once, events)
    late_half = events.where(F.col("id_evento") % 2 == 1)
    early_half = events.where(F.col("id_evento") % 2 == 0)
    batched = feed_plans.apply_status_events(feed_plans.apply_status_events(target, late_half), early_half)
    want = sorted(map(tuple, once.collect()), key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == want
    assert sorted(map(tuple, batched.collect()), key=repr) == want


def test_components_on_long_chains_and_loops(spark):
    from cadastro.operators.graph import connected_components

    # Made-up graph: a 300-node chain in shuffled labels, a loop, a star and isolated nodes.
    import random

    rnd = random.Random(7)
    labels = [f"n{i:04d}" for i in range(600)]
    rnd.shuffle(labels)
    edges = [(labels[i], labels[i + 1]) for i in range(299)]
    edges += [(labels[300 + i], labels[300 + (i + 1) % 50]) for i in range(50)]
    edges += [(labels[400], labels[401 + i]) for i in range(60)]
    nodes = spark.createDataFrame([(x,) for x in labels], "node string")
    got = {r[0]: r[1] for r in connected_components(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {x: x for x in labels}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for x in labels:
        members[find(x)].append(x)
    want = {x: min(group) for group in members.values() for x in group}
    assert got == want


def test_reachability_stops_on_loops(spark):
    from cadastro.operators.graph import reachable

    # Made-up holdings: a -> b -> c -> a loop with an exit c -> d.
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "src string, dst string")
    starts = spark.createDataFrame([("a", "a"), ("d", "d")], "origem string, node string")
    got = sorted(tuple(r) for r in reachable(starts, edges).collect())
    assert got == [("a", "a", 0), ("a", "b", 1), ("a", "c", 2), ("a", "d", 3), ("d", "d", 0)]


def test_company_near_duplicates_match_the_deletion_rule(spark, data_root):
    from cadastro.plans import matching

    base = f"{data_root}/sf0.01"
    comp = spark.read.parquet(f"{base}/empresas.parquet").where("razao_social_nome_empresarial IS NOT NULL")
    keyed = {
        r[0]: r[1]
        for r in comp.select("cnpj_basico", matching.company_name_key("razao_social_nome_empresarial").alias("k")).distinct().collect()
        if r[1] != ""
    }

    def variants(k):
        return {k} | {k[:i] + k[i + 1 :] for i in range(len(k))}

    companies = collections.defaultdict(list)
    for root, k in sorted(keyed.items()):
        companies[k].append(root)
    want = {(roots[0], r) for roots in companies.values() for r in roots[1:]}
    owners = collections.defaultdict(set)
    for k, roots in companies.items():
        for v in variants(k):
            owners[v].add(roots[0])
    for near in owners.values():
        want |= {(a, b) for a in near for b in near if a < b}
    got = [(r[0], r[1]) for r in matching.company_name_near_duplicates(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_hot_key_join_equals_plain_join(spark):
    from cadastro.operators.skew import join_splitting_hot_keys

    # Made-up skew: one root holds most establishment rows; some keys are null or unmatched.
    big_rows = [("H", i) for i in range(20000)] + [(f"k{i % 500}", i) for i in range(5000)] + [(None, 1), ("zz", 2)]
    small_rows = [("H", "hot-a"), ("H", "hot-b")] + [(f"k{i}", f"v{i}") for i in range(0, 500, 2)] + [(None, "n")]
    big = spark.createDataFrame(big_rows, "k string, x int").repartition(6)
    small = spark.createDataFrame(small_rows, "k string, v string")
    for how in ("inner", "left"):
        got = join_splitting_hot_keys(big, small, "k", how, share=0.01, min_rows=1000)
        want = big.join(small, "k", how)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    text = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "Union" in text


def test_graph_jobs_split_hub_nodes(spark, monkeypatch):
    from cadastro.operators import skew
    from cadastro.operators.graph import connected_components, reachable

    # Made-up graph: one hub holds 3000 companies, plus a few small chains.
    monkeypatch.setattr(skew, "HOT_ROWS", 500)
    monkeypatch.setattr(skew, "HOT_SHARE", 0.05)
    edges = [(f"c{i:05d}", "HUB") for i in range(3000)] + [(f"x{i}", f"x{i + 1}") for i in range(20)]
    edf = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([("lonely",)], "node string")
    got = {r[0]: r[1] for r in connected_components(nodes, edf).collect()}
    assert {got[f"c{i:05d}"] for i in range(3000)} == {"HUB"} and got["HUB"] == "HUB"
    assert {got[f"x{i}"] for i in range(21)} == {"x0"} and got["lonely"] == "lonely"
    starts = spark.createDataFrame([(f"c{i:05d}", f"c{i:05d}") for i in range(3000)], "origem string, node string")
    up = spark.createDataFrame([("HUB", "TOP")] + edges[:3000], "src string, dst string")
    reached = {(r[0], r[1]): r[2] for r in reachable(starts, up).collect()}
    assert all(reached[(f"c{i:05d}", "TOP")] == 2 for i in range(3000))
