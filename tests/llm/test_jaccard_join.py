import random
import re

import numpy as np

from cadastro.llm import jaccard_join
from cadastro.llm.jaccard_join import near_duplicate_components
from cadastro.llm.signature_tree import connect_similar

WORDS = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(sets):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


def made_up_rows(seed=1):
    """Random texts, most of them copies of a few with single words changed."""
    r = random.Random(seed)
    word = lambda: r.choice("ABab") + str(r.randrange(3000))
    rows = []
    for base in range(25):
        text = [word() for _ in range(r.choice([1, 3, 5, 60, 150, 300]))]
        for _ in range(r.choice([1, 2, 3, 20])):
            copy = list(text)
            for _ in range(int(len(copy) * r.choice([0, 0.005, 0.01, 0.02, 0.03, 0.04]))):
                copy[r.randrange(len(copy))] = word()
            rows.append((r.randrange(10**9), r.choice([" ", "\n "]).join(copy)))
    return rows + [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "ONE"), rows[0], (rows[0][0], "another text of more than five words"), (None, rows[5][1]), (None, "only one without an id")]


def expected(rows):
    sets = [set(map(hash, shingles(t))) for _, t in rows]
    label = components(sets)
    least = {}
    for (i, _), c in zip(rows, label):
        if i is not None:
            least[c] = min(least.get(c, i), i)
    return sorted(((i, len(s), least.get(c)) for (i, _), s, c in zip(rows, sets, label)), key=str)


def test_equals_comparing_all_pairs_whatever_the_block_size(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_sets in (4096, 3):
        got = near_duplicate_components(docs, block_sets=block_sets).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows)


def made_up_clause_documents(documents, seed=3):
    """Invented documents that each hold some of 60 clauses, in the same order; a
    few leave out or add one clause of the document before."""
    r = random.Random(seed)
    clauses = [" ".join(f"w{r.randrange(10**6)}" for _ in range(20)) for _ in range(60)]
    rows, held = [], set()
    for i in range(documents):
        held = held ^ {r.randrange(60)} if i % 10 == 9 else set(r.sample(range(60), r.randint(15, 40)))
        rows.append((i, " ".join(clauses[c] for c in sorted(held))))
    return rows


def test_documents_of_shared_clauses_keep_every_link_in_bounded_units(spark, monkeypatch):
    rows = made_up_clause_documents(500)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    units, made = [], jaccard_join._units_apart

    def watched(*args):
        out = made(*args)
        units.extend(x["count"] for x in out.groupBy("component", "block").count().collect())
        return out

    monkeypatch.setattr(jaccard_join, "_units_apart", watched)
    want = expected(rows)
    for block_sets in (4096, 60):
        assert sorted(map(tuple, near_duplicate_components(docs, block_sets=block_sets).collect()), key=str) == want
    assert units and max(units) <= 1.6 * 60


def test_only_half_blocks_of_similar_sizes_meet(spark):
    sizes = [1, 4, 5, *range(8, 400, 3)]
    nodes = spark.createDataFrame([(i, [7], s) for i, s in enumerate(sizes)], "node long, bands array<long>, size long")
    members = nodes.selectExpr("node", "0L as component", "if(node % 5 = 0, 0, node) as known")
    units = {}
    for x in jaccard_join._units_apart(members, nodes, 16, 80).collect():
        units.setdefault(x.block, set()).add(x.node)
    met = {(a, b) for u in units.values() for a in u for b in u if a < b}
    apart = [(a, b) for b in range(len(sizes)) for a in range(b) if a % 5 or b % 5]
    assert all(p in met for p in apart if 100 * sizes[p[0]] >= 80 * sizes[p[1]])
    assert len(met) < 0.6 * len(apart)


def test_nodes_with_one_common_band_are_tied(spark):
    # Nodes 2 and 3 share two bands, and in each the least node is another one.
    nodes = spark.createDataFrame([(0, [10, 90]), (1, [91, 20]), (2, [10, 20]), (3, [10, 20])], "node long, bands array<long>")
    assert {x.component for x in jaccard_join._tied(nodes).collect()} == {0}


def test_tree_finds_every_link_among_sets_near_the_threshold():
    r = np.random.default_rng(5)
    base = r.integers(0, 2**63, 400, dtype=np.uint64)
    sets = []
    for _ in range(500):
        own = base[r.integers(0, 4) * 100 :][: r.integers(60, 110)]
        sets.append(np.unique(np.concatenate([r.permutation(own)[: r.integers(50, 110)], r.integers(0, 2**63, r.integers(0, 9), dtype=np.uint64)])))
    got = connect_similar(sets, 80)
    want = components([set(s.tolist()) for s in sets])
    assert len(set(zip(got.tolist(), want))) == len(set(want)) == len(set(got.tolist()))


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
