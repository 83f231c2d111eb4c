"""Vector codes from cover trees against plain rounds of Lloyd's method."""

import numpy as np
import pytest

from cadastro.llm.cover_tree import CoverTree, squared
from cadastro.llm.vector_codes import compress_vectors, vector_code_report
from cadastro.sources.tables import read_table

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, row string"


def plain(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes and errors by comparing every vector with every entry."""
    ids = sorted(vectors)
    whole = np.floor(np.array([vectors[i] for i in ids], float) * 4096).astype(np.int64)
    codes, errors, books = [], 0, []
    for points in np.split(whole, parts, axis=1):
        book = points[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((points[:, None] - book) ** 2).sum(2)
            entry = distance.argmin(1)
            for j in range(len(book)) if turn < rounds else ():
                if (entry == j).any():
                    book[j] = points[entry == j].sum(0) // (entry == j).sum()
        codes.append(entry)
        errors = errors + distance.min(1)
        books.append(book)
    return {i: ("".join(f"{x:02x}" for x in c), int(e)) for i, c, e in zip(ids, zip(*codes), errors)}, np.array(books)


def test_cover_tree_covers_and_finds_the_nearest():
    rng = np.random.default_rng(3)
    clusters = rng.integers(-3000, 3000, (20, 4))
    points = np.concatenate([clusters[rng.integers(0, 20, 3000)] + rng.integers(-40, 40, (3000, 4)), np.tile(clusters[:1], (900, 1))])
    tree = CoverTree.of(points)
    assert sorted(tree.order.tolist()) == list(range(len(points)))
    for c, r, a, b in zip(tree.centre, tree.radius, tree.start, tree.end):
        assert c in tree.order[a:b] and squared(points[tree.order[a:b]] - points[c]).max() <= r * r + 1e-3
    totals = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(points[tree.order], axis=0)])
    entries = np.concatenate([clusters[:6], clusters[:2], points[:1]])  # with two equal ones
    found, counts, sums = tree.nearest(points, totals, entries)
    expected = ((points[:, None] - entries) ** 2).sum(2).argmin(1)
    assert (found == expected).all() and (counts == np.bincount(expected, minlength=9)).all()
    assert all((sums[j] == points[expected == j].sum(0)).all() for j in range(9))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_plain_rounds(spark, data_root, folder):
    rows = read_table(spark, f"{data_root}/{folder}", "embeddings").collect()
    valid = {r["vec_id"]: r["embedding"] for r in rows if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()}
    expected, _ = plain(valid, 8, 16, 6)
    got = vector_code_report(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(valid) and {r["vec_id"]: (r["code"], r["error"]) for r in got} == expected
    labels = {r["vec_id"]: r["label"] for r in rows}
    for r in got:
        assert r["label_error"] == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r["vec_id"]])


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    good = [(i, [float(i % 5), 0.5, -0.25 * i, 0.0], None, "c", "r") for i in range(40)]
    bad = [(100, None, 1, "", ""), (101, [1.0, None, 0.0, 0.0], 1, "", ""), (102, [inf, 0.0, 0.0, 0.0], 1, "", ""), (103, [nan, 0.0, 0.0, 0.0], 1, "", "")]
    odd = [(None, [9.0, 9.0, 9.0, 9.0], None, "", ""), (7, good[7][1], None, "", ""), (104, [1.0, 2.0], None, "", "")]
    coded, books = compress_vectors(spark.createDataFrame(good + bad + odd, SCHEMA), keep=("label",), parts=2, entries=4, rounds=3)
    got = coded.collect()
    assert books.shape == (2, 4, 2) and len(got) == 43
    assert [r["code"] for r in got if r["id"] == 104] == [None]
    assert len({r["code"] for r in got if r["id"] == 7}) == 1


def test_few_and_no_vectors(spark):
    three = spark.createDataFrame([(i, [float(i)] * 8, None, "", "") for i in range(3)], SCHEMA)
    coded, books = compress_vectors(three)
    assert books.shape == (8, 3, 1) and {r["id"]: r["code"] for r in coded.collect()} == {i: f"{i:02x}" * 8 for i in range(3)}
    assert compress_vectors(three.where("vec_id > 5"))[0].count() == 0
