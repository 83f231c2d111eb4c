"""Merkle proofs against a tree built plainly, level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadastro.llm.manifest import folded_root, missing_nodes, proof_digest, record_digest, record_proofs

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string, root string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and every leaf's siblings, level by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, p in enumerate(at):
            first = p // 3 * 3
            proofs[i] += [d for j, d in enumerate(level[first : first + 3], first) if j != p]
            at[i] = p // 3
        level = [h(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def rows_of(sizes: dict) -> list[tuple]:
    return [(i, s, None if i % 4 else "en", i, f"text\n{i} é", "x", "y") for s, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_a_plain_tree(spark, levels):
    """Small bundles make several storeys of few rows."""
    rows = rows_of({None: 1, "": 2, "a": 3, "é": 4, "z": 100, "b": 10, "c": 27})
    rows += [(5, "b", "pt", None, None, "", ""), (5, "b", "pt", None, None, "", ""), (None, "b", None, None, "", "", "")]
    by_source = {}
    for r in rows:
        by_source.setdefault(r[1], []).append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        ordered = sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[s] = [leaf(r) for r in ordered], *plain([leaf(r) for r in ordered])
    root, tops = plain([trees[s][1] for s in sources])
    expected = sorted((d, trees[s][1], root, h(*p, *tops[i])) for i, s in enumerate(sources) for d, p in zip(trees[s][0], trees[s][2]))
    got = record_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), levels=levels).withColumns({"p": proof_digest(), "f": folded_root("leaf")}).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["p"]) for r in got) == expected
    assert all(r["f"] == root for r in got)


def test_changed_records_do_not_verify(spark):
    docs = spark.createDataFrame(rows_of({"a": 20, "b": 1}), SCHEMA)
    changed = F.when(F.col("doc_id") == 3, F.lit("other")).otherwise(F.col("text"))
    received = docs.withColumn("received", record_digest("doc_id", "source", "lang", "n_chars", changed))
    got = record_proofs(received, keep=("received",)).withColumn("good", folded_root("received") == F.col("root")).collect()
    assert [r["id"] for r in got if not r["good"]] == [3] and len(got) == 21


def test_one_and_no_record(spark):
    one = record_proofs(spark.createDataFrame(rows_of({None: 1}), SCHEMA)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    assert record_proofs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_nodes_are_the_fewest():
    """A node is asked for exactly if a proof needs it and no own leaf lies below it."""
    for size in (1, 2, 9, 10, 29):
        for start in range(size):
            for end in range(start + 1, size + 1):
                needed, level, n, places = set(), 0, size, set(range(start, end))
                while n > 1:
                    needed |= {(level, q) for p in places for q in range(p // 3 * 3, min(p // 3 * 3 + 3, n)) if q not in places}
                    places, n, level = {p // 3 for p in places}, -(-n // 3), level + 1
                assert sorted(missing_nodes(start, end, size)) == sorted(needed)
