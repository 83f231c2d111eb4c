import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from cadastro.llm import substring_dedup
from cadastro.llm.substring_dedup import remove_repeated_substrings, substring_dedup_report

WORDS = re.compile("[^\x20\x09-\x0d]+")


def expected(rows, window=13):
    first = {}
    for i, t in rows:
        w = WORDS.findall(t or "")
        for k in range(len(w) - window + 1):
            g = tuple(w[k : k + window])
            key = float("inf") if i is None else i
            first[g] = min(first.get(g, key), key)
    out = []
    for i, t in rows:
        w = WORDS.findall(t or "")
        drop = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < (float("inf") if i is None else i):
                drop.update(range(k, k + window))
        kept = [x for k, x in enumerate(w) if k not in drop]
        out.append((i, len(w), len(drop), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows(n=300, seed=3):
    """Random words with passages of 5 to 40 words that several texts share."""
    r = random.Random(seed)
    word = lambda: r.choice(["ab", "né", "Zu", "x", "long" * 5, "…"]) + str(r.randrange(4000))
    passages = [[word() for _ in range(r.randint(5, 40))] for _ in range(12)]
    rows = []
    for i in r.sample(range(10**6), n):
        words = [word() for _ in range(r.randrange(60))]
        for _ in range(r.randrange(3)):
            p = r.choice(passages)
            a = r.randrange(len(p))
            k = r.randrange(len(words) + 1)
            words[k:k] = p[a : a + r.randint(1, 40)]
        rows.append((i, "".join(x + r.choice([" ", "\n", "\t ", "  "]) for x in words)))
    rows += [(None, rows[0][1]), (7, None), (8, ""), (9, " \n "), rows[5], (rows[6][0], rows[7][1]), (10, "same " * 500), (11, "same " * 40)]
    return rows


def test_equals_comparing_every_window(spark, tmp_path, monkeypatch):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for group_bytes in (10**9, 9_000):
        monkeypatch.setattr(substring_dedup, "group_count", lambda d, t, b=group_bytes: max(1, 90_000 // b))
        got = substring_dedup_report(spark, str(tmp_path)).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows)


def test_kept_text_keeps_its_white_space_and_other_columns(spark):
    run = " ".join(f"w{i}" for i in range(13))
    rows = [(1, f"{run} end", "a", 5), (2, f" start\n\n{run}\tmore\n text ", None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, home string, n_words long")
    out = {r.doc_id: r for r in remove_repeated_substrings(docs).collect()}
    assert out[1].text == f"{run} end" and out[1].home == "a" and out[1].n_words == 14
    assert out[2].text == " start\n\nmore\n text " and out[2].n_removed == 13 and out[2].home is None


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_substrings(docs).count() == 0


def test_work_of_a_home_does_not_grow_with_the_number_of_parts():
    rows = made_up_rows()
    home = pa.table({"id": pa.array([i for i, _ in rows], pa.int64()), "text": [t for _, t in rows]})
    send = lambda parts: substring_dedup._send_anchors(13, parts)((pa.scalar(4),), home)
    one, many = send(1), send(10**9)
    count = lambda t: sum(len(x) for c in ("single", "many") for x in t[c].to_pylist()) // 5
    assert one.num_rows == 1 and many["home"].unique().to_pylist() == [4]
    assert many.num_rows <= count(many) == count(one)
    assert np.all(np.diff(many["part"].to_numpy()) > 0)


def test_ids_far_apart(spark):
    run = " ".join(f"w{i}" for i in range(20))
    ids = [-(2**62), -5, 2**62, None]
    docs = spark.createDataFrame([(i, f"{run} {i}") for i in ids], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_substrings(docs).collect()} == {ids[0]: 0, -5: 20, 2**62: 20, None: 20}
