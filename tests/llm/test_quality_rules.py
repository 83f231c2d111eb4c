import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cadastro.llm.boosted_trees import fit
from cadastro.llm.quality_rules import FEATURES, MONOTONE, _features, judge_quality, train_quality_model
from cadastro.sources.tables import read_table

WORDS = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    text = text or ""
    words = WORDS.findall(text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


# Made-up texts with odd white space, repeats and symbols.
ODD = [None, "", " \n\t", "a b c a b c", "x\nx\n x\nx", "é|<b>&#\n\n\né|<b>&#", "a " * 300, "last line\r\nlast line", "ñ" * 5000, "\x0b\x0cone\x1ftwo three"]


def test_counts_equal_plain_python(spark, data_root):
    texts = [r.text for r in read_table(spark, f"{data_root}/sf0.001", "documents").select("text").collect()] + ODD
    got = _features(pa.array(texts, pa.string()))[:, :5].astype(int).tolist()
    assert got == [counts(t) for t in texts]


def test_more_symbols_or_repeats_never_raise_a_score(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text").orderBy("doc_id").toArrow()
    x = _features(docs["text"].combine_chunks())
    falling = ["n_symbols", "n_dup_lines", "n_repeat_words"]
    # Made-up labels that call the documents with the most symbols and repeats good.
    high = np.any([x[:, FEATURES.index(f)] > np.quantile(x[:, FEATURES.index(f)], 0.7) for f in falling], axis=0)
    labels = spark.createDataFrame(list(zip(docs["doc_id"].to_pylist(), high.astype(int).tolist())), "doc_id long, quality int")
    model = train_quality_model(read_table(spark, f"{data_root}/sf0.01", "documents"), labels)
    for at in map(FEATURES.index, falling):
        more = x.copy()
        more[:, at] += x[:, at].max() + 1
        assert (model.predict(more) <= model.predict(x) + 1e-12).all()


def test_trees_keep_their_constraints_and_learn():
    r = np.random.default_rng(0)
    x = r.random((4000, 3))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.1 * r.standard_normal(4000)) > 0.5).astype(float)
    model = fit(x, y, np.array([1, 0, -1]))
    assert ((model.predict(x) > 0.5) == y).mean() > 0.93
    grid = np.repeat(r.random((50, 3)), 40, axis=0)
    for f, sign in ((0, 1), (2, -1)):
        moved = grid.copy()
        moved[:, f] = np.tile(np.linspace(-1, 2, 40), 50)
        assert (sign * np.diff(model.predict(moved).reshape(50, 40), axis=1) >= -1e-12).all()


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = train_quality_model(docs, labels.where(~held))
    rows = judge_quality(docs.join(labels.where(held), "doc_id"), model).select("quality", "kept").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    print(len(good), np.mean(good), len(bad), np.mean(bad))
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.3


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(None, "a", None)], "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = train_quality_model(docs, none)
    assert len(model.value) == 0 and len(MONOTONE) == 15
    rows = judge_quality(docs, model).collect()
    assert len(rows) == 11 and all(r.base_failed and not r.kept and r.score == 0.5 for r in rows)
    assert judge_quality(docs.limit(0), model).count() == 0
