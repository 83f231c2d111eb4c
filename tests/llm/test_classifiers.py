import zlib

import numpy as np

from cadastro.llm.language_id import identify_language, language_report, train_language_model
from cadastro.llm.toxicity import score_toxicity, toxicity_report, train_toxicity_model
from cadastro.sources.tables import read_table


def area(score, label):
    """Area under the ROC curve."""
    order = np.argsort(np.argsort(score)) + 1.0
    n = label.sum()
    return (order[label == 1].sum() - n * (n + 1) / 2) / (n * (len(label) - n))


def test_language_of_held_out_documents(spark, data_root):
    true = {r.doc_id: (r.lang, r.text) for r in read_table(spark, f"{data_root}/sf0.1", "documents").collect()}
    rows = language_report(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == len(true) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    right = [r.lang_pred == true[r.doc_id][0] for r in rows if r.held_out]
    print("language accuracy", np.mean(right), "unsure", np.mean([r.unsure for r in rows]))
    assert np.mean(right) > 0.97


def test_toxicity_of_held_out_documents(spark, data_root):
    labels = {r.doc_id: r.toxic for r in read_table(spark, f"{data_root}/sf0.1", "labels").collect()}
    rows = toxicity_report(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == 10_000
    got = np.array([(r.score, labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels])
    print("toxicity area", area(got[:, 0], got[:, 1]), "precision", got[got[:, 2] == 1, 1].mean(), "recall", got[got[:, 1] == 1, 2].mean())
    # Insults in the test texts are English; labels of other texts cannot be learned.
    assert area(got[:, 0], got[:, 1]) > 0.75 and got[got[:, 2] == 1, 1].mean() > 0.8


def test_misspelt_words_score_alike(spark):
    # Made-up texts: "gruffel" stands for an insult.
    r = np.random.default_rng(3)
    word = lambda: "".join(r.choice(list("aeioutnrsl"), 6))
    docs = [(i, " ".join([word() for _ in range(40)] + ["gruffel", "gruffels"] * (i % 2))) for i in range(400)]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id long, toxic int")
    model = train_toxicity_model(d, labels)
    new = [(1, " ".join(word() for _ in range(40))), (2, " ".join([word() for _ in range(40)] + ["grufffel", "gruffelz"])), (3, None), (4, "")]
    scores = {x.doc_id: x.score for x in score_toxicity(spark.createDataFrame(new, d.schema), model).collect()}
    assert scores[1] < 0.3 < 0.7 < scores[2] and scores[3] == scores[4]


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "12 — …", None), (None, "été", "fr"), (5, "x" * 300_000, "b")], "doc_id long, text string, lang string")
    model = train_language_model(docs)
    assert {r.doc_id: r.lang_pred for r in identify_language(docs, model).collect()} == {1: "und", 2: "und", 3: "und", None: "b", 5: "b"}
    empty = docs.limit(0)
    assert {r.lang_pred for r in identify_language(docs, train_language_model(empty)).collect()} == {"und"}
    assert identify_language(empty, model).count() == 0
    none = train_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in score_toxicity(docs, none).collect()} == {0.5}


def test_every_language_is_learned(spark):
    """250 made-up languages, each with letters of its own order."""
    r = np.random.default_rng(6)
    alphabets = [r.permutation(list("abcdefghijklmnopqrstuvwxyz"))[:7] for _ in range(250)]
    text = lambda a: " ".join("".join(r.choice(a, 5)) for _ in range(60))
    rows = [(i, text(a), f"l{i % 250}") for i, a in enumerate(alphabets * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 1000"))
    assert len(set(model.languages)) == 250
    new = identify_language(docs.where("doc_id >= 1000").withColumnRenamed("lang", "true"), model).collect()
    assert np.mean([x.lang_pred == x.true for x in new]) > 0.95
