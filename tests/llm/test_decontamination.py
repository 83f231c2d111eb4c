import random

from cadastro.llm import decontamination
from cadastro.llm.decontamination import find_benchmark_passages, without_benchmark_passages
from cadastro.sources.tables import read_table


def made_up_text(r, words):
    """Invented words, for the test only."""
    return " ".join("".join(r.choices(["ra", "el", "to", "né", "si", "um"], k=r.randint(1, 4))) for _ in range(words))


def edited(r, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = r.randrange(len(chars))
        chars[at : at + r.choice([0, 1, 1])] = r.choice(["", "x", "Q"])
    return "".join(chars)


def test_finds_edited_passages_and_leaves_others_alone(spark, monkeypatch):
    r = random.Random(2)
    items = [(i, made_up_text(r, r.choice([10, 18, 30, 70]))) for i in range(30)] + [(None, made_up_text(r, 20)), (99, None), (98, ""), (97, "too short")]
    docs, expected = [], set()
    for i in range(400):
        text = made_up_text(r, r.choice([0, 1, 40, 300]))
        if i % 4 == 0:
            item, passage = items[r.randrange(31)]
            edits = len(passage.encode()) // 20 if i % 8 else 0
            text = r.choice(["", text + " "]) + edited(r, passage, edits).replace(" ", "\n" if i % 3 else " ").upper().replace("É", "é") + r.choice(["", " " + text])
            expected.add((i, item))
        docs.append((i, text))
    half = items[3][1] if len(items[3][1]) > 300 else max((t for _, t in items if t), key=len)
    docs += [(1000, "x " + half[20:230] + " y"), (1001, None), (None, "nothing"), (1002, "w " * 100_000)]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.PASS_BYTES, 1500):
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        found = {(x.id, x.item_id) for x in find_benchmark_passages(d, b).collect()}
        assert {x for x in found if x[0] != 1000} == expected
        assert {x[0] for x in found} == {x[0] for x in expected} | {1000}
        clean = without_benchmark_passages(d, b)
        assert clean.columns == d.columns and clean.count() == len(docs) - len(expected) - 1


def test_finds_excerpts_wherever_they_start(spark):
    r = random.Random(4)
    items = [(i, made_up_text(r, r.choice([16, 25, 40, 70])).replace("é", "e")) for i in range(40)]
    docs = []
    for i in range(600):
        text = items[i % 40][1]
        at = r.randrange(max(1, len(text) - 69))
        docs.append((i, made_up_text(r, 30) + " | " + text[at : at + 70] + " | " + made_up_text(r, 30)))
    long = {i for i, t in items if len(t) >= 70}
    clean = [(1000 + i, made_up_text(r, 200)) for i in range(300)]
    found = find_benchmark_passages(spark.createDataFrame(docs + clean, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(x.id, x.item_id) for x in found.collect()}
    assert {(i, i % 40) for i, _ in docs if i % 40 in long} <= got <= {(i, i % 40) for i, _ in docs}


def test_every_verbatim_item_in_the_tables(spark, data_root):
    docs, items = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("documents", "benchmark"))
    texts = {r.doc_id: r.text.lower() for r in docs.collect()}
    verbatim = {(d, i.item_id) for i in items.collect() for d, t in texts.items() if i.text.lower() in t}
    found = {(x.id, x.item_id) for x in find_benchmark_passages(docs, items).collect()}
    print(len(verbatim), found - verbatim)
    assert verbatim and verbatim <= found and len(found - verbatim) <= 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).count() == 0
    assert without_benchmark_passages(docs, none).count() == 1
    assert find_benchmark_passages(docs.limit(0), none).count() == 0


def test_short_questions_are_found_word_for_word(spark):
    # Made-up questions and documents.
    benchmark = spark.createDataFrame([(1, "Who wrote Dom Casmur"), (2, "why"), (3, "capital of Peru?")], "item_id long, text string")
    texts = ["who  wrote dom casmur", "He asked: who wrote Dom Casmur?", "who wrote dom casmurro", "who wrote dom casmor", "why", "The capital of Peru?Lima", "xcapital of Peru?", None, ""]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, texts[1])]
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 0), (1, 1, 0), (5, 3, 0)]
