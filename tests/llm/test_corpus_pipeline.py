"""Every stage of the corpus pipeline on small made-up tables."""

import random
import time

import pytest

import corpus_pipeline
from cadastro.llm.jaccard_join import near_duplicate_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words)) + "."


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, "web", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark for the stages that read them."""
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, text(900, 40)), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 1, 0, 3)])
def test_rows_that_share_an_id_are_judged_by_their_texts(spark, order):
    a, b, c = text(1), text(2), text(3)
    rows = [(1, b), (5, b), (5, a), (7, c)]
    left = corpus_pipeline.near_duplicates(spark, table(spark, [rows[i] for i in order]), "")
    assert sorted(tuple(r)[:2] for r in left.collect()) == [(1, b), (5, a), (7, c)]


def test_near_copies_without_ids_and_repeated_rows(spark):
    a, b = text(4), text(5)
    rows = [(None, a), (3, a + " more"), (None, b), (None, b), (None, None), (9, None), (2, ""), (2, "")]
    left = corpus_pipeline.near_duplicates(spark, table(spark, rows), "")
    assert sorted((tuple(r)[:2] for r in left.collect()), key=str) == sorted([(3, a + " more"), (None, b), (None, None), (9, None), (2, "")], key=str)


def test_rows_without_ids_take_no_longer(spark):
    def seconds(ids):
        docs = table(spark, [(i if ids else None, text(i)) for i in range(1500)]).cache()
        docs.count()
        begun = time.time()
        assert near_duplicate_components(docs).count() == 1500
        return time.time() - begun

    seconds(True)
    assert seconds(False) < 3 * seconds(True) + 5


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_clean_texts_and_columns(spark, folder, number):
    stage = corpus_pipeline.STAGES[number][1]
    good = [(i, text(100 + i, 120)) for i in range(40)]
    docs = table(spark, [*good, good[7], (None, text(800, 120)), (None, None), (50, None), (51, "")])
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    kept = {r["text"] for r in left.collect()}
    # The quality labels are given at random, so the trees may reject some.
    assert len(kept & {t for _, t in good}) == 40 if number else kept <= {r["text"] for r in docs.collect()}


@pytest.mark.parametrize("number", range(5))
def test_stages_take_an_empty_table(spark, folder, number):
    stage = corpus_pipeline.STAGES[number][1]
    assert stage(spark, table(spark, []), folder).count() == 0


def test_benchmark_passages_go(spark, folder):
    docs = table(spark, [(1, text(1) + " " + text(900, 40)), (2, text(2)), (None, text(900, 40)), (2, text(900, 40))])
    assert [r["doc_id"] for r in corpus_pipeline.decontamination(spark, docs, folder).collect()] == [2]


def test_packing_holds_every_row(spark, folder):
    docs = table(spark, [(1, text(1, 2000)), (1, text(2)), (1, text(2)), (None, text(3)), (4, None), (5, "")])
    pieces = corpus_pipeline.packing(spark, docs, folder).collect()
    assert sum(p["start"] == 0 for p in pieces) == 6 and max(p["offset"] + p["length"] for p in pieces) <= 1024
