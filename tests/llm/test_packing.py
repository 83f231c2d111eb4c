import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadastro.llm.packing import OpenSequences, pack_documents
from cadastro.sources.tables import read_table


def check(rows, texts, length=1024):
    """Every id of every text in one piece, sequences without gaps; returns the share of padding."""
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    assert docs.keys() == texts.keys()
    for i, t in texts.items():
        ids = []
        for start, part, n in sorted(docs[i]):
            assert start == len(ids)
            ids += part
        assert ids == whole.encode(t or "", add_special_tokens=False).ids + [0] and n == len(ids)
    total = 0
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= length
        total += at
    return 1 - total / (length * len(sequences))


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_whole_corpus_with_little_padding(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents").repartition(5)
    padding = check(pack_documents(docs, path()).collect(), {r.doc_id: r.text for r in docs.collect()})
    print("padding", padding)
    assert padding < 0.02


def test_odd_texts_and_empty_tables(spark):
    texts = {1: None, 2: "", 3: " ", None: "no id", 4: "word " * 30_000, 5: "a"}
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, sequence long").repartition(8, F.rand())
    check(pack_documents(docs, path()).collect(), texts)
    assert pack_documents(docs.limit(0), path()).count() == 0


def test_closes_the_fullest_when_nothing_fits():
    s = OpenSequences(10, 2)
    # The third 5 closes sequence 4, which has room for one token only.
    assert [s.place(n)[0][:2] for n in (6, 7, 3, 5, 4, 5, 8, 9, 5, 2)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (2, 5), (3, 0), (4, 0), (5, 0), (3, 8)]
    s = OpenSequences(100, 2)
    assert [s.place(n) for n in (60, 70, 50)] == [[(0, 0, 60)], [(1, 0, 70)], [(1, 70, 30), (0, 60, 20)]]
