import heapq
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from cadastro.llm import token_files
from cadastro.llm.huffman import Code, code_lengths
from cadastro.llm.token_files import read_token_files, token_file_report, write_token_files
from cadastro.sources.tables import read_table


def test_code_is_optimal_and_reads_back():
    r = np.random.default_rng(8)
    for n in (1, 2, 3, 300, 20_000, 100_000):
        counts = r.integers(1, 1000, n)
        lengths = code_lengths(counts)
        heap = counts.tolist()
        heapq.heapify(heap)
        best = 0
        while len(heap) > 1:
            best += (pair := heapq.heappop(heap) + heapq.heappop(heap))
            heapq.heappush(heap, pair)
        cost = (lengths * counts).sum()
        assert lengths.max() <= (16 if n <= 65_536 else 18) and max(best, counts.sum() if n == 1 else 0) <= cost <= (1.01 if n > 10_000 else 1) * max(best, counts.sum())
        code = Code.of(lengths)
        ids = r.integers(0, n, 5000)
        bits, runs = code.encode(ids)
        assert code.decode(bits, runs, 5000).tolist() == ids.tolist()
    steep = code_lengths(2 ** np.arange(40))
    assert steep.max() == 16 and (2.0**-steep).sum() <= 1


def whole():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_every_document_reads_back(spark, data_root, monkeypatch):
    monkeypatch.setattr(token_files, "PART_BYTES", 300_000)
    got = {r.doc_id: tuple(r)[1:] for r in token_file_report(spark, f"{data_root}/sf0.01").collect()}
    start, tokenizer = 0, whole()
    docs = sorted((r.doc_id, r.text) for r in read_table(spark, f"{data_root}/sf0.01", "documents").collect())
    assert len(got) == len(docs)
    for i, text in docs:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_odd_rows_and_empty_tables(spark, tmp_path):
    rows = [(None, "no id"), (5, None), (-3, ""), (5, "b b b"), (9, "word " * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, f"{tmp_path}/a", path, 1)
    got = sorted(((r.start, r.id, len(r.ids) // 4) for r in read_token_files(spark, f"{tmp_path}/a").collect()))
    assert [x[1] for x in got] == [None, -3, 5, 5, 9] and [x[2] for x in got][-1] == 40_001
    assert [x[0] for x in got] == np.cumsum([0, *(x[2] for x in got[:-1])]).tolist()
    write_token_files(docs.limit(0), f"{tmp_path}/b", path, 1)
    assert read_token_files(spark, f"{tmp_path}/b").count() == 0
