"""Encoding and decoding with a merge-type sentencepiece vocabulary."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from cadastro.llm.merge_pieces import MergeVocabulary, decode_ids, encode_texts, read_model

# Made up for these tests, like all texts below.
ODD = ["", None, " ", "  ", "▁", "a▁b", "\n\n", " \n a", "ﬁ é x", "日本語 😀😀", "\0", "a" * 3000, "   " * 500, "1234 5,6.7", "</s><s><unk><0x0A>", " ▁ ▁▁▁▁▁▁▁▁▁▁▁▁▁▁▁▁▁▁ x"]
SCHEMA = "doc_id bigint, text string, id string, ids string"


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(model):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("aeth inrs  \n.,1é▁日<>", k=rng.randint(0, 80))) for _ in range(2000)]
    vocabulary = MergeVocabulary(model)
    expected = vocabulary.library.encode([t or "" for t in texts], add_eos=True)
    ((ids, bounds),) = vocabulary.encode(pa.array(texts, pa.string()))
    assert [x.tolist() for x in np.split(ids, bounds[1:-1])] == expected
    assert vocabulary.decode(ids, bounds) == vocabulary.library.decode(expected)


def test_cutting_into_segments_changes_nothing(model):
    vocabulary = MergeVocabulary(model)
    for text in [" the  quick, brown fox", " 12a\n\nb", " aaaaaaa aaaa"]:
        ((ids, _),) = vocabulary.encode(pa.array([text[1:]]))
        assert ids.tolist() == [*vocabulary.merge([text])[0], vocabulary.end_id]


def test_both_forms_of_the_agenda_agree(model):
    vocabulary, rng = MergeVocabulary(model), random.Random(9)
    for _ in range(2000):
        segment = "".join(rng.choices("aaeinrst hé", k=rng.randint(1, 45)))
        one_by_one = [vocabulary.symbol(s) for s in vocabulary._merged_long(list(segment))]
        in_step, _ = vocabulary._merged_in_step(vocabulary.of_char[[ord(c) for c in segment]], np.zeros(len(segment), np.int64))
        assert in_step.tolist() == one_by_one


def test_whole_texts_come_back(spark, model):
    rows = [(i, t, "x", None) for i, t in enumerate(ODD)] + [(1, "again", None, None), (1, "again", None, None), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    back = decode_ids(encode_texts(docs, model), model).collect()
    assert sorted(map(str, back)) == sorted(map(str, encode_texts(docs, model, decoded=True).collect()))
    # The piece for a space is written as a space.
    assert sorted(((r["id"] is None, r["id"], r["text"]) for r in back), key=str) == sorted(((i is None, i, (t or "").replace("▁", " ")) for i, t, *_ in rows), key=str)
    assert all(r["ids"][-1] == 2 for r in back)


def test_empty_table(spark, model):
    assert decode_ids(encode_texts(spark.createDataFrame([], SCHEMA), model), model).count() == 0


def test_ids_outside_the_vocabulary_stop_the_job(spark, model):
    broken = spark.createDataFrame([(7, [999_999])], "id bigint, ids array<int>")
    with pytest.raises(Exception, match="(?i)index|range"):
        decode_ids(broken, model).collect()
