import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cadastro.llm import tokenizing
from cadastro.llm.tokenizing import PieceEncoder, read_tokenizer

# Made-up fragments with every kind of white space, punctuation and letter that could join.
PARTS = [*" \n\t\r 　  \u0085\x1c\x0b aA'sZé§¡ñ1٣.…!’́İΣς漢字🙂-_<>|\"", "<|endoftext|>", "<|startoftext|>", "  ", "\n\n", "'re", " the", " of", "the", "ing", "Über"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_equals_encoding_whole_texts(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_PIECES", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    pieces, whole = PieceEncoder(read_tokenizer(path)), Tokenizer.from_file(path)
    r = random.Random(4)
    for _ in range(4):
        texts = ["".join(r.choices(PARTS, k=r.randrange(60))) for _ in range(6000)] + [None, "", " ", "\n"]
        ids, sizes = pieces.encode(pa.array(texts, pa.string()), 7)
        at = 0
        for text, n in zip(texts, sizes.tolist()):
            assert ids[at : at + n].tolist() == whole.encode(text or "", add_special_tokens=False).ids + [7], repr(text)
            at += n
        assert at == len(ids)
