"""Token ids of many whole texts, encoding each distinct word once.

The vocabularies used here split a text before every run of white space that
follows a word, whatever stands around it.  A text's ids are therefore the ids
of its pieces (white space and the word after it) end to end, and a piece
needs the tokenizer only the first time a worker meets it.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa

from cadastro.llm.text_blocks import TextBlock, ranges, repeated

# Pieces a worker remembers; beyond that it starts anew.
MEMORY_PIECES = 900_000

_STOP, _ASCII_LETTER = np.zeros(256, bool), np.zeros(256, bool)
_STOP[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~")] = True  # not the apostrophe ('s) nor the bar of special tokens
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_PLAIN_END = _ASCII_LETTER | _STOP
_LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº")
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+").fullmatch
_encoders: dict[str, PieceEncoder] = {}
# Last bytes of white-space characters outside ASCII: U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
_WIDE_SPACE_END = np.zeros(256, bool)
_WIDE_SPACE_END[[0x85, 0xA0, 0x80, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]] = True
_WIDE_SPACE_LEAD = np.zeros(256, bool)
_WIDE_SPACE_LEAD[[0xC2, 0x9A, 0x80, 0x81]] = True


class _Places:
    """Numbers of 64-bit hashes, looked up for whole arrays at once."""

    def __init__(self):
        self.mask = np.uint64(2 * 1024 * 1024 - 1)  # over twice as many slots as pieces
        self.keys = np.zeros(2 * 1024 * 1024, np.uint64)
        self.numbers = np.full(len(self.keys), -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for unknown ones."""
        slot = (hashes & self.mask).astype(np.int64)
        out = np.where(self.keys[slot] == hashes, self.numbers[slot], -1)
        left = np.flatnonzero((self.keys[slot] != hashes) & (self.numbers[slot] >= 0))
        slot = slot[left]
        while len(left):
            slot = slot + 1 & int(self.mask)
            same = self.keys[slot] == hashes[left]
            out[left[same]] = self.numbers[slot[same]]
            on = ~same & (self.numbers[slot] >= 0)
            left, slot = left[on], slot[on]
        return out

    def add(self, hashes: np.ndarray, first: int) -> None:
        """Number distinct new hashes from ``first``."""
        numbers = np.arange(first, first + len(hashes), dtype=np.int32)
        slot = (hashes & self.mask).astype(np.int64)
        while len(hashes):
            free = self.numbers[slot] < 0
            self.keys[slot[free]], self.numbers[slot[free]] = hashes[free], numbers[free]
            on = self.numbers[slot] != numbers
            hashes, numbers, slot = hashes[on], numbers[on], slot[on] + 1 & int(self.mask)


class PieceEncoder:
    """A tokenizer file with the ids of the pieces met so far."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # What the model itself gets for a space and for each letter of a plain word, which
        # is never split: such words skip the rest of the tokenizer.
        self.letters = {ord(c): self._prepared("a" + c)[len(self._prepared("a")) :] for c in _LETTERS}
        self.lead = self._prepared(" a")[: -len(self._prepared("a"))]
        self._forget()

    def _prepared(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]

    def _forget(self) -> None:
        self.places = _Places()
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, block: TextBlock, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = block.data.tobytes()
        pieces = [data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        tokenize, lead, letters = self.tokenizer.model.tokenize, self.lead, self.letters
        found = [[t.id for t in tokenize(lead + p[1:].translate(letters) if p[0] == " " else p.translate(letters))] if _PLAIN_WORD(p) else None for p in pieces]
        others = [i for i, x in enumerate(found) if x is None]
        for i, e in zip(others, self.tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False), strict=True):
            found[i] = e.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.places.add(hashes, len(self.sizes))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text closed by ``end_id``, and how many each has."""
        block = TextBlock(texts)
        # A piece reaches from the end of the word before it to the end of its own word.
        # After other white space than ASCII's the run goes on, so nothing is cut there.
        cut = block.ends
        if len(cut):
            before = np.maximum(cut - 2, 0)
            wide = _WIDE_SPACE_END[block.data[cut - 1]] & (_WIDE_SPACE_LEAD[block.data[before]])
            cut = cut[~wide]
        closing = block.bounds[1:] - 1  # the block's own line feeds are not part of the texts
        # Punctuation is always split from an ASCII letter before it, and a letter from a
        # line feed that is the only white space before it.
        letter = _ASCII_LETTER[block.data]
        stop = np.flatnonzero(_STOP[block.data[1:]] & letter[:-1]) + 1
        line = np.flatnonzero((block.data[1:-1] == 0x0A) & letter[2:] & _PLAIN_END[block.data[:-2]]) + 2
        bounds = np.sort(np.concatenate([cut, stop, line, block.bounds, closing]))
        bounds = bounds[repeated(bounds)[0]]
        starts, ends = bounds[:-1], bounds[1:]
        is_end = np.zeros(len(block.data) + 1, bool)
        is_end[closing] = True
        ending = is_end[starts]
        hashes = block.spans(starts, ends)[~ending]
        at = self.places.find(hashes)
        if (at < 0).any():
            new, first = np.unique(hashes[at < 0], return_index=True)
            if len(self.sizes) + len(new) > MEMORY_PIECES:
                self._forget()
                new, first = np.unique(hashes, return_index=True)
                first = np.flatnonzero(~ending)[first]
            else:
                first = np.flatnonzero(~ending)[at < 0][first]
            self._learn(block, new, starts[first], ends[first])
            at = self.places.find(hashes)
        from_, size = np.full(len(starts), len(self.ids)), np.ones(len(starts), np.int64)
        from_[~ending], size[~ending] = self.starts[at], self.sizes[at]
        ids = np.append(self.ids, np.uint32(end_id))[ranges(from_, size)]
        total = np.concatenate([[0], np.cumsum(size)])
        return ids, np.diff(total[np.searchsorted(starts, block.bounds)])


def encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file's content."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = PieceEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def read_tokenizer(path: str) -> str:
    """The file's content, which travels to the tasks: they need not see the path."""
    with open(path, encoding="utf-8") as f:
        return f.read()
