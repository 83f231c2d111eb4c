"""Token ids of a merge-type sentencepiece vocabulary, and texts from ids.

A text starts as single characters.  An agenda holds every adjacent pair that
is a piece of the vocabulary; the pair with the best score merges first, the
leftmost among equals, and its neighbours enter the agenda anew, until nothing
is left to merge.  Characters outside the vocabulary become their bytes.

No merge can cross a place whose two neighbouring bytes stand side by side in
no piece.  Texts are cut there, and each different segment of an Arrow batch
goes through the agenda once.  The sentencepiece library then encodes the same
segments and decodes the same ids; any difference stops the job.

Models whose normaliser changes more than spaces are refused.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.llm.text_blocks import ranges, slices
from cadastro.sources.tables import read_table

SPACE = "▁"  # stands for a space in pieces
# Text whose different segments are found together, and how much of it is written at once.
SLICE_BYTES, OUTPUT_BYTES = 16_000_000, 1_000_000
# Different segments merged in step, and ids decoded at once.
TOGETHER, SLICE_IDS = 30_000, 500_000
# Longest segment, in characters, that is merged in step with others.
SHORT = 50
# Symbols are ids of pieces, or from here on characters; two of them make a pair's key.
CHARS, PAIR = 1 << 24, 1 << 26
# Characters that a normaliser would change: ligature, wide letter, white space, repeats.
_PROBE = "a  ﬁ Ａ　\t b "
_loaded: dict[bytes, MergeVocabulary] = {}


class MergeVocabulary:
    """A model's pieces and the pairs that make them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        self.end_id, self.unknown_id = library.eos_id(), library.unk_id()
        self.prefix = " " if library.encode("a", out_type=str)[0].startswith(SPACE) else ""
        if library.decode(library.encode(_PROBE)) != _PROBE or any(library.is_unused(i) for i in range(size)):
            raise ValueError("the model normalises texts or has unused pieces")
        pieces = {n.replace(SPACE, " "): i for i, n in enumerate(names) if not special[i]}
        self.ids = pieces
        self.worth = {p: -library.get_score(i) for p, i in pieces.items()}
        of_bytes = {int(names[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.byte_ids = np.array([of_bytes[b] for b in range(256)]) if of_bytes else None
        self.of_char = np.arange(sys.maxunicode + 1) + CHARS
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        # Every way to make a piece of two neighbours.
        halves = [(p[:k], p[k:], p) for p in pieces for k in range(1, len(p))]
        halves = [(a, b, p) for a, b, p in halves if (len(a) == 1 or a in pieces) and (len(b) == 1 or b in pieces)]
        pairs = sorted((self.symbol(a) * PAIR + self.symbol(b), self.worth[p], pieces[p]) for a, b, p in halves)
        self.pair_keys, self.pair_worth, self.pair_piece = (np.array(x) for x in zip(*pairs, strict=True))
        # Whether two bytes stand side by side in a piece, or in one character.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in pieces:
            raw = np.frombuffer(piece.encode(), np.uint8)
            self.joined[raw[:-1], raw[1:]] = True
        if self.joined[0x0A].sum() > 64 or self.joined[:, 0x0A].any():
            raise ValueError("the model merges line feeds")
        self.before = len(library.encode("\n"))
        # What each id stands for in a decoded text.
        texts = [b"" if library.is_control(i) else " ⁇ ".encode() if library.is_unknown(i) else names[i].replace(SPACE, " ").encode() for i in range(size)]
        for value, i in of_bytes.items():
            texts[i] = bytes([value])
        self.spaced = np.array([not special[i] and names[i].startswith(SPACE) for i in range(size)])
        self.text_sizes = np.fromiter(map(len, texts), np.int64, size)
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)

    def merge(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments end to end, and how many each has.

        All segments go through their agendas in step: every step merges the
        best pair of each, found with array operations.  Very long ones would
        need too many steps and have a heap each.
        """
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        long = np.flatnonzero(sizes > SHORT)
        chars = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
        in_step = np.repeat(sizes <= SHORT, sizes)
        owner = np.repeat(np.arange(len(segments)), sizes)
        done = [self._merged_in_step(self.of_char[chars[in_step]], owner[in_step])]
        for i in long.tolist():
            symbols = np.array([self.symbol(s) for s in self._merged_long(list(segments[i]))], np.int64)
            done.append((symbols, np.full(len(symbols), i)))
        symbols, owner = (np.concatenate(x) for x in zip(*done, strict=True))
        symbols, owner = (x[np.argsort(owner, kind="stable")] for x in (symbols, owner))
        # Characters that are no piece become their bytes, or the unknown piece.
        plain = symbols < CHARS
        rest = [chr(c) for c in (symbols[~plain] - CHARS).tolist()]
        widths = np.ones(len(symbols), np.int64)
        spelt = np.full(len(rest), self.unknown_id)
        if self.byte_ids is not None:
            spelt = self.byte_ids[np.frombuffer("".join(rest).encode(), np.uint8)]
            widths[~plain] = [len(c.encode()) for c in rest]
        ids = np.empty(int(widths.sum()), np.int32)
        own = np.repeat(plain, widths)
        ids[own], ids[~own] = symbols[plain], spelt
        return ids, np.bincount(np.repeat(owner, widths), minlength=len(segments))

    def symbol(self, text: str) -> int:
        """A piece's id, or a number for a character that is no piece."""
        return self.ids[text] if text in self.ids else CHARS + ord(text)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What merging neighbours is worth (the less, the sooner), and the piece it makes."""
        keys = left * PAIR + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_worth[at], np.inf), self.pair_piece[at]

    def _merged_in_step(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        done = []
        worth, piece = np.full(len(symbols), np.inf), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        worth[inner], piece[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(first, append=len(owner))
            best = np.minimum.reduceat(worth, first)
            over = np.repeat(best == np.inf, sizes)
            if over.any():
                done.append((symbols[over], owner[over]))
                symbols, owner, worth, piece = (x[~over] for x in (symbols, owner, worth, piece))
                best, sizes = best[best < np.inf], sizes[best < np.inf]
            hits = np.flatnonzero(worth == np.repeat(best, sizes))
            left = hits[np.flatnonzero(np.diff(owner[hits], prepend=-1))]  # the leftmost among equals
            symbols[left] = piece[left]
            keep = np.ones(len(symbols), bool)
            keep[left + 1] = False
            symbols, owner, worth, piece = (x[keep] for x in (symbols, owner, worth, piece))
            left -= np.arange(len(left))  # one symbol has gone before each later one
            for at in (left, left[left > 0] - 1):
                near = at[at + 1 < len(owner)]
                worth[at] = np.inf
                near = near[owner[near] == owner[near + 1]]
                worth[near], piece[near] = self._pairs(symbols[near], symbols[near + 1])
        return tuple(np.concatenate(x) for x in zip((symbols, owner), *done, strict=True))

    def _merged_long(self, symbols: list[str]) -> list[str]:
        """The agenda as a heap, whose time grows hardly faster than the segment."""
        worth, end = self.worth, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(worth[p], i, i + 1, p) for i, p in enumerate(map(add, symbols, symbols[1:])) if p in worth]
        heapify(agenda)
        while agenda:
            _, left, right, piece = heappop(agenda)
            if not (symbols[left] and symbols[right]) or symbols[left] + symbols[right] != piece:
                continue  # one of the two has merged with another neighbour since
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                wider = piece + symbols[following]
                if wider in worth:
                    heappush(agenda, (worth[wider], left, following, wider))
            previous = before[left]
            if previous >= 0:
                wider = symbols[previous] + piece
                if wider in worth:
                    heappush(agenda, (worth[wider], previous, left, wider))
        return [s for s in symbols if s]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts after the other: their ids end to end, each text's closed
        by the end id, and where each text's begin."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        prefix = pc.if_else(pc.equal(texts, ""), pa.scalar("", pa.large_string()), pa.scalar(self.prefix, pa.large_string()))
        _, offsets, data = pc.binary_join_element_wise(prefix, texts, pa.scalar("", pa.large_string())).buffers()
        bounds = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[: bounds[-1]] if data else np.zeros(0, np.uint8)
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = ~self.joined[raw[:-1], raw[1:]]
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        segments = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), data])
        distinct = segments.dictionary_encode()
        different = distinct.dictionary
        found = [self._checked([s.decode() for s in different[i : i + TOGETHER].to_pylist()]) for i in range(0, len(different), TOGETHER)]
        flat, sizes = (np.concatenate(x) for x in zip(*found, (np.array([self.end_id], np.int32), np.ones(1, np.int64)), strict=True))
        starts, at = np.cumsum(sizes) - sizes, np.searchsorted(edges, bounds)
        codes = distinct.indices.to_numpy()
        for a, b in slices(texts, OUTPUT_BYTES):
            # The segments of these texts in order, each text followed by the end id.
            some = np.insert(codes[at[a] : at[b]], at[a + 1 : b + 1] - at[a], len(sizes) - 1)
            ends = np.cumsum(sizes[some])[np.flatnonzero(some == len(sizes) - 1)]
            yield flat[ranges(starts[some], sizes[some])], np.concatenate([[0], ends])

    def _checked(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct segments, compared with the library's."""
        ids, sizes = self.merge(segments)
        # A line feed merges with nothing, so a segment after it stands alone.
        expected = self.library.encode(["\n" + s for s in segments], num_threads=1)
        lengths = np.fromiter(map(len, expected), np.int64, len(expected))
        flat = np.fromiter(chain.from_iterable(expected), np.int32, int(lengths.sum()))
        own = ranges(np.cumsum(lengths) - lengths + self.before, lengths - self.before)
        if not np.array_equal(sizes, lengths - self.before) or not np.array_equal(ids, flat[own]):
            raise ValueError("the sentencepiece library encodes a text in another way")
        return ids, sizes

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts whose ids lie between consecutive ``bounds``."""
        sizes = self.text_sizes[ids]
        data = self.text_bytes[ranges(self.text_starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = ends[bounds].tolist()
        # The space before a text's first word is the model's own.
        first = np.append(ids, self.end_id)[np.searchsorted(ends, ends[bounds[:-1]], side="right") - 1]
        own = self.spaced[first].tolist()
        return [_text(data[a:b]).removeprefix(self.prefix if o else "") for a, b, o in zip(at, at[1:], own)]


def _text(data: bytes) -> str:
    """UTF-8 to text, each byte that fits nowhere as one replacement character."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return "".join("�" if "\ud800" <= c <= "\udfff" else c for c in escaped)


def _vocabulary(model: bytes) -> MergeVocabulary:
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = MergeVocabulary(model)
    return _loaded[model]


def _cuts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``SLICE_IDS`` ids, or one row."""
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + SLICE_IDS, side="right")))
        yield at, to
        at = to


def read_model(path: str) -> bytes:
    """The file's content, which travels to the tasks: they need not see the path."""
    with open(path, "rb") as f:
        return f.read()


def _checked_texts(vocabulary: MergeVocabulary, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts of some ids, compared with the library's."""
    texts = vocabulary.decode(ids, bounds)
    if texts != vocabulary.library.decode([x.tolist() for x in np.split(ids, bounds[1:-1])], num_threads=1):
        raise ValueError("the sentencepiece library decodes some ids in another way")
    return pa.array(texts, pa.string())


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``id`` and ``ids`` (closed by the end id) of every whole text, and with
    ``decoded`` the ``text`` that these ids stand for.

    A null or empty text is the end id alone.  Rows with equal or null ids are
    separate documents; other columns are left out.
    """
    names = ["id", "ids", "text"][: 2 + decoded]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            for a, b in slices(batch["text"], SLICE_BYTES):
                for ids, bounds in vocabulary.encode(batch["text"][a:b]):
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                    back = [_checked_texts(vocabulary, ids, bounds)] if decoded else []
                    yield pa.RecordBatch.from_arrays([batch["id"][a : a + len(lists)], lists, *back], names)
                    a += len(lists)

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encode, "id bigint, ids array<int>" + ", text string" * decoded)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds the ``text`` that each row's ``ids`` stand for; null or no ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            for a, b in _cuts(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy(zero_copy_only=False)):
                lists = pc.fill_null(batch["ids"][a:b], pa.scalar([], batch["ids"].type))
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
                texts = _checked_texts(vocabulary, lists.flatten().to_numpy(), bounds)
                yield pa.RecordBatch.from_arrays([batch["id"][a:b], batch["ids"][a:b], texts], ["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(decode, "id bigint, ids array<int>, text string")


def piece_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: number of ids and digests of ids and text."""
    model = read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_texts(read_table(spark, base_dir, "documents"), model, decoded=True).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
