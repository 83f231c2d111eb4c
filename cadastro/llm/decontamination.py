"""Finding benchmark passages in training documents, with a few edits allowed.

The q-gram lemma: a text within ``e`` edits of a passage of ``m`` characters
shares at least ``m - q + 1 - q * e`` of its q-grams, and they lie on
neighbouring diagonals (place in the text minus place in the passage).  Shared
q-grams are counted in overlapping bands of diagonals; only bands that reach
the passage's bound are aligned, in a band of the edit matrix.

Items are cut into overlapping passages, so that a part of a long item is
found too.  Short passages, with fewer edits allowed, lie so close together
that every excerpt of 70 bytes holds one, wherever in the item it starts.
Letters A-Z count as a-z and white space as a space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.llm.text_blocks import TextBlock, distinct, repeated, slices
from cadastro.sources.tables import read_table

Q = 8
# Bytes of a passage; an item of up to one and a half times that is one passage.
PASSAGE = 120
# Bytes of a short passage and from one to the next: any excerpt of
# EXCERPT + EXCERPT_STEP - 1 = 70 bytes holds a whole one.
EXCERPT, EXCERPT_STEP = 56, 15
EXCERPT_EDITS = 2
# Edits allowed in 100 bytes of the other passages.
EDIT_PERCENT = 10
# Shorter items are only found word for word, between other words' ends; those
# under Q bytes would be found in innocent texts and are left out.
LEAST_BYTES = 32
# Bytes of benchmark text that are searched for in one pass over the documents.
PASS_BYTES = 2_000_000
_NEVER = np.int16(20_000)


def _plain(data: np.ndarray, white: np.ndarray) -> np.ndarray:
    return np.where(white, np.uint8(0x20), data)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the Q = 8 bytes from each place on: a bijection, so equal means equal."""
    code, width = data.astype(np.uint64), 1
    while width < Q:
        code = code[:-width] | code[width:] << np.uint64(8 * width)
        width *= 2
    return code * np.uint64(0x2545F4914F6CDD1D)


def _stands_alone(text: bytes, passage: bytes) -> bool:
    """Whether the text holds the passage without cutting a word at either end."""
    letter = lambda b: b.isalnum() or b >= b"\x80"
    at = text.find(passage)
    while at >= 0:
        end = at + len(passage)
        if not (letter(text[at - 1 : at] if at else b"") and letter(passage[:1])) and not (letter(text[end : end + 1]) and letter(passage[-1:])):
            return True
        at = text.find(passage, at + 1)
    return False


class PassageIndex:
    """The passages of some benchmark items and the places of their q-grams."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items, self.passages, short, self.exact = [], [], [], set()
        for item, text in items:
            block = TextBlock(pa.array([text], pa.string()), lower=True)
            data = _plain(block.data, block.white)[:-1]
            if len(data) < Q:
                continue
            if len(data) < LEAST_BYTES:
                self.exact.add(len(self.items))
            last = max(0, len(data) - PASSAGE) if len(data) > PASSAGE * 3 // 2 else 0
            for at in sorted({*range(0, last, PASSAGE // 2), last}):
                self.items.append(item)
                self.passages.append(data[at : at + PASSAGE] if last else data)
                short.append(False)
            last = len(data) - EXCERPT
            for at in sorted({*range(0, last, EXCERPT_STEP), last}) if last > 0 else ():
                self.items.append(item)
                self.passages.append(data[at : at + EXCERPT])
                short.append(True)
        self.short = np.array(short, bool)
        self.sizes = np.array([len(p) for p in self.passages], np.int64)
        self.edits = np.where(self.short, EXCERPT_EDITS, self.sizes * EDIT_PERCENT // 100)
        self.edits[list(self.exact)] = 0
        self.least = np.maximum(1, self.sizes - Q + 1 - Q * self.edits)
        grams = [_grams(p) for p in self.passages]
        hashes = np.concatenate(grams or [np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        first, counts = repeated(hashes[order])
        self.hashes, self.first = hashes[order][first], np.append(first, len(hashes))
        self.passage = np.repeat(np.arange(len(grams), dtype=np.int32), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g), dtype=np.int16) for g in grams] or [np.zeros(0, np.int16)])[order]
        self.table = np.zeros(1 << 20, bool)
        self.table[(self.hashes >> np.uint64(44)).astype(np.int64)] = True
        # Diagonals of one alignment differ by at most its edits, so they fit a band of
        # twice this width that starts at a multiple of it.
        self.half = self.edits + 1

    def search(self, block: TextBlock) -> list[tuple[int, int, int]]:
        """(text, passage, edits) of every passage found, each text by itself."""
        if not len(self.hashes):
            return []
        data = _plain(block.data, block.white)
        grams = _grams(data)
        at = np.flatnonzero(self.table[(grams >> np.uint64(44)).astype(np.int64)])
        held = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        same = self.hashes[held] == grams[at]
        at, low, counts = at[same], self.first[held[same]], np.diff(self.first)[held[same]]
        hits = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        passage = self.passage[hits].astype(np.int64)
        before = 2 * int(self.sizes.max())  # no diagonal starts earlier than this before the data
        diagonal = np.repeat(at, counts) - self.place[hits] + before
        shift = (len(data) + before).bit_length()
        half_bands = np.sort(passage << shift | diagonal // self.half[passage])
        first, n = repeated(half_bands)
        # A band is two neighbours; to hold enough hits, one of them has half as many.
        keys = half_bands[first]
        keys = keys[2 * n >= self.least[keys >> shift]]
        keys = distinct(np.concatenate([keys, keys - 1]))
        n = np.searchsorted(half_bands, keys + 2) - np.searchsorted(half_bands, keys)
        keys = keys[n >= self.least[keys >> shift]]
        keys = keys[np.argsort(self.sizes[keys >> shift], kind="stable")]  # alike ones are aligned together
        passage = keys >> shift
        start = (keys & ((1 << shift) - 1)) * self.half[passage] - before
        if not len(passage):
            return []
        middle = np.clip(start + self.half[passage] + self.sizes[passage] // 2, 0, len(data) - 1)
        texts = np.searchsorted(block.bounds, middle, side="right") - 1
        # A band at a text's edge can have its middle in the neighbour.
        tries = np.stack([np.repeat(passage, 3), np.repeat(start, 3), (texts[:, None] + np.arange(-1, 2)).ravel()])
        tries = tries[:, (tries[2] >= 0) & (tries[2] < block.n)]
        first, end = block.bounds[tries[2]], block.bounds[tries[2] + 1] - 1
        near = (tries[1] + 2 * self.half[tries[0]] + self.sizes[tries[0]] > first) & (tries[1] < end)
        tries, first, end = tries[:, near], first[near], end[near]
        found = []
        for i in range(0, tries.shape[1], 2048):
            part = slice(i, i + 2048)
            edits = self._align(data, *tries[:2, part], first[part], end[part])
            good = edits <= self.edits[tries[0, part]]
            found += zip(tries[2, part][good].tolist(), tries[0, part][good].tolist(), edits[good].tolist(), strict=True)
        if self.exact:
            text = lambda i: data[block.bounds[i] : block.bounds[i + 1] - 1].tobytes()
            found = [f for f in found if f[1] not in self.exact or _stands_alone(text(f[0]), self.passages[f[1]].tobytes())]
        return found

    def _align(self, data: np.ndarray, passage: np.ndarray, start: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fewest edits between each passage and some stretch of the text, aligned on
        the band's diagonals.  An alignment within the edits allowed leaves half a
        band's width of diagonals at most, so one of the bands holds it whole."""
        size = self.sizes[passage]
        letters = np.zeros((len(passage), int(size.max())), np.uint8)
        for row, p in enumerate(passage.tolist()):
            letters[row, : size[row]] = self.passages[p]
        column = np.arange(2 * int(self.half[passage].max()), dtype=np.int16)
        place = start[:, None] + column
        cost = np.zeros(place.shape, np.int16)  # a stretch may begin on any diagonal
        best = np.full(len(passage), _NEVER)
        for i in range(letters.shape[1]):
            inside = (place >= first[:, None]) & (place < end[:, None])
            differs = data.take(place, mode="clip") != letters[:, i, None]
            step = np.where(inside, cost + differs, _NEVER)
            np.minimum(step[:, :-1], cost[:, 1:] + np.int16(1), out=step[:, :-1])
            cost = np.minimum(np.minimum.accumulate(step - column, axis=1) + column, _NEVER)
            place += 1
            done = size == i + 1
            best[done] = cost[done].min(axis=1)
        return best


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[PassageIndex]:
    """Indexes over the items, each of a bounded size, whatever the benchmark's."""
    items, size = [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).cast("bigint"), F.col(text_col)).distinct()
    for item, text in rows.toLocalIterator():
        items.append((item, text))
        size += len(text.encode())
        if size >= PASS_BYTES:
            yield PassageIndex(items)
            items, size = [], 0
    yield PassageIndex(items)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``id``, ``item_id`` and ``edits`` for each document and item found in it.

    ``edits`` is the fewest among the item's passages found, short ones counting
    only where no other is.  Verbatim excerpts of 70 bytes or more are always
    found.  Items of 8 to 31 bytes must occur whole, between other words' ends;
    shorter ones are not looked for.  Documents without a passage, or without
    text, give no row; each of several equal rows gives its own.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = []
    for index in _passes(benchmark, item_col, item_text_col):

        def found(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                least: dict[tuple, tuple[bool, int]] = {}
                for a, b in slices(batch["text"]):
                    for text, passage, edits in index.search(TextBlock(batch["text"][a:b], lower=True)):
                        key = (a + text, index.items[passage])
                        this = (bool(index.short[passage]), edits)
                        least[key] = min(this, least.get(key, this))
                rows, items = [k[0] for k in least], [k[1] for k in least]
                ids = batch["id"].take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(items, pa.int64()), pa.array([e for _, e in least.values()], pa.int64())], ["id", "item_id", "edits"])

        parts.append(texts.mapInArrow(found, "id bigint, item_id bigint, edits bigint"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, unchanged."""
    place = docs.columns.index(text_col)
    for index in _passes(benchmark, item_col, item_text_col):

        def clean(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                texts = pc.cast(batch.column(place), pa.string())
                for a, b in slices(texts):
                    keep[[a + x[0] for x in index.search(TextBlock(texts[a:b], lower=True))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and how far they differ."""
    found = find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
