"""Removing word sequences that an earlier document already holds.

Every run of ``window`` words that also starts in a document with a smaller
id is removed.  Comparing all windows of a corpus would move as many hashes
as it has words, so shorter *anchors* are compared first, and only at the
positions of a difference cover: a set of residues in which any two positions
find a common shift below the period.  Two equal windows, wherever they
start, therefore hold an anchor at the same distance that both documents
hash.  Windows around shared anchors are then extended to full length and
compared exactly by their 64-bit hashes.

Documents are dealt into groups of bounded size ("homes").  A home sends each
distinct hash once, so a passage found in a third of all documents costs one
value per home, not one per document.  Hashes are compared in as many parts as
there are homes; a home sends rows only to the parts that its hashes fall into,
so there are never more rows than hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastro.llm.records import group_count, group_of, packed, unpacked
from cadastro.llm.text_blocks import HashSet, TextBlock, column, ngrams, ranges, repeated, slices
from cadastro.sources.tables import read_table

# Perfect difference sets: every shift modulo the period is a difference of two members.
DIFFERENCE_COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}

_PART = "part int, home int, single binary, many binary"
_WINDOWS = "part int, home int, hashes binary, base bigint, near binary, far binary, many binary"
_REMOVED = "home int, all binary, later binary"
_LATER = 2**63 - 1  # rows without an id count as later than all others


def _cover(window: int) -> tuple[int, np.ndarray, int]:
    """Period, membership by residue, and anchor width for a window length."""
    period = max(p for p in DIFFERENCE_COVERS if 2 * p <= window + 1)
    member = np.zeros(period, bool)
    member[list(DIFFERENCE_COVERS[period])] = True
    return period, member, window - period + 1


class _Windows:
    """Anchors and windows of a home's documents, in ascending order of id."""

    def __init__(self, table: pa.Table, window: int):
        ids = pc.fill_null(column(table["id"]), _LATER)
        self.order = pc.sort_indices(ids)
        self.ids = ids.take(self.order).to_numpy()
        texts = column(table["text"])
        self.window = window
        self.period, self.member, self.width = _cover(window)
        self.texts = texts.take(self.order)
        self.cuts = list(slices(self.texts))

    def blocks(self) -> Iterator[tuple[int, TextBlock, np.ndarray]]:
        for a, b in self.cuts:
            block = TextBlock(self.texts[a:b])
            yield a, block, block.words()

    def anchors(self, block: TextBlock, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors at cover positions."""
        counts = np.where(block.n_words >= self.window, block.n_words - self.width + 1, 0)
        at = ranges(block.word_bounds[:-1], counts)
        within = (at - np.repeat(block.word_bounds[:-1], counts)).astype(np.int32)
        at = at[self.member[within % self.period]]
        return at, ngrams(words, self.width)[at] if len(at) else np.zeros(0, np.uint64)


def _parts(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts (ranges of hashes) that sorted hashes fall into, and where each
    one starts, followed by the end.  Parts without a hash cost nothing, so a
    home's work follows its text, however many parts the corpus has."""
    part = hashes // np.uint64(min(-(-(2**64) // parts), 2**64 - 1))
    first, _ = repeated(part)
    return part[first].astype(np.int32), np.append(first, len(hashes))


def _cells(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary array whose cell i holds ``values[cuts[i] : cuts[i + 1]]``."""
    width = values.nbytes // max(1, len(values))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _flat(cells: pa.ChunkedArray, kind: type, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The values of all cells end to end (``width`` of them make one), and the cuts between cells."""
    cells = column(cells)
    _, offsets, data = cells.buffers()
    if not len(cells) or data is None:
        return np.zeros(0, kind), np.zeros(len(cells) + 1, np.int64)
    cuts = np.frombuffer(offsets, np.int32)[cells.offset : cells.offset + len(cells) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8)[cuts[0] : cuts[-1]].view(kind)
    return values, (cuts - cuts[0]) // (values.itemsize * width)


def _picked(mask: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The cuts between cells once only the values in ``mask`` are left."""
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return total[cuts]


def _pack40(h: np.ndarray) -> np.ndarray:
    """The low 40 bits; within one part they tell anchors apart well enough for a filter."""
    return np.ascontiguousarray(h).view(np.uint8).reshape(-1, 8)[:, :5]


def _unpack40(cells: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed_bytes, cuts = _flat(cells, np.uint8, 5)
    wide = np.zeros((len(packed_bytes) // 5, 8), np.uint8)
    wide[:, :5] = packed_bytes.reshape(-1, 5)
    return wide.view(np.uint64).ravel(), cuts


def _low40(h: np.ndarray) -> np.ndarray:
    return h & np.uint64(0xFFFFFFFFFF)


def _send_anchors(window: int, parts: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        w = _Windows(table, window)
        h = np.concatenate([w.anchors(b, words)[1] for _, b, words in w.blocks()] or [np.zeros(0, np.uint64)])
        h.sort()
        first, counts = repeated(h)
        h, many = h[first], counts > 1
        part, cuts = _parts(h, parts)
        single, several = (_cells(_pack40(h[m]), _picked(m, cuts)) for m in (~many, many))
        return pa.table({"part": part, "home": np.full(len(part), key[0].as_py(), np.int32), "single": single, "many": several})

    return send


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Of each home's anchors in this part, those that another home has too."""
    single, cuts = _unpack40(table["single"])
    every = np.sort(np.concatenate([single, _unpack40(table["many"])[0]]))
    first, counts = repeated(every)
    found = HashSet(every[first[counts > 1]]).where(single)
    cuts = np.searchsorted(found, cuts)
    keep = np.diff(cuts) > 0
    return pa.table({"home": column(table["home"]).filter(pa.array(keep)), "shared": _cells(single[found], np.append(cuts[:-1][keep], len(found)))})


def _send_windows(window: int, parts: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        w = _Windows(table, window)
        shared = _flat(replies["shared"], np.uint64)[0]
        found = [(a, b, words, *w.anchors(b, words)) for a, b, words in w.blocks()]
        every = np.sort(np.concatenate([x[4] for x in found] or [np.zeros(0, np.uint64)]))
        first, counts = repeated(every)
        known = HashSet(np.concatenate([shared, _low40(every[first[counts > 1]])]))
        hashes, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for a, block, words, at, h in found:
            hit = at[known.where(_low40(h))]
            if not len(hit):
                continue
            doc = np.searchsorted(block.word_bounds, hit, side="right") - 1
            low = np.maximum(hit - w.period + 1, block.word_bounds[doc])
            high = np.minimum(hit, block.word_bounds[doc + 1] - window)
            edge = np.bincount(low, minlength=len(words) + 2) - np.bincount(np.maximum(high, low - 1) + 1, minlength=len(words) + 2)
            at = np.flatnonzero(np.cumsum(edge) > 0)
            hashes.append(ngrams(words, window)[at])
            docs.append(a + np.searchsorted(block.word_bounds, at, side="right") - 1)
        hashes, docs = np.concatenate(hashes), np.concatenate(docs)
        order = np.argsort(hashes, kind="stable")  # rows came in order of id, so each hash's first has the smallest
        hashes, docs = hashes[order], w.ids[docs[order]]
        first, counts = repeated(hashes)
        many, hashes, ids = docs[first + counts - 1] != docs[first], hashes[first], docs[first]
        part, cuts = _parts(hashes, parts)
        # Ids are sent as distances from the home's least one, mostly in 32 bits.
        base = ids.min(initial=_LATER)
        near = (ids - base).view(np.uint64)
        far = (near >> np.uint64(32)).astype(np.uint32)
        far_cells = _cells(far, cuts if far.any() else np.zeros_like(cuts))
        return pa.table(
            {
                "part": part,
                "home": np.full(len(part), key[0].as_py(), np.int32),
                "hashes": _cells(hashes, cuts),
                "base": np.full(len(part), base, np.int64),
                "near": _cells(near.astype(np.uint32), cuts),
                "far": far_cells,
                "many": _cells(many, cuts),
            }
        )

    return send


def _removed_windows(table: pa.Table) -> pa.Table:
    """Tell each home which of its windows an earlier document holds: for
    ``all`` its documents, or for those ``later`` than its first."""
    hashes, cuts = _flat(table["hashes"], np.uint64)
    near = _flat(table["near"], np.uint32)[0].astype(np.uint64)
    far, far_cuts = _flat(table["far"], np.uint32)
    near[np.repeat(np.diff(far_cuts) > 0, np.diff(cuts))] |= far.astype(np.uint64) << np.uint64(32)
    ids = near.view(np.int64) + np.repeat(column(table["base"]).to_numpy(), np.diff(cuts))
    order = np.argsort(hashes)
    first, counts = repeated(hashes[order])
    least = np.empty(len(ids), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], first), counts)
    elsewhere = least < ids
    later = _flat(table["many"], bool)[0] & ~elsewhere
    keep = np.diff(_picked(elsewhere | later, cuts)) > 0
    out = {"home": column(table["home"]).filter(pa.array(keep))}
    for name, mask in (("all", elsewhere), ("later", later)):
        left = _picked(mask, cuts)
        out[name] = _cells(hashes[mask], np.append(left[:-1][keep], left[-1]))
    return pa.table(out)


def _remove(window: int):
    def remove(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        w = _Windows(table, window)
        everywhere = HashSet(_flat(replies["all"], np.uint64)[0])
        later = HashSet(_flat(replies["later"], np.uint64)[0])
        first_id = np.full(len(later.values), _LATER)
        n_words, n_removed, kept = [], [], []
        for a, block, words in w.blocks():
            h = ngrams(words, window)
            gone, again = (_within(block, x.where(h), window) for x in (everywhere, later))
            if len(again):
                # Blocks come in order of id, so a hash's first owner is met first.
                at = np.searchsorted(later.values, h[again])
                owner = w.ids[a + np.searchsorted(block.word_bounds, again, side="right") - 1]
                np.minimum.at(first_id, at, owner)
                gone = np.concatenate([gone, again[owner > first_id[at]]])
            edge = np.bincount(gone, minlength=len(words) + 1) - np.bincount(gone + window, minlength=len(words) + 1)
            drop = np.cumsum(edge)[: len(words)] > 0
            n_words.append(block.n_words)
            n_removed.append(block.sum_by_doc(drop, block.word_bounds))
            kept.append(_without(block, drop))
        texts = pa.chunked_array(kept, pa.string()).combine_chunks()
        return pa.table(
            {
                "row": column(table["row"]).take(w.order),
                "n_words": pa.array(np.concatenate(n_words), pa.int64()),
                "n_removed": pa.array(np.concatenate(n_removed), pa.int64()),
                "kept": pc.if_else(pc.is_null(w.texts), pa.scalar(None, pa.string()), texts),
            }
        )

    return remove


def _within(block: TextBlock, starts: np.ndarray, window: int) -> np.ndarray:
    """The window starts whose windows end in the same document."""
    doc = np.searchsorted(block.word_bounds, starts, side="right") - 1
    return starts[starts + window <= block.word_bounds[doc + 1]]


def _without(block: TextBlock, drop: np.ndarray) -> pa.Array:
    """The block's texts without the dropped words and the white space after them."""
    gone = np.flatnonzero(drop)
    doc_end = block.bounds[np.searchsorted(block.word_bounds, gone, side="right")] - 1
    following = np.append(block.starts[1:], len(block.data))[gone]
    edge = np.bincount(block.starts[gone], minlength=len(block.data) + 1) - np.bincount(np.minimum(following, doc_end), minlength=len(block.data) + 1)
    keep = np.cumsum(edge)[:-1] == 0
    keep[block.bounds[1:] - 1] = False
    total = np.zeros(len(keep) + 1, np.int64)
    np.cumsum(keep, out=total[1:])
    return pa.StringArray.from_buffers(block.n, pa.py_buffer(total[block.bounds].astype(np.int32)), pa.py_buffer(block.data[keep]))


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """``docs`` without the words of each ``window``-word run that also starts
    in a document with a smaller id.

    Returns every input row and column, the text replaced by what is left of
    it (white space between kept words stays), plus ``n_words`` and
    ``n_removed``.  Runs are judged on the input texts, never across two
    documents.  Rows that share an id don't remove from each other; rows
    without an id count as later than all others.  A null text stays null, and
    null, empty and short texts lose nothing.  An input column named
    ``n_words`` or ``n_removed`` is replaced.
    """
    groups = group_count(docs, text_col)
    # All three passes read the same exchange of the texts.
    texts = packed(docs, id_col, text_col).withColumn("home", group_of(groups))
    shared = (
        texts.groupBy("home")
        .applyInArrow(_send_anchors(window, groups), _PART)
        .groupBy("part")
        .applyInArrow(_shared_anchors, "home int, shared binary")
    )
    removed = (
        texts.groupBy("home")
        .cogroup(shared.groupBy("home"))
        .applyInArrow(_send_windows(window, groups), _WINDOWS)
        .groupBy("part")
        .applyInArrow(_removed_windows, _REMOVED)
    )
    schema = StructType([texts.schema["row"], *StructType.fromDDL("n_words bigint, n_removed bigint, kept string")])
    out = texts.groupBy("home").cogroup(removed.groupBy("home")).applyInArrow(_remove(window), schema)
    return out.select(*unpacked(docs.columns, text_col, "kept", {"n_words": "n_words", "n_removed": "n_removed"}))


def substring_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already holds in
    13-word runs, and the SHA-256 of the kept words joined by one space."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return remove_repeated_substrings(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
