"""Packing tokenized documents into training sequences of a fixed length.

Bounded-space online packing: every task keeps a fixed number of open
sequences and places what is left of a document, after its full-length
pieces, into the one it fills best.  When it fits into none, the fullest is
closed, topped up with the piece's beginning.  The sequences still open at a task's end are merged in a second, far
smaller step.  No task holds more than its open sequences.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.llm.text_blocks import slices
from cadastro.llm.tokenizing import encoder, read_tokenizer
from cadastro.operators.lookup import join_reference
from cadastro.session import work_dir
from cadastro.sources.tables import read_table

OPEN_SEQUENCES = 64
# A sequence being closed is topped up unless it has less room than this.
LEAST_CUT = 16
# Tasks whose open sequences are merged together.
MERGED_TASKS = 64

_PIECES = "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence bigint, offset bigint"
_TASK_SHIFT = 36  # sequence ids: the task's number above, its own count below
_MERGED = 1 << 35  # added to the ids of merged sequences


class OpenSequences:
    """A fixed number of open sequences; ``place`` finds room for a piece."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.free: list[tuple[int, int]] = []  # (room left, sequence), least room first
        self.count = 0

    def whole(self) -> int:
        """The number of a new sequence that one piece fills."""
        self.count += 1
        return self.count - 1

    def place(self, size: int) -> list[tuple[int, int, int]]:
        """Sequence, offset and size of each part of a piece of ``size`` tokens."""
        at = bisect_left(self.free, (size, -1))
        if at < len(self.free):
            room, sequence = self.free.pop(at)
        else:
            if len(self.free) == self.most:
                room, sequence = self.free.pop(0)
                if room >= LEAST_CUT:
                    return [(sequence, self.length - room, room), *self.place(size - room)]
            room, sequence = self.length, self.whole()
        if room > size:
            insort(self.free, (room - size, sequence))
        return [(sequence, self.length - room, size)]


def _pack(tokenizer: str, end_id: int, length: int, most: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _PIECES.split(", ")]
        first = TaskContext.get().partitionId() << _TASK_SHIFT
        open_ = OpenSequences(length, most)
        for batch in batches:
            for a, b in slices(batch["text"]):
                ids, sizes = encoder(tokenizer).encode(batch["text"][a:b], end_id)
                rows = []
                for doc, n in enumerate(sizes.tolist()):
                    start = 0
                    while n - start >= length:
                        rows.append((a + doc, start, length, n, first + open_.whole(), 0))
                        start += length
                    for sequence, offset, size in open_.place(n - start) if start < n else []:
                        rows.append((a + doc, start, size, n, first + sequence, offset))
                        start += size
                doc, start, size, n, sequence, offset = np.array(rows, np.int64).T
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32) * 4
                data = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(doc)), *map(pa.array, (start, size)), data, *map(pa.array, (n, sequence, offset))], names)
        # A row without tokens tells how full each open sequence is.
        left = np.array(open_.free, np.int64).reshape(-1, 2)
        none = np.zeros(len(left), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(left), pa.int64()), pa.array(none), pa.array(length - left[:, 0]), pa.nulls(len(left), pa.binary()), pa.array(none), pa.array(first + left[:, 1]), pa.array(none)], names
        )

    return pack


def _line_up(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Lay the open sequences of some tasks end to end: ``base`` is where each begins."""
    sequence, size = (np.array(table[c].to_pylist(), np.int64) for c in ("sequence", "length"))
    order = np.argsort(sequence)
    base = np.cumsum(size[order]) - size[order]
    merged = (sequence.min() >> _TASK_SHIFT << _TASK_SHIFT) + _MERGED
    return pa.table({"sequence": sequence[order], "merged": np.full(len(order), merged), "base": base})


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", length: int = 1024, end_id: int = 0, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Pieces of sequences of at most ``length`` tokens, ready for training.

    Every text is encoded whole and closed by ``end_id`` (a null or empty text
    is that id alone).  Returns ``id``, ``start`` (place in the document),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).
    Pieces of a sequence follow each other without gaps.  Equal rows are packed
    each by itself.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    # Written once: the merge needs all tasks' open sequences before any piece can be placed.
    path = work_dir(spark, "packing")
    pack = _pack(read_tokenizer(tokenizer_path), end_id, length, open_sequences)
    texts.mapInArrow(pack, _PIECES).write.option("compression", "zstd").parquet(path)
    packed = spark.read.schema(_PIECES).parquet(path)
    group = F.shiftright("sequence", _TASK_SHIFT + MERGED_TASKS.bit_length() - 1).alias("tasks")
    left = packed.where("doc_tokens = 0").select("length", "sequence", group)
    lined_up = left.groupBy("tasks").applyInArrow(_line_up, "sequence bigint, merged bigint, base bigint")
    # What was open is cut anew every `length` tokens; all other pieces stay as they are.
    placed = join_reference(packed.where("doc_tokens > 0"), lined_up, "sequence").withColumn("at", F.col("offset") + F.coalesce("base", F.lit(0)))
    last = F.floor((F.col("at") + F.col("length") - 1) / length)
    parts = placed.withColumn("k", F.explode(F.sequence(F.floor(F.col("at") / length), last)))
    begin = F.greatest("at", F.col("k") * length)
    size = F.least(F.col("at") + F.col("length"), (F.col("k") + 1) * length) - begin
    skipped = begin - F.col("at")
    return parts.select(
        "id",
        (F.col("start") + skipped).alias("start"),
        size.alias("length"),
        F.substring("ids", (skipped * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
        "doc_tokens",
        F.coalesce(F.col("merged") + F.col("k"), "sequence").alias("sequence_id"),
        (begin - F.col("k") * length).alias("offset"),
    )


def packing_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, base_dir, "documents"), path)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
