"""A corpus as files of compressed token ids, in the order of its documents.

A folder holds one sub-folder per range of document ids (``part=0``,
``part=1``, ...), and the code's lengths in ``code``.  Each row of a part is a
block that can be decoded by itself:

- ``first``: ids of all documents before the block,
- ``doc_ids`` and ``doc_sizes``: its documents and how many ids each has,
- ``bits``: the ids in the canonical Huffman code of the whole corpus,
- ``runs``: little-endian 64-bit bit offsets, one for every 512 ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastro.llm.huffman import Code, code_lengths
from cadastro.llm.records import group_count
from cadastro.llm.text_blocks import slices
from cadastro.llm.tokenizing import encoder, read_tokenizer
from cadastro.session import work_dir
from cadastro.sources.tables import read_table

_BLOCKS = "part int, block int, before bigint, doc_ids array<bigint>, doc_sizes array<bigint>, ids binary"
_FILES = "part int, block int, before bigint, doc_ids array<bigint>, doc_sizes array<bigint>, bits binary, runs binary"
# Text in one part.
PART_BYTES = 16_000_000


def _batch(kind: str, columns: list) -> pa.RecordBatch:
    types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    fields = [c.split() for c in kind.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v, types[t]) for v, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _tokenize(tokenizer: str, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for a, b in slices(batch["text"]):
                ids, sizes = encoder(tokenizer).encode(batch["text"][a:b], end_id)
                yield _batch(_BLOCKS, [[part], [block], [before], [batch["id"][a:b].to_pylist()], [sizes], [ids.astype("<u2" if ids.max() < 65_536 else "<u4").tobytes()]])
                block, before = block + 1, before + len(ids)

    return tokenize


def _ids(ids: bytes, sizes: np.ndarray) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * sizes.sum() else "<u4").astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids, sizes in zip(batch["ids"].to_pylist(), batch["doc_sizes"].to_pylist(), strict=True):
            own = np.bincount(_ids(ids, np.array(sizes)), minlength=len(total))
            own[: len(total)] += total
            total = own
    used = np.flatnonzero(total)
    yield _batch("token bigint, n bigint", [used, total[used]])


def _encode(lengths: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code.of(lengths)
        for batch in batches:
            packed = [code.encode(_ids(i, np.array(s))) for i, s in zip(batch["ids"].to_pylist(), batch["doc_sizes"].to_pylist(), strict=True)]
            bits, runs = ([x[i].tobytes() for x in packed] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits, pa.binary()), pa.array(runs, pa.binary())], [c.split()[0] for c in _FILES.split(", ")])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, closed by ``end_id``, and write the folder ``path``.

    Documents are in ascending order of id, null first; null and empty texts
    are the end id alone, and equal rows several documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange(group_count(texts, "text", PART_BYTES), "id").sortWithinPartitions("id")
    # The code needs the counts of the whole corpus, and encoding texts is the dear part:
    # their ids are written once in between.
    plain = work_dir(spark, "token-ids")
    ordered.mapInArrow(_tokenize(read_tokenizer(tokenizer_path), end_id), _BLOCKS).write.option("compression", "zstd").parquet(plain)
    blocks = spark.read.schema(_BLOCKS).parquet(plain)
    counts = blocks.select("doc_sizes", "ids").mapInArrow(_count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toArrow()
    tokens = counts["token"].to_numpy()  # as many as the vocabulary has, at most
    lengths = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
    lengths[tokens] = code_lengths(counts["n"].to_numpy())
    spark.createDataFrame([(lengths.astype("u1").tobytes(),)], "lengths binary").write.parquet(f"{path}/code")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    # One row per part.
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("parts_before"))
    encoded = blocks.mapInArrow(_encode(lengths), _FILES).join(F.broadcast(starts), "part")
    encoded.select("part", "block", (F.col("parts_before") + F.col("before")).alias("first"), "doc_ids", "doc_sizes", "bits", "runs").write.option("compression", "none").partitionBy("part").parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit) of every document in the folder."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], "u1").astype(np.int64)
    kind = "id bigint, start bigint, ids binary"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code.of(lengths)
        for batch in batches:
            for first, docs, sizes, bits, runs in zip(*(batch[c].to_pylist() for c in ("first", "doc_ids", "doc_sizes", "bits", "runs")), strict=True):
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
                ids = code.decode(np.frombuffer(bits, np.uint8), np.frombuffer(runs, "<u8"), int(ends[-1]))
                data = pa.BinaryArray.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(first + ends[:-1]), data], ["id", "start", "ids"])

    files = "block int, first bigint, doc_ids array<bigint>, doc_sizes array<bigint>, bits binary, runs binary"
    return spark.read.schema(files).parquet(f"{path}/ids").drop("part").mapInArrow(decode, kind)


def token_file_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back where each lies, its
    number of ids and their checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer, end_id=1)
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
