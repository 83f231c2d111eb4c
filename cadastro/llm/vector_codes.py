"""Vectors as short codes: each part of a vector becomes the number of its
nearest codebook entry.

The codebooks come from Lloyd's rounds in whole numbers, so every run gives the
same ones.  Each block of vectors keeps a cover tree per part, built once and
used in all rounds: whole subtrees go to one entry together, and only those near
a border between two entries are looked at more closely.  A round sends one row
per part and entry of every task to be added up; the driver sees the codebooks
alone.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastro.llm.cover_tree import CoverTree, squared
from cadastro.operators.lookup import join_reference
from cadastro.session import work_dir
from cadastro.sources.tables import read_table

SCALE, BLOCK_VECTORS = 4096, 8192
# Squared distances of larger components might not fit 64 bits.
LARGEST = 2**14


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST}")
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, width)


def _blocks(width: int, parts: int):
    """Blocks of vectors with a cover tree for every part."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), BLOCK_VECTORS):
                some = batch[a : a + BLOCK_VECTORS]
                vectors = _whole_numbers(some["vector"], width)
                trees = [CoverTree.of(x) for x in np.split(vectors, parts, axis=1)]
                small = np.int16 if np.abs(vectors).max(initial=0) < 2**15 else np.int32
                rows = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some["row"])
                yield pa.RecordBatch.from_arrays([rows, pa.array([pickle.dumps((vectors.astype(small), trees))], pa.binary())], ["rows", "trees"])

    return blocks


def _assigned(trees: bytes, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part its vectors, their entries, and the entries' counts and sums."""
    vectors, cover = pickle.loads(trees)
    for points, tree, entries in zip(np.split(vectors.astype(np.int64), len(codebooks), axis=1), cover, codebooks, strict=True):
        totals = np.zeros((len(points) + 1, points.shape[1]), np.int64)
        np.cumsum(points[tree.order], axis=0, out=totals[1:])
        yield points, *tree.nearest(points, totals, entries)


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for trees in batch["trees"].to_pylist():
                for i, (_, _, n, total) in enumerate(_assigned(trees, codebooks)):
                    counts[i] += n
                    sums[i] += total
        numbers = np.arange(parts * entries, dtype=np.int32)
        lists = pa.array(list(sums.reshape(-1, width)), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts.ravel()), lists], ["entry", "n", "total"])

    added = blocks.select("trees").mapInArrow(add_up, "entry int, n bigint, total array<bigint>")
    rows = added.groupBy("entry").agg(F.sum("n"), *[F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(width)]).collect()
    new = codebooks.reshape(-1, width).copy()
    for entry, n, *total in rows:
        if n:
            new[entry] = np.array(total, np.int64) // n
    return new.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (), parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    Returns ``id``, the columns named in ``keep``, ``code`` (two hex digits for
    every part) and ``error`` (squared distance to the entries).

    Vectors that are null or hold null, NaN or infinite components are left out.
    The vector with the smallest id gives the length; those of another length
    come back without code and error.  Rows with equal or null ids all count,
    null ids as the greatest.  The codebooks start as the vectors with the
    smallest ids, fewer than ``entries`` if there are fewer.
    """
    spark = vectors.sparkSession
    valid = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    row = F.struct(F.col(id_col).cast("bigint").alias("id"), *keep).alias("row")
    kept = vectors.where(F.col(vector_col).isNotNull() & valid).select(row, F.col(vector_col).cast("array<double>").alias("vector"))
    width = F.size("vector")
    least = kept.orderBy(F.asc_nulls_last("row.id"), "vector").select("vector", width).limit(1).first()
    length = least[1] if least else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = kept.where(width == length).orderBy(F.asc_nulls_last("row.id"), "vector").limit(entries).select("vector").toArrow()
    start = _whole_numbers(first["vector"].combine_chunks(), length)
    codebooks = start.reshape(len(start), parts, length // parts).transpose(1, 0, 2)

    row_type = kept.schema["row"].dataType
    stored = T.StructType([T.StructField("rows", T.ArrayType(row_type)), T.StructField("trees", T.BinaryType())])
    path = work_dir(spark, "vector-blocks")
    kept.where(width == length).mapInArrow(_blocks(length, parts), stored).write.parquet(path)
    blocks = spark.read.schema(stored).parquet(path)
    for _ in range(rounds if len(start) else 0):
        codebooks = _next_codebooks(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch["trees"].to_pylist()):
                digits, error = [], 0
                for part, (points, entry, _, _) in enumerate(_assigned(trees, codebooks)):
                    digits.append(entry)
                    error = error + squared(points - codebooks[part][entry])
                codes = np.stack(digits, axis=1).astype(np.uint8)
                rows = batch["rows"][i : i + 1].flatten()
                yield pa.RecordBatch.from_arrays([rows, pa.array([c.tobytes().hex() for c in codes]), pa.array(error, pa.int64())], ["row", "code", "error"])

    result = T.StructType([T.StructField("row", row_type), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    other = kept.where(width != length).select("row", F.lit(None).cast("string").alias("code"), F.lit(None).cast("bigint").alias("error"))
    coded = blocks.mapInArrow(encode, result).unionByName(other)
    return coded.select("row.*", "code", "error"), codebooks


def vector_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, base_dir, "embeddings"), keep=("label",))
    path = work_dir(spark, "vector-codes")
    coded.write.parquet(path)
    codes = spark.read.schema(coded.schema).parquet(path)
    # A null label is a label like any other.
    named = codes.withColumn("group", F.to_json(F.struct("label")))
    errors = named.groupBy("group").agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_reference(named, errors, "group").select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
