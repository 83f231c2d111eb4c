"""Toxicity scores from the character n-grams of a text.

Every hashed n-gram has an embedding; a text's mean embedding goes through a
linear softmax, and both are trained together.  A misspelt insult shares most
n-grams with its known spellings, so it scores alike.  After training, an
embedding times the softmax weights is one number per n-gram, and scoring a
text is a mean of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastro.llm.records import packed, unpacked
from cadastro.llm.text_blocks import TextBlock, repeated, slices
from cadastro.llm.training_rows import held_out, sample_per_class
from cadastro.sources.tables import read_table

NGRAMS = (3, 4, 5)
BUCKET_BITS = 17
EMBEDDING = 8
# Training texts per label, at most.
TRAINING_ROWS = 2500
THRESHOLD = 0.3
EPOCHS = 120
# Added to a text's number of n-grams, so that a few chance n-grams don't decide on a short text.
SMOOTHING = 300
# An n-gram must occur in this many training texts to count.
LEAST_TEXTS = 4


def _grams(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and buckets of the n-grams within words, the space before included."""
    data = np.where(block.white, np.uint8(0x20), block.data).astype(np.uint64)
    gap = np.concatenate([[0], np.cumsum(block.white)])
    code = np.zeros(len(data), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        if n > len(data):
            return
        code = code[: len(data) - n + 1] | data[n - 1 :] << np.uint64(8 * (n - 1))
        if n in NGRAMS:
            # No white space after the first character.
            at = np.flatnonzero(gap[n:] == gap[1 : len(data) - n + 2])
            yield at, ((code[at] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass(frozen=True)
class SubwordModel:
    value: np.ndarray  # of each bucket: its embedding times the softmax weights
    bias: float

    def score(self, block: TextBlock) -> np.ndarray:
        total, count = np.zeros(block.n), np.zeros(block.n)
        for at, bucket in _grams(block):
            sums = np.concatenate([[0.0], np.cumsum(self.value[bucket])])
            cuts = np.searchsorted(at, block.bounds)
            total += sums[cuts[1:]] - sums[cuts[:-1]]
            count += np.diff(cuts)
        return 1 / (1 + np.exp(-np.clip(total / (count + SMOOTHING) + self.bias, -50, 50)))


def _bags(texts: pa.Array) -> Iterator[tuple[bytes, bytes]]:
    """Distinct buckets of each text and their shares of its n-grams."""
    for a, b in slices(texts):
        block = TextBlock(texts[a:b], lower=True)
        keys = [(np.searchsorted(block.bounds, at, side="right") - 1 << BUCKET_BITS) + bucket for at, bucket in _grams(block)]
        keys = np.sort(np.concatenate(keys or [np.zeros(0, np.int64)]))
        first, counts = repeated(keys)
        cuts = np.searchsorted(keys[first], np.arange(block.n + 1) << BUCKET_BITS)
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            share = counts[i:j] / (counts[i:j].sum() + SMOOTHING)
            yield (keys[first[i:j]] & ((1 << BUCKET_BITS) - 1)).astype("<u4").tobytes(), share.astype("<f4").tobytes()


def _sums(index: np.ndarray, share: np.ndarray, factor: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``share * factor[at]`` by ``index``, a million at a time to spare memory."""
    total = np.zeros(n)
    for i in range(0, len(index), 1_000_000):
        part = slice(i, i + 1_000_000)
        total += np.bincount(index[part], share[part] * factor[at[part]], n)
    return total


def _fit(column: np.ndarray, share: np.ndarray, sizes: np.ndarray, y: np.ndarray, weight: np.ndarray) -> SubwordModel:
    """Embeddings and softmax weights, trained together by full-batch Adam."""
    row = np.repeat(np.arange(len(y), dtype=np.int32), sizes)
    common = np.bincount(column, minlength=1 << BUCKET_BITS) >= LEAST_TEXTS
    keep = common[column]
    column, share, row = column[keep], share[keep], row[keep]
    r = np.random.default_rng(1)
    # Means of many n-grams are small numbers, hence the scale.
    params = [r.normal(0, 0.1, (1 << BUCKET_BITS, EMBEDDING)), r.normal(0, 0.5, EMBEDDING), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    scale, weight = 100.0, weight / weight.sum()
    for step in range(1, EPOCHS + 1):
        embeddings, softmax, bias = params
        value = embeddings @ softmax * scale
        p = 1 / (1 + np.exp(-np.clip(_sums(row, share, value, column, len(y)) + bias, -50, 50)))
        error = (p - y) * weight
        pull = _sums(column, share, error, row, 1 << BUCKET_BITS) * scale
        gradients = [np.outer(pull, softmax) + 1e-7 * embeddings, embeddings.T @ pull + 1e-4 * softmax, np.array([error.sum()])]
        for i, (p_, g, (m, v)) in enumerate(zip(params, gradients, moments, strict=True)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            params[i] = p_ - 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return SubwordModel(np.where(common, params[0] @ params[1] * scale, 0), float(params[2][0]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = TRAINING_ROWS) -> SubwordModel:
    """Learn from at most ``rows`` labelled texts of each kind, weighted to their true shares."""
    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    chosen, counts = sample_per_class(named, "label", "id", rows, 2)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bags = list(_bags(b["text"]))
            yield pa.RecordBatch.from_arrays([b["label"], *(pa.array([x[i] for x in bags], pa.binary()) for i in (0, 1))], ["label", "buckets", "shares"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "label")
    got = texts.mapInArrow(counted, "label int, buckets binary, shares binary").limit(4 * rows).toArrow()
    y = got["label"].to_numpy().astype(float)
    if len(counts) < 2 or len(set(y)) < 2:
        share = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
        return SubwordModel(np.zeros(1 << BUCKET_BITS), float(np.log(share / (1 - share))))
    weight = np.where(y == 1, counts[1] / (y == 1).sum(), counts[0] / (y == 0).sum())
    sizes = np.concatenate([np.asarray(pc.binary_length(c)) for c in got["buckets"].chunks]) // 4
    column, share = _values(got["buckets"], np.int32), _values(got["shares"], np.float32)
    del got
    return _fit(column, share, sizes, y, weight)


def _values(cells: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all cells end to end, without a copy for each cell."""
    parts = []
    for c in cells.chunks:
        ends = np.frombuffer(c.buffers()[1], np.int32)[c.offset : c.offset + len(c) + 1]
        parts.append(np.frombuffer(c.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind) if len(c) else np.zeros(0, kind))
    return np.concatenate(parts)


def score_toxicity(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (chance of being toxic) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without any known n-gram.
    Input columns with the results' names are replaced.
    """
    source = packed(docs, id_col, text_col).select("text", "row")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            score = np.concatenate([model.score(TextBlock(b["text"][i:j], lower=True)) for i, j in slices(b["text"])] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([b["text"], b["row"], pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["text", "row", "score", "predicted"])

    out = source.mapInArrow(scored, StructType([*source.schema, *StructType.fromDDL("score double, predicted int")]))
    return out.select(*unpacked(docs.columns, text_col, "text", {"score": "score", "predicted": "predicted"}))


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, read_table(spark, base_dir, "labels").where(~held_out("doc_id")))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
