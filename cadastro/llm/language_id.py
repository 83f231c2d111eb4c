"""Language identification by the nearest centroid of n-gram vectors.

A text becomes a vector of its letter trigrams (hashed, TF-IDF weighted, of
length one).  Each language has several centroids, found by clustering its
training vectors by cosine; a text gets the language of the nearest.  It is
marked as unsure when it lies further from that centroid than nearly all
training texts of the centroid did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastro.llm.records import packed, unpacked
from cadastro.llm.text_blocks import TextBlock, slices
from cadastro.llm.training_rows import held_out
from cadastro.operators.lookup import join_reference
from cadastro.session import ensure_checkpoint_dir
from cadastro.sources.tables import read_table

DIMENSIONS = 2048
CENTROIDS = 3
# Training texts per language at most.
TRAINING_ROWS = 1500
# Share of a centroid's training texts that its limit leaves out.
OUTLIERS = 0.005
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def trigram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed trigram counts and whether each text has a letter, some texts at a time."""
    for a, b in slices(texts):
        block = TextBlock(texts[a:b], lower=True)
        letter = _LETTER[block.data]
        data = np.where(letter, block.data, np.uint8(0)).astype(np.uint32)
        code = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16) if len(data) > 2 else np.zeros(0, np.uint32)
        at = np.flatnonzero(letter[1:-1])
        doc = np.searchsorted(block.bounds, at + 1, side="right") - 1
        cell = (code[at] * np.uint32(0x9E3779B1) >> np.uint32(21)).astype(np.int64)
        counts = np.bincount(doc * DIMENSIONS + cell, minlength=block.n * DIMENSIONS).reshape(block.n, DIMENSIONS)
        some = np.logical_or.reduceat(letter, block.bounds[:-1])
        # Bytes beyond ASCII can be signs as well as letters.
        plain = np.logical_or.reduceat(letter & (block.data < 0x80), block.bounds[:-1])
        for i in np.flatnonzero(some & ~plain):
            some[i] = any(c.isalpha() for c in texts[a + int(i)].as_py())
        yield counts.astype(np.float32), some


@dataclass(frozen=True)
class CentroidModel:
    languages: np.ndarray  # of each centroid
    centroids: np.ndarray
    limits: np.ndarray  # least cosine of each centroid's own texts
    weights: np.ndarray  # inverse document frequencies

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and the cosine to it."""
        if not len(self.centroids):
            return np.full(len(counts), -1), np.zeros(len(counts))
        cosines = _unit(np.log1p(counts) * self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(counts)), best], 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _clusters(x: np.ndarray, k: int) -> np.ndarray:
    """Centroids of ``x`` by cosine; the first ones are far from each other."""
    chosen = [0]
    while len(chosen) < min(k, len(x)):
        chosen.append(int((x @ x[chosen].T).max(axis=1).argmin()))
    centers = x[chosen]
    for _ in range(15):
        own = (x @ centers.T).argmax(axis=1)
        centers = _unit(np.stack([x[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centers)]))
    return centers[np.bincount((x @ centers.T).argmax(axis=1), minlength=len(centers)) > 0]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of the texts that have a letter."""
    for b in batches:
        parts = list(trigram_counts(b["text"]))
        x = pa.array([row.astype("<f2").tobytes() for counts, _ in parts for row in np.minimum(counts, 60_000)], pa.binary())
        some = np.concatenate([s for _, s in parts] or [np.zeros(0, bool)])
        yield pa.RecordBatch.from_arrays([b["lang"], b["place"], x], ["lang", "place", "x"]).filter(pa.array(some))


def _matrix(x: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(x.to_pylist()), "<f2").reshape(len(x), DIMENSIONS).astype(np.float32)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each trigram, and how many there are (cell -1)."""
    total = np.zeros(DIMENSIONS + 1, np.int64)
    for b in batches:
        total += np.append((_matrix(b["x"]) > 0).sum(axis=0), len(b))
    cells = np.append(np.arange(DIMENSIONS), -1)
    yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total)], ["cell", "n"])


def _centroids(weights: np.ndarray, rows: int):
    def centroids(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("x", "ascending")])[:rows]
        own = _unit(np.log1p(_matrix(table["x"])) * weights)
        centers = _clusters(own, CENTROIDS)
        cosines = own @ centers.T
        nearest = cosines.argmax(axis=1)
        limits = [float(np.quantile(cosines[nearest == i, i], OUTLIERS)) for i in range(len(centers))]
        return pa.table({"lang": table["lang"][: len(centers)], "number": range(len(centers)), "centroid": [c.astype("<f4").tobytes() for c in centers], "limit": limits})

    return centroids


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS) -> CentroidModel:
    """Centroids of every labelled language, from at most ``rows`` of its texts.

    Each language is clustered in a task of its own; only centroids come back.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.xxhash64(F.col(id_col)).alias("place")
    named = docs.where(F.col(id_col).isNotNull()).select(place, F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    # A little more than needed is let through before the exact limit.
    sizes = named.groupBy("lang").agg((F.lit(1_200_000 * rows) / F.count(F.lit(1)) + 50).alias("share"))
    chosen = join_reference(named, sizes, "lang", "inner").where(F.pmod("place", F.lit(1_000_000)) < F.col("share"))
    texts = chosen.select("lang", "place", "text").mapInArrow(_counted, "lang string, place bigint, x binary").checkpoint()
    found = {r["cell"]: r["n"] for r in texts.mapInArrow(_frequencies, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    with_it = np.array([found.get(i, 0) for i in range(DIMENSIONS)])
    weights = np.log((1 + found.get(-1, 0)) / (1 + with_it)).astype(np.float32) + np.float32(0.1)
    clustered = texts.groupBy("lang").applyInArrow(_centroids(weights, rows), "lang string, number bigint, centroid binary, limit double")
    got = clustered.orderBy("lang", "number").toArrow()
    centroids = np.frombuffer(b"".join(got["centroid"].to_pylist()), "<f4").reshape(-1, DIMENSIONS)
    return CentroidModel(np.array(got["lang"].to_pylist(), object), centroids, got["limit"].to_numpy(), weights)


def identify_language(docs: DataFrame, model: CentroidModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``unsure``.

    Null texts and those without a letter are ``und`` with score 0.  Input
    columns with the results' names are replaced.
    """
    source = packed(docs, id_col, text_col).select("text", "row")

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.append(model.languages, UNKNOWN)
        limits = np.append(model.limits, 2.0)
        for b in batches:
            found = []
            for counts, some in trigram_counts(b["text"]):
                best, cosine = model.nearest(counts)
                found.append((np.where(some, best, -1), np.where(some, cosine, 0)))
            best, cosine = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0))
            yield pa.RecordBatch.from_arrays([b["text"], b["row"], pa.array(names[best], pa.string()), pa.array(cosine, pa.float64()), pa.array(cosine < limits[best])], ["text", "row", "lang_pred", "score", "unsure"])

    out = source.mapInArrow(identified, StructType([*source.schema, *StructType.fromDDL("lang_pred string, score double, unsure boolean")]))
    return out.select(*unpacked(docs.columns, text_col, "text", {c: c for c in ("lang_pred", "score", "unsure")}))


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out("doc_id")))
    return identify_language(docs.drop("lang"), model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "unsure")
