"""Quality rules: fixed limits on document statistics, then boosted trees.

Statistics of every whole text (length, symbols, repeated lines and word
runs, letter case, digits, punctuation) are computed in array operations.  A
document fails the base rules when it is very short or mostly repetition; the
others are judged by trees trained on labelled documents.  More symbols, more
repeated lines and more repeated words never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastro.llm.boosted_trees import TreeModel, fit
from cadastro.llm.records import packed, unpacked
from cadastro.llm.text_blocks import HashSet, TextBlock, mix, ngrams, repeated, slices
from cadastro.sources.tables import read_table

# Labelled documents the trees are trained on, at most.
TRAINING_ROWS = 20_000
# A document is dropped when the trees give it a smaller chance of being good.
KEEP_FROM = 0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = [*COUNTS, "symbols_per_word", "dup_lines_share", "repeat_share", "chars_per_word", "words_per_line", "upper_share", "digit_share", "stop_share", "distinct_share", "accent_share"]
_FALLING = ("n_symbols", "n_dup_lines", "n_repeat_words", "symbols_per_word", "dup_lines_share", "repeat_share")
MONOTONE = np.array([-1 if f in _FALLING else 0 for f in FEATURES])


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chars.encode())] = 1
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_STOPS = _bytes(".,;:!?")
_START = np.array([b & 0xC0 != 0x80 for b in range(256)], np.uint8)  # first byte of a code point
_ACCENTS = np.array([b >= 0xC0 for b in range(256)], np.uint8)


def _again(block: TextBlock, doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the values that their document holds more than once."""
    own = mix(hashes + mix(doc.astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(own)
    first, counts = repeated(ordered)
    return HashSet(ordered[first[counts > 1]]).where(own)


def statistics(block: TextBlock) -> np.ndarray:
    """One row of :data:`FEATURES` per text."""
    at = block.bounds[:-1]
    count = lambda table: np.add.reduceat(table[block.data], at, dtype=np.int64)
    words = block.words()
    n = block.n_words
    doc = np.repeat(np.arange(block.n), n)
    # Lines with a word that equal an earlier line of the same text.
    ends = np.flatnonzero(block.data == 0x0A)
    starts = np.concatenate([[0], ends[:-1] + 1])
    worded = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[worded], ends[worded]
    line_doc = np.searchsorted(block.bounds, starts, side="right") - 1
    lines = np.bincount(line_doc, minlength=block.n)
    same = _again(block, line_doc, hashes := block.spans(starts, ends))
    groups = np.unique(np.stack([line_doc[same].astype(np.uint64), hashes[same]]), axis=1)
    dup_lines = np.bincount(line_doc[same], minlength=block.n) - np.bincount(groups[0].astype(np.int64), minlength=block.n)
    # Words covered by a run of three words that occurs twice or more.
    runs = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.zeros(0, np.int64)
    hit = runs[_again(block, doc[runs], ngrams(words, 3)[runs])]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[hit + k] = True
    repeats = block.sum_by_doc(covered, block.word_bounds)
    several = np.zeros(len(words), bool)
    several[_again(block, doc, words)] = True
    single = n - block.sum_by_doc(several, block.word_bounds)
    letters = np.add.reduceat(_START[block.data] * ~block.white, at, dtype=np.int64)
    symbols = count(_SYMBOLS)
    per_word, per_char = 1 / np.maximum(n, 1), 1 / np.maximum(letters, 1)
    columns = [
        n, letters, symbols, dup_lines, repeats,
        symbols * per_word, dup_lines / np.maximum(lines, 1), repeats * per_word, letters * per_word, n / np.maximum(lines, 1),
        count(_UPPER) * per_char, count(_DIGITS) * per_char, count(_STOPS) * per_word, single * per_word, count(_ACCENTS) * per_char,
    ]
    return np.stack([c.astype(np.float64) for c in columns], axis=1)


def _features(texts: pa.Array) -> np.ndarray:
    return np.concatenate([statistics(TextBlock(texts[a:b])) for a, b in slices(texts)] or [np.zeros((0, len(FEATURES)))])


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS) -> TreeModel:
    """Trees fitted to at most ``rows`` labelled documents, spread evenly by a hash of the id."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _features(b["text"])
            lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([b["label"], lists], ["label", "x"])

    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    got = texts.select("text", "label").mapInArrow(measured, "label int, x array<double>").limit(2 * rows).toArrow()
    x = got["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    order = np.lexsort([*x.T, got["label"].to_numpy()])  # the same model however the rows arrive
    return fit(x[order], got["label"].to_numpy()[order].astype(np.float64), MONOTONE)


def judge_quality(docs: DataFrame, model: TreeModel, id_col: str = "doc_id", text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``.

    Null, empty and blank texts have no words and fail the base rules.  Input
    columns with those names are replaced.
    """
    source = packed(docs, id_col, text_col)
    results = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, score double, kept boolean"
    names = [c.split()[0] for c in results.split(", ")]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _features(b["text"])
            counts = x[:, : len(COUNTS)].astype(np.int64)
            words, repeats = counts[:, 0], counts[:, 4]
            failed = (words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED_PERCENT * words)
            score = model.predict(x)
            found = [*counts.T, failed, score, ~failed & (score >= keep_from)]
            yield pa.RecordBatch.from_arrays([b["text"], b["row"], *map(pa.array, found)], ["text", "row", *names])

    texts = source.select("text", "row")
    out = texts.mapInArrow(judged, StructType([*texts.schema, *StructType.fromDDL(results)]))
    return out.select(*unpacked(docs.columns, text_col, "text", {c: c for c in names}))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, base_dir, "labels"))
    return judge_quality(docs, model).drop("text")
