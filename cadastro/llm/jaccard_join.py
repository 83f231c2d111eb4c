"""Near-duplicate documents: a similarity join on their word shingles.

Two documents are linked when the sets of their 5-word shingles have a
Jaccard similarity of at least 0.8.  Signature trees
(:mod:`cadastro.llm.signature_tree`) find the links; the work is dealt out so
that no tree, and no task, has to hold more than a bounded number of sets:

1. Documents with the same set become one node.
2. Nodes that may be similar are brought together by min-hash bands: 40 keys
   of 5 minima each, so two sets at similarity 0.8 share none with a
   probability of 1e-7, and more similar ones with less.  In a band each
   node is tied to the smallest one only, never to all others.
   A single common band ties them, so two nodes that share one are always in
   the same group.
3. Each group of tied nodes is joined by a tree.  A group larger than a block
   is cut into blocks, and the largest component of every block sends one
   member to be joined with those of the other blocks.
4. What is still apart in such a group is compared in places: the whole group
   is one, or each band key with the nodes that hold it, whichever copies fewer
   texts.  Nodes outside a place's main component are cut into half blocks of
   sets of about one size, and so is the main component; every two half blocks
   of which one is outside, and whose sizes allow a link, are joined as a unit
   of their own.  Whichever pair is similar and not yet connected has then met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.llm.records import GROUP_BYTES, group_count
from cadastro.llm.signature_tree import connect_similar
from cadastro.llm.text_blocks import TextBlock, column, distinct, mix, ngrams, slices
from cadastro.operators.graph import connected_components
from cadastro.session import ensure_checkpoint_dir
from cadastro.sources.tables import read_table

BANDS, ROWS = 40, 5
# Sets joined by one tree.
BLOCK_SETS = 4096
# Bytes of text for each shingle, roughly.
SHINGLE_BYTES = 7

_random = np.random.default_rng(7)
_TIMES = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_BAND = _random.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; A-Z count as a-z."""
    for a, b in slices(texts):
        block = TextBlock(texts[a:b], lower=True)
        hashes = block.words()
        grams = ngrams(hashes, words)
        for at, n in zip(block.word_bounds[:-1].tolist(), block.n_words.tolist(), strict=True):
            if n >= words:
                yield distinct(grams[at : at + n - words + 1])
            else:
                yield ngrams(hashes[at : at + n], n) if n else np.zeros(0, np.uint64)


def _node(s: np.ndarray) -> int:
    """One id for equal sets."""
    return int(mix(np.array([mix(s).sum(dtype=np.uint64) ^ np.uint64(len(s))], np.uint64)).view(np.int64)[0])


def _minima(s: np.ndarray) -> np.ndarray:
    low = s.astype(np.uint32)
    return np.minimum.reduce([(low[i : i + 2048, None] * _TIMES + _PLUS).min(axis=0) for i in range(0, len(low), 2048)])


def _sketch(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, minima = [], [], []
            for s in shingle_sets(batch["text"], words):
                sizes.append(len(s))
                nodes.append(_node(s) if len(s) else None)
                minima.append(_minima(s) if len(s) else np.zeros(BANDS * ROWS, np.uint32))
            m = np.array(minima, np.uint64).reshape(-1, BANDS, ROWS)
            keys = mix((m * _BAND).sum(axis=2, dtype=np.uint64) + _BAND[:, 0]).view(np.int64)
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel()))
            found = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), bands]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row"], *found], ["id", "row", "n_shingles", "node", "bands"])

    return sketch


def _joined(words: int, percent: int):
    def joined(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        nodes, units, known = (column(table[c]).to_numpy() for c in ("node", "unit", "known"))
        sets, kept = [], []
        seen = set()
        for i, s in enumerate(shingle_sets(column(table["text"]), words)):
            # Equal rows may come several times, and others by a chance of their hash.
            if len(s) and (units[i], nodes[i]) not in seen and _node(s) == nodes[i]:
                seen.add((units[i], nodes[i]))
                sets.append(s)
                kept.append(i)
        kept = np.array(kept, np.int64)
        order = np.argsort(units[kept], kind="stable")
        root = np.empty(len(kept), np.int64)
        for part in np.split(order, np.flatnonzero(np.diff(units[kept][order])) + 1) if len(kept) else []:
            label = connect_similar([sets[i] for i in part], percent, known[kept[part]])
            at = np.lexsort((nodes[kept[part]], label))
            first = np.flatnonzero(np.diff(label[at], prepend=-1))
            root[part[at]] = np.repeat(nodes[kept[part[at[first]]]], np.diff(np.append(first, len(at))))
        return pa.table({"node": pa.array(nodes[kept]), "unit": pa.array(units[kept]), "root": pa.array(root)})

    return joined


def _tied(nodes: DataFrame) -> DataFrame:
    """Groups of nodes tied by common bands: ``node``, ``component``."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    least = bands.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last").drop("last")
    ties = bands.join(least, "band").where("node != pivot").select("node", "pivot").distinct()
    return connected_components(ties.select("node"), ties, "node", "pivot")


def _units_apart(members: DataFrame, nodes: DataFrame, block_sets: int, percent: int) -> DataFrame:
    """Units in which all nodes meet that share a band, may be similar by their
    sizes and are not yet connected.

    ``members`` has ``node``, ``component`` and ``known`` (the label of what is
    connected).  A unit, named by ``component`` and ``block``, has about
    ``block_sets`` nodes at most, however large the group is.
    """
    half = max(1, block_sets // 2)
    # Similar sets are in the same size class or in neighbouring ones.
    size_class = F.floor(F.log("size") / (max(math.log(100 / percent), 0.01) + 1e-9)).alias("class")
    group = F.struct(F.lit(True).alias("whole"), F.col("component").alias("key"))
    bands = F.transform("bands", lambda b: F.struct(F.lit(False).alias("whole"), b.alias("key")))
    held = members.join(nodes.select("node", "bands", size_class), "node").select("component", "node", "known", "class", F.explode(F.array_append(bands, group)).alias("place"))
    labels = held.groupBy("component", "place", "known").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
    places = (
        labels.groupBy("component", "place")
        .agg(F.max_by("known", F.struct("n", "known")).alias("main"), F.max("n").alias("inner"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("labels"), F.bit_xor("nodes").alias("nodes"))
        .where("labels > 1")
        .groupBy("component", "place.whole", "n", "nodes")  # bands with the same nodes are one place
        .agg(F.min("place").alias("place"), F.first("main").alias("main"), F.first("inner").alias("inner"))
        .withColumn("outs", F.ceil((F.col("n") - F.col("inner")) / half))
        .withColumn("ins", F.ceil(F.col("inner") / half))
        .withColumn("copies", (F.col("n") - F.col("inner")) * (F.col("outs") + F.col("ins") - 1) + F.col("inner") * F.col("outs"))
        .checkpoint()
    )
    copies = lambda whole: F.coalesce(F.sum(F.when(F.col("whole") == whole, F.col("copies"))), F.lit(0))
    better = places.groupBy("component").agg((copies(True) <= copies(False)).alias("whole"))
    chosen = places.join(better, ["component", "whole"]).select("component", "place", "main")
    met = held.join(chosen, ["component", "place"]).withColumn("out", F.col("known") != F.col("main")).drop("main").checkpoint()
    # What a place holds: for each size class, inside and outside the main component, its half blocks.
    dealt = met.groupBy("component", "place", "out", "class").agg(F.ceil(F.count(F.lit(1)) / half).alias("blocks"))
    dealt = dealt.groupBy("component", "place").agg(F.collect_list(F.struct("out", "class", "blocks")).alias("dealt"))
    met = met.join(dealt, ["component", "place"])
    named = lambda out, size, block: (size * 2 + out.cast("bigint")) * 2**32 + block
    own = F.filter("dealt", lambda d: (d["out"] == F.col("out")) & (d["class"] == F.col("class")))[0]["blocks"]
    near = F.filter("dealt", lambda d: (F.abs(d["class"] - F.col("class")) <= 1) & (d["out"] | F.col("out")))
    others = F.flatten(F.transform(near, lambda d: F.transform(F.sequence(F.lit(0).cast("bigint"), d["blocks"] - 1), lambda k: named(d["out"], d["class"], k))))
    met = met.withColumn("mine", named(F.col("out"), F.col("class"), F.pmod(F.xxhash64("node", F.lit(2)), own))).withColumn("others", others)
    # A half block meets itself in every unit; it is a unit alone only where no other is near.
    met = met.withColumn("other", F.explode(F.when(F.size("others") > 1, F.array_remove("others", F.col("mine"))).otherwise(F.col("others"))))
    return met.select("component", "node", "known", F.xxhash64("place", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"))


def _connect_blocks(join, members: DataFrame, nodes: DataFrame, block_sets: int, percent: int) -> DataFrame:
    """Join groups that are cut into several blocks; ``members`` has ``node``,
    ``component``, ``block`` and ``root`` (connected within the block)."""
    edges = members.select("node", "root")
    sizes = members.groupBy("component", "block", "root").agg(F.count(F.lit(1)).alias("n"))
    leads = sizes.groupBy("component", "block").agg(F.max_by("root", F.struct("n", "root")).alias("node")).select("component", "node").checkpoint()
    while True:  # leads of blocks, leads of blocks of leads, ...
        counts = leads.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block_sets).alias("blocks"))
        leads = leads.join(counts, "component").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks"))
        found = join(leads.withColumn("known", F.col("node"))).checkpoint()
        edges = edges.unionByName(found.select("node", "root"))
        if counts.where("blocks > 1").isEmpty():
            break
        upper = leads.join(found.select("node", "root"), "node").groupBy("component", "block", "root").agg(F.count(F.lit(1)).alias("n"))
        leads = upper.groupBy("component", "block").agg(F.max_by("root", F.struct("n", "root")).alias("node")).select("component", "node").checkpoint()
    merged = connected_components(members.select("node"), edges, "node", "root").withColumnRenamed("component", "known")
    apart = _units_apart(members.select("node", "component").join(merged, "node").checkpoint(), nodes, block_sets, percent)
    again = join(apart.checkpoint())
    final = merged.select("node", F.col("known").alias("root")).unionByName(again.select("node", "root"))
    return connected_components(members.select("node"), final, "node", "root").withColumnRenamed("component", "root")


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked when ``100 * intersection >= percent * union`` of
    their distinct ``words``-word shingles; ``component_id`` is the smallest id
    reachable by links.  Shorter texts count as one shingle.  Null, empty and
    blank texts have no shingle and are linked with nothing.  Rows that share
    an id are judged each by its own text; a row without an id gets the
    smallest id of its component, null if none has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    # Ids may be missing or shared, so a row is found again by its id and text together.
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    sketch = texts.mapInArrow(_sketch(words), "id bigint, row bigint, n_shingles bigint, node bigint, bands array<bigint>").checkpoint()
    nodes = sketch.where("node is not null").groupBy("node").agg(F.min("row").alias("row"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    tied = _tied(nodes).checkpoint()
    blocks = tied.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block_sets).alias("blocks"))
    members = tied.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("known", F.col("node"))
    least_groups = group_count(texts, "text")
    first = nodes.select("node", "row", "size")

    def join(chosen: DataFrame) -> DataFrame:
        """Connect the chosen nodes within each unit, a component's block."""
        wanted = chosen.select("node", "known", F.xxhash64("component", "block").alias("unit")).join(first, "node")
        # More groups than the table's texts need where texts are copied to many units.
        groups = max(least_groups, math.ceil((wanted.agg(F.sum("size")).first()[0] or 0) * SHINGLE_BYTES / GROUP_BYTES))
        found = texts.join(wanted, "row").select("text", "node", "known", "unit")
        home = F.pmod("unit", F.lit(groups)).alias("home")
        return found.select("*", home).groupBy("home").applyInArrow(_joined(words, percent), "node bigint, unit bigint, root bigint")

    roots = join(members).select("node", "root").checkpoint()
    large = members.where("blocks > 1")
    if not large.isEmpty():
        merged = _connect_blocks(join, large.drop("known").join(roots, "node"), nodes, block_sets, percent)
        roots = roots.join(merged.select("node"), "node", "left_anti").unionByName(merged.select("node", "root"))
    rooted = sketch.drop("bands", "row").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return rooted.join(least, "root", "left").select("id", "n_shingles", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its number of distinct 5-word shingles and its group of near copies."""
    docs = read_table(spark, base_dir, "documents")
    return near_duplicate_components(docs).withColumnRenamed("id", "doc_id")
