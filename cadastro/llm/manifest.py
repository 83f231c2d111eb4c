"""A manifest that proves every record of a data set with a few digests.

Records are the leaves of a Merkle tree for each source, in the order of their
ids; the trees' roots are the leaves of one more tree.  Up to three neighbours
share a parent, whose digest is that of theirs end to end.

Leaves lie in bundles of neighbours, a whole subtree each.  A bundle works
out which nodes outside it its leaves' proofs need (few, as the leaves share
them), fetches these in one join, derives all nodes inside itself, and writes out
a proof for every leaf.  A proof holds, for each level, the digests ``left`` and
``right`` of the node on the way to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastro.operators.lookup import join_reference
from cadastro.operators.sequence import with_global_position
from cadastro.operators.skew import join_splitting_hot_keys
from cadastro.session import work_dir

FAMILY = 3
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
TOP = "top"  # the tree of the sources' roots; the others' names are empty or begin with "="
_NODES = "tree string, height int, level int, place bigint, digest string"
_PROOF = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def record_digest(*values: Column | str) -> Column:
    """Digest of a record's values: each as its length in bytes and its text, ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf's digest and a proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """Digest of all digests in a proof, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i : i + FAMILY]).encode()).hexdigest() for i in range(0, len(digests), FAMILY)]


def missing_nodes(start: int, end: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and place of the nodes that the leaves ``start`` to ``end`` of a tree
    of ``size`` leaves need for their proofs and cannot derive themselves."""
    level = 0
    while size > 1:
        first, last = start // FAMILY * FAMILY, min(-(-end // FAMILY) * FAMILY, size)
        yield from ((level, place) for place in (*range(first, start), *range(end, last)))
        start, end, size, level = start // FAMILY, -(-end // FAMILY), -(-size // FAMILY), level + 1


def _height(size: Column) -> Column:
    """Levels above the leaves: the number of powers of three below ``size``."""
    return F.size(F.filter(F.array(*[F.lit(FAMILY**k) for k in range(39)]), lambda power: power < size))


def _bundle(place: Column, levels: int) -> Column:
    """The number of a node's bundle, which reaches ``levels`` above it."""
    return F.floor(place / FAMILY**levels)


def _grow(levels: int, inner: bool):
    """Nodes above each group of neighbours: all of them, or the uppermost alone."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                digests, steps = row["digests"], min(levels, row["height"] - row["level"])
                for step in range(steps + 1):
                    if step == steps if not inner else step:
                        first = row["bundle"] * FAMILY ** (levels - step)
                        out += [(row["tree"], row["height"], row["level"] + step, first + i, d) for i, d in enumerate(digests)]
                    digests = parents(digests)
            names = [c.split()[0] for c in _NODES.split(", ")]
            types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)

    return grow


def _all_nodes(nodes: DataFrame, path: str, levels: int) -> DataFrame:
    """Add every node above the given ones, which are all of one level."""
    spark = nodes.sparkSession
    storey = 0
    while True:
        nodes.write.parquet(f"{path}/{storey}")
        lower = spark.read.schema(_NODES).parquet(f"{path}/{storey}")
        level, height = lower.agg(F.max("level"), F.max("height")).first()
        if level is None or level >= height:
            return spark.read.schema(_NODES).parquet(*[f"{path}/{i}" for i in range(storey + 1)])
        groups = lower.where((F.col("level") == level) & (F.col("height") > level)).groupBy("tree", "height", "level", _bundle(F.col("place"), levels).alias("bundle"))
        nodes = groups.agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("digests")).mapInArrow(_grow(levels, inner=True), _NODES)
        storey += 1


def _requests(levels: int):
    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, nodes = [], []
            for b in batch.to_pylist():
                start, end = (min((b["bundle"] + i) * FAMILY**levels, b["size"]) for i in (0, 1))
                own = [f"{level}:{place}:{b['tree']}" for level, place in missing_nodes(start, end, b["size"])]
                own += [f"{level}:{place}:{TOP}" for level, place in missing_nodes(b["number"], b["number"] + 1, b["trees"])]
                first += [b["first"]] * len(own)
                nodes += own
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(nodes, pa.string())], ["first", "node"])

    return requests


def _way(fetched: dict[str, str], tree: str, level: int, place: int, height: int) -> Iterator[tuple[str, str]]:
    """Digests beside a node and its ancestors up to the tree's root."""
    for up in range(level, height):
        first = place // FAMILY * FAMILY
        beside = [fetched.get(f"{up}:{p}:{tree}", "") for p in range(first, first + FAMILY)]
        yield "".join(beside[: place - first]), "".join(beside[place - first + 1 :])
        place //= FAMILY


def _proofs(b: dict, leaves: list[str], levels: int) -> tuple[str, str, int, list[str], list[str]]:
    """Root of the bundle's tree, root of all, length of a proof, and the left
    and right digests of all leaves' proofs end to end."""
    fetched = {f["node"]: f["digest"] for f in b["fetched"] or []}
    own = [leaves]
    for _ in range(min(levels, b["height"])):
        own.append(parents(own[-1]))
    in_tree = list(_way(fetched, b["tree"], len(own) - 1, b["bundle"], b["height"]))
    above = in_tree + list(_way(fetched, TOP, 0, b["number"], b["top_height"]))
    digests = [own[-1][0]]
    for before, after in above:
        digests.append(sha256((before + digests[-1] + after).encode()).hexdigest())
    left, right = [], []
    for place in range(len(leaves)):
        for level in own[:-1]:
            first = place // FAMILY * FAMILY
            left.append("".join(level[first:place]))
            right.append("".join(level[place + 1 : first + FAMILY]))
            place //= FAMILY
        left += [x for x, _ in above]
        right += [x for _, x in above]
    return digests[len(in_tree)], digests[-1], len(own) - 1 + len(above), left, right


def _expand(levels: int):
    """The proofs of each bundle's leaves."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, b in enumerate(batch.drop_columns(["rows"]).to_pylist()):
                rows = batch["rows"][i : i + 1].flatten()
                subroot, root, steps, left, right = _proofs(b, rows.field("leaf").to_pylist(), levels)
                pairs = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
                proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * steps), pairs)
                roots = [pa.array([x] * len(rows), pa.string()) for x in (subroot, root)]
                yield pa.RecordBatch.from_arrays([rows, *roots, proofs], ["row", "subroot", "root", "proof"])

    return expand


def record_proofs(docs: DataFrame, columns: tuple[str, ...] = RECORD, id_col: str = "doc_id", source_col: str = "source", keep: tuple[str, ...] = (), levels: int = 7) -> DataFrame:
    """``id``, ``leaf`` (its digest over ``columns``), the columns named in
    ``keep``, ``subroot``, ``root`` and ``proof`` of every row.

    Null ids come first in their source, and a null source before the others.
    Rows with equal ids are leaves of their own, in the order of their digests.
    An empty table has no proofs.  A bundle holds the leaves below one node
    ``levels`` above them.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree")
    row = F.struct(F.col(id_col).cast("bigint").alias("id"), record_digest(*columns).alias("leaf"), *keep).alias("row")
    # Texts are read once; everything after it works on digests.
    docs.select(tree, row).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    placed = with_global_position(leaves, ["tree", "row.id", "row.leaf"], "position")
    sizes = placed.groupBy("tree").agg(F.min("position").alias("begin"), F.count(F.lit(1)).alias("size"))
    trees = with_global_position(sizes, ["tree"], "number").checkpoint()
    n_trees = trees.count()
    trees = trees.withColumns({"number": F.col("number") - 1, "height": _height(F.col("size"))})

    place = F.col("position") - F.col("begin")
    groups = join_reference(placed, trees, "tree", "inner").groupBy("tree", "begin", "size", "number", "height", _bundle(place, levels).alias("bundle"))
    rows = F.sort_array(F.collect_list(F.struct("position", "row")))["row"].alias("rows")
    groups.agg(rows).withColumns(
        {"first": F.col("begin") + F.col("bundle") * FAMILY**levels, "trees": F.lit(n_trees).cast("bigint"), "top_height": _height(F.lit(n_trees))}
    ).write.parquet(f"{path}/bundles")
    bundles = spark.read.parquet(f"{path}/bundles")

    tops = bundles.select("tree", "height", F.lit(0).alias("level"), "bundle", F.col("rows.leaf").alias("digests")).mapInArrow(_grow(levels, inner=False), _NODES)
    nodes = _all_nodes(tops, f"{path}/nodes", levels)
    roots = join_reference(nodes.where("level = height").select("tree", "digest"), trees.select("tree", "number"), "tree", "inner")
    subroots = roots.select(F.lit(TOP).alias("tree"), _height(F.lit(n_trees)).alias("height"), F.lit(0).alias("level"), F.col("number").alias("place"), "digest")
    nodes = nodes.unionByName(_all_nodes(subroots, f"{path}/top", levels)).select(F.concat_ws(":", "level", "place", "tree").alias("node"), "digest")

    requests = bundles.drop("rows").mapInArrow(_requests(levels), "first bigint, node string")
    # The nodes next to the root are asked for by every bundle.
    found = join_splitting_hot_keys(requests, nodes, "node").groupBy("first").agg(F.collect_list(F.struct("node", "digest")).alias("fetched"))
    result = T.StructType([T.StructField("row", leaves.schema["row"].dataType), T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()), T.StructField("proof", _PROOF)])
    return bundles.join(found, "first", "left").mapInArrow(_expand(levels), result).select("row.*", "subroot", "root", "proof")
