"""From raw documents to packed training sequences, stage by stage.

Every stage reads the documents that the one before it kept.  :func:`run`
writes each stage's result as Parquet to the shared working folder, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.llm.decontamination import without_benchmark_passages
from cadastro.llm.jaccard_join import near_duplicate_components
from cadastro.llm.packing import pack_documents
from cadastro.llm.quality_rules import judge_quality, train_quality_model
from cadastro.llm.substring_dedup import remove_repeated_substrings
from cadastro.session import work_dir
from cadastro.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; the trees learn from the ``labels`` table."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return judge_quality(docs, model).where("kept").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id.

    Every row is judged by its own text, also where ids are shared or missing
    (these come last in a group).  Rows equal in all columns are one.  Texts
    without words have no copies.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = near_duplicate_components(rows, id_col="_row").select(F.col("id").alias("_row"), "component_id")
    named = groups.join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = named.groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    copies = groups.groupBy("_row").agg((F.count(F.lit(1)) > 1).alias("_repeated"))
    kept = rows.join(first.join(copies, "_row").select("_row", "_repeated"), "_row")
    # Only rows that do repeat are compared as a whole.
    again = kept.where("_repeated").dropDuplicates(["_row"])
    return kept.where("not _repeated").unionByName(again).select(docs.columns)


def repeated_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the 13-word runs that an earlier document holds; a document
    of which nothing is left goes."""
    left = remove_repeated_substrings(docs)
    return left.where("n_words > n_removed").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated substrings", repeated_substrings),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
