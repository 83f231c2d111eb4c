"""Reading large export files in parallel though quoted fields hold line breaks.

Files are read line by line, so they split like any text.  A line with an odd
number of quotes opens or closes a field that runs over several lines; whether a
line begins inside such a field follows from the number of these lines before
it.  Most parts of a file have none and are passed on as they are.  In the others
the lines are counted through in order, and those of one record are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastro.sources.dialect import QUOTE, SEPARATOR, read_options

_PART = ["_file", "_start"]


def export_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``value``: one record of export files per row, without its last line feed.

    A record is a line, or several if line feeds lie inside quotes.  Empty lines
    are left out, headers are records too.  A quote that never closes takes the rest of its file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        (F.length(F.regexp_replace("value", f"[^{QUOTE}]", "")) % 2).alias("_odd"),
    )
    # One row for each part of a file that a task reads.
    parts = lines.groupBy(*_PART).agg(F.sum("_odd").alias("_turns"))
    before = F.coalesce(F.sum("_turns").over(Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumn("_before", before).where("_turns > 0 or _before % 2 = 1").drop("_turns").checkpoint()
    if parts.isEmpty():
        return lines.where("value <> ''").select("value")
    plain = lines.join(F.broadcast(parts), _PART, "left_anti").where("value <> ''").select("value")

    # Lines keep their order within a part, which is as much as one task reads anyway.
    numbered = lines.withColumn("_line", F.monotonically_increasing_id()).join(F.broadcast(parts), _PART)
    within = Window.partitionBy(*_PART).orderBy("_line")
    turns = F.col("_before") + F.sum("_odd").over(within) - F.col("_odd")
    counted = numbered.withColumn("_turns", turns)
    inside = F.col("_turns") % 2 == 1
    single = counted.where(~inside & (F.col("_odd") == 0) & (F.col("value") != "")).select("value")
    # A record's lines lie between the same two turns; its first line comes before the first.
    broken = counted.where(inside | (F.col("_odd") == 1))
    field = F.floor((F.col("_turns") + F.when(inside, 0).otherwise(1)) / 2)
    joined = broken.groupBy("_file", field.alias("_field")).agg(F.array_sort(F.collect_list(F.struct("_start", "_line", "value"))).alias("_lines"))
    return plain.unionByName(single).unionByName(joined.select(F.array_join("_lines.value", "\n").alias("value")))


def read_export(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Export files as columns, by the dialect of :mod:`cadastro.sources.dialect`."""
    # One more field at the end: the parser takes a NUL in the last one for the end of its input.
    closed, wider = F.concat("value", F.lit(SEPARATOR)), T.StructType([*schema, T.StructField("_end", T.StringType())])
    parsed = F.from_csv(closed, wider.toDDL(), read_options(multi_line=True))
    return export_records(spark, path).select(parsed.alias("r")).select(*[F.col("r")[c].alias(c) for c in schema.names])
