"""Streaming jobs over the status-change feed landed as Parquet files.

Each micro-batch adds to a table of unique events the ids that the table does
not hold yet.  The table is split by micro-batch and by the month of the
event: a repeated batch replaces its own folders, and only the months that a
batch touches are searched for its ids.  Nothing depends on the order in which
files land, and no event is ever dropped for being late.

Counts follow from the new events of each batch.  Their partial sums lie beside
the events, one folder per batch, and are added up when they are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cadastro.operators.typed import type_feed
from cadastro.plans.feed import ALLOWANCE_DAYS, on_time
from cadastro.schemas import FEED_RAW

WINDOW_DAYS = 7
EVENTS, COUNTS = "eventos", "contagens"
_BATCH, _MONTH = "_lote", "_mes"


def _events_schema(spark: SparkSession) -> StructType:
    typed = type_feed(spark.createDataFrame([], FEED_RAW)).schema
    return StructType([*typed.fields]).add(_BATCH, "long").add(_MONTH, "string")


def start_feed_ingest(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    summary: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Store each feed event exactly once, status date typed.

    ``summary`` turns the new events of a batch into partial counts with the
    column ``n``, which are stored too.  ``landing_dir`` may be a glob.
    """
    events_dir, schema = f"{target_dir.rstrip('/')}/{EVENTS}", _events_schema(spark)
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(_BATCH, _MONTH).parquet(events_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        month = F.coalesce(F.date_format("evento_em", "yyyy-MM"), F.lit("-"))
        events = type_feed(batch).dropDuplicates(["id_evento"]).withColumn(_BATCH, F.lit(batch_id).cast("long")).withColumn(_MONTH, month)
        months = [r[0] for r in events.select(_MONTH).distinct().collect()]  # copies of an event share its month
        stored = session.read.schema(schema).parquet(events_dir)
        known = stored.where((F.col(_BATCH) != batch_id) & F.col(_MONTH).isin(months)).select("id_evento")
        new = events.join(known, "id_evento", "left_anti").select(schema.names)
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_BATCH, _MONTH).parquet(events_dir)
        if summary:
            written = session.read.schema(schema).parquet(events_dir).where(F.col(_BATCH) == batch_id)
            summary(written).write.mode("overwrite").parquet(f"{target_dir.rstrip('/')}/{COUNTS}/{_BATCH}={batch_id}")

    reader = spark.readStream.schema(FEED_RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_events(spark: SparkSession, target_dir: str) -> DataFrame:
    """The events stored so far, one row per id."""
    return spark.read.schema(_events_schema(spark)).parquet(f"{target_dir.rstrip('/')}/{EVENTS}").drop(_BATCH, _MONTH)


def _closed(counts: DataFrame, last_day: F.Column, events: DataFrame, ended: bool) -> DataFrame:
    """Counts whose last day's lateness allowance has passed on the arrival clock."""
    if ended:
        return counts
    clock = events.agg(F.max("recebido_em").alias("_agora"))  # one row
    passed = F.date_add(last_day, ALLOWANCE_DAYS).cast("timestamp_ntz") <= F.col("_agora")
    return counts.join(F.broadcast(clock), passed).drop("_agora")


def start_daily_status_counts(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str, **options) -> StreamingQuery:
    """Count distinct on-time events per day and status."""

    def summary(events: DataFrame) -> DataFrame:
        kept = events.where(F.col("situacao_cadastral").isNotNull() & on_time())
        return kept.groupBy(F.to_date("evento_em").alias("dia"), "situacao_cadastral").agg(F.count(F.lit(1)).alias("n"))

    return start_feed_ingest(spark, landing_dir, target_dir, checkpoint_dir, summary=summary, **options)


def daily_status_counts(spark: SparkSession, target_dir: str, ended: bool = False) -> DataFrame:
    """Counts of the days that are closed, or of all days once the feed has ``ended``."""
    partial = spark.read.parquet(f"{target_dir.rstrip('/')}/{COUNTS}")
    counts = partial.groupBy("dia", "situacao_cadastral").agg(F.sum("n").alias("eventos"))
    return _closed(counts, F.col("dia"), feed_events(spark, target_dir), ended)


def start_closures_sliding_by_state(
    spark: SparkSession, landing_dir: str, establishments: DataFrame, target_dir: str, checkpoint_dir: str, **options
) -> StreamingQuery:
    """Count on-time closures ('08') per day and state of the establishment."""
    key = ["cnpj_basico", "cnpj_ordem"]

    def summary(events: DataFrame) -> DataFrame:
        closures = events.where((F.col("situacao_cadastral") == "08") & on_time())
        per_day = closures.groupBy(*key, F.to_date("evento_em").alias("dia")).agg(F.count(F.lit(1)).alias("n"))
        states = establishments.select(*key, "uf").distinct()
        return per_day.join(states, key, "left").groupBy("dia", "uf").agg(F.sum("n").alias("n"))

    return start_feed_ingest(spark, landing_dir, target_dir, checkpoint_dir, summary=summary, **options)


def closures_by_state(spark: SparkSession, target_dir: str, ended: bool = False) -> DataFrame:
    """Closures per state in 7-day windows that slide by one day.

    Days are added up first, so each day's count, not each event, enters its
    seven windows.  A window appears when its last day is closed, or once the
    feed has ``ended``.
    """
    partial = spark.read.parquet(f"{target_dir.rstrip('/')}/{COUNTS}")
    days = partial.groupBy("dia", "uf").agg(F.sum("n").alias("n"))
    first = F.explode(F.sequence(F.date_sub("dia", WINDOW_DAYS - 1), F.col("dia"))).alias("_inicio")
    windows = days.select("uf", "n", first).groupBy("_inicio", "uf").agg(F.sum("n").alias("baixas"))
    windows = _closed(windows, F.date_add("_inicio", WINDOW_DAYS - 1), feed_events(spark, target_dir), ended)
    start = F.col("_inicio").cast("timestamp_ntz")
    return windows.select(start.alias("inicio"), F.date_add("_inicio", WINDOW_DAYS).cast("timestamp_ntz").alias("fim"), "uf", "baixas")
