"""Establishments per state and status, kept current while status changes arrive.

The establishment table gives the first counts.  For every micro-batch the job
finds the establishments whose status it changes, and publishes corrections: one
less for the old status, one more for the new.  Both the changes and the
corrections of a batch have their own folder, which a repeated batch replaces,
and a batch only looks at changes of earlier ones.  So the counts are the same
whatever the order of events, their division into batches, or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastro.plans.establishments import KEY
from cadastro.schemas import FEED_RAW

STATUSES, COUNTS = "situacoes", "contagens"
_BATCH, _TABLE = "_lote", -1
_STATUS = "cnpj_basico string, cnpj_ordem string, uf string, evento_em timestamp_ntz, id_evento bigint, situacao_cadastral string, anterior string"
_COUNT = "uf string, situacao_cadastral string, n bigint"


def _store(rows: DataFrame, folder: str, batch: int, mode: str = "overwrite") -> None:
    rows.write.mode(mode).parquet(f"{folder}/{_BATCH}={batch}")


def _corrections(changes: DataFrame) -> DataFrame:
    """One less for each former status, one more for each new one."""
    less = F.when(F.col("anterior").isNotNull(), F.struct(F.col("anterior").alias("situacao_cadastral"), F.lit(-1).alias("n")))
    more = F.struct("situacao_cadastral", F.lit(1).alias("n"))
    moved = changes.select("uf", F.inline(F.array_compact(F.array(less, more))))
    return moved.groupBy("uf", "situacao_cadastral").agg(F.sum("n").alias("n"))


def start_status_counts(
    spark: SparkSession,
    landing_dir: str,
    establishments: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Follow the status feed landed in ``landing_dir`` (may be a glob).

    An establishment's last event decides, by time of the event and then by id,
    whenever it arrives.  Events without a status change nothing.
    """
    statuses, counts = (f"{target_dir.rstrip('/')}/{name}" for name in (STATUSES, COUNTS))
    null = lambda kind: F.lit(None).cast(kind)
    table = establishments.select(*KEY, "uf", "situacao_cadastral").distinct().select(
        *KEY, "uf", null("timestamp_ntz").alias("evento_em"), null("bigint").alias("id_evento"), "situacao_cadastral", null("string").alias("anterior")
    )
    # Written by the first run alone: later ones go on from it.
    _store(table, statuses, _TABLE, "ignore")
    _store(_corrections(spark.read.schema(_STATUS).parquet(f"{statuses}/{_BATCH}={_TABLE}")), counts, _TABLE, "ignore")

    def load(batch: DataFrame, batch_id: int) -> None:
        last = F.max(F.struct("evento_em", "id_evento", "situacao_cadastral"))
        # One row per establishment before anything is joined, however many events it has.
        new = batch.where("situacao_cadastral is not null").groupBy(*KEY).agg(last.alias("novo"))
        earlier = batch.sparkSession.read.schema(f"{_STATUS}, {_BATCH} int").parquet(statuses).where(F.col(_BATCH) < batch_id)
        touched = earlier.join(new.select(*KEY), KEY, "left_semi")
        old = touched.groupBy(*KEY).agg(F.max("uf").alias("uf"), last.alias("antigo"))
        order = lambda side: F.struct(f"{side}.evento_em", f"{side}.id_evento")
        later = F.col("antigo.evento_em").isNull() | (order("novo") > order("antigo"))
        changes = new.join(old, KEY, "left").where(later).select(*KEY, "uf", "novo.*", F.col("antigo.situacao_cadastral").alias("anterior"))
        _store(changes, statuses, batch_id)
        _store(_corrections(batch.sparkSession.read.schema(_STATUS).parquet(f"{statuses}/{_BATCH}={batch_id}")), counts, batch_id)

    reader = spark.readStream.schema(FEED_RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def status_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current number of establishments per state and status."""
    published = spark.read.schema(f"{_COUNT}, {_BATCH} int").parquet(f"{target_dir.rstrip('/')}/{COUNTS}")
    return published.groupBy("uf", "situacao_cadastral").agg(F.sum("n").alias("estabelecimentos")).where("estabelecimentos > 0")
