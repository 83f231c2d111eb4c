"""Reports on the registration-status change feed.

The feed repeats events (resent copies share ``id_evento``), delivers some
late or "before" they happened, and a few establishments change status very
often.  Ordered work per establishment therefore uses the global-order
operators of :mod:`cadastro.operators.sequence` rather than per-key windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators.sequence import pair_in_order, with_neighbors
from cadastro.plans.oracle import date_sql
from cadastro.session import work_dir
from cadastro.sources import tables
from cadastro.sources.layouts import read_parquet, write_parquet

KEY = ["cnpj_basico", "cnpj_ordem"]
ORDER = ["evento_em", "id_evento"]
# An event is on time when it arrives before midnight of the third day after
# the day it happened, i.e. at most 48 hours after that day ends.
ALLOWANCE_DAYS = 3
SESSION_GAP_DAYS = 30


def events_frame(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event id, keeping ``columns`` (default all).

    Resent copies are identical rows, so distinct rows of the projection are
    distinct events (a hash aggregation that drops copies inside each task).
    """
    keep = [c for c in (columns or feed.columns) if c != "id_evento"]
    return feed.select("id_evento", *keep).distinct()


def micros_between(start: str, end: str):
    """Microseconds from ``start`` to ``end``, computed on the wall-clock
    values (no time-zone conversion of the zone-less timestamps)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def on_time(evento_em: str = "evento_em", recebido_em: str = "recebido_em"):
    """Arrived before the event's day plus the allowance, at 00:00."""
    deadline = F.date_add(F.to_date(F.col(evento_em)), ALLOWANCE_DAYS).cast("timestamp_ntz")
    return F.col(recebido_em) < deadline


def status_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often establishments move from one status to the next (equal ones included)."""
    ev = events_frame(tables.read_table(spark, base_dir, "atualizacoes_cadastrais"), [*KEY, *ORDER, "situacao_cadastral"]).where(
        F.col("situacao_cadastral").isNotNull()
    )
    pairs = with_neighbors(ev, KEY, ORDER, ["situacao_cadastral"], previous="de_", following=None)
    return (
        pairs.where(F.col("de_situacao_cadastral").isNotNull())
        .groupBy(F.col("de_situacao_cadastral").alias("de"), F.col("situacao_cadastral").alias("para"))
        .agg(F.count(F.lit(1)).alias("transicoes"))
    )


_EVENTS_SQL = (
    "ev AS (SELECT DISTINCT ON (id_evento) * FROM atualizacoes_cadastrais WHERE situacao_cadastral IS NOT NULL), "
    "o AS (SELECT *, lag(situacao_cadastral) OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY evento_em, id_evento) "
    "AS ant FROM ev)"
)
STATUS_TRANSITION_COUNTS_SQL = (
    f"WITH {_EVENTS_SQL} SELECT ant AS de, situacao_cadastral AS para, count(*) AS transicoes FROM o "
    "WHERE ant IS NOT NULL GROUP BY 1, 2"
)


def status_history_frame(feed: DataFrame) -> DataFrame:
    ev = events_frame(feed, [*KEY, *ORDER, "situacao_cadastral", "motivo_situacao_cadastral"]).where(
        F.col("situacao_cadastral").isNotNull()
    )
    marked = with_neighbors(ev, KEY, ORDER, ["situacao_cadastral"], previous="ant_", following=None, position="_pos")
    openings = marked.where(
        F.col("ant_situacao_cadastral").isNull() | (F.col("ant_situacao_cadastral") != F.col("situacao_cadastral"))
    ).drop("ant_situacao_cadastral")
    periods = with_neighbors(openings, KEY, [F.col("_pos")], ["evento_em"], previous=None, following="prox_", position="_pos2")
    return periods.select(
        *KEY,
        F.col("id_evento").alias("id_evento_inicio"),
        "situacao_cadastral",
        "motivo_situacao_cadastral",
        F.col("evento_em").alias("valido_de"),
        F.col("prox_evento_em").alias("valido_ate"),
        F.col("prox_evento_em").isNull().alias("atual"),
    )


def status_history_periods(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validity periods of each establishment's status; writes the history table."""
    df = status_history_frame(tables.read_table(spark, base_dir, "atualizacoes_cadastrais"))
    target = out_dir or work_dir(spark, "historico-situacao")
    write_parquet(df, target)
    return read_parquet(spark, target, df.schema)


STATUS_HISTORY_PERIODS_SQL = (
    f"WITH {_EVENTS_SQL}, p AS (SELECT * FROM o WHERE ant IS NULL OR ant <> situacao_cadastral) "
    "SELECT cnpj_basico, cnpj_ordem, id_evento AS id_evento_inicio, situacao_cadastral, motivo_situacao_cadastral, "
    "evento_em AS valido_de, lead(evento_em) OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY evento_em, id_evento) "
    "AS valido_ate, valido_ate IS NULL AS atual FROM p"
)


def establishment_event_sessions(spark: SparkSession, base_dir: str, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Bursts of each establishment's events separated by ``gap_days`` quiet days.

    Session starts and ends are found from each event's neighbours; in the
    global order sessions are contiguous and disjoint, so the i-th start
    pairs with the i-th end and the event count is the position difference.
    """
    ev = events_frame(tables.read_table(spark, base_dir, "atualizacoes_cadastrais"), [*KEY, *ORDER])
    gap = F.lit(gap_days * 24 * 3600 * 1_000_000)
    nb = with_neighbors(ev, KEY, ORDER, ["evento_em"], previous="ant_", following="prox_", position="_pos")
    starts = nb.where(
        F.col("ant_evento_em").isNull() | (micros_between("ant_evento_em", "evento_em") >= gap)
    ).select("_pos", *KEY, F.col("evento_em").alias("inicio"))
    ends = nb.where(
        F.col("prox_evento_em").isNull() | (micros_between("evento_em", "prox_evento_em") >= gap)
    ).select("_pos", F.col("evento_em").alias("fim"))
    paired = pair_in_order(starts, ends.select("_pos"), "_pos")
    end_times = ends.withColumnRenamed("_pos", "_pos_fim")
    return paired.join(end_times, "_pos_fim").select(
        *KEY, "inicio", "fim", (F.col("_pos_fim") - F.col("_pos_inicio") + 1).alias("eventos")
    )


ESTABLISHMENT_EVENT_SESSIONS_SQL = (
    "WITH ev AS (SELECT DISTINCT ON (id_evento) * FROM atualizacoes_cadastrais), "
    "g AS (SELECT *, CASE WHEN lag(evento_em) OVER w IS NULL OR evento_em - lag(evento_em) OVER w >= INTERVAL 30 DAY "
    "THEN 1 ELSE 0 END AS novo FROM ev WINDOW w AS (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY evento_em, id_evento)), "
    "s AS (SELECT *, sum(novo) OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY evento_em, id_evento) AS sid FROM g) "
    "SELECT cnpj_basico, cnpj_ordem, min(evento_em) AS inicio, max(evento_em) AS fim, count(*) AS eventos FROM s "
    "GROUP BY cnpj_basico, cnpj_ordem, sid"
)


def late_events_frame(feed: DataFrame) -> DataFrame:
    ev = events_frame(feed, [*KEY, "evento_em", "recebido_em"])
    motivo = F.when(~on_time(), F.lit("atrasado")).when(F.col("recebido_em") < F.col("evento_em"), F.lit("antecipado"))
    return (
        ev.withColumn("motivo", motivo)
        .where(F.col("motivo").isNotNull())
        .select(
            "id_evento",
            *KEY,
            "evento_em",
            "recebido_em",
            "motivo",
            (micros_between("evento_em", "recebido_em") / F.lit(3.6e9)).alias("atraso_horas"),
        )
    )


def late_events_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events past the lateness allowance or received before they happened; written aside."""
    df = late_events_frame(tables.read_table(spark, base_dir, "atualizacoes_cadastrais"))
    target = out_dir or work_dir(spark, "quarentena-eventos")
    write_parquet(df, target)
    return read_parquet(spark, target, df.schema)


LATE_EVENTS_QUARANTINE_SQL = (
    "WITH ev AS (SELECT DISTINCT ON (id_evento) * FROM atualizacoes_cadastrais) SELECT id_evento, cnpj_basico, cnpj_ordem, "
    "evento_em, recebido_em, CASE WHEN recebido_em >= CAST(CAST(evento_em AS DATE) + 3 AS TIMESTAMP) THEN 'atrasado' "
    "ELSE 'antecipado' END AS motivo, epoch_us(recebido_em - evento_em) / 3600000000.0 AS atraso_horas FROM ev "
    "WHERE recebido_em >= CAST(CAST(evento_em AS DATE) + 3 AS TIMESTAMP) OR recebido_em < evento_em"
)


def feed_orphan_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events about establishments the establishment table does not hold."""
    ev = events_frame(tables.read_table(spark, base_dir, "atualizacoes_cadastrais"), [*KEY, "evento_em"])
    known = tables.read_table(spark, base_dir, "estabelecimentos").select(*KEY).distinct()
    return ev.join(known, KEY, "left_anti").select("id_evento", *KEY, "evento_em")


FEED_ORPHAN_EVENTS_SQL = (
    "SELECT DISTINCT id_evento, cnpj_basico, cnpj_ordem, evento_em FROM atualizacoes_cadastrais a WHERE NOT EXISTS "
    "(SELECT 1 FROM estabelecimentos e WHERE e.cnpj_basico = a.cnpj_basico AND e.cnpj_ordem = a.cnpj_ordem)"
)

# Relative rank error 1/1000 for the lag percentiles (0.5% is allowed).
LAG_ACCURACY = 1000


def feed_arrival_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50/95/99th percentile of arrival delay (seconds) per event month."""
    ev = events_frame(tables.read_table(spark, base_dir, "atualizacoes_cadastrais"), ["evento_em", "recebido_em"])
    lag = (micros_between("evento_em", "recebido_em") / F.lit(1e6)).alias("atraso")
    q = F.percentile_approx("atraso", [0.5, 0.95, 0.99], LAG_ACCURACY)
    return (
        ev.select(F.trunc(F.to_date("evento_em"), "month").alias("mes"), lag)
        .groupBy("mes")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("mes", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def latest_status_frame(feed: DataFrame) -> DataFrame:
    """Last event per establishment: greatest ``evento_em``, then ``id_evento``.

    A combinable ``max_by``: each task keeps one candidate per key, so an
    establishment with a long history costs no more than any other.
    """
    ev = events_frame(
        feed, [*KEY, "cnpj_dv", "situacao_cadastral", "motivo_situacao_cadastral", "data_situacao_cadastral", "evento_em"]
    ).where(F.col("situacao_cadastral").isNotNull())
    rank = F.struct("evento_em", "id_evento")
    last = F.max_by(
        F.struct("cnpj_dv", "situacao_cadastral", "motivo_situacao_cadastral", "data_situacao_cadastral", "evento_em", "id_evento"),
        rank,
    )
    return ev.groupBy(*KEY).agg(last.alias("_u")).select(*KEY, "_u.*")


MERGED_COLUMNS = [
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "atualizado_em",
]


def apply_status_events(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the latest feed status into a status table.

    ``target`` has the columns of :data:`MERGED_COLUMNS` plus ``id_evento``
    of the event that last set it (null when none).  An event replaces a row
    only when it is later in (``evento_em``, ``id_evento``) order, so
    applying the same events again, in any order or batches, changes
    nothing.  Keys first seen in the feed are inserted.  Both sides hold one
    row per key, so the full outer join meets no hot key.
    """
    last = latest_status_frame(feed)
    t = target.alias("t")
    e = last.alias("e")
    joined = t.join(e, KEY, "full_outer")
    newer = F.col("e.evento_em").isNotNull() & (
        F.col("t.atualizado_em").isNull()
        | (F.struct(F.col("e.evento_em"), F.col("e.id_evento")) > F.struct(F.col("t.atualizado_em"), F.col("t.id_evento")))
    )

    def pick(from_event: str, from_table: str):
        return F.when(newer, F.col(from_event)).otherwise(F.col(from_table))

    return joined.select(
        *KEY,
        F.coalesce(F.col("t.cnpj_dv"), F.col("e.cnpj_dv")).alias("cnpj_dv"),
        pick("e.situacao_cadastral", "t.situacao_cadastral").alias("situacao_cadastral"),
        pick("e.data_situacao_cadastral", "t.data_situacao_cadastral").alias("data_situacao_cadastral"),
        pick("e.motivo_situacao_cadastral", "t.motivo_situacao_cadastral").alias("motivo_situacao_cadastral"),
        pick("e.evento_em", "t.atualizado_em").alias("atualizado_em"),
        pick("e.id_evento", "t.id_evento").alias("id_evento"),
    )


def status_table_from_establishments(establishments: DataFrame) -> DataFrame:
    """Initial status table: one typed row per establishment, never updated yet."""
    return establishments.select(
        *KEY, "cnpj_dv", "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao_cadastral"
    ).distinct().select(
        *KEY,
        "cnpj_dv",
        "situacao_cadastral",
        "data_situacao_cadastral",
        "motivo_situacao_cadastral",
        F.lit(None).cast("timestamp_ntz").alias("atualizado_em"),
        F.lit(None).cast("long").alias("id_evento"),
    )


def status_current_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the latest feed status into the establishment status table.

    The merged table is written as a new snapshot under ``out_dir`` and read
    back; the result lists the table's columns without the bookkeeping id.
    """
    target = status_table_from_establishments(tables.establishments(spark, base_dir))
    merged = apply_status_events(target, tables.feed(spark, base_dir))
    path = out_dir or work_dir(spark, "situacao-atual")
    write_parquet(merged, path)
    return read_parquet(spark, path, merged.schema).select(*MERGED_COLUMNS)


STATUS_CURRENT_MERGE_SQL = (
    "WITH ev AS (SELECT DISTINCT ON (id_evento) * FROM atualizacoes_cadastrais WHERE situacao_cadastral IS NOT NULL), "
    "l AS (SELECT DISTINCT ON (cnpj_basico, cnpj_ordem) * FROM ev ORDER BY cnpj_basico, cnpj_ordem, evento_em DESC, "
    "id_evento DESC), t AS (SELECT DISTINCT ON (cnpj_basico, cnpj_ordem) * FROM estabelecimentos) "
    "SELECT cnpj_basico, cnpj_ordem, coalesce(t.cnpj_dv, l.cnpj_dv) AS cnpj_dv, "
    "CASE WHEN l.id_evento IS NOT NULL THEN l.situacao_cadastral ELSE t.situacao_cadastral END AS situacao_cadastral, "
    f"CASE WHEN l.id_evento IS NOT NULL THEN {date_sql('l.data_situacao_cadastral')} "
    f"ELSE {date_sql('t.data_situacao_cadastral')} END AS data_situacao_cadastral, "
    "CASE WHEN l.id_evento IS NOT NULL THEN l.motivo_situacao_cadastral ELSE t.motivo_situacao_cadastral END "
    "AS motivo_situacao_cadastral, l.evento_em AS atualizado_em FROM t FULL JOIN l USING (cnpj_basico, cnpj_ordem)"
)
