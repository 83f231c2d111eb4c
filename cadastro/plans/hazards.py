"""How first-year traits speed up or delay the closure of establishments."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.parse import decimal_comma_double
from cadastro.plans.establishments import CLOSED, KEY, distinct_establishments_frame
from cadastro.session import ensure_checkpoint_dir
from cadastro.sources import tables

TRAITS = ["empregados", "meses_com_movimento", "dias_de_atraso", "receita_bruta"]
ON_LOG_SCALE = {"empregados", "receita_bruta"}
SUDDEN = 1e-7  # of the information per closure: below it the maximum is not a single point


def grouped_number(c: str) -> Column:
    """Text with ``,`` as decimal sign and ``.`` between groups of digits."""
    return decimal_comma_double(F.translate(c, ".", ""))


def declared_traits() -> list[Column]:
    """The traits as numbers, staff and revenue on a logarithmic scale."""
    return [(F.log1p(grouped_number(t)) if t in ON_LOG_SCALE else grouped_number(t)).alias(t) for t in TRAITS]


def observed_lifetimes(establishments: DataFrame, declarations: DataFrame, until: dt.date) -> DataFrame:
    """``dias``, ``fechou`` and the traits of every establishment with a whole declaration.

    Those not closed by ``until`` are counted as open until then.
    """
    end = F.col("data_situacao_cadastral")
    closed = F.coalesce(F.col("situacao_cadastral") == CLOSED, F.lit(False))
    happened = closed & (end <= F.lit(until))
    days = F.datediff(F.when(happened, end).otherwise(F.lit(until)), "data_de_inicio_atividade")
    rows = establishments.where(~closed | end.isNotNull()).join(declarations.select(*KEY, *declared_traits()).distinct(), KEY)
    return rows.select(days.alias("dias"), happened.alias("fechou"), *TRAITS).dropna().where("dias >= 0")


def proportional_hazards(rows: DataFrame, traits: list[str], time: str = "dias", event: str = "fechou") -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors of the traits' effects on the rate of events.

    Newton's method on the partial likelihood.  Every step is one aggregation to
    sums per day, of which there are as many as the longest lifetime has at most;
    those still at risk on a day are added up from the last day backwards.
    Returns None if no single point is the maximum.
    """
    k = len(traits)
    about = rows.agg(F.sum(F.col(event).cast("int")), *[f(t) for t in traits for f in (F.avg, F.stddev_pop)], *[F.sum(F.when(F.col(event), F.col(t))) for t in traits]).first()
    events, mean, deviation = about[0], np.array(about[1 : 2 * k + 1 : 2], float), np.array(about[2 : 2 * k + 1 : 2], float)
    if not events or not np.isfinite(deviation).all() or (deviation <= 1e-12 * (1 + np.abs(mean))).any():
        return None
    observed = (np.array(about[2 * k + 1 :], float) - events * mean) / deviation
    x = [(F.col(t) - float(m)) / float(d) for t, m, d in zip(traits, mean, deviation, strict=True)]
    upper = np.triu_indices(k)

    def derivatives(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        risk = F.exp(sum((c * float(v) for c, v in zip(x, b, strict=True)), F.lit(0.0)))
        sums = [F.sum("r"), *[F.sum(F.col("r") * c) for c in x], *[F.sum(F.col("r") * x[i] * x[j]) for i, j in zip(*upper, strict=True)]]
        days = rows.withColumn("r", risk).groupBy(time).agg(F.sum(F.col(event).cast("int")).alias("n"), *[s.alias(f"s{i}") for i, s in enumerate(sums)])
        found = days.orderBy(F.desc(time)).drop(time).toPandas().to_numpy(float)
        at_risk, n = np.cumsum(found[:, 1:], axis=0), found[:, 0]
        at_risk, n = at_risk[n > 0], n[n > 0]
        first = at_risk[:, 1 : k + 1] / at_risk[:, :1]
        second = np.zeros((k, k))
        second[upper] = (n[:, None] * at_risk[:, k + 1 :] / at_risk[:, :1]).sum(0)
        second = second + np.triu(second, 1).T - (first * n[:, None]).T @ first
        return b @ observed - n @ np.log(at_risk[:, 0]), observed - n @ first, second

    b = np.zeros(k)
    value, slope, information = derivatives(b)
    while True:
        if np.linalg.eigvalsh(information)[0] < SUDDEN * events:
            return None
        step = np.linalg.solve(information, slope)
        if np.abs(step).max() < 1e-10:
            break
        new = derivatives(b + step)
        while not new[0] >= value - 1e-9 * abs(value):
            step = step / 2
            new = derivatives(b + step)
        b, (value, slope, information) = b + step, new
    return b / deviation, np.sqrt(np.diag(np.linalg.inv(information))) / deviation


def closure_hazard_model(spark: SparkSession, base_dir: str, ate: str = "2025-12-31") -> DataFrame:
    """Effect of each first-year trait on the rate at which establishments close.

    A ``coeficiente`` above 0 means sooner closure; staff and revenue count on a
    logarithmic scale.  Establishments open at the date ``ate`` count as not yet
    closed.  Without a single best answer both numbers are null.
    """
    ensure_checkpoint_dir(spark)
    columns = ["situacao_cadastral", "data_situacao_cadastral", "data_de_inicio_atividade"]
    declarations = tables.read_table(spark, base_dir, "declaracoes_iniciais")
    rows = observed_lifetimes(distinct_establishments_frame(spark, base_dir, columns), declarations, dt.date.fromisoformat(ate)).checkpoint()
    found = proportional_hazards(rows, TRAITS)
    effects = [(t, None, None) for t in TRAITS] if found is None else [(t, float(c), float(e)) for t, c, e in zip(TRAITS, *found, strict=True)]
    return spark.createDataFrame(effects, "fator string, coeficiente double, erro_padrao double")
