"""Declared staff, published without giving single establishments away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators.disclosure import Cell, Suppression
from cadastro.plans.establishments import KEY, distinct_establishments_frame
from cadastro.session import work_dir
from cadastro.sources import tables
from cadastro.sources.layouts import read_parquet, write_parquet

ALL = "Total"
PLACE = ["uf", "municipio", "porte_da_empresa"]


def staff_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """``declarantes`` and ``empregados`` by state, municipality and company size, with totals."""
    declared = tables.read_table(spark, base_dir, "declaracoes_iniciais").where(F.col("empregados").rlike("^[0-9]+\\z")).select(*KEY, "empregados").distinct()
    sizes = tables.read_table(spark, base_dir, "empresas").select("cnpj_basico", "porte_da_empresa").distinct()
    places = distinct_establishments_frame(spark, base_dir, PLACE[:2]).join(declared, KEY).join(sizes, "cnpj_basico", "left")
    cells = places.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("declarantes"), F.sum(F.col("empregados").cast("bigint")).alias("empregados"))
    total = F.lit(ALL)
    sums = [("uf", "municipio", PLACE[2]), ("uf", "municipio", total), ("uf", total, PLACE[2]), ("uf", total, total), (total, total, PLACE[2]), (total, total, total)]
    rows = F.array(*[F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(c) for v, c in zip(s, PLACE, strict=True)]) for s in sums])
    return cells.select(F.inline(rows), "declarantes", "empregados").groupBy(*PLACE).agg(F.sum("declarantes").alias("declarantes"), F.sum("empregados").alias("empregados"))


def _arc(uf: str, municipio: str, porte: str | None) -> tuple[tuple, tuple]:
    """The two balances that a sum belongs to.

    Sums flow from the country's sizes down to the states' and municipalities',
    and through each municipality's total back up.
    """
    place = () if uf == ALL else (uf,) if municipio == ALL else (uf, municipio)
    below, above = ("sum", place, porte), ("sum", place[:-1], porte) if place else ("country",)
    if len(place) == 2:
        below = ("municipality", place)
    return (below, above) if porte == ALL else (above, below)


def declared_staff_release(spark: SparkSession, base_dir: str, minimo: int = 3, out_dir: str | None = None) -> DataFrame:
    """Staff totals in which no sum of fewer than ``minimo`` establishments can be worked out.

    These are hidden, and of the others only as many as it takes to keep anyone
    from deriving a hidden sum from the shown ones.  The choice looks at all rows
    together; there are as many as municipalities have size classes, however
    many establishments declare.  Only the released rows are written.
    """
    rows = staff_totals(spark, base_dir).orderBy(*PLACE).collect()
    cells = [Cell(*_arc(r["uf"], r["municipio"], r["porte_da_empresa"]), r["empregados"], r["declarantes"] < minimo) for r in rows]
    hidden = Suppression(cells).hidden
    released = [(*r[:4], None if i in hidden else r["empregados"]) for i, r in enumerate(rows)]
    release = spark.createDataFrame(released, "uf string, municipio string, porte_da_empresa string, declarantes bigint, empregados bigint")
    target = out_dir or work_dir(spark, "empregados-declarados")
    write_parquet(release, target)
    return read_parquet(spark, target, release.schema)
