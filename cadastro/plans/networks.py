"""The network of companies and their partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.operators.cores import core_numbers
from cadastro.plans.groups import holdings
from cadastro.plans.partners import persons_frame
from cadastro.sources import tables


def partner_network_cores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of links and core number of every company and person.

    A person is linked with each company where they are a partner, a company
    with those that hold it.  High core numbers mark groups whose members are
    all tied to many others of the group.
    """
    company = lambda c: F.struct(F.col(c).alias("cnpj_basico"), F.lit(None).cast("string").alias("nome"), F.lit(None).cast("string").alias("documento"))
    # Text keys, as nodes of both kinds are compared and joined in every round.
    key = lambda node: F.to_json(node)
    people = persons_frame(spark, base_dir).distinct()
    person = F.struct(F.lit(None).cast("string").alias("cnpj_basico"), "nome", "documento")
    links = people.select(key(person).alias("a"), key(company("cnpj_basico")).alias("b")).unionByName(
        holdings(tables.read_table(spark, base_dir, "socios")).select(key(company("src")).alias("a"), key(company("dst")).alias("b"))
    )
    cores = core_numbers(links)
    linked = cores.select(F.from_json("node", "cnpj_basico string, nome string, documento string").alias("no"), "ligacoes", "nucleo")
    companies = tables.read_table(spark, base_dir, "empresas").select("cnpj_basico").distinct()
    alone = companies.join(linked.select("no.cnpj_basico").where("cnpj_basico is not null"), "cnpj_basico", "left_anti")
    unlinked = alone.select(company("cnpj_basico").alias("no"), F.lit(0).cast("bigint").alias("ligacoes"), F.lit(0).alias("nucleo"))
    return linked.unionByName(unlinked).select("no.*", "ligacoes", "nucleo")
