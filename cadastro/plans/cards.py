"""Partner cards keyed by hand, linked to registered partners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.functions.text import squeeze_upper
from cadastro.operators.linkage import learn_weights, total_weight
from cadastro.operators.sequence import with_global_position
from cadastro.plans.matching import name_forms, name_tokens, partner_entity_resolution
from cadastro.session import ensure_checkpoint_dir
from cadastro.sources import tables

FEATURES = ["primeiro", "ultimo", "meio"]


def _abbreviated(own: bool) -> Column:
    """Forms in which an initial meets the full first names it can stand for.

    Full names and initials carry different marks: two full names do not meet
    here because they begin alike.
    """
    first, last = F.try_element_at("palavras", F.lit(1)), F.try_element_at("palavras", F.lit(-1))
    short = F.concat(F.lit("."), F.substring(first, 1, 1), last)
    full = F.concat(F.lit("+"), F.substring(first, 1, 1), last)
    sought = F.array(full, short) if own else F.array(short)
    kept = F.array(short) if own else F.array(full)
    return F.when(F.size("palavras") < 2, F.array().cast("array<string>")).when(F.length(first) == 1, sought).otherwise(kept)


def fitting_forms(card: bool) -> Column:
    """Texts that a card's name shares with every name it can stand for."""
    return F.concat(name_forms(), _abbreviated(card))


def _compared() -> list[Column]:
    """How the first, last and middle words of ``palavras`` and ``nome_palavras`` agree."""
    a, b = F.col("palavras"), F.col("nome_palavras")
    close = lambda x, y: (
        F.when(x == y, "igual")
        .when((F.length(x) == 1) | (F.length(y) == 1), F.when(F.substring(x, 1, 1) == F.substring(y, 1, 1), "inicial").otherwise("outro"))
        .when(F.levenshtein(x, y) <= 2, "parecido")
        .otherwise("outro")
    )
    ends = [close(F.try_element_at(a, F.lit(i)), F.try_element_at(b, F.lit(i))) for i in (1, -1)]
    middle = [F.slice(x, F.lit(2), F.greatest(F.size(x) - 2, F.lit(0))) for x in (a, b)]
    joined = [F.array_join(m, "") for m in middle]
    inside = F.when((joined[0] == "") | (joined[1] == ""), F.when(joined[0] == joined[1], "sem").otherwise("falta")).otherwise(close(*joined))
    return [c.alias(f) for c, f in zip([*ends, inside], FEATURES, strict=True)]


def _paired_by_chance(cards: DataFrame, names: DataFrame) -> DataFrame:
    """Every card with one name of the registry that has nothing to do with it."""
    total = max(names.count(), 1)
    numbered = with_global_position(names.select("nome_palavras"), [F.xxhash64("nome_palavras")], "numero")
    some = cards.select("palavras", (F.pmod(F.xxhash64("id_ficha"), F.lit(total)) + 1).alias("numero"))
    return some.join(numbered, "numero").select(*_compared())


def partner_card_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registered partner that each card denotes, with a probability, or none.

    Persons are those of :func:`partner_entity_resolution`; ``pessoa`` is the
    longest of a person's names and tells them from others with the same masked
    number.  A card is compared with the persons of its number that share a word
    or a likely spelling with it; typos, initials and missing words count as much
    against a match as they turn out to among all cards.  The persons compete:
    if two fit equally well, the card gets neither.  A card that repeats a
    registered name and number is certain.  A card without a number can only get
    a person whose name no other person's resembles, and a card without a name none.
    """
    ensure_checkpoint_dir(spark)
    raw = partner_entity_resolution(spark, base_dir).where("cnpj_ou_cpf_do_socio is not null")
    names = (
        raw.select(
            "pessoa_id",
            F.col("cnpj_ou_cpf_do_socio").alias("documento"),
            squeeze_upper("nome_do_socio_ou_razao_social").alias("nome"),
            name_tokens("nome_do_socio_ou_razao_social").alias("palavras"),
        )
        .distinct()
        .checkpoint()
    )
    longest = F.max_by("nome", F.struct(F.length("nome"), "nome")).alias("pessoa")
    persons = names.groupBy("pessoa_id", "documento").agg(longest).checkpoint()
    cards = (
        tables.read_table(spark, base_dir, "fichas_de_socios")
        .select("id_ficha", F.col("cpf_do_socio").alias("documento"), squeeze_upper("nome_do_socio").alias("nome"), name_tokens("nome_do_socio").alias("palavras"))
        .checkpoint()
    )

    # Each name has dozens of forms, so only numbers and hashes are dealt out by form.
    known = names.withColumn("nome_palavras", F.col("palavras")).withColumn("numero", F.monotonically_increasing_id()).checkpoint()
    sought = cards.where("documento is not null").distinct().withColumn("ficha", F.monotonically_increasing_id()).checkpoint()
    words = lambda forms: F.array_distinct(F.transform(F.concat(forms, F.filter("palavras", lambda w: F.length(w) > 1)), lambda f: F.xxhash64("documento", f)))
    met = (
        sought.select("ficha", F.explode(words(fitting_forms(card=True))).alias("forma"))
        .join(known.select("numero", F.explode(words(fitting_forms(card=False))).alias("forma")), "forma")
        .select("ficha", "numero")
        .distinct()
        .join(sought.select("ficha", "id_ficha", "documento", "palavras", F.col("nome").alias("nome_ficha")), "ficha")
        .join(known.select("numero", "documento", "pessoa_id", "nome", "nome_palavras"), ["numero", "documento"])
    )
    pairs = met.select("id_ficha", "pessoa_id", (F.col("nome") == F.col("nome_ficha")).alias("identico"), *_compared()).checkpoint()
    weights, share = learn_weights(pairs, _paired_by_chance(cards.where(F.size("palavras") > 0), known), FEATURES)
    score = F.exp(total_weight(weights))
    best = pairs.groupBy("id_ficha", "pessoa_id").agg(F.max(score * share / (1 - share)).alias("chance"), F.max("identico").alias("identico"))
    by_number = best.groupBy("id_ficha").agg(
        F.max_by("pessoa_id", F.struct("identico", "chance")).alias("pessoa_id"), F.max("chance").alias("chance"), F.sum("chance").alias("todas"), F.max("identico").alias("identico")
    )
    certain = F.when(F.col("identico"), F.lit(1.0)).otherwise(F.col("chance") / (1 + F.col("todas")))

    # Without a number the whole registry competes, so only names of a single person count.
    forms = lambda card: F.explode(fitting_forms(card)).alias("forma")
    single = known.select("pessoa_id", "nome_palavras", forms(False)).groupBy("forma").agg(
        F.min("pessoa_id").alias("pessoa_id"), F.max("pessoa_id").alias("outra"), F.min("nome_palavras").alias("nome_palavras")
    )
    unnumbered = cards.where("documento is null").select("id_ficha", "palavras", forms(True)).join(single, "forma")
    alone = unnumbered.groupBy("id_ficha", "palavras").agg(
        F.min("pessoa_id").alias("pessoa_id"), F.max("outra").alias("outra"), F.min("nome_palavras").alias("nome_palavras")
    )
    prior = share / max(persons.count(), 1)
    odds = score * prior
    by_name = alone.where("pessoa_id = outra").select("id_ficha", "pessoa_id", *_compared()).select("id_ficha", "pessoa_id", (odds / (1 + odds)).alias("probabilidade"))

    found = by_number.select("id_ficha", "pessoa_id", certain.alias("probabilidade")).unionByName(by_name).where("probabilidade > 0.5")
    named = found.join(persons, "pessoa_id").select("id_ficha", "pessoa", "documento", "probabilidade")
    return cards.select("id_ficha").join(named, "id_ficha", "left")
